"""Jobs that follow prices through time: timelines, temporary cuts and an index per store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfeed.layout import KEY_COLUMNS, Layout
from tillfeed.operators.records import ARRIVAL, decode_messages
from tillfeed.plans import common
from tillfeed.plans.catalog import SLOT_KINDS
from tillfeed.sources.tables import CATALOG_LATER, read_table
from tillfeed.workspace import checkpointed

PRICE = "preco_venda_1_atu"


def calendar_day(number: Column) -> Column:
    """A yyyyMMdd number as a date; null unless it is a real day."""
    text = F.lpad(number.cast("string"), 8, "0")
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(number.between(10101, 99991231), iso.try_cast("date"))


def usable(price: Column) -> Column:
    """Whether a price is finite and above zero."""
    return F.coalesce((price > 0) & (price < float("inf")), F.lit(False))


def stated_prices(records: DataFrame) -> DataFrame:
    """One row for each price slot of a record that names a price and a real day."""
    slots = [F.struct(F.lit(kind).alias("kind"), F.lit(-slot).alias("_slot"), F.col(price).alias("price"),
                      calendar_day(F.col(date)).alias("day"))
             for kind, pairs in SLOT_KINDS.items() for slot, (price, date) in enumerate(pairs, start=1)]
    others = [*KEY_COLUMNS, "rtimestamp", "_sent", *ARRIVAL]
    return (records.select(*others, F.explode(F.array(*slots)).alias("_s")).select(*others, "_s.*")
            .filter(usable(F.col("price")) & F.col("day").isNotNull()))


def price_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """From which day to which each sale and suggested price held, by the validity dates in all records.

    For each day the newest record that names it counts.  That is a plain maximum, so
    all records of a busy item shrink to one row a day before anything is sorted.
    """
    layout = common.lenient(spark, folder)
    columns = [*KEY_COLUMNS, *(c for pairs in SLOT_KINDS.values() for pair in pairs for c in pair)]
    narrow = Layout(layout.name, tuple(layout.field(c) for c in columns))
    sent = common.good(decode_messages(common.messages(spark, folder), narrow, keep=ARRIVAL)).withColumn("_sent", F.lit(True))
    stored = common.catalog(spark, folder).select("rtimestamp", *columns, F.lit(False).alias("_sent"))
    stated = stated_prices(sent).unionByName(stated_prices(stored.withColumns({
        c: F.lit(None).cast(sent.schema[c].dataType) for c in ARRIVAL})))

    newest = F.max(F.struct("rtimestamp", "_sent", *ARRIVAL, "_slot", "price")).alias("_newest")
    days = stated.groupBy(*KEY_COLUMNS, "kind", "day").agg(newest).select(*KEY_COLUMNS, "kind", "day", "_newest.price")
    by_day = Window.partitionBy(*KEY_COLUMNS, "kind").orderBy("day")
    changes = days.withColumn("_before", F.lag("price").over(by_day)).filter("_before IS NULL OR _before <> price")
    return changes.select(*KEY_COLUMNS, "kind", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), "price")


def sales_above_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a store sold an item above the price suggested for the same days.

    Both timelines are laid over each other: every day on which either price changes
    starts a period, and a price that did not change is carried on.
    """
    prices = {"sale_price": "sale", "suggested_price": "suggested"}
    changes = price_timeline(spark, folder).groupBy(*KEY_COLUMNS, F.col("valid_from").alias("from_day")).agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("price"))).alias(name) for name, kind in prices.items()])
    by_day = Window.partitionBy(*KEY_COLUMNS).orderBy("from_day")
    periods = changes.select(*KEY_COLUMNS, "from_day", F.lead("from_day").over(by_day).alias("to_day"),
                             *[F.last(name, ignorenulls=True).over(by_day).alias(name) for name in prices])
    return periods.filter("sale_price > suggested_price")


def price_cuts(sales: DataFrame, keys: list[str], order: list[str], price: str) -> DataFrame:
    """Temporary cuts in the rows of each key: the price before, the lowest, and the rows where it began and ended.

    A cut lasts until the price it began from is reached again.  So a row lies in a cut
    exactly if its price is below the highest one before it.  ``sales`` has a column
    ``span`` that rises with ``order``; highest and last prices of earlier spans come
    from a table with one row per key and span, so a busy key is spread over its spans.
    """
    within = Window.partitionBy(*keys, "span").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (sales.groupBy(*keys, "span").agg(F.max(price).alias("_high"), F.max_by(price, F.struct(*order)).alias("_last"))
             .select(*keys, "span", F.max("_high").over(earlier).alias("_high_before"), F.last("_last").over(earlier).alias("_last_before")))
    rows = (sales.withColumns({"_high": F.max(price).over(within.rowsBetween(Window.unboundedPreceding, -1)),
                               "_last": F.lag(price).over(within)})
            .join(spans, [*keys, "span"])
            .withColumns({"high": F.greatest("_high", "_high_before"), "_last": F.coalesce("_last", "_last_before")})
            .withColumns({"below": F.col(price) < F.col("high"), "was_below": F.col("_last") < F.col("high")})
            .filter("below OR was_below"))
    rows = checkpointed(rows.select(*keys, "span", *order, price, "high", "below", (F.expr("below AND NOT was_below")).alias("opens")))

    opened = (rows.groupBy(*keys, "span").agg(F.count_if("opens").alias("_n"))
              .select(*keys, "span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_opened")))
    numbered = (rows.withColumn("_n", F.count_if("opens").over(within)).join(opened, [*keys, "span"])
                .withColumn("_cut", F.col("_n") + F.col("_opened")))
    return numbered.groupBy(*keys, "_cut").agg(
        F.max(F.when(F.col("opens"), F.col("high"))).alias("regular_price"),
        F.min(F.when(F.col("below"), F.col(price))).alias("lowest_price"),
        F.max(F.when(F.col("opens"), F.col(order[0]))).alias("started"),
        F.max(F.when(~F.col("below"), F.col(order[0]))).alias("ended")).drop("_cut")


def temporary_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """When an item's sale price fell in a store, how low it went, and when it was back."""
    layout = common.lenient(spark, folder)
    narrow = Layout(layout.name, tuple(layout.field(c) for c in [*KEY_COLUMNS, PRICE]))
    sent = common.good(decode_messages(common.messages(spark, folder), narrow, keep=["topic", *ARRIVAL]))
    # Stamps read yyyyMMddHHmmss, so a span is an hour.  Copies of a message meet in one partition and go there.
    sales = sent.withColumn("span", F.expr("rtimestamp div 10000")).repartition(*KEY_COLUMNS, "span").distinct()
    # Written once: spans and rows both read the sales, and a filter on the price would otherwise parse it again and again.
    sales = checkpointed(sales).filter(f"{PRICE} > 0")
    return price_cuts(sales, KEY_COLUMNS, ["rtimestamp", *ARRIVAL], PRICE)


def current_prices(snapshot: DataFrame, name: str) -> DataFrame:
    """The usable sale price of each item's newest row."""
    price = F.when(~F.isnan(PRICE) & (F.abs(PRICE) < float("inf")), F.col(PRICE).cast("double"))
    newest = F.max(F.struct("rtimestamp", price.alias("price"))).alias("_newest")
    keys = [F.col(c).cast("bigint").alias(c) for c in KEY_COLUMNS]
    return snapshot.groupBy(*keys).agg(newest).select(*KEY_COLUMNS, F.col("_newest.price").alias(name)).filter(f"{name} > 0")


def store_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How far each store's sale prices moved between two snapshots: 100 times the geometric mean of the ratios."""
    both = (current_prices(common.catalog(spark, folder), "base")
            .join(current_prices(read_table(spark, folder, CATALOG_LATER), "current"), KEY_COLUMNS))
    return both.groupBy("loja").agg(
        F.count("*").alias("items"), F.count_if(F.col("current") > F.col("base")).alias("dearer"),
        F.count_if(F.col("current") < F.col("base")).alias("cheaper"),
        (100 * F.exp(F.avg(F.ln("current") - F.ln("base")))).alias("price_index"))
