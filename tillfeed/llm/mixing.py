"""Mixing documents to target weights by iterative proportional fitting.

Tokens are first summed for every combination of the given attributes (say
source, language and topic).  Raking then scales these cells to the target share
of each attribute in turn until all targets hold together.  The weights are then
scaled to a budget of tokens.  Cells too small for their weight are kept whole, and
the others are raked again to what is left of the targets, so a tiny source or
language never lowers the rate of the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored

#: Attributes to mix by, and how far each moves from today's shares (1) towards equal ones (0).
POWERS = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Share of all tokens that a sample has in expectation.
BUDGET = 0.6
TOLERANCE = 0.001
MOST_ROUNDS = 50
#: How often the cells that are not kept whole are raked again.
MOST_REFITS = 5
MISSING = "(none)"


def token_count(text: Column | str) -> Column:
    """Number of white-space separated words (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def tempered(cells: DataFrame, attribute: str, power: float) -> DataFrame:
    """Target shares ``attribute``, ``target`` in proportion to today's token share to a power.

    A power of 1 keeps today's shares and 0 makes all values equal.
    """
    sums = cells.groupBy(attribute).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target"))
    total = sums.agg(F.sum("target")).first()[0]
    return sums.withColumn("target", F.col("target") / F.lit(total))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``cells`` with a ``weight`` under which every attribute's token shares meet its targets.

    ``cells`` has a column for each attribute of ``targets`` and positive
    ``tokens``; a target table has the attribute and its ``target`` share.  Values
    without a target get weight 0.  Fitting ends when all shares are within
    ``tolerance`` (relative) of their targets or, for targets that contradict
    each other, after ``most_rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if total is None:
        return cells.withColumn("weight", F.lit(1.0))
    # The targets stand beside the cells and every step is written, so that no plan grows with the number of steps.
    fitted = cells.withColumns({"weight": F.lit(1.0), "off": F.lit(0.0)})
    for k, (name, table) in enumerate(targets.items()):
        fitted = (fitted.join(table.select(name, F.col("target").alias(f"target_{k}")), name, "left")
                  .fillna(0.0, [f"target_{k}"]))
    fitted = stored(fitted, "raked-cells")
    for _ in range(most_rounds):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for k, name in enumerate(targets):
            share = fitted.groupBy(name).agg((F.sum(F.col("tokens") * F.col("weight")) / F.lit(total)).alias("share"))
            factor = F.coalesce(F.try_divide(f"target_{k}", "share"), F.lit(0.0))
            off = F.when(factor > 0, F.greatest("off", F.abs(factor - 1))).otherwise(F.col("off"))
            fitted = stored(fitted.join(share, name).withColumns({"weight": F.col("weight") * factor, "off": off})
                            .drop("share"), "raked-cells")
        if fitted.agg(F.max("off")).first()[0] <= tolerance:
            break
    return fitted.select(*cells.columns, "weight")


def _scale(cells: DataFrame, tokens: float) -> float:
    """The factor for ``weight`` at which ``tokens`` are expected of ``cells``, with no probability above 1."""
    scale = 0.0
    while True:
        whole = F.col("weight") * F.lit(scale) >= 1
        held, rest = cells.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
                               F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("weight")))).first()
        if not rest or (tokens - held) / rest <= scale * (1 + 1e-9):
            return scale
        scale = (tokens - held) / rest


def _left_over(target: DataFrame, name: str, whole: DataFrame, cells: DataFrame, tokens: float) -> DataFrame:
    """Target shares for ``cells`` beside those kept ``whole``; each value keeps a quarter of its target at least."""
    held = whole.groupBy(name).agg(F.sum("tokens").alias("held"))
    wanted = F.col("target") * F.lit(tokens)
    left = (target.join(cells.select(name).distinct(), name, "left_semi").join(held, name, "left")
            .select(name, F.greatest(wanted - F.coalesce("held", F.lit(0)), wanted / 4).alias("target")))
    return left.withColumn("target", F.col("target") / F.lit(left.agg(F.sum("target")).first()[0]))


def probabilities(cells: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """``cells`` with the ``probability`` that gives ``budget`` of all tokens and meets the targets.

    Where a value has too few tokens for its target, it is kept whole, and the
    others share what it leaves in proportion to their targets.
    """
    tokens = budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    whole, held, rest, shares = cells.limit(0).withColumn("probability", F.lit(1.0)), 0, cells, targets
    for _ in range(MOST_REFITS):
        raked = rake(rest, shares)
        chance = F.least(F.col("weight") * F.lit(_scale(raked, tokens - held)), F.lit(1.0))
        drawn = stored(raked.select(*cells.columns, chance.alias("probability")), "drawn-cells")
        full, rest = drawn.filter("probability = 1"), drawn.filter("probability < 1")
        more = full.agg(F.sum("tokens")).first()[0]
        whole = whole.unionByName(full)
        if more is None or rest.isEmpty():
            break
        held += more
        shares = {name: _left_over(table, name, whole, rest, tokens) for name, table in targets.items()}
        rest = rest.drop("probability")
    return whole.unionByName(drawn.filter("probability < 1"))


def sample_mix(docs: DataFrame, powers: Mapping[str, float] = POWERS, id_col: str = "doc_id",
               tokens_col: str = "n_tokens", seed: int = 0, budget: float = BUDGET) -> DataFrame:
    """``docs`` with ``weight``, ``probability`` and ``sampled``, mixed to tempered shares of each attribute.

    The sample has ``budget`` (a share) of all tokens in expectation and repeats
    no document.  ``weight`` is the probability relative to that share.  Whether
    a document is sampled depends on its id and ``seed`` alone, so reruns agree.
    Missing attributes count as a value of their own.  Documents without tokens
    add nothing to the mix and are never sampled.
    """
    keys = {f"_{name}": F.coalesce(F.col(name).cast("string"), F.lit(MISSING)) for name in powers}
    rows = docs.withColumns(keys)
    cells = stored(rows.groupBy(*keys).agg(F.sum(tokens_col).alias("tokens")).filter("tokens > 0"), "mix-cells")
    drawn = probabilities(cells, {name: tempered(cells, name, powers[name[1:]]) for name in keys}, budget)
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    probability = F.when(F.col(tokens_col) > 0, F.col("probability")).otherwise(0.0)
    return (rows.drop("weight", "probability", "sampled").join(drawn.drop("tokens"), list(keys), "left")
            .withColumn("probability", F.coalesce(probability, F.lit(0.0)))
            .withColumn("weight", F.col("probability") / F.lit(budget))
            .withColumn("sampled", chance < F.col("probability"))
            .select(*(c for c in docs.columns if c not in ("weight", "probability", "sampled")),
                    "weight", "probability", "sampled"))
