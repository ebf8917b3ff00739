"""Records that decoding loses, rebuilt as complete messages.

Two kinds of messages hold more than the ingest reads.  A *cut* message ends early
because its body's trailing blanks were dropped; it has no full body, so it is
rejected.  A *packed* message holds further bodies on the lines after the first, of
which only the first is read.  Each such body gives one message: the envelope as it
was sent, and the body padded or cut to its full length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.text import utf8_text
from tillfeed.operators.envelope import BODY_LENGTH, stamp_value
from tillfeed.operators.records import POSITION

#: Everything before a cut body that ends the message, and before a full body.
BEFORE_CUT_BODY = r"^(ac01_.*_m.{14}\|).{%d,399}\z"
BEFORE_FULL_BODY = r"^(ac01_.*_m.{14}\|).{400}"
LINE_BREAK = r"[\r\n\u0085\u2028\u2029]"


def recover_records(messages: DataFrame, shortest: int) -> DataFrame:
    """One row for each lost body of at least ``shortest`` characters: position, ``body_no`` and ``value``.

    ``body_no`` is 1 for a cut body and counts from 2 for further ones.  Messages whose
    stamp is not a number give no row, as they would not decode.
    """
    text = messages.select(*POSITION, F.explode(F.array(utf8_text(F.col("value")))).alias("text"))
    # The envelopes pass through a generator, so that later filters cannot repeat the expressions.
    envelopes = F.array(F.struct(F.regexp_extract("text", BEFORE_CUT_BODY % shortest, 1).alias("cut"),
                                 F.regexp_extract("text", BEFORE_FULL_BODY, 1).alias("full")))
    found = text.select("*", F.inline(envelopes)).filter("cut != '' OR full != ''").distinct()
    cut_body = F.struct(F.lit(1).alias("body_no"), F.col("cut").alias("before"),
                        F.expr("substring(text, length(cut) + 1)").alias("body"))
    lines = F.split("text", LINE_BREAK)
    later = F.filter(F.slice(lines, 2, F.size(lines)), lambda line: F.length(line) >= shortest)
    further = F.transform(later, lambda line, k: F.struct((k + 2).alias("body_no"), F.col("full").alias("before"),
                                                          line.alias("body")))
    none = F.array().cast("array<struct<body_no:int,before:string,body:string>>")
    bodies = F.concat(F.when(F.col("cut") != "", F.array(cut_body)).otherwise(none),
                      F.when(F.col("full") != "", further).otherwise(none))
    stamp = stamp_value(F.expr("substring(before, length(before) - 14, 14)"))
    return (found.select(*POSITION, F.inline(bodies)).filter(stamp.isNotNull())
            .select(*POSITION, "body_no", F.concat("before", F.rpad("body", BODY_LENGTH, " ")).alias("value")))
