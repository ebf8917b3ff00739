"""Bad records: set aside, replaced by defaults, or fatal.

Decoded frames carry an ``error`` column.  The three policies are:

* ``split_rejects``: good rows go on, rejected rows go to a side table;
* ``fill_defaults``: a rejected row becomes the default row (stamp 0, zeros
  and empty strings);
* ``require_valid``: any rejected row fails the job before its result is used.

``apply_policy`` picks one of these per reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.layout import Layout
from tillfeed.operators.decode import default_value, output_type


def split_rejects(decoded: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """(good rows without the error column, rejected rows with it)."""
    good = decoded.filter(F.col(error).isNull()).drop(error)
    rejects = decoded.filter(F.col(error).isNotNull())
    return good, rejects


def fill_defaults(decoded: DataFrame, layout: Layout, error: str = "error",
                  exact: bool = False, stamp: str | None = "rtimestamp") -> DataFrame:
    """Replace the fields (and stamp) of rejected rows by the default row."""
    bad = F.col(error).isNotNull()
    replaced = {f.name: F.when(bad, default_value(f, exact)).otherwise(F.col(f.name))
                .cast(output_type(f, exact)) for f in layout.fields}
    if stamp:
        replaced[stamp] = F.when(bad, F.lit(0).cast("bigint")).otherwise(F.col(stamp))
    return decoded.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                            for c in decoded.columns])


def require_valid(decoded: DataFrame, describe: list[str], error: str = "error") -> DataFrame:
    """``decoded`` without its error column, or an error naming a bad row by ``describe`` and its reason.

    All rows are checked here, in a pass of its own, so that a bad row stops the
    job before anything reads or writes the result.
    """
    bad = decoded.filter(F.col(error).isNotNull()).select(*describe, error).first()
    if bad is not None:
        where = " ".join(f"{c}={'null' if bad[c] is None else bad[c]}" for c in describe)
        raise ValueError(f"invalid record: {where} reason={bad[error]}")
    return decoded.drop(error)


REJECT = "reject"
FAIL = "fail"
DEFAULT = "default"


def apply_policy(decoded: DataFrame, layout: Layout, on_error: str | dict[str, str] = REJECT,
                 describe: list[str] | None = None, error: str = "error",
                 exact: bool = False) -> DataFrame:
    """Handle rejected rows by policy: ``reject`` keeps them with their reason,
    ``fail`` fails the job on the first one, ``default`` turns them into the
    default row.  A mapping from reason to policy applies one per reason
    (reasons it does not name are rejected)."""
    policies = on_error if isinstance(on_error, dict) else None
    if policies is None:
        if on_error == REJECT:
            return decoded
        if on_error == FAIL:
            return require_valid(decoded, describe or [], error)
        if on_error == DEFAULT:
            return fill_defaults(decoded, layout, error, exact).withColumn(error, F.lit(None).cast("string"))
        raise ValueError(f"unknown policy {on_error!r}")
    unknown = set(policies.values()) - {REJECT, FAIL, DEFAULT}
    if unknown:
        raise ValueError(f"unknown policies {sorted(unknown)}")
    fatal = [r for r, p in policies.items() if p == FAIL]
    defaulted = [r for r, p in policies.items() if p == DEFAULT]
    out = decoded
    if fatal:
        marked = out.withColumn("_fatal", F.when(F.col(error).isin(*fatal), F.col(error)))
        out = require_valid(marked, describe or [], "_fatal")
    if defaulted:
        is_default = F.col(error).isin(*defaulted)
        filled = fill_defaults(out.withColumn("_default", F.when(is_default, F.col(error))), layout, "_default",
                               exact)
        out = filled.withColumn(error, F.when(~is_default, F.col(error))).drop("_default")
    return out
