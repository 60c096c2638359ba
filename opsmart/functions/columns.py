"""Small column-expression helpers built only from Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of feed text.
TRIM_CHARS = " \t"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(col_(c), F.lit(TRIM_CHARS))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_ws(c))


def lower_trim(c: str | Column) -> Column:
    return F.lower(trim_ws(c))


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    cc = col_(c)
    return cc.isNull() | (F.length(F.regexp_replace(cc, r"\s", "")) == 0)


def parse_iso_ts(c: str | Column) -> Column:
    """ISO-8601 text to a timestamp; no zone means UTC, a bare date is midnight, a bare time or junk is NULL."""
    return F.when(col_(c).rlike(r"^\s*\d{4}"), col_(c).try_cast("timestamp"))


def parse_ts(c: str | Column, fmt: str) -> Column:
    """Text in one fixed pattern to a timestamp (session zone UTC); other text is NULL."""
    return F.try_to_timestamp(col_(c), F.lit(fmt))


def epoch_ms_to_seconds_ts(c: str | Column) -> Column:
    """Epoch milliseconds truncated to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(col_(c) / F.lit(1000)))


def batch_date_of(source_file: str | Column) -> Column:
    """The eight yyyyMMdd digits of a daily feed file name (NULL when absent)."""
    return F.nullif(F.regexp_extract(col_(source_file), r"(\d{8})", 1), F.lit(""))


# Averages that are rounded for output are taken over exact decimals, so that a mean lying
# exactly half-way (e.g. 14.65 from 14.6 and 14.7) rounds away from zero instead of
# depending on binary floating-point sums.
MEAN_TYPE = "decimal(28,10)"


def exact_mean(c: str | Column) -> Column:
    """Mean of a numeric column computed in decimal arithmetic.

    NULLs are skipped, and so are values beyond the decimal's range, which are no measurements.
    """
    return F.avg(col_(c).try_cast(MEAN_TYPE))


def round_to(x: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, as a double."""
    return F.round(x, digits).cast("double")


def ratio_pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def ladder(value: Column, steps: Sequence[tuple[str, float, str]], default: str) -> Column:
    """First-match threshold ladder: steps of (op, bound, label); NULL falls to default."""
    expr = None
    for op, bound, label in steps:
        cond = {
            "<": value < bound,
            "<=": value <= bound,
            ">": value > bound,
            ">=": value >= bound,
        }[op]
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def lookup(value: Column, table: dict[str, str], default: str | None) -> Column:
    """Exact-match lookup of a small fixed table, as a CASE expression."""
    expr = None
    for key, label in table.items():
        cond = value == F.lit(key)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def count_true(c: str | Column) -> Column:
    """Rows where a boolean column is true (0 when none)."""
    return F.count_if(F.coalesce(col_(c), F.lit(False)))


def as_of_ts(as_of) -> Column:
    """The as-of instant as a timestamp literal, read in the session zone (UTC)."""
    from opsmart.config import as_of_value

    return F.lit(as_of_value(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def as_of_date(as_of) -> Column:
    return F.to_date(as_of_ts(as_of))
