"""Null-aware column expressions shared by every stage.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation. The rules they encode:

* NaN is treated as a missing value (``NULL``), because Spark orders NaN
  above every number and would otherwise set threshold flags.
* A ratio with a null or zero denominator is ``NULL``, never an error or
  an infinity.
* A lower clamp keeps ``NULL`` as ``NULL`` (``greatest`` would turn it into
  the bound).
* A flag is 1 when its test holds and 0 otherwise, a null test included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Accepted date and timestamp texts.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Dates outside this span have no nanosecond timestamp and are treated as unknown.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    d = col_(den)
    return F.when(d != 0, col_(num) / d)


def floor_at_zero(c: str | Column) -> Column:
    """max(c, 0) that keeps NULL as NULL."""
    x = col_(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def flag(test: Column) -> Column:
    """1 when the test is true, 0 when it is false or NULL."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


def zero_to_cent(c: str | Column) -> Column:
    """Weekly revenue floor: an exact 0 becomes 0.01, NULL stays NULL."""
    x = col_(c)
    return F.when(x == 0, F.lit(0.01)).otherwise(x)


def parse_decimal_text(c: str | Column) -> Column:
    """Text read as a decimal number, outer spaces ignored; anything else is NULL."""
    t = F.trim(col_(c).cast("string"))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_timestamp_text(c: str | Column) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' (outer spaces ignored) as a
    timestamp without time zone. Other texts, impossible calendar dates and
    dates outside the supported span give NULL."""
    t = F.trim(col_(c).cast("string"))
    parsed = F.when(t.rlike(ISO_TIMESTAMP) | t.rlike(ISO_DATE), t.try_cast("timestamp_ntz"))
    day = F.to_date(parsed)
    return F.when(day.between(F.lit(EARLIEST_DATE).cast("date"), F.lit(LATEST_DATE).cast("date")), parsed)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days from start to end, floored (a negative span of
    two hours is -1). Both sides are timestamps without time zone."""
    secs = F.timestamp_diff("SECOND", col_(start).cast("timestamp_ntz"), col_(end).cast("timestamp_ntz"))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def strip_outer_whitespace(c: str | Column) -> Column:
    """Removes leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def round3(c: str | Column) -> Column:
    """Half-up rounding to 3 decimals on the shortest decimal text of a double."""
    return F.round(col_(c), 3)


def best_by(value: str | Column, score: str | Column) -> Column:
    """Aggregate: the value with the greatest score. A NULL score ranks below
    every number; ties go to the smallest value. NULL values are not
    candidates. Returns NULL when there is none."""
    v = col_(value)
    s = col_(score)
    key = F.when(
        v.isNotNull(),
        F.struct(s.isNull().alias("missing"), (-s).alias("neg_score"), v.alias("value")),
    )
    return F.min(key)["value"]


def best_of(candidates: list[tuple[str, Column, Column]]) -> Column:
    """The name with the greatest score among a fixed list of candidates.

    Each candidate is ``(name, score, present)``; only present candidates
    count. As in ``best_by``, a NULL score ranks below every number and ties
    go to the smallest name; NULL when no candidate is present. Scores are
    usually aggregates computed in the same pass, so a winner over a known
    set of names needs no second aggregation.
    """
    keys = [
        F.when(
            present,
            F.struct(score.isNull().alias("missing"), (-score).alias("neg_score"), F.lit(name).alias("value")),
        )
        for name, score, present in candidates
    ]
    key = keys[0] if len(keys) == 1 else F.least(*keys)
    return key["value"]


def named_sum_and_presence(
    name_col: str | Column, value: str | Column, names: tuple[str, ...], prefix: str
) -> dict[str, Column]:
    """Aggregates for ``best_of``: per name, the sum of ``value`` over rows
    carrying that name (``{prefix}_sum_{name}``) and whether any row does
    (``{prefix}_has_{name}``)."""
    n = col_(name_col)
    v = col_(value)
    out: dict[str, Column] = {}
    for name in names:
        out[f"{prefix}_sum_{name}"] = F.sum(F.when(n == F.lit(name), v))
        out[f"{prefix}_has_{name}"] = F.max(n == F.lit(name))
    return out


def best_of_named(names: tuple[str, ...], prefix: str) -> Column:
    """``best_of`` over the columns that ``named_sum_and_presence`` made."""
    present = {name: F.coalesce(F.col(f"{prefix}_has_{name}"), F.lit(False)) for name in names}
    return best_of([(name, F.col(f"{prefix}_sum_{name}"), present[name]) for name in names])
