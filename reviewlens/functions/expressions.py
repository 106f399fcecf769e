"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Epoch conversions use integer arithmetic rather than the
session time zone, so that days and times are UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.params import CHANNEL_BY_SRC, OTHER

SECONDS_PER_DAY = 86400
# A readable approval time is exactly "yyyy-MM-dd HH:mm:ss".
DAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_of(src="src") -> Column:
    """Decode a source code to its channel label; NULL and unknown codes are OTHER."""
    src = col_(src)
    expr = None
    for code, label in CHANNEL_BY_SRC.items():
        expr = (F.when(src == code, label) if expr is None
                else expr.when(src == code, label))
    return expr.otherwise(OTHER)


def status_label(status="check_status") -> Column:
    status = col_(status)
    return F.when(status == 2, "APPROVED").when(status == 3, "REJECTED")


def epoch_unix_day(t) -> Column:
    """Whole days since 1970-01-01 of an epoch in seconds (UTC)."""
    return F.floor(col_(t) / SECONDS_PER_DAY).cast("int")


def epoch_day(t) -> Column:
    """UTC date of an epoch, as yyyy-MM-dd text."""
    return F.date_from_unix_date(epoch_unix_day(t)).cast("string")


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def epoch_text(t) -> Column:
    """Epoch seconds as yyyy-MM-dd HH:mm:ss UTC text."""
    t = col_(t)
    sod = F.pmod(t, F.lit(SECONDS_PER_DAY))
    return F.concat(
        epoch_day(t), F.lit(" "),
        _two(F.floor(sod / 3600)), F.lit(":"),
        _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        _two(F.pmod(sod, F.lit(60))),
    )


def epoch_hour_text(t) -> Column:
    """Epoch rounded down to the UTC hour, as yyyy-MM-dd HH:00:00 text."""
    t = col_(t)
    sod = F.pmod(t, F.lit(SECONDS_PER_DAY))
    return F.concat(epoch_day(t), F.lit(" "), _two(F.floor(sod / 3600)), F.lit(":00:00"))


def epoch_hour(t) -> Column:
    return F.floor(F.pmod(col_(t), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def readable_day_time(text) -> Column:
    """True when text is a real yyyy-MM-dd HH:mm:ss time."""
    text = col_(text)
    return (text.rlike(DAY_TIME_PATTERN)
            & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def approval_is_new(text, since: str) -> Column:
    """A first-approval time marks a NEW merchant when it is readable and dated on or after `since`."""
    text = col_(text)
    return F.coalesce(readable_day_time(text) & (F.substring(text, 1, 10) >= F.lit(since)),
                      F.lit(False))


def real_day(text) -> Column:
    """True when text is a real yyyy-MM-dd date."""
    text = col_(text)
    return F.coalesce(text.rlike(r"^\d{4}-\d{2}-\d{2}$")
                      & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def sample_order(seed: int, *keys) -> Column:
    """Pseudo-random, reproducible sort key: the MD5 of seed:key1:key2...

    Ranking by it draws a uniform sample without replacement that depends
    only on the seed and the keys, never on partitioning or input order.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(col_(k).cast("string"), F.lit("")) for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where cond is true; a NULL condition counts as false."""
    return F.count(F.when(cond, F.lit(1)))
