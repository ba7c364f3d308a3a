"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.functions.numbers import _col

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` says."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_monday(d: Column | str) -> Column:
    """The Monday of the ISO week holding date ``d``."""
    return F.trunc(_col(d), "week")
