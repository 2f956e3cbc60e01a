"""Calendar parts of timestamps computed on the UTC epoch.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone; these
helpers bucket instants by UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_SECONDS = 86_400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_DAY_SECONDS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """Four-digit year, hyphen, two-digit month of a date."""
    return F.date_format(d, "yyyy-MM")


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_DAY_SECONDS)) / F.lit(3600)).cast("int")
