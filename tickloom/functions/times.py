"""UTC date and time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
BAR_LENGTH = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The Unix epoch fell on a Thursday, four days before the first Monday.
FIRST_MONDAY = timedelta(days=4)

# Arrow functions receive timestamps in the session time zone but must return them with this type.
ARROW_TIMESTAMP = pa.timestamp("us", "UTC")


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_into_period(timestamp: Column | str, period: timedelta) -> Column:
    """Return the offset of ``timestamp`` within its epoch-aligned period, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(micros(period)))


def period_start(
    timestamp: Column | str, period: timedelta, origin: timedelta = timedelta(0)
) -> Column:
    """Truncate ``timestamp`` to the start of its period, with periods aligned to the epoch plus ``origin``."""
    epoch_micros = F.unix_micros(timestamp)
    since_origin = epoch_micros - micros(origin) if origin else epoch_micros
    return F.timestamp_micros(
        epoch_micros - F.pmod(since_origin, F.lit(micros(period)))
    )


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``; negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))
