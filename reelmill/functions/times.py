"""Unix epoch conversions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The first second of year 1 and the last of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `TIMESTAMP_NTZ`. Return null outside the years 1 to 9999."""
    in_range = epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.timestamp_add("SECOND", F.when(in_range, epoch_seconds), F.expr(_EPOCH))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Return null outside the years 1 to 9999."""
    in_range = epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.date_from_unix_date(
        F.floor(F.when(in_range, epoch_seconds) / SECONDS_PER_DAY)
    )


def since_epoch(timestamp: Column | str, unit: str) -> Column:
    """Return the number of whole units, such as `SECOND`, from the Unix epoch to a UTC `TIMESTAMP_NTZ`."""
    return F.timestamp_diff(unit, F.expr(_EPOCH), timestamp)
