"""Calendar arithmetic that doesn't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )
