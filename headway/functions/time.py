"""Time bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study's service slot: a 15-minute tumbling window aligned to the quarter hour (UTC).
SLOT_SECONDS = 15 * 60


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Hour of day in ``zone``, whatever the session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(F.from_utc_timestamp(col, zone))
    return F.floor(F.pmod(shifted, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def quarter_hour_slot(ts: Column | str = "collected_at", seconds: int = SLOT_SECONDS) -> Column:
    """Start of the ``seconds``-long slot holding ``ts``, aligned to the Unix epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def service_minute(clock: Column | str) -> Column:
    """Minutes that a timetable time ``HH:MM:SS`` lies after the start of the service day; hours may pass 24."""
    part = F.split(clock, ":")
    hours, minutes, seconds = (F.try_element_at(part, F.lit(k)).try_cast("int") for k in (1, 2, 3))
    return hours * 60 + minutes + seconds / 60


def service_day_start(day: Column, zone: str) -> Column:
    """Start of a timetable's day in ``zone``, as Unix microseconds: 12 hours before noon, whatever the clocks do."""
    noon = F.timestamp_micros(F.unix_date(day) * F.lit(86_400_000_000) + F.lit(43_200_000_000))
    return F.unix_micros(F.to_utc_timestamp(noon, zone)) - F.lit(43_200_000_000)


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date in ``zone``, whatever the session's time zone."""
    return utc_date(F.from_utc_timestamp(ts, zone))
