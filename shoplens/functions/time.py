"""Calendar columns in the shop's local time, independent of the session time zone.

Two exact ways to get local wall-clock time from Unix epoch seconds:

* When the zone keeps one UTC offset over the range of the data (UTC+8 for Asia/Shanghai
  since 1991), local time is the epoch plus that offset: plain integer arithmetic inside
  generated code, several times cheaper per row than a zone conversion.
* Otherwise epoch seconds are added to the NTZ epoch and shifted from UTC to the zone with
  ``convert_timezone``, which follows daylight-saving rules.

Neither depends on ``spark.sql.session.timeZone``.
"""

from datetime import datetime, timedelta, timezone
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.constants import LOCAL_TZ

_DAY = 86400


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


@lru_cache(maxsize=64)
def fixed_offset(tz: str, first: int, last: int) -> int | None:
    """The zone's UTC offset in seconds if it is the same at every instant of [first, last].

    Offsets are compared at daily steps, one day beyond each end; zones change offset for
    months at a time, never for less than a day, so a change cannot fall between samples.
    """
    zone = ZoneInfo(tz)
    offsets = set()
    t = first - _DAY
    while True:
        offsets.add(datetime.fromtimestamp(t, timezone.utc).astimezone(zone).utcoffset())
        if len(offsets) > 1:
            return None
        if t >= last + _DAY:
            break
        t = min(t + _DAY, last + _DAY)
    (offset,) = offsets
    return int(offset / timedelta(seconds=1))


def epoch_to_local(epoch_seconds: Column, tz: str = LOCAL_TZ, valid_range: tuple | None = None) -> Column:
    """Local wall-clock time (timestamp_ntz) of Unix epoch seconds in zone ``tz``.

    ``valid_range = (first, last)`` promises that every value lies in that range; with it, a
    zone whose offset is constant there is converted by arithmetic.
    """
    offset = fixed_offset(tz, *valid_range) if valid_range else None
    if offset is not None:
        return F.timestamp_add("SECOND", epoch_seconds + F.lit(offset), _epoch_ntz())
    utc = F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_calendar(epoch_seconds: Column, tz: str = LOCAL_TZ, valid_range: tuple | None = None) -> dict:
    """``datetime``, ``date`` and ``hour`` of epoch seconds in zone ``tz`` as columns."""
    offset = fixed_offset(tz, *valid_range) if valid_range else None
    if offset is not None:
        local = epoch_seconds + F.lit(offset)
        day = F.date_from_unix_date(F.floor(local / F.lit(_DAY)).cast("int"))
        hour = F.floor(F.pmod(local, F.lit(_DAY)) / F.lit(3600)).cast("int")
        return {"datetime": F.timestamp_add("SECOND", local, _epoch_ntz()), "date": day, "hour": hour}
    wall = epoch_to_local(epoch_seconds, tz)
    return {"datetime": wall, "date": wall.cast("date"), "hour": F.hour(wall)}


def instant_to_local(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Local wall-clock time (timestamp_ntz) of a zoned timestamp such as an arrival time."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(epoch_seconds: Column, tz: str = LOCAL_TZ, valid_range: tuple | None = None) -> Column:
    return local_calendar(epoch_seconds, tz, valid_range)["date"]


def local_hour(epoch_seconds: Column, tz: str = LOCAL_TZ, valid_range: tuple | None = None) -> Column:
    return local_calendar(epoch_seconds, tz, valid_range)["hour"]


def iso_weekday(date: Column) -> Column:
    """ISO weekday of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(date) + F.lit(1)).cast("int")
