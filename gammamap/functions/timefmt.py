"""Time expressions that never depend on the session time zone.

Epoch seconds are turned into a wall-clock ``TIMESTAMP_NTZ`` in an explicit
zone; labels, dates and hours are read from that value, so a job gives the same result whatever ``spark.sql.session.timeZone``
is set to.  Times outside the plausible window (clock resets, milliseconds)
give nulls instead of errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gammamap.presets import GOOD_TIME_HI, GOOD_TIME_LO



def _epoch_ntz() -> Column:
    # A string cast to TIMESTAMP_NTZ is read as wall-clock time, with no zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def good_time(time_s="time_s") -> Column:
    """True when ``time_s`` lies in [2000-01-01, 2100-01-01) UTC."""
    t = _col(time_s)
    return (t >= F.lit(GOOD_TIME_LO)) & (t < F.lit(GOOD_TIME_HI))


def epoch_to_local(time_s="time_s", tz: str = "UTC") -> Column:
    """Wall-clock time of ``time_s`` in zone ``tz`` as ``TIMESTAMP_NTZ``; null when implausible."""
    t = _col(time_s)
    if tz == "UTC":
        local = F.timestamp_add("SECOND", t, _epoch_ntz())
    else:
        # from_utc_timestamp shifts the instant by the zone's offset at that
        # instant without consulting the session zone; the shifted microseconds
        # are the wall clock, re-based onto a zone-free timestamp.
        shifted = F.from_utc_timestamp(F.timestamp_seconds(t), tz)
        local = F.timestamp_add("MICROSECOND", F.unix_micros(shifted), _epoch_ntz())
    return F.when(good_time(t), local)


def utc_date(time_s="time_s") -> Column:
    """Calendar date of ``time_s`` in UTC."""
    return F.to_date(epoch_to_local(time_s, "UTC"))


def local_date(time_s="time_s", tz: str = "UTC") -> Column:
    """Calendar date of ``time_s`` in zone ``tz``."""
    return F.to_date(epoch_to_local(time_s, tz))


def day_label(time_s="time_s", tz: str = "UTC") -> Column:
    """Day label ``dd-MM-yyyy `` with its trailing space, as the field reports print it."""
    return F.date_format(epoch_to_local(time_s, tz), "dd-MM-yyyy ")


def time_label(time_s="time_s", tz: str = "UTC") -> Column:
    """Clock label ``HH:mm:ss``."""
    return F.date_format(epoch_to_local(time_s, tz), "HH:mm:ss")


def day_bounds(day, tz: str = "UTC") -> tuple[Column, Column]:
    """Epoch seconds of the start of ``day`` and of the next day in zone ``tz``.

    A daylight-saving day is 23 or 25 hours long.
    """
    d = _col(day)
    start_ntz = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))
    nxt = F.date_add(d, 1)
    next_ntz = F.make_timestamp_ntz(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(0), F.lit(0), F.lit(0))
    return _ntz_to_epoch(start_ntz, tz), _ntz_to_epoch(next_ntz, tz)


def _ntz_to_epoch(ntz: Column, tz: str) -> Column:
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc)
