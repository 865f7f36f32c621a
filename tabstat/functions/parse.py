"""Lenient parsing of logged values as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time forms, all UTC:
# YYYY-MM-DD HH:MM:SS[.ffffff], MM/DD/YYYY HH:MM:SS[.ffffff], YYYY-MM-DDTHH:MM:SS[.ffffff]Z
_ISO_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
_US_SLASH = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
_ISO_T = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"

MISSING_TOKENS = ["", "na", "n/a", "null", "none", "nan"]


def _parts(ts: Column):
    s = F.trim(ts)
    iso = s.rlike(_ISO_SPACE)
    us = s.rlike(_US_SLASH)
    iso_t = s.rlike(_ISO_T)

    def pick(i_iso, i_us, i_t):
        return (
            F.when(iso, F.regexp_extract(s, _ISO_SPACE, i_iso))
            .when(us, F.regexp_extract(s, _US_SLASH, i_us))
            .when(iso_t, F.regexp_extract(s, _ISO_T, i_t))
        )

    year = pick(1, 3, 1).cast("int")
    month = pick(2, 1, 2).cast("int")
    day = pick(3, 2, 3).cast("int")
    hour = pick(4, 4, 4).cast("int")
    minute = pick(5, 5, 5).cast("int")
    sec = pick(6, 6, 6).cast("decimal(8,6)")
    return year, month, day, hour, minute, sec


def event_time_columns(ts: Column) -> dict[str, Column]:
    """Parsed event time and its parts; anything unparseable or invalid gives NULLs.

    The instant is built from the written fields in UTC, so the result does not
    depend on the session time zone. ``event_ts_ntz`` is the same wall-clock
    value without a zone, for comparison with zone-less arrival times.
    """
    y, mo, d, h, mi, s = _parts(ts)
    event_ts = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    event_ntz = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    ok = event_ntz.isNotNull()
    date = F.when(ok, F.make_date(y, mo, d))
    hour = F.when(ok, h)
    return {"event_time": event_ts, "event_ts_ntz": event_ntz, "date": date, "hour": hour}


def weekend_flag(date: Column) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(date).isin(1, 7)


def norm_label(c: Column) -> Column:
    """Label compared after trimming, case ignored."""
    return F.lower(F.trim(c))


def is_missing_token(c: Column) -> Column:
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_TOKENS)
