"""Feed dates -> UTC timestamps in whole seconds, entirely in the JVM.

Two forms are read, after trimming:

* RFC 822: ``[Wkd,] D[D] Mon YYYY HH:MM[:SS] ZONE`` (month name in any case)
* ISO 8601: ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or ``+HH:MM``/``-HH:MM``

Zone names become fixed offsets all year.  Out-of-range fields and anything
else give NULL (``try_make_timestamp`` never raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Zone names of RFC 822 and their fixed offsets from UTC in hours.
ZONE_HOURS = {
    "GMT": 0, "UT": 0, "UTC": 0, "Z": 0,
    "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6, "PST": -8, "PDT": -7,
}

# English weekday abbreviations that may open an RFC 822 date.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

RFC822 = (
    r"^(?:(?i:" + "|".join(WEEKDAYS) + r"),\s*)?"
    r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2})(?::(\d{2}))?\s+"
    r"([+-]\d{4}|" + "|".join(ZONE_HOURS) + r")$"
)
ISO8601 = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$"


def _month_number(name: Column) -> Column:
    expr = F.lit(None).cast("int")
    lower = F.lower(name)
    for number, month in reversed(list(enumerate(MONTHS, start=1))):
        expr = F.when(lower == month, F.lit(number)).otherwise(expr)
    return expr


def _offset_minutes(zone: Column) -> Column:
    """Minutes east of UTC for ``+HHMM``, ``+HH:MM`` or a zone name."""
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    numeric = sign * (
        F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int")
    )
    named = F.lit(None).cast("int")
    for name, hours in ZONE_HOURS.items():
        named = F.when(zone == name, F.lit(hours * 60)).otherwise(named)
    in_range = ((F.substring(digits, 2, 2).try_cast("int") < 24)
                & (F.substring(digits, 4, 2).try_cast("int") < 60))
    return F.when(zone.rlike(r"^[+-]\d"), F.when(in_range, numeric)).otherwise(named)


def _instant(year, month, day, hour, minute, second, offset_min) -> Column:
    local = F.call_function(
        "try_make_timestamp", year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        hour.try_cast("int"), minute.try_cast("int"), second.try_cast("decimal(8,6)"), F.lit("UTC"),
    )
    # try_make_timestamp takes a second of 60 as the next minute.
    return F.when(second.try_cast("int") < 60, F.timestamp_seconds(
        F.unix_seconds(local) - offset_min.try_cast("long") * 60))


def parse_feed_date(raw: Column) -> Column:
    """UTC timestamp of an RFC 822 or ISO 8601 feed date, else NULL."""
    s = F.trim(raw)
    is_rfc = s.rlike(RFC822)
    is_iso = s.rlike(ISO8601)

    def g(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx)

    rfc_second = F.when(g(RFC822, 6) == "", F.lit("0")).otherwise(g(RFC822, 6))
    rfc_ts = _instant(g(RFC822, 3), _month_number(g(RFC822, 2)), g(RFC822, 1),
                      g(RFC822, 4), g(RFC822, 5), rfc_second, _offset_minutes(g(RFC822, 7)))
    iso_ts = _instant(g(ISO8601, 1), g(ISO8601, 2), g(ISO8601, 3), g(ISO8601, 4),
                      g(ISO8601, 5), g(ISO8601, 6), _offset_minutes(g(ISO8601, 7)))
    return (F.when(raw.isNull(), F.lit(None).cast("timestamp"))
            .when(is_rfc, rfc_ts)
            .when(is_iso, iso_ts)
            .otherwise(F.lit(None).cast("timestamp")))
