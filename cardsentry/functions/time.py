"""Time parsing, UTC parts and country-local wall-clock parts.

All expressions are built-in Spark functions, so they stay in the JVM and in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as exported: a 'Z' or an explicit offset, optional
# fraction of up to six digits. Anything else (day-first dates, words,
# impossible dates, empty text) parses to NULL.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Country code -> IANA time zone used for local wall-clock features.
# Codes are matched exactly (case matters); any other value, or NULL, is UTC.
COUNTRY_TIME_ZONES = {
    "FR": "Europe/Paris",
    "US": "America/New_York",
    "TR": "Europe/Istanbul",
    "PL": "Europe/Warsaw",
    "ES": "Europe/Madrid",
    "IT": "Europe/Rome",
    "RO": "Europe/Bucharest",
    "GB": "Europe/London",
    "NL": "Europe/Amsterdam",
    "DE": "Europe/Berlin",
}


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant; unparseable text gives NULL."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch (keeps the sub-second part exactly)."""
    return F.unix_micros(ts)


def local_wall_clock(ts: Column, country: Column) -> Column:
    """The instant as wall-clock time in the country's zone (session zone UTC).

    One branch per known country with a literal zone, so each zone's rules
    are resolved once per task rather than looked up by name on every row.
    """
    expr = None
    for code, zone in COUNTRY_TIME_ZONES.items():
        local = F.from_utc_timestamp(ts, zone)
        expr = F.when(country == code, local) if expr is None else expr.when(country == code, local)
    return expr.otherwise(ts)


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def night_flag(hour: Column) -> Column:
    """1 from 22:00 to 05:59 inclusive, 0 otherwise (0 for a missing hour)."""
    return F.when((hour >= 22) | (hour <= 5), 1).otherwise(0)


def duration_micros(spec: str) -> int:
    """Window length of a spec like '24h', '7d', '30min', '90s' in microseconds."""
    s = spec.strip().lower()
    units = [("min", 60), ("ms", 0.001), ("h", 3600), ("d", 86400), ("w", 7 * 86400), ("s", 1)]
    for suffix, seconds in units:
        if s.endswith(suffix):
            number = float(s[: -len(suffix)])
            return int(round(number * seconds * 1_000_000))
    raise ValueError(f"unsupported window length: {spec!r}")
