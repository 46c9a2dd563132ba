"""Timestamp parsing, per-row time zone conversion and date formatting.

Everything is computed from epoch microseconds and explicit time zones, so results are
independent of ``spark.sql.session.timeZone``.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from focuslake.contract import DATE_PATTERN
from focuslake.functions.columns import ColumnOrName, as_column, is_true
from focuslake.functions.text import matches_pattern

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# IANA names that Java resolves but omits from its list of available zone ids.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")
# The only IANA alias that Java cannot resolve, and its canonical name.
_OLD_NAME, _NEW_NAME = "ROC", "Asia/Taipei"


@cache
def _known_zones() -> tuple[str, ...]:
    """Return supported IANA names, excluding the offsets and Java-only ids Spark also accepts."""
    zone_id_class = getattr(SparkSession.active()._jvm, "java.time.ZoneId")
    available_ids = (
        zone_id_class.getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    names = sorted(name for name in available_ids if not name.startswith("SystemV/"))
    return (*names, *_UNLISTED_ZONES, _OLD_NAME)


def _normalize_zone_name(zone: ColumnOrName) -> Column:
    return F.replace(zone, F.lit(_OLD_NAME), F.lit(_NEW_NAME))


def is_known_zone(zone_col: str) -> Column:
    """Check whether the column value exactly matches an IANA time zone name; false for null."""
    return is_true(F.expr(f"{zone_col} in {_known_zones()}"))


def zone_or_utc(zone_col: str) -> Column:
    return F.when(is_known_zone(zone_col), F.col(zone_col)).otherwise("UTC")


def has_offset(text: ColumnOrName) -> Column:
    """Check whether a well-formed timestamp string ends in ``Z`` or a numeric offset."""
    return as_column(text).endswith("Z") | F.substring(text, -6, 1).isin("+", "-")


def parse_timestamp(text: ColumnOrName, zone: ColumnOrName) -> Column:
    """Parse a well-formed timestamp string, returning null for an invalid date or time.

    Strings without an offset are read as local time in ``zone``. Ambiguous times (DST overlap)
    resolve to the earlier instant, and nonexistent times (DST gap) shift forward by the gap.
    """
    text = as_column(text)
    zoned = F.when(has_offset(text), text).otherwise(
        F.concat(text, F.lit(" "), _normalize_zone_name(zone))
    )
    return F.when(~text.startswith("0000"), zoned.try_cast("timestamp"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        matches_pattern(text, DATE_PATTERN) & ~text.startswith("0000"),
        text.try_cast("date"),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def to_local_timestamp(ts: ColumnOrName, zone: ColumnOrName | None = None) -> Column:
    """Convert a timestamp to a local ``timestamp_ntz`` in a known time zone (default UTC)."""
    shifted = (
        ts if zone is None else F.from_utc_timestamp(ts, _normalize_zone_name(zone))
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), epoch)


def to_local_date(ts: ColumnOrName, zone: ColumnOrName | None = None) -> Column:
    """Convert a timestamp to the local date in a known time zone (default UTC)."""
    return to_local_timestamp(ts, zone).cast("date")


def device_today() -> Column:
    """Return a device row's capture date in the device's time zone."""
    return to_local_date("captured_at", zone_or_utc("timezone"))


def format_local_timestamp(
    ts: ColumnOrName, zone: ColumnOrName | None, digits: int
) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS`` in ``zone``, truncated to ``digits`` fractional digits."""
    seconds = F.translate(
        F.substring(to_local_timestamp(ts, zone).cast("string"), 1, 19), " ", "T"
    )
    if digits == 0:
        return seconds
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), MICROS_PER_SECOND).cast("string"), 6, "0"
    )
    return F.concat(seconds, F.lit("."), F.substring(fraction, 1, digits))


def format_utc_timestamp(ts: ColumnOrName, digits: int) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SSZ``, truncated to ``digits`` fractional digits."""
    return F.concat(format_local_timestamp(ts, None, digits), F.lit("Z"))


def format_utc_timestamp_lossless(ts: ColumnOrName) -> Column:
    """Format in UTC with the app's millisecond precision, or with microseconds if needed."""
    return F.regexp_replace(format_utc_timestamp(ts, 6), "000Z", "Z")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def iso_week(day: ColumnOrName) -> Column:
    """Format as an ISO week, e.g. ``2026-W01``. A week belongs to the year of its Thursday."""
    return F.format_string(
        "%04d-W%02d", F.year(F.date_add(week_start(day), 3)), F.weekofyear(day)
    )


def day_label(day: ColumnOrName) -> Column:
    """Format a date for display, e.g. ``Thu · Oct 08``."""
    return F.format_string(
        "%s · %s %02d", F.dayname(day), F.monthname(day), F.dayofmonth(day)
    )


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full weekday name, e.g. ``Monday``."""
    names = F.lit(
        ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    )
    return F.get(names, F.weekday(day))


def time_label(local_ts: Column) -> Column:
    """Format a local timestamp as a 12-hour time, e.g. ``9:14am`` or ``12:05pm``."""
    hour = F.hour(local_ts)
    am_pm = F.when(hour < 12, "am").otherwise("pm")
    label = F.format_string(
        "%d:%02d%s", (hour + 11) % 12 + 1, F.minute(local_ts), am_pm
    )
    return F.when(local_ts.isNotNull(), label)
