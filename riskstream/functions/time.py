"""Time helpers that give the same answer whatever the session time zone is.

Dates and buckets are computed from the instant's microseconds since the
epoch, and text is parsed with an explicit zone, so a job's output does not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 text accepted as an event time: a date, then optionally a T or a
# space and a time (hours and minutes, optional seconds and up to six
# fraction digits), then optionally Z or a numeric offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; null for any other text.

    No zone means UTC and a date alone means midnight UTC. Impossible dates
    give null instead of failing the job. The pattern is matched once per
    row: one replacement emits all its groups, which are then reassembled
    into a canonical text with explicit seconds and zone.
    """
    s = _col(text)
    sep = "\u0001"
    groups = F.split(F.regexp_replace(s, ISO_TIMESTAMP_PATTERN, sep.join(f"${i}" for i in range(1, 6))),
                     sep)
    date, hm, sec, frac, zone = (groups.getItem(i) for i in range(5))
    canonical = F.concat(
        date, F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        frac,
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    matched = (F.size(groups) == 5) & ~s.contains(sep)
    return F.when(matched, F.try_to_timestamp(canonical))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_time(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` holding the instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def format_utc(ts: Column | str, pattern: str, spark: SparkSession | None = None) -> Column:
    """Render an instant as UTC wall-clock text with a datetime pattern."""
    spark = spark or SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    c = _col(ts)
    if tz in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        return F.date_format(c, pattern)
    return F.date_format(F.to_utc_timestamp(c, tz), pattern)


def timestamp_literal(value: datetime | str | None) -> Column:
    """A fixed instant as a column; naive datetimes and text are read as UTC."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))
