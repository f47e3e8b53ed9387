"""Date and timestamp arithmetic that is independent of the session time zone.

Order times are wall-clock values (`timestamp_ntz`); change and load times are instants
(`timestamp`). Casting between them would apply the session time zone, so conversions use the
offset from the epoch instead.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Trial runs use a fixed run time to keep their timestamps deterministic.
FIXED_RUN_TIME = datetime(2027, 1, 1, tzinfo=UTC)


def to_aware_datetime(value: datetime) -> datetime:
    """Return a timezone-aware datetime, treating a naive value as UTC rather than local time."""
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return the run timestamp a job writes to rows: `now` if given, else the current time."""
    return to_aware_datetime(now) if now else datetime.now(UTC)


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal for comparison with order times."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")


def as_utc_instant(clock: str) -> Column:
    """Convert a `timestamp_ntz` column to an instant, interpreting it as UTC."""
    return F.timestamp_seconds(_interval_to_seconds(F.col(clock) - _epoch()))


def clock_in_zone(moment: str, zone: str) -> Column:
    """Convert an instant to local time in `zone`, as `timestamp_ntz`."""
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(moment), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def zone_offset_minutes(moment: str, zone: str) -> Column:
    """Return the UTC offset of `zone` at the given instant, in whole minutes."""
    utc_offset = clock_in_zone(moment, zone) - clock_in_zone(moment, "UTC")
    return (_interval_to_seconds(utc_offset) / 60).cast("int")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time between two instants, in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def date_key(clock: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    day = F.to_date(clock)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_of_key(key: str) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    year_and_month = (F.col(key) / 100).cast("int")
    return F.make_date(
        (year_and_month / 100).cast("int"), year_and_month % 100, F.col(key) % 100
    )


def month_start(clock: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to group by than its label."""
    return F.trunc(F.to_date(clock), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes used to group sales, with English month and day names."""
    return {
        "year": F.year(date_col).cast("smallint"),
        "quarter": F.quarter(date_col).cast("tinyint"),
        "month": F.month(date_col).cast("tinyint"),
        "month_name": F.date_format(date_col, "MMMM"),
        "day": F.dayofmonth(date_col).cast("tinyint"),
        "day_of_week": F.date_format(date_col, "EEEE"),
        "is_weekend": F.weekday(date_col) >= 5,
    }
