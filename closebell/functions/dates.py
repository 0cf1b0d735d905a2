"""Date and timestamp expressions that are independent of the session time zone.

The service formats dates as ``yyyy-MM-dd`` (midnight UTC) or as
``yyyy-MM-ddTHH:mm:ss[+-]hhmm``. Anything else is malformed; no other format is inferred.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.sql_text import quoted

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_DATE_STRING_PATTERN = rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_OFFSET_PATTERN})?\z"


def as_date(day: date | str) -> date:
    """Parse a ``yyyy-MM-dd`` string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def utc_start_of_day(day: date | str) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(as_date(day), time.min, UTC)


def written_day(text: str) -> Column:
    """Parse the date part of a date string, ignoring its UTC offset; null if malformed."""
    return F.expr(_parse_date_sql(quoted(text)))


def instant(text: str) -> Column:
    """Parse a date string as a timestamp; null if malformed."""
    text = quoted(text)
    # Fast path: nearly all values are midnight UTC, and resolving offsets dominates parsing time.
    seconds_into_day = f"""
        CASE WHEN substr({text}, 11) IN ('', 'T00:00:00+0000') THEN 0
             ELSE unix_seconds(try_cast('1970-01-01' || substr({text}, 11) AS TIMESTAMP)) END"""
    return F.expr(
        f"timestamp_seconds(unix_date({_parse_date_sql(text)}) * 86400L + {seconds_into_day})"
    )


def is_malformed_date(text: str) -> Column:
    """Return whether a string is non-null, non-empty and not a valid date."""
    text = quoted(text)
    return F.expr(f"coalesce({text}, '') != '' AND {_parse_date_sql(text)} IS NULL")


def _parse_date_sql(text: str) -> str:
    return f"IF({text} RLIKE r'{_DATE_STRING_PATTERN}', try_cast(substr({text}, 1, 10) AS DATE), NULL)"


def utc_day(moment: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(moment)}) / 86400)))"
    )


def truncate_to_utc_month(moment: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")


def utc_hour(moment: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return _truncate_timestamp(moment, 3600)


def truncate_to_utc_day(moment: str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return _truncate_timestamp(moment, 86400)


def _truncate_timestamp(moment: str, interval_seconds: int) -> Column:
    interval_index = f"floor(unix_seconds({quoted(moment)}) / {interval_seconds})"
    return F.expr(f"timestamp_seconds({interval_index} * {interval_seconds})")


def shift_timestamp(moment: str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    micros = delta // timedelta(microseconds=1)
    return F.expr(f"timestamp_micros(unix_micros({quoted(moment)}) + {micros})")


def assume_utc(local_time: str) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` column as a UTC timestamp."""
    since_epoch = f"{quoted(local_time)} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(18, 6)))")


def is_weekday(date_col: str) -> Column:
    """Return whether a date falls on Monday to Friday."""
    return F.expr(f"weekday({quoted(date_col)}) < 5")
