"""Season labels, plus UTC date and hour helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def format_season_label(season: Column) -> Column:
    """Format a season's end year as a label, e.g. 2026 as ``2025-26``."""
    return format_string("%d-%02d", season.cast("bigint") - 1, pmod(season, lit(100)))


def parse_season_label(label: Column) -> Column:
    """Parse a season label into its end year, e.g. ``2025-26`` into 2026. Return null for any other format."""
    return when(
        label.rlike(r"\A\d{4}-\d{2}\z"), substring(label, 1, 4).try_cast("int") + 1
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
