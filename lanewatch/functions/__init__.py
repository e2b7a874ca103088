"""Column expressions: text normalisation, update-time parsing, ordered picks."""

from lanewatch.functions.clock import (
    extract_clock,
    extract_zone,
    feed_date,
    hour_of_day,
    midnight_alias,
    noon_alias,
    parse_clock,
    repair_zero_hour,
    to_mountain_time,
    utc_date,
    zone_region,
)
from lanewatch.functions.ordered import first_non_blank, last_non_blank, last_non_blank_reading
from lanewatch.functions.text import (
    coerce_int,
    empty_to_null,
    has_text,
    integer_text,
    lane_key_part,
    lane_merge_key,
    non_blank,
    normalize_key,
    strip_ws,
    trim_spaces,
)

__all__ = [
    "coerce_int", "empty_to_null", "extract_clock", "extract_zone", "feed_date",
    "first_non_blank", "has_text", "hour_of_day", "integer_text", "lane_key_part",
    "lane_merge_key", "last_non_blank", "last_non_blank_reading", "midnight_alias", "non_blank", "noon_alias",
    "normalize_key", "parse_clock", "repair_zero_hour", "strip_ws", "to_mountain_time",
    "trim_spaces", "utc_date", "zone_region",
]
