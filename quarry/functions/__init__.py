"""Column expressions: lenient parsing, address splitting, rates and calendar features."""

from quarry.functions.calendar import (
    DAY_PARTS,
    SEASONS,
    WEEKDAYS,
    age_in,
    calendar_date,
    clock_text,
    day_number,
    day_text,
    level_rank,
    month_text,
    same_flag,
    season,
    seconds_between,
    time_of_day,
    time_of_week,
    weekday_name,
)
from quarry.functions.numeric import is_missing, percent, ratio, round_half_up, truncate_int
from quarry.functions.text import (
    grouped_number,
    is_blank,
    is_present,
    lenient_int,
    parse_release,
    split_address,
    split_first,
)

__all__ = [
    "DAY_PARTS", "SEASONS", "WEEKDAYS", "age_in", "calendar_date", "clock_text", "day_number",
    "day_text", "grouped_number", "is_blank", "is_missing", "is_present", "lenient_int",
    "level_rank", "month_text", "parse_release", "percent", "ratio", "round_half_up",
    "same_flag", "season", "seconds_between", "split_address", "split_first", "time_of_day",
    "time_of_week", "truncate_int", "weekday_name",
]
