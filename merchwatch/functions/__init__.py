"""Column expressions used across the library (all native Spark functions)."""

from merchwatch.functions.calendar import (
    days_since,
    month_key,
    parse_day,
    parse_month,
    year_quarter,
)
from merchwatch.functions.levels import level_colour, level_icon, level_name, score_to_level
from merchwatch.functions.mix import (
    dominant_age_band,
    dominant_generation,
    gender_total,
    generation_share,
    mix_entropy,
)
from merchwatch.functions.values import (
    band_midpoint,
    null_missing_code,
    parse_decimal,
    parse_share,
    round9,
)

__all__ = [
    "band_midpoint",
    "days_since",
    "dominant_age_band",
    "dominant_generation",
    "gender_total",
    "generation_share",
    "level_colour",
    "level_icon",
    "level_name",
    "mix_entropy",
    "month_key",
    "null_missing_code",
    "parse_day",
    "parse_decimal",
    "parse_month",
    "parse_share",
    "round9",
    "score_to_level",
    "year_quarter",
]
