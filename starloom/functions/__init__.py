"""Column -> Column expressions used by the load jobs and reports."""

from starloom.functions.business import (
    availability_flag,
    canonical_uuid,
    line_sales,
    normalize_phone,
    parse_price,
    round_money,
    sales_channel,
    weight_class,
    weight_to_kg,
)
from starloom.functions.temporal import (
    DATE_FORMATS,
    calendar_date,
    duration_label,
    parse_date,
    parse_date_part,
    parse_time_of_day,
)
from starloom.functions.text import (
    JUNK_PATTERN,
    digits_only,
    drop_last_segment,
    flatten_lines,
    null_if_in,
    null_if_junk,
    null_if_matches,
    parse_count,
    strip_prefix,
)

__all__ = [
    "DATE_FORMATS",
    "JUNK_PATTERN",
    "availability_flag",
    "calendar_date",
    "canonical_uuid",
    "digits_only",
    "drop_last_segment",
    "duration_label",
    "flatten_lines",
    "line_sales",
    "normalize_phone",
    "null_if_in",
    "null_if_junk",
    "null_if_matches",
    "parse_count",
    "parse_date",
    "parse_date_part",
    "parse_price",
    "parse_time_of_day",
    "round_money",
    "sales_channel",
    "strip_prefix",
    "weight_class",
    "weight_to_kg",
]
