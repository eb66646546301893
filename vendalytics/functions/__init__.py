"""Column expressions shared by every plan; all run inside whole-stage codegen."""

from vendalytics.functions.parse import (
    DATE_FORMATS,
    PLAIN_NUMBER_PATTERN,
    is_boolean_text,
    is_plain_number,
    parse_date,
    parse_number,
)
from vendalytics.functions.text import collapse_ws, normalize_label, title_case, trim_ws
from vendalytics.functions.measures import (
    discount_amount,
    line_profit,
    net_sales,
    with_line_measures,
)

__all__ = [
    "DATE_FORMATS",
    "PLAIN_NUMBER_PATTERN",
    "collapse_ws",
    "discount_amount",
    "is_boolean_text",
    "is_plain_number",
    "line_profit",
    "net_sales",
    "normalize_label",
    "parse_date",
    "parse_number",
    "title_case",
    "trim_ws",
    "with_line_measures",
]
