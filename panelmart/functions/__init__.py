"""Column-level building blocks: every function returns a Spark Column expression."""

from panelmart.functions.dates import (
    DEFAULT_ERAS,
    DEFAULT_LAST_MONTH,
    DEFAULT_ORIGIN,
    calendar_attributes,
    era_label,
    month_start,
    months_between_starts,
    parse_month_text,
)
from panelmart.functions.naming import DEFAULT_DIRECTION_RULES, trade_direction
from panelmart.functions.numeric import (
    NUMBER_PATTERN,
    coerce_number,
    is_missing_double,
    is_number_text,
    r2,
    round_even,
)
from panelmart.functions.text import strip_upper, trim_zs

__all__ = [
    "DEFAULT_DIRECTION_RULES", "DEFAULT_ERAS", "DEFAULT_LAST_MONTH", "DEFAULT_ORIGIN",
    "NUMBER_PATTERN", "calendar_attributes", "coerce_number", "era_label", "is_missing_double",
    "is_number_text", "month_start", "months_between_starts", "parse_month_text", "r2",
    "round_even", "strip_upper", "trade_direction", "trim_zs",
]
