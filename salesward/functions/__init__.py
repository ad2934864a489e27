"""Column expressions used throughout the warehouse (all JVM-side built-ins)."""

from salesward.functions.parse import (
    NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    parse_commission,
    parse_money,
    parse_quantity,
    parse_sale_date,
    parse_whole_number,
    sentinel_to_null,
    strip_rep_prefix,
)
from salesward.functions.labels import (
    money_label,
    quarter_label,
    quarter_rank,
    rep_name,
    sale_year,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHOLE_NUMBER_PATTERN",
    "parse_commission",
    "parse_money",
    "parse_quantity",
    "parse_sale_date",
    "parse_whole_number",
    "sentinel_to_null",
    "strip_rep_prefix",
    "money_label",
    "quarter_label",
    "quarter_rank",
    "rep_name",
    "sale_year",
]
