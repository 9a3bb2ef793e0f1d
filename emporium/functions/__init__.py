"""Column expressions shared by the loads, the warehouse and the reports."""

from emporium.functions.dates import (
    day_number,
    month_name_padded,
    parse_month_day_year,
    weekday_name_padded,
)
from emporium.functions.flags import paid_flag
from emporium.functions.money import line_total, round_ratio
from emporium.functions.status import (
    STATUS_CODES,
    category_group,
    status_rows,
)

__all__ = [
    "STATUS_CODES",
    "category_group",
    "day_number",
    "line_total",
    "month_name_padded",
    "paid_flag",
    "parse_month_day_year",
    "round_ratio",
    "status_rows",
    "weekday_name_padded",
]
