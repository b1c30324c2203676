"""Column expressions shared by the star build and the reports."""

from spendsight.functions.calendar import (
    CALENDAR_END, CALENDAR_START, date_key, in_calendar, is_weekend)
from spendsight.functions.labels import (
    collation_key, repair_audience_label, repair_dimension_name, report_audience_name)
from spendsight.functions.ratios import (
    decimal_ratio, double_ratio, mean_from_parts, share_pct, zero_if_null)

__all__ = [
    "CALENDAR_END", "CALENDAR_START", "date_key", "in_calendar", "is_weekend",
    "collation_key", "repair_audience_label", "repair_dimension_name",
    "report_audience_name", "decimal_ratio", "double_ratio", "mean_from_parts",
    "share_pct", "zero_if_null",
]
