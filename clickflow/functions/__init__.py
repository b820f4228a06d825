"""Column expressions shared by the jobs."""

from clickflow.functions.columns import (
    exact_sum,
    is_valid_event,
    is_weekend,
    least_row,
    percent_rate,
    product_name,
    utc_date,
)

__all__ = [
    "exact_sum",
    "is_valid_event",
    "is_weekend",
    "least_row",
    "percent_rate",
    "product_name",
    "utc_date",
]
