"""Column expressions shared by the reports: exact sums, ISO dates, CSV cells."""

from orderflow.functions.aggregates import exact_mean, exact_sum, order_count, unit_sum
from orderflow.functions.dates import iso_day

__all__ = ["exact_sum", "exact_mean", "order_count", "unit_sum", "iso_day"]
