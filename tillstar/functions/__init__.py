"""Column expressions shared by the jobs."""

from tillstar.functions.dates import format_run_date, parse_month_first_date
from tillstar.functions.text import normalise_email, normalise_label

__all__ = ["format_run_date", "normalise_email", "normalise_label", "parse_month_first_date"]
