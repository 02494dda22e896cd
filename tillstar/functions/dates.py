"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first text date: one- or two-digit month and day, four-digit year, nothing else.
MONTH_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_month_first_date(text: Column) -> Column:
    """Read ``M/d/yyyy`` or ``MM/dd/yyyy`` text as a DATE; anything else gives NULL.

    Padded text, ISO dates, empty text and impossible days (02/30/2025) give
    NULL.  A day-first value is read month-first, as the source system does.
    """
    month, day, year = (F.regexp_extract(text, MONTH_FIRST_PATTERN, i) for i in (1, 2, 3))
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(MONTH_FIRST_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def format_run_date(run_date: dt.date, fmt: str) -> Column:
    """The run date as the source writes it, e.g. ``10/15/2025`` for ``MM/dd/yyyy``; any Spark datetime pattern.

    The optimizer folds it to a string literal, so a filter on it reaches the
    scan (Parquet row groups, JDBC WHERE).
    """
    return F.date_format(F.lit(run_date), fmt)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or ISO text for run-date parameters."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive, in order."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
