"""Text normalisation for grouping dirty labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(col: Column) -> Column:
    """Trim spaces and lower-case, so ``' Email'`` and ``'email '`` group together; NULL stays NULL."""
    return F.lower(F.trim(col))


def normalise_email(col: Column) -> Column:
    """Trimmed, lower-cased e-mail; NULL when empty or without an ``@``."""
    e = F.lower(F.trim(col))
    return F.when((F.length(e) > 0) & (F.instr(e, "@") > 0), e)
