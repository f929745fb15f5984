"""Column expressions that normalise raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_symbol(c: Column) -> Column:
    """Trim spaces and tabs at both ends and upper-case a symbol."""
    return F.upper(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))


def nan_to_null(c: Column) -> Column:
    """Read NaN as NULL.

    Spark orders NaN above every number, so ``NaN > 2`` is true; mapping it to
    NULL keeps a bad print from firing a flag or winning a max.
    """
    return F.when(~F.isnan(c), c)
