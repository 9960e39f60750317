"""Text cleaning used by every feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in delivered files, after trimming.
NULL_TOKENS = ("", "NULL", "null")


def clean_text(col: Column | str) -> Column:
    """Trim both ends; the null spellings become NULL.  Case is kept."""
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(~trimmed.isin(*NULL_TOKENS), trimmed)
