"""Masks applied to personal data by role."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASKED_EMAIL = "***MASKED***"
PHONE_PREFIX = "XXXXXX"


def partial_email(col: Column) -> Column:
    """First 2 characters, '***@', then the text after the first '@'."""
    parts = F.split(col, "@", 2)
    domain = F.when(F.size(parts) > 1, parts.getItem(1)).otherwise(F.lit(""))
    return F.when(col.isNotNull(), F.concat(F.substring(col, 1, 2), F.lit("***@"), domain))


def hidden_email(col: Column) -> Column:
    return F.when(col.isNotNull(), F.lit(MASKED_EMAIL))


def last_four_phone(col: Column) -> Column:
    return F.when(col.isNotNull(), F.concat(F.lit(PHONE_PREFIX), F.right(col, F.lit(4))))
