"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, except that rows meeting ``condition`` fail the query with ``message``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def group_key(c: str) -> Column:
    """A non-null text key that keeps NULL as a group of its own, so plain equality joins and
    hash partitioning can be used where NULL must match NULL."""
    return F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c).cast("string")))
