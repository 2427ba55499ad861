from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return c if isinstance(c, Column) else F.col(c)
