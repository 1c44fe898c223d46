"""Rates and counts that follow the report's conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def distinct_with_null(col: Column) -> Column:
    """Distinct values of ``col`` inside an aggregate, counting NULL as one value when present.

    ``count(DISTINCT c)`` ignores NULL; ``SELECT DISTINCT`` keeps it as a value. The report
    uses the second kind for users, items and categories, so NULL ids count once.
    """
    return F.count_distinct(col) + F.coalesce(F.max(F.when(col.isNull(), F.lit(1))), F.lit(0)).cast("long")
