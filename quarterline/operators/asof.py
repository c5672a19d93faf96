"""Joins to the latest value on or before a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(rows: DataFrame, values: DataFrame, keys: Sequence[str], day: str, value_day: str,
                        columns: Sequence[str], newest: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``columns`` of the last row of ``values`` that has the same ``keys`` and is dated on or before ``day``.

    Of values with the same date, the one with the greatest ``newest`` columns
    counts. A row without such a value, or with a NULL key or date, is kept with NULLs.

    Only the distinct keys and dates of ``rows`` look for their value: they are
    sorted in among the values of their key, and the last value is carried
    forward. So a key that a third of all rows have costs no more than its days,
    and nothing needs to fit in memory.
    """
    wanted = rows.select(*keys, F.col(day).alias("_day")).dropna().distinct()
    value = F.struct(*columns)
    dated = (wanted.withColumn("_wanted", F.lit(True))
             .unionByName(values.select(*keys, F.col(value_day).alias("_day"), F.struct(*newest, value.alias("_value")).alias("_version"),
                                        F.lit(False).alias("_wanted")), allowMissingColumns=True))
    so_far = Window.partitionBy(*keys).orderBy("_day", "_wanted", "_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (dated.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).filter("_wanted")
             .select(*keys, F.col("_day").alias(day), "_version._value.*"))
    return rows.join(found, [*keys, day], "left")
