"""The stored month-end snapshot of an entity: its months, and the delete dates that were learnt later.

A deletion changes a column on every month that the entity lived in. Writing those
months again would rewrite nearly all history in each refresh. So each refresh
stores the delete dates it brings in a folder of their own inside the table, named
by the last month they apply to, and readers see them on the rows. A full rebuild
replaces the table with everything in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators.joins import broadcast_checked
from quarterline.operators.snapshots import MONTH, Entity, row_prints
from quarterline.sources.sinks import StoredTable, exists

DELETED = "dv_hard_deleted_date"
# Keys of repaired entities that are sent to every executor, some two million; with more, the stored rows are shuffled.
KEY_BYTES = 64 << 20


class StoredSnapshot:
    """The snapshot of ``entity`` at ``path``, partitioned by month end."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        self.spark, self.entity = spark, entity
        self.months = StoredTable(spark, path, MONTH, entity.snapshot_columns, entity.snapshot_schema)
        # Spark leaves out folders that start with an underscore when it reads the table.
        self.deletes = f"{self.months.path}/_deletes"

    def read(self) -> DataFrame:
        """All stored rows, with the latest delete date that was stamped on them."""
        rows, key = self.months.read(), self.entity.key
        if not exists(self.spark, self.deletes):
            return rows
        stamps = (self.spark.read.schema(f"{key} string, _deleted date, _through date, _run string").option("basePath", self.deletes)
                  .parquet(f"{self.deletes}/*"))
        last = stamps.groupBy(key).agg(F.max(F.struct("_run", "_through", "_deleted")).alias("_stamp"))
        stamped = F.coalesce(F.when(F.col(MONTH) <= F.col("_stamp._through"), F.col("_stamp._deleted")), F.col(DELETED))
        return rows.join(broadcast_checked(last), key, "left").withColumn(DELETED, stamped).select(rows.columns)

    def replace_all(self, rows: DataFrame, gathered: bool = False) -> None:
        """Replace the whole snapshot, delete dates included."""
        self.months.replace_all(rows, gathered)

    def publish(self, rows: DataFrame) -> None:
        """Replace the months that ``rows`` cover."""
        self.months.replace_partitions(rows)

    def stamp(self, deletes: DataFrame, through: dt.date) -> None:
        """Set the delete date of each key in ``deletes`` on all its rows up to month end ``through``; a repeat changes nothing."""
        self._write(deletes, F.col(DELETED), through, "stamp")

    def _write(self, keys: DataFrame, deleted: Column, through: dt.date, kind: str) -> None:
        # The names sort as the runs follow each other: a refresh stamps the month that an earlier repair ended with.
        (keys.select(self.entity.key, deleted.cast("date").alias("_deleted"), F.lit(through).alias("_through"))
         .write.mode("overwrite").parquet(f"{self.deletes}/_run={through}-{kind}"))

    def replace_entities(self, keys: DataFrame, rows: DataFrame, through: dt.date) -> None:
        """Replace all rows of the entities in ``keys`` by ``rows``, whose delete dates hold as they are.

        Only months in which these entities change are written again, and the rows
        of all other entities in them are copied. ``keys`` and ``rows`` are stored tables.
        """
        stored, key = self.months.read(), self.entity.key
        few = broadcast_checked(keys, KEY_BYTES)
        old, new = (row_prints(r.select(stored.columns), [F.col(MONTH)]) for r in (stored.join(few, key, "left_semi"), rows))
        both = old.withColumnRenamed("print", "old").join(new.withColumnRenamed("print", "new"), MONTH, "full")
        months = [r[0] for r in both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(MONTH).collect()]
        if months:
            inside = F.col(MONTH).isin(months)
            kept = stored.filter(inside).join(few, key, "left_anti")
            self.months.replace_partitions(kept.unionByName(rows.filter(inside)), values=months, gathered=True)
        self._write(keys, F.lit(None), through, "repair")
