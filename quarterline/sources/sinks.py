"""Writing stored tables: partitioned Parquet with repeat-safe replacement.

Parquet tables cannot be updated in place, so every change is expressed as a
partition overwrite:

* ``replace_all`` rewrites the whole table;
* ``replace_partitions`` replaces the partitions a result covers, and empties
  named partitions the result has no rows for;
* ``update_matched`` rewrites only the partitions holding matched rows, with
  the new values set and no row added or removed.

Changes are staged first (written to their own folder and read back), which cuts
the lineage of what is written. Only rows that stay in their partition are read
from the table and written to it in one job. Writes go through Spark's commit
protocol, so a lost executor only re-runs its tasks, and a rerun with the same
input leaves the same table.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored tables hold many keys and times that differ in every row; this codec takes about a third less than Spark's default.
CODEC = "zstd"
# Staged rows are read in parts of about this size, made of row groups of half of it. They take several times as much
# when shuffled, and what one reader sends to one period can't be divided between writers.
PART_BYTES = 32 << 20
# Periods that one task can write at once; if it has more, it sorts the rest.
OPEN_FILES = 128


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Spark setting ``name`` at ``value`` for a while, then as it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and set as the checkpoint folder; on a cluster an absent setting is an
    error, since a machine-local folder would not be seen by the executors.
    """
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="quarterline-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/quarterline/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back, which cuts the lineage."""
    df.write.mode("overwrite").option("compression", CODEC).option("parquet.block.size", PART_BYTES // 2).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_by(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like ``stage``, with the rows dealt to files by ``key``: a later join on it finds them in place and need not shuffle them."""
    spark, name = df.sparkSession, _table_name(path)
    (df.write.format("parquet").mode("overwrite").option("compression", CODEC).option("parquet.block.size", PART_BYTES // 2)
     .option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
    rows = spark.table(name)
    # Only the catalog's entry goes; the files stay, and ``rows`` knows them.
    spark.sql(f"DROP TABLE {name}")
    return rows


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _table_name(path: str) -> str:
    return "stored_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _ddl(df: DataFrame, partition_col: str) -> str:
    fields = [f for f in df.schema.fields if f.name != partition_col]
    fields += [f for f in df.schema.fields if f.name == partition_col]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


class StoredTable:
    """A Parquet table at ``path``, partitioned by one column.

    A table gains a column when its ``columns`` and ``schema`` name it: partitions
    written before read as NULL there, and need not be written again.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, columns: Sequence[str] | None = None,
                 schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.columns = list(columns) if columns else None
        self.schema = schema

    # -- reading ----------------------------------------------------------------
    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The stored rows, columns in the table's own order; an empty table needs its ``schema``."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.parquet(self.path)
        return df.select(*self.columns) if self.columns else df

    def partitions(self) -> list:
        """Distinct partition values present (a bounded list of periods)."""
        return [r[0] for r in self.read().select(self.partition_col).distinct().collect()]

    # -- writing ----------------------------------------------------------------
    def _ordered(self, df: DataFrame) -> DataFrame:
        if self.columns is None:
            self.columns = df.columns
        others = [c for c in self.columns if c != self.partition_col]
        return df.select(*others, self.partition_col)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows grouped by partition value before the write.

        Without it every task writes a file into every period it holds
        (tasks x periods small files). The rebalance shuffle lets adaptive
        execution split a large period over several tasks and merge small
        ones, so file sizes follow the data, not the task count.
        """
        return df.hint("rebalance", self.partition_col)

    def _write(self, df: DataFrame, mode: str, overwrite: str = "static") -> None:
        # Every task keeps a file open for each of its periods, so it need not sort its rows by period, which would spill.
        part = min(PART_BYTES, self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
        with (setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES),
              setting(self.spark, "spark.sql.files.maxPartitionBytes", part)):
            (df.write.mode(mode).option("partitionOverwriteMode", overwrite).option("compression", CODEC)
             .partitionBy(self.partition_col).parquet(self.path))

    def replace_all(self, df: DataFrame, gathered: bool = False) -> None:
        """Replace the whole table with ``df``; if its rows are ``gathered`` by period already, they are written where they are."""
        rows = self._ordered(df)
        self._write(rows if gathered else self._clustered(rows), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Add ``df``'s rows to the partitions they belong to. Unlike a replacement, a repeat adds them again."""
        self._write(self._clustered(self._ordered(df)), "append")

    def replace_partitions(self, df: DataFrame, values: Iterable | None = None, staging: str | None = None,
                           gathered: bool = False) -> None:
        """Replace the partitions holding rows of ``df``; empty any of ``values`` it lacks.

        ``df`` is staged to ``staging`` first, if given. A ``df`` that reads this
        table needs it unless its rows are ``gathered`` by period: these are written
        in a single job, which puts the new partitions in place only at its end.
        Partitions not named and without rows in ``df`` are untouched.
        """
        if staging:
            df = stage(self._ordered(df), staging)
        rows = self._ordered(df)
        missing = []
        if values is not None:
            present = {r[0] for r in rows.select(self.partition_col).distinct().collect()}
            missing = [v for v in values if v not in present]
        self._write(rows if gathered else self._clustered(rows), "overwrite", "dynamic")
        if missing:
            self._empty_partitions(rows, missing)

    def _empty_partitions(self, like: DataFrame, values: Sequence) -> None:
        name = _table_name(self.path)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({_ddl(like, self.partition_col)}) USING parquet "
            f"PARTITIONED BY (`{self.partition_col}`) LOCATION '{self.path}'")
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            others = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                               for f in like.schema.fields if f.name != self.partition_col)
            value_type = like.schema[self.partition_col].dataType.simpleString()
            typed = value_type.upper() if value_type in ("date", "timestamp") else ""
            stored = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
            for v in values:
                if f"{self.partition_col}={v}" in stored:
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {name} PARTITION (`{self.partition_col}` = {typed}'{v}') "
                        f"SELECT {others} WHERE FALSE")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def update_matched(self, source: DataFrame, on: str, set_cols: dict[str, Column], staging: str) -> None:
        """Set ``set_cols`` on every stored row whose ``on`` key is in ``source``.

        ``source`` holds one row per key. ``set_cols`` expressions may read the
        stored row's columns and ``source`` columns prefixed ``src_``. Only the
        partitions holding matched rows are rewritten; no row is added or
        removed.
        """
        stored = self.read()
        src = source.select(*[F.col(c).alias(c if c == on else f"src_{c}") for c in source.columns])
        src = src.withColumn("_matched", F.lit(True))
        touched = (stored.join(src.select(on), on, "left_semi")
                   .select(self.partition_col).distinct())
        affected = stored.join(touched, self.partition_col, "left_semi")
        joined = affected.join(src, on, "left")
        updated = joined.select(*[
            (F.when(F.col("_matched"), set_cols[c]).otherwise(F.col(c)) if c in set_cols else F.col(c)).alias(c)
            for c in stored.columns])
        self.replace_partitions(updated, staging=staging)
