"""Row helpers shared by the operators of this package."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.sources.sinks import run_dir, stage, stage_by
from quarterline.sources.tables import table_path

ROW = "row_number_in_table"
FILE = "file_of_row"
# A file holds fewer than two to this power rows.
FILE_SHIFT = 40
BATCH_SETTING, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, job: str, batch: int = BATCH, by: str | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, ready to be joined on column ``by``, if given.

    Meanwhile, tasks and their Python workers exchange at most ``batch`` bytes at once:
    both hold each batch in memory, and Spark's own limit is made for short rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, str(batch))
    try:
        path = run_dir(df.sparkSession, job)
        return stage_by(df, path, by) if by else stage(df, path)
    finally:
        conf.set(BATCH_SETTING, before)


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.getClass().getSimpleName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.getClass().getSimpleName() != "LogicalRelation":
        return False
    relation = plan.relation()
    return relation.getClass().getSimpleName() == "HadoopFsRelation" and relation.fileFormat().toString() == "Parquet"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique integer per row in column ``ROW``, the same on every read.

    A row of a Parquet table is known by its file and its place in that file,
    which stay the same however Spark splits the files among its tasks. Any
    other input may order its rows anew when it is computed again, so it is
    written once, with its numbers.
    """
    if not _is_parquet_scan(df):
        return staged(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    place = F.col("_metadata.row_index")
    # Spark writes a local path with one slash or with three.
    files = sorted({re.sub(":/+", ":/", f) for f in df.inputFiles()})
    if len(files) < 2:
        return df.withColumn(ROW, place)
    # One short row per file, of a list that the driver holds anyway.
    numbers = df.sparkSession.createDataFrame([(f, i << FILE_SHIFT) for i, f in enumerate(files)], f"{FILE} string, first_in_file long")
    return (df.withColumns({ROW: place, FILE: F.regexp_replace("_metadata.file_path", ":/+", ":/")})
            .join(F.broadcast(numbers), FILE).withColumn(ROW, F.col(ROW) + F.col("first_in_file")).select(*df.columns, ROW))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bucket_of(id_col: Column, buckets: int) -> Column:
    """Remainder of crc32 of the id as text; a NULL id counts as the text ``null``."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("null")).cast("binary")), F.lit(buckets))


# A key counts as frequent if it has more rows than this, and more than this share of all rows.
FREQUENT_ROWS, FREQUENT_SHARE = 1_000, 10_000


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """``rows`` joined with ``facts``, a stored table with one row per key and the number of ``rows`` that have it.

    Frequent keys are at most ``FREQUENT_SHARE``, whatever the table's size, so their facts are sent to every task and
    their rows stay where they are. All other rows are shuffled. So no key gathers its rows in one task.
    """
    total, most = facts.agg(F.sum(count_col), F.max(count_col)).head()
    least = max(FREQUENT_ROWS, (total or 0) / FREQUENT_SHARE)
    if not most or most <= least:
        return rows.join(facts, keys)
    frequent = facts.filter(F.col(count_col) > least)
    others = rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti").join(facts.filter(F.col(count_col) <= least), keys)
    return rows.join(F.broadcast(frequent), keys).unionByName(others)
