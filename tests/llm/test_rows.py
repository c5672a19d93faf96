"""Row numbers that stay the same however Spark splits a table's files."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, numbered


def test_numbers_do_not_depend_on_how_files_are_split(spark, scratch):
    path = f"{scratch}/a table"
    # Small row groups, so that a file can be split between them.
    spark.range(60_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).repartition(3).write.option(
        "parquet.block.size", 200_000).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("128m", "300k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = numbered(spark.read.parquet(path).select("id"))
            found.append((rows.rdd.getNumPartitions(), {r.id: r[ROW] for r in rows.collect()}))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0][0] < found[1][0]
    assert found[0][1] == found[1][1] and len(set(found[0][1].values())) == 60_000


def test_computed_rows_keep_their_numbers_when_read_again(spark):
    rows = numbered(spark.range(100).repartition(7).withColumn("x", F.rand()))
    assert rows.orderBy(ROW).collect() == rows.orderBy(ROW).collect()
    assert rows.select(ROW).distinct().count() == 100
