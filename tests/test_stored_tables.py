"""Stored tables when they, or single periods, are empty; deletions and lifespans at the edges."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import d, money, table, ts, write_tables

from quarterline.operators import snapshots as S
from quarterline.plans import revenue_jobs as RJ
from quarterline.plans import snapshot_jobs as SJ
from quarterline.sources import sinks

OPEN = ts("9999-12-31 00:00:00")


def version(key="k1", load="2024-09-05", deleted=OPEN, created="2024-08-10 12:00:00", **more):
    """A made-up satellite row."""
    return dict(opportunity_hashkey=key, load_date=ts(load), dv_hard_deleted_date=deleted,
                created_date=created and ts(created), last_modified_date=ts(load), system_modstamp=ts(load),
                stage_name="1-New") | more


def test_loading_an_empty_quarter_empties_only_its_partition(spark, scratch):
    header = dict(transaction_key=1, tranid="T1", transaction_type="Invoice", trandate=d("2020-01-15"))
    line = dict(transaction_key=1, transaction_id=1, transaction_line_id=1, amount_foreign=money(-10))
    other = header | dict(transaction_key=2, tranid="T2", trandate=d("2020-03-01"))
    full = write_tables(spark, f"{scratch}/full", {"billing_headers": [header, other],
                                                   "billing_lines": [line, line | dict(transaction_key=2, transaction_id=2)]})
    none = write_tables(spark, f"{scratch}/none", {})
    fact = f"{scratch}/fact"
    assert RJ.load_quarter(spark, none, fact, d("2020-01-31")).count() == 0
    RJ.load_quarter(spark, full, fact, d("2020-01-31"))
    assert RJ.load_quarter(spark, full, fact, d("2020-04-30")).count() == 2
    left = RJ.load_quarter(spark, none, fact, d("2020-01-31")).collect()
    assert [r["tranid"] for r in left] == ["T2"]


def test_an_empty_stored_snapshot_is_a_clear_error(spark, scratch):
    base = write_tables(spark, f"{scratch}/in", {})
    SJ.snapshot_full_rebuild(spark, base, f"{scratch}/snapshot")
    with pytest.raises(S.EmptySnapshotError):
        SJ.refresh(spark, base, f"{scratch}/snapshot", dt.date(2024, 12, 1))


def test_entities_without_a_creation_or_deletion_month_have_no_rows(spark):
    rows = [version("both"), version("no-creation", created=None), version("no-deletion", deleted=None)]
    hub = table(spark, "opportunity_hub", [])
    out = S.snapshot_full(table(spark, "opportunity_sat", rows), hub, S.SnapshotRange(d("2024-08-01"), d("2024-10-31")))
    assert {r["opportunity_hashkey"] for r in out.collect()} == {"both"}


@pytest.mark.parametrize("fill", ["column", "row"])
def test_a_deletion_in_the_mark_month_is_stamped_on_all_months(spark, scratch, fill):
    first = version()
    gone = version(load="2024-11-02", deleted=ts("2024-10-15 00:00:00"))
    before = write_tables(spark, f"{scratch}/before", {"opportunity_sat": [first]})
    after = write_tables(spark, f"{scratch}/after", {"opportunity_sat": [first, gone]})
    path = f"{scratch}/snapshot"
    SJ.rebuild(spark, before, path, S.SnapshotRange(d("2024-08-01"), d("2024-10-31")), fill=fill)
    rows = SJ.refresh(spark, after, path, dt.date(2024, 12, 1), fill=fill).collect()
    history = [r for r in rows if r["fiscal_month_end_date"] <= d("2024-10-31")]
    assert len(history) == 2
    assert {r["dv_hard_deleted_date"] for r in history} == {d("2024-10-15")}


def test_a_stored_fact_gains_the_currency(spark, scratch):
    sales = {1: "2024-08-05", 2: "2024-11-05", 3: "2025-02-05"}
    base = write_tables(spark, f"{scratch}/tables", {
        "billing_headers": [{"transaction_key": k, "tranid": f"T{k}", "trandate": d(day)} for k, day in sales.items()],
        "billing_lines": [{"transaction_key": k, "transaction_id": k, "transaction_line_id": 1, "amount_foreign": money(-k)} for k in sales],
        "transaction_currencies": [{"transaction_key": 1, "currency_code": "USD"}, {"transaction_key": 2, "currency_code": " eur"}]})
    fact = f"{scratch}/fact"
    RJ.reload_billing_history(spark, base, fact, "2025-Q1", "2025-Q2")
    old = spark.read.parquet(f"{fact}/fiscal_quarter_end_date=2024-10-31").inputFiles()
    for _ in range(2):
        RJ.load_quarter(spark, base, fact, d("2025-01-31"), currency=True)
        got = RJ.load_quarter(spark, base, fact, d("2025-04-30"), currency=True)
        assert got.columns == [*RJ.R.FACT_COLUMNS, "currency_code"]
        assert sorted((r.tranid, r.amount_foreign, r.currency_code) for r in got.select("tranid", "amount_foreign", "currency_code").collect()) == [
            ("T1", money(-1), None), ("T2", money(-2), " eur"), ("T3", money(-3), None)]
    assert spark.read.parquet(f"{fact}/fiscal_quarter_end_date=2024-10-31").inputFiles() == old

    stored = RJ.fact_table(spark, fact, currency=True)
    stored.append(got.filter("tranid = 'T2'").withColumn("tranid", RJ.F.lit("T4")))
    assert {(r.tranid, r.currency_code) for r in stored.read().collect()} == {("T1", None), ("T2", " eur"), ("T3", None), ("T4", " eur")}
    assert RJ.fact_table(spark, fact).read().columns == RJ.R.FACT_COLUMNS


def test_one_long_file_of_one_period_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "PART_BYTES", 1 << 16)
    rows = spark.range(0, 20_000, 1, 1).selectExpr("sha2(cast(id AS string), 256) AS name", "DATE'2024-10-31' AS day")
    with sinks.setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k"):
        table = sinks.StoredTable(spark, f"{scratch}/table", "day")
        table.replace_partitions(rows, staging=f"{scratch}/staged")
    assert len(spark.read.parquet(f"{scratch}/staged").inputFiles()) == 1
    assert len(table.read().inputFiles()) > 4
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rows.collect()))
