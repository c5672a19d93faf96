"""Month-end snapshots on a small made-up satellite: full rebuild, incremental refresh, streaming."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from builders import d, money, table, ts, write_tables
from quarterline.operators import snapshots as S
from quarterline.operators.snapshots import SnapshotRange
from quarterline.plans import snapshot_jobs as SJ

OPEN = "9999-12-31 00:00:00"
RANGE = SnapshotRange(d("2021-08-01"), d("2021-12-31"))


def version(key, load, created, stage, lead="web", deleted=OPEN, acv="10.00", modstamp=None):
    return {"opportunity_hashkey": key, "load_date": ts(load), "dv_hard_deleted_date": ts(deleted),
            "created_date": ts(created), "last_modified_date": ts(load), "system_modstamp": ts(modstamp or load),
            "stage_name": stage, "lead_source": lead, "name": f"opp {key}", "account_id": "A1",
            "forecast_sales_acv": money(acv)}


SAT = [
    # k1: the lead source is cleared in October.
    version("k1", "2021-08-10 12:00:00", "2021-08-05 12:00:00", "s1"),
    version("k1", "2021-08-20 12:00:00", "2021-08-05 12:00:00", "s2"),
    version("k1", "2021-10-03 12:00:00", "2021-08-05 12:00:00", "s3", lead=None),
    # k2: created just after midnight UTC on 1 September, still 31 August in Pacific time.
    version("k2", "2021-09-05 12:00:00", "2021-09-01 03:00:00", "s1"),
    version("k2", "2021-09-05 12:00:00", "2021-09-01 03:00:00", "s1"),
    # k3: deleted on 15 November.
    version("k3", "2021-09-03 12:00:00", "2021-09-02 12:00:00", "s1"),
    version("k3", "2021-11-15 12:00:00", "2021-09-02 12:00:00", "s1", deleted="2021-11-15 00:00:00"),
    # k4: every version before the range.
    version("k4", "2021-05-03 12:00:00", "2021-05-01 12:00:00", "s1"),
    # k5: two versions at the same load time; the later system stamp wins.
    version("k5", "2021-12-01 12:00:00", "2021-11-30 12:00:00", "early", modstamp="2021-12-01 10:00:00"),
    version("k5", "2021-12-01 12:00:00", "2021-11-30 12:00:00", "late", modstamp="2021-12-01 11:00:00"),
]
HUB = [{"opportunity_hashkey": k, "id": f"OPP-{k}"} for k in ["k1", "k2", "k3", "k4"]]


def rows_by_key(df):
    return {(r["opportunity_hashkey"], r["fiscal_month_end_date"]): r for r in df.collect()}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("sat")),
                        {"opportunity_sat": SAT, "opportunity_hub": HUB})


def test_full_snapshot_rows(spark):
    snap = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), RANGE)
    assert len(snap.columns) == 29
    rows = rows_by_key(snap)
    k1 = [(m.month, rows[("k1", m)]["rowtype"], rows[("k1", m)]["stage_name"], rows[("k1", m)]["lead_source"])
          for m in sorted(m for k, m in rows if k == "k1")]
    assert k1 == [(8, "Transaction", "s2", "web"), (9, "Generated", "s2", "web"), (10, "Transaction", "s3", None),
                  (11, "Generated", "s3", "web"), (12, "Generated", "s3", "web")]
    k2 = sorted(m for k, m in rows if k == "k2")
    assert k2[0] == d("2021-09-30") and rows[("k2", k2[0])]["created_date"] == d("2021-08-31")
    assert sorted(m for k, m in rows if k == "k3") == [d("2021-09-30"), d("2021-10-31")]
    assert rows[("k3", d("2021-09-30"))]["dv_hard_deleted_date"] == d("2021-11-15")
    assert not any(k == "k4" for k, _ in rows)
    assert rows[("k5", d("2021-12-31"))]["stage_name"] == "late"
    assert rows[("k5", d("2021-12-31"))]["opportunity_id"] is None
    assert len(rows) == snap.count()  # one row per key and month


def test_row_fill_copies_nulls(spark):
    snap = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), RANGE,
                           fill="row")
    rows = rows_by_key(snap)
    assert rows[("k1", d("2021-11-30"))]["lead_source"] is None
    assert rows[("k1", d("2021-11-30"))]["stage_name"] == "s3"


def test_carry_in_seeds_older_entities(spark):
    rng = SnapshotRange(d("2021-06-01"), d("2021-07-31"))
    snap = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), rng,
                           carry_in=True)
    assert sorted((k, m) for k, m in rows_by_key(snap)) == [("k4", d("2021-06-30")), ("k4", d("2021-07-31"))]
    plain = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), rng)
    assert plain.count() == 0


def test_incremental_refresh_catches_up_and_repeats_safely(spark, base, scratch):
    path = f"{scratch}/snapshot"
    SJ.rebuild(spark, base, path, SnapshotRange(d("2021-08-01"), d("2021-10-31")))
    first = rows_by_key(SJ.refresh(spark, base, path, d("2022-01-01")))
    full = rows_by_key(S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB),
                                       RANGE))
    assert set(first) == set(full)
    diff = {k for k in full if full[k].asDict() != first[k].asDict()}
    # Only the seed month is seen, so the lead source cleared in October stays cleared.
    assert diff == {("k1", d("2021-11-30")), ("k1", d("2021-12-31"))}
    assert first[("k1", d("2021-12-31"))]["lead_source"] is None
    second = rows_by_key(SJ.refresh(spark, base, path, d("2022-01-01")))
    assert {k: v.asDict() for k, v in second.items()} == {k: v.asDict() for k, v in first.items()}


def test_monthly_catch_up_matches_one_refresh(spark, base, scratch):
    one, two = f"{scratch}/one", f"{scratch}/two"
    earlier = SnapshotRange(d("2021-08-01"), d("2021-10-31"))
    SJ.rebuild(spark, base, one, earlier)
    SJ.rebuild(spark, base, two, earlier)
    a = SJ.refresh(spark, base, one, d("2022-01-01"))
    SJ.refresh(spark, base, two, d("2021-12-01"))
    b = SJ.refresh(spark, base, two, d("2022-01-01"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_late_versions_are_repaired_and_nothing_else(spark, base, scratch):
    late = {**version("k1", "2021-11-20 12:00:00", "2021-08-05 12:00:00", "late"), "last_modified_date": ts("2021-09-01 00:00:00")}
    arrived = write_tables(spark, f"{scratch}/arrived", {"opportunity_hub": HUB, "opportunity_sat": [*SAT, late]})
    path, rng = f"{scratch}/snapshot", RANGE
    SJ.rebuild(spark, base, path, SnapshotRange(d("2021-08-01"), d("2021-10-31")))
    before = rows_by_key(SJ.refresh(spark, base, path, d("2022-01-01")))
    months = set(spark.read.parquet(f"{path}/fiscal_month_end_date=2021-08-31").inputFiles())

    repaired = rows_by_key(SJ.repair_late_versions(spark, arrived, path, rng))
    full = rows_by_key(S.snapshot_full(table(spark, "opportunity_sat", [*SAT, late]), table(spark, "opportunity_hub", HUB), rng))
    assert repaired == {k: (full if k[0] == "k1" else before)[k] for k in set(before) | set(full)}
    assert repaired[("k1", d("2021-12-31"))]["stage_name"] == "late" and repaired[("k3", d("2021-09-30"))]["dv_hard_deleted_date"] == d("2021-11-15")
    assert set(spark.read.parquet(f"{path}/fiscal_month_end_date=2021-08-31").inputFiles()) == months
    assert rows_by_key(SJ.repair_late_versions(spark, arrived, path, rng)) == repaired


def test_rows_to_be_stored_are_shuffled_as_runs_of_months(spark):
    one = [version("long", "2012-01-10 12:00:00", "2012-01-05 12:00:00", "s1"), version("long", "2013-03-10 12:00:00", "2012-01-05 12:00:00", None)]
    sat, hub, rng = table(spark, "opportunity_sat", one), table(spark, "opportunity_hub", []), SnapshotRange(d("2012-01-01"), d("2021-12-31"))
    plain, gathered = (S.snapshot_full(sat, hub, rng, gathered=g) for g in (False, True))
    rows = gathered.collect()
    assert len(rows) == 120 and sorted(map(str, rows)) == sorted(map(str, plain.collect()))
    # Plans are printed from the result down: months are made after the last shuffle.
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("RebalancePartitions")


def test_prints_tell_moved_and_cleared_values_apart(spark):
    def prints(*rows):
        frame = spark.createDataFrame(rows, "k string, a string, b string")
        return {r["k"]: r["print"] for r in S.row_prints(frame, [S.F.col("k")]).collect()}

    assert prints(("1", "x", None), ("1", "y", "z")) == prints(("1", "y", "z"), ("1", "x", None))
    assert prints(("1", "x", None)) != prints(("1", None, "x"))
    assert prints(("1", "x", None), ("1", "x", None)) != prints()


def test_audit_finds_every_difference(spark, base, scratch):
    path = f"{scratch}/snapshot"
    SJ.rebuild(spark, base, path, SnapshotRange(d("2021-08-01"), d("2021-10-31")))
    stored = SJ.refresh(spark, base, path, d("2022-01-01"))
    full = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), RANGE)
    found = sorted(map(tuple, SJ.snapshot_drift_audit(spark, base, path, RANGE).collect()))
    assert found == [("k1", d("2021-11-30"), "changed", "lead_source"), ("k1", d("2021-12-31"), "changed", "lead_source")]
    assert found == sorted(map(tuple, S.snapshot_drift(stored, full).collect()))


def test_empty_snapshot_has_no_mark(spark):
    empty = spark.createDataFrame([], "fiscal_month_end_date date")
    with pytest.raises(S.EmptySnapshotError):
        S.high_water_mark(empty)


def test_state_as_of(spark):
    state = S.state_as_of(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB),
                          "2021-11-20 00:00:00")
    rows = {r["opportunity_hashkey"]: r for r in state.collect()}
    assert rows["k1"]["stage_name"] == "s3" and rows["k3"]["deleted"] is True and rows["k1"]["deleted"] is False
    assert "k5" not in rows


def test_stage_conversion_against_a_plain_python_count(spark):
    # made-up month-end stages of four opportunities, with a gap month and a NULL stage
    won = "6-Closed Won"
    paths = {
        "o1": [("2021-08-31", "s1"), ("2021-09-30", "s2"), ("2021-10-31", won), ("2021-11-30", won)],
        "o2": [("2021-08-31", "s1"), ("2021-09-30", "s1"), ("2021-10-31", "s1"), ("2021-11-30", "s1"),
               ("2021-12-31", won)],
        "o3": [("2021-08-31", "s2"), ("2021-12-31", won)],
        "o4": [("2021-08-31", None), ("2021-09-30", won)],
    }
    rows = [(k, d(m), s) for k, ms in paths.items() for m, s in ms]
    snap = spark.createDataFrame(rows, "opportunity_hashkey string, fiscal_month_end_date date, stage_name string")
    got = {(r["fiscal_month_end_date"], r["stage_name"]): (r["open_opportunities"], r["won_within_horizon"])
           for r in S.stage_conversion(snap).collect()}

    def month_no(x):
        return x.year * 12 + x.month

    want = {}
    for ms in paths.values():
        for m, s in ms:
            if s == won:
                continue
            later = any(s2 == won and 1 <= month_no(d(m2)) - month_no(d(m)) <= 3 for m2, s2 in ms)
            c = want.setdefault((d(m), s), [0, 0])
            c[0] += 1
            c[1] += int(later)
    assert got == {k: tuple(v) for k, v in want.items()}


def test_quarter_end_pipeline_against_plain_python(spark):
    # made-up snapshot rows at month ends; fiscal quarters end in October, January, April and July
    rows = []
    for m, qe in [("2021-09-30", "2021-10-31"), ("2021-10-31", "2021-10-31"), ("2021-11-30", "2022-01-31"),
                  ("2022-01-31", "2022-01-31"), ("2022-07-31", "2022-07-31")]:
        for k, stage, acv in [("o1", "s1", "10.00"), ("o2", "s1", "5.50"), ("o3", "s2", None)]:
            if k == "o3" and m == "2022-01-31":
                continue
            rows.append((k, d(m), d(qe), stage, money(acv) if acv else None))
    snap = spark.createDataFrame(rows, "opportunity_hashkey string, fiscal_month_end_date date, "
                                       "fiscal_quarter_end_date date, stage_name string, "
                                       "forecast_sales_acv decimal(18,2)")
    got = {(r["quarter_end_date"], r["stage_name"]): (r["opportunities"], r["forecast_sales_acv"],
                                                      r["prior_quarter_forecast_sales_acv"])
           for r in S.quarter_end_pipeline(snap).collect()}
    assert got == {
        (d("2021-10-31"), "s1"): (2, money("15.50"), None),
        (d("2021-10-31"), "s2"): (1, None, None),
        (d("2022-01-31"), "s1"): (2, money("15.50"), money("15.50")),
        (d("2022-07-31"), "s1"): (2, money("15.50"), None),
        (d("2022-07-31"), "s2"): (1, None, None),
    }


def test_versions_are_shuffled_and_sorted_once_however_small_the_hub_is(spark):
    rows = S.snapshot_full(table(spark, "opportunity_sat", SAT), table(spark, "opportunity_hub", HUB), RANGE)
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("- Sort [" in step for step in plan) == 1
    # One for the versions, one for the hub.
    assert sum("Exchange hashpartitioning" in step for step in plan) == 2
