"""Account snapshots, and ARR by what they say at each quarter end. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import d, money, table, ts, write_tables
from quarterline.operators import customers as U
from quarterline.operators import snapshots as S
from quarterline.plans import customer_jobs as UJ
from quarterline.plans import snapshot_jobs as SJ

RANGE = S.SnapshotRange(d("2024-08-01"), d("2024-12-31"))


def version(key, load, segment, owner, deleted="9999-12-31", created="2024-07-05"):
    return {"account_hashkey": key, "load_date": ts(f"{load} 12:00:00"), "dv_hard_deleted_date": ts(f"{deleted} 00:00:00"),
            "created_date": ts(f"{created} 12:00:00"), "last_modified_date": ts(f"{load} 11:00:00"), "system_modstamp": ts(f"{load} 11:00:00"),
            "name": key, "account_segment": segment, "owner_id": owner}


SAT = [version("k1", "2024-08-02", "SMB", "ann"), version("k1", "2024-10-20", None, "bob"), version("k1", "2024-11-10", "Enterprise", None),
       version("k2", "2024-09-02", "SMB", "ann"), version("k2", "2024-11-15", "SMB", "ann", deleted="2024-11-15"),
       # Two vault keys of one account: the smaller one counts.
       version("k3", "2024-08-03", "Mid", "cat"), version("k4", "2024-08-03", "SMB", "dan")]
HUB = [{"account_hashkey": k, "id": a} for k, a in [("k1", "A1"), ("k2", "A2"), ("k3", "A3"), ("k4", "A3")]]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("accounts")), {"account_sat": SAT, "account_hub": HUB})


def by_month(rows, *columns):
    return {(r.account_hashkey, r.fiscal_month_end_date.month): tuple(r[c] for c in columns) for r in rows}


def test_rebuild_fills_columns_on_their_own(spark, base, scratch):
    snap = SJ.account_snapshot_rebuild(spark, base, f"{scratch}/snapshot", RANGE)
    assert snap.columns == S.ACCOUNT.snapshot_columns and len(snap.columns) == 21
    rows = by_month(snap.collect(), "rowtype", "account_id", "account_segment", "owner_id")
    assert {m: v for (k, m), v in rows.items() if k == "k1"} == {
        8: ("Transaction", "A1", "SMB", "ann"), 9: ("Generated", "A1", "SMB", "ann"), 10: ("Transaction", "A1", None, "bob"),
        11: ("Transaction", "A1", "Enterprise", None), 12: ("Generated", "A1", "Enterprise", "bob")}
    assert sorted(m for k, m in rows if k == "k2") == [9, 10]


def test_refresh_writes_new_months_and_delete_dates_only(spark, base, scratch):
    path = f"{scratch}/snapshot"
    SJ.account_snapshot_rebuild(spark, base, path, S.SnapshotRange(RANGE.start, d("2024-10-31")))
    files = {f for f in spark.read.parquet(path).inputFiles()}
    first = SJ.refresh(spark, base, path, d("2025-01-01"), entity=S.ACCOUNT).collect()
    assert files < set(spark.read.parquet(path).inputFiles())
    rows = by_month(first, "dv_hard_deleted_date", "account_segment", "owner_id")
    assert rows["k2", 9][0] == rows["k2", 10][0] == d("2024-11-15") and ("k2", 11) not in rows
    assert [rows["k1", m][1:] for m in (10, 11, 12)] == [(None, "bob"), ("Enterprise", None), ("Enterprise", "bob")]
    assert sorted(map(str, SJ.refresh(spark, base, path, d("2025-01-01"), entity=S.ACCOUNT).collect())) == sorted(map(str, first))
    # A rebuild forgets the stamped dates with the rest of the table.
    whole = SJ.account_snapshot_rebuild(spark, base, path, S.SnapshotRange(RANGE.start, d("2024-10-31")))
    assert by_month(whole.collect(), "dv_hard_deleted_date")["k2", 9] == (d("9999-12-31"),)


def test_a_later_stamp_wins_and_leaves_newer_months_alone(spark, scratch):
    def row(month, deleted="9999-12-31"):
        return {"account_hashkey": "k", "fiscal_month_end_date": d(month), "dv_hard_deleted_date": d(deleted)}

    def rows(*given):
        schema = spark.createDataFrame([], S.ACCOUNT.snapshot_schema).schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in given], schema)

    stored = SJ.snapshot_table(spark, f"{scratch}/stamped", S.ACCOUNT)
    stored.replace_all(rows(row("2024-08-31"), row("2024-09-30")))
    stamp = lambda day: spark.createDataFrame([("k", d(day))], "account_hashkey string, dv_hard_deleted_date date")
    stored.stamp(stamp("2024-10-05"), d("2024-09-30"))
    stored.publish(rows(row("2024-10-31"), row("2024-11-30")))
    dates = lambda: [r[0].isoformat() for r in stored.read().orderBy(S.MONTH).select("dv_hard_deleted_date").collect()]
    assert dates() == ["2024-10-05", "2024-10-05", "9999-12-31", "9999-12-31"]
    stored.stamp(stamp("2024-11-07"), d("2024-10-31"))
    assert dates() == ["2024-11-07", "2024-11-07", "2024-11-07", "9999-12-31"]


def test_arr_by_owner_and_restated_by_segment(spark):
    snap = S.snapshot_full(table(spark, "account_sat", SAT), table(spark, "account_hub", HUB), RANGE, entity=S.ACCOUNT)
    arr = spark.createDataFrame([(a, q, money(x)) for a, amounts in {"A1": [10, 20], "A2": [5, 0], "A3": [1, 2], "A9": [-3, 4], None: [0, 0]}.items()
                                 for q, x in zip(["2025-Q1", "2025-Q2"], amounts)], "account_id string, fiscal_quarter string, arr_amount decimal(38,15)")
    arr = arr.union(arr.filter("account_id = 'A1'"))
    owners = U.held_at_quarter_end(snap, "owner_id", RANGE.end)
    assert {tuple(r) for r in U.arr_by_owner(arr, owners).collect()} == {
        ("2025-Q1", "bob", money(10), 1, 1), ("2025-Q1", "ann", money(5), 1, 1), ("2025-Q1", "cat", money(1), 1, 1), ("2025-Q1", None, money(-3), 1, 0),
        ("2025-Q2", "bob", money(20), 1, 1), ("2025-Q2", "cat", money(2), 1, 1), ("2025-Q2", None, money(4), 2, 1)}
    segments = U.held_at_quarter_end(snap, "account_segment", RANGE.end)
    assert {tuple(r) for r in U.arr_segment_restatement(arr, segments, "2025-Q2").collect()} == {
        # A1 moved from no segment to Enterprise, the deleted A2 from SMB to none.
        ("2025-Q1", None, money(10 - 3), money(5 - 3), 1), ("2025-Q1", "Enterprise", money(0), money(10), 1), ("2025-Q1", "SMB", money(5), money(0), 0),
        ("2025-Q1", "Mid", money(1), money(1), 0),
        ("2025-Q2", None, money(4), money(4), 0), ("2025-Q2", "Enterprise", money(20), money(20), 0), ("2025-Q2", "Mid", money(2), money(2), 0)}


def test_both_histories_have_the_same_totals(spark, small):
    rows = UJ.arr_segment_restatement(spark, small).groupBy("fiscal_quarter").agg(
        {"arr_as_reported": "sum", "arr_restated": "sum", "moved_accounts": "sum"}).collect()
    assert len(rows) > 20 and all(r["sum(arr_as_reported)"] == r["sum(arr_restated)"] for r in rows)
    by_owner = UJ.arr_by_owner(spark, small).groupBy("fiscal_quarter").agg({"arr_amount": "sum"}).collect()
    assert {r.fiscal_quarter: r["sum(arr_amount)"] for r in by_owner} == {r.fiscal_quarter: r["sum(arr_restated)"] for r in rows}


def test_business_in_force_against_a_count_per_day(spark):
    rng = random.Random(8)
    first, lines = d("2024-01-01"), []
    for _ in range(150):
        start = rng.choice([None, *[first + dt.timedelta(days=rng.randrange(200)) for _ in range(9)]])
        end = start and start + dt.timedelta(days=rng.choice([-2, 0, 1, 5, 30]))
        lines.append((rng.choice(["a", "b", "c", None]), start, rng.choice([end, end, end, None]), rng.choice([None, money("-10.000000000000001"), money(3)])))
    lines += [("late", d("2025-01-10"), d("2025-01-11"), money(-1))]
    whole = [x for x in lines if x[1] and x[2] and x[2] >= x[1]]
    wanted, day = set(), min(x[1] for x in whole)
    while day <= max(x[2] for x in whole):
        live = [x for x in whole if x[1] <= day <= x[2]]
        wanted.add((day, -sum((x[3] or money(0) for x in live), money(0)), len(live), len({x[0] for x in live} - {None})))
        day += dt.timedelta(days=1)
    got = U.arr_in_force_daily(spark.createDataFrame(lines, "opp_account_id string, legacy_term_start_date date, "
                                                     "legacy_term_end_date date, arb_amount decimal(30,15)"))
    assert {tuple(r) for r in got.collect()} == wanted and got.count() == len(wanted)
