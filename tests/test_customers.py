"""Customer reports and snapshot comparisons on small rows with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from builders import d, money

from quarterline.operators import customers as U
from quarterline.operators import snapshots as S

ARR = ("account_id string, fiscal_quarter string, fiscal_quarter_start_date date, fiscal_quarter_end_date date, "
       "arr_amount decimal(38,15)")
QUARTERS = [("2025-Q1", d("2024-08-01"), d("2024-10-31")), ("2025-Q2", d("2024-11-01"), d("2025-01-31")),
            ("2025-Q3", d("2025-02-01"), d("2025-04-30"))]
LINES = ("opp_account_id string, new_amount decimal(30,15), arb_amount decimal(38,15), rounded_legacy_terms_months int, "
         "legacy_term_start_date date, legacy_term_end_date date, trandate date")


def arr(spark, amounts: dict):
    return spark.createDataFrame([(a, *q, money(x)) for a, row in amounts.items() for q, x in zip(QUARTERS, row)], ARR)


def values(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_cohorts_keep_lapsed_accounts_and_count_repeated_ones_once(spark):
    rows = arr(spark, {"a": [10, 0, 5], "b": [0, 7, 7], "c": [0, 0, 0], "d": [1, 1, -2], None: [0, 0, 0]})
    assert values(U.arr_cohorts(rows.union(rows.filter("account_id = 'a'")))) == {
        ("2025-Q1", "2025-Q1", 0, 2, 2, money(11)), ("2025-Q1", "2025-Q2", 1, 2, 1, money(1)), ("2025-Q1", "2025-Q3", 2, 2, 1, money(3)),
        ("2025-Q2", "2025-Q2", 0, 1, 1, money(7)), ("2025-Q2", "2025-Q3", 1, 1, 1, money(7))}


def test_entitled_accounts_without_current_arr(spark):
    entitled = spark.createDataFrame([(a, 2, None) for a in ["a", "b", "new", "outside", None]],
                                     "account_id string, entitlements long, created_date timestamp_ntz")
    scoped = spark.createDataFrame([("a",), ("a",), ("b",), ("new",), ("idle",)], "account_id string")
    found = U.entitled_without_arr(scoped, entitled, arr(spark, {"a": [3, 4, 0], "b": [0, 0, 1]}), "2025-Q3")
    assert sorted(tuple(r) for r in found.select("account_id", "entitlements", "last_arr_quarter").collect()) == [
        ("a", 2, "2025-Q2"), ("new", 2, None)]


def test_a_gapless_renewal_starts_where_the_old_term_falls_due(spark):
    lines = spark.createDataFrame([
        ("a", None, money(-1200), 12, d("2024-08-01"), d("2025-07-31"), d("2024-08-01")),
        ("a", None, None, 12, d("2025-08-01"), d("2026-07-31"), d("2025-08-01")),
        ("a", None, money(-5), 0, d("2025-08-02"), d("2025-08-01"), d("2025-08-01")),
        (None, None, money(-7), None, None, d("2025-08-01"), d("2025-08-01"))], LINES)
    assert values(U.renewals_due(lines)) == {
        ("a", "2025-Q1", d("2024-08-01"), 0, money(0), 1, money(1200)),
        ("a", "2026-Q1", d("2025-08-01"), 1, money(1200), 1, money(0)),
        ("a", "2027-Q1", d("2026-08-01"), 1, money(0), 0, money(0))}


def test_monthly_shares_add_up_and_stand_beside_arr(spark):
    lines = spark.createDataFrame([
        ("a", money(-100), None, 3, d("2024-10-15"), d("2025-01-14"), d("2024-09-01")),
        ("a", money(-6), None, None, None, None, d("2024-12-31")),
        (None, money(4), None, 0, d("2024-01-31"), d("2024-02-01"), d("2024-09-30")),
        ("b", None, None, 2, d("2024-10-15"), d("2024-12-14"), d("2024-09-01"))], LINES)
    third = Decimal("33.333333333333333")
    found = U.monthly_recognition(lines, arr(spark, {"a": [0, 9, 0], None: [0, 0, 0]}))
    assert values(found) == {
        ("a", "FY25-03", d("2024-10-31"), third, money(0)), ("a", "FY25-04", d("2024-11-30"), third, money(9)),
        ("a", "FY25-05", d("2024-12-31"), 100 - 2 * third + 6, money(9)), ("a", "FY25-06", d("2025-01-31"), money(0), money(9)),
        (None, "FY25-02", d("2024-09-30"), money(-4), money(0))}


def test_deferred_revenue_rolls_forward_without_gaps_to_zero(spark):
    lines = spark.createDataFrame([
        ("x", money(-100), 3, d("2024-10-15"), d("2024-08-20")), ("x", money(7), 0, None, d("2025-02-10")),
        ("early", money(-20), 2, d("2024-08-01"), d("2024-09-30")), (None, money(-5), None, None, d("2024-08-31")),
        ("x", None, 9, d("2020-01-01"), d("2020-01-01"))],
        "product_family string, new_amount decimal(30,15), rounded_legacy_terms_months int, legacy_term_start_date date, trandate date")
    third, none = Decimal("33.333333333333333"), money(0)
    assert values(U.deferred_revenue(lines)) == {
        ("x", "FY25-01", d("2024-08-31"), none, money(100), none, money(100)), ("x", "FY25-02", d("2024-09-30"), money(100), none, none, money(100)),
        ("x", "FY25-03", d("2024-10-31"), money(100), none, third, 100 - third), ("x", "FY25-04", d("2024-11-30"), 100 - third, none, third, 100 - 2 * third),
        ("x", "FY25-05", d("2024-12-31"), 100 - 2 * third, none, 100 - 2 * third, none), ("x", "FY25-06", d("2025-01-31"), none, none, none, none),
        ("x", "FY25-07", d("2025-02-28"), none, money(-7), money(-7), none),
        ("early", "FY25-01", d("2024-08-31"), none, none, money(10), money(-10)), ("early", "FY25-02", d("2024-09-30"), money(-10), money(20), money(10), none),
        (None, "FY25-01", d("2024-08-31"), none, money(5), money(5), none)}


def test_won_deals_and_billings_that_miss_each_other_are_listed(spark):
    won = "6-Closed Won"
    states = spark.createDataFrame([
        ("k1", "billed", "a", won, money(9), False), ("k2", "never billed", "b", won, None, False), ("k3", "open", "c", "4-Proposal", money(3), False),
        ("k4", "open and billed", "c", None, money(3), False), ("k5", "deleted", "d", won, money(1), True), ("k6", None, "e", won, money(1), False),
        ("k8", "twice", "later", won, money(1), False), ("k7", "twice", "first", "4-Proposal", money(2), False), ("k9", "Billed", "f", won, money(4), False)],
        "opportunity_hashkey string, opportunity_id string, account_id string, stage_name string, forecast_sales_acv decimal(18,2), deleted boolean")
    lines = spark.createDataFrame([
        ("billed", money(-5), d("2024-09-01")), ("billed", money(-5), d("2024-09-01")), ("billed", None, d("2024-08-01")),
        ("open and billed", None, d("2024-08-02")), ("deleted", money(2), d("2024-08-03")), ("unknown", money(-1), d("2024-08-04")),
        (None, money(-1), d("2024-08-04"))], "opportunity_id string, arb_amount decimal(30,15), trandate date")
    assert values(U.won_deals_to_billings(states, lines)) == {
        ("billed", "a", True, money(9), 3, money(10), d("2024-08-01")), ("never billed", "b", True, None, 0, money(0), None),
        ("open and billed", "c", False, None, 1, money(0), d("2024-08-02")), ("deleted", None, False, None, 1, money(-2), d("2024-08-03")),
        ("unknown", None, False, None, 1, money(1), d("2024-08-04")), ("Billed", "f", True, money(4), 0, money(0), None)}


def snapshot(spark, rows: list[dict]):
    schema = spark.createDataFrame([], S.OPPORTUNITY.snapshot_schema).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def month(key: str, end: str, stage: str | None, value, owner: str = "o") -> dict:
    return {S.KEY: key, S.MONTH: d(end), "stage_name": stage, "forecast_sales_acv": value and money(value), "owner_id": owner,
            "fiscal_quarter_start_date": d("2024-08-01"), "fiscal_quarter_end_date": d("2024-10-31")}


def test_forecast_of_the_first_month_end_against_what_the_quarter_won(spark):
    rows = [month("a", "2024-08-31", "4-Proposal", 10), month("a", "2024-10-31", "6-Closed Won", 12, "later owner"),
            month("b", "2024-10-31", "6-Closed Won", 5), month("c", "2024-08-31", "6-Closed Won", 7), month("c", "2024-10-31", "6-Closed Won", 7),
            month("e", "2024-08-31", "7-Closed Lost", 1), month("f", "2024-08-31", None, 3), month("f", "2024-10-31", "6-Closed Won", 2),
            month("g", "2024-08-31", "1-New", None), month("g", "2024-09-30", "6-Closed Won", 50)]
    whole = S.SnapshotRange(d("2024-08-01"), d("2024-10-31"))
    assert values(S.forecast_accuracy(snapshot(spark, rows), whole)) == {("2025-Q1", "o", 2, money(10), money(19), money(12))}
    assert not values(S.forecast_accuracy(snapshot(spark, rows), S.SnapshotRange(d("2024-08-01"), d("2024-09-30"))))


def test_drift_names_missing_extra_and_changed_rows(spark):
    stored = [month("same", "2024-08-31", None, 1), month("extra", "2024-08-31", "x", 1), month("changed", "2024-08-31", None, 1, "p")]
    rebuilt = [month("same", "2024-08-31", None, 1), month("missing", "2024-08-31", "x", 1), month("changed", "2024-08-31", "x", 1, "q")]
    assert values(S.snapshot_drift(snapshot(spark, stored), snapshot(spark, rebuilt))) == {
        ("extra", d("2024-08-31"), "extra", None), ("missing", d("2024-08-31"), "missing", None),
        ("changed", d("2024-08-31"), "changed", "owner_id,stage_name")}
