"""Exchange rates as of the transaction date, and ARR in US dollars. All rows are made up for the test."""

from __future__ import annotations

import random

import pytest

from builders import d, money, ts, write_tables
from quarterline.operators import exchange as X
from quarterline.operators.asof import latest_on_or_before
from quarterline.plans import revenue_jobs as RJ
from test_revenue import OPP, OPP2, header, line


def test_latest_value_against_a_plain_search(spark):
    rng = random.Random(4)
    values = [(rng.choice("ab"), rng.randrange(40), rng.randrange(3), i) for i in range(30)]
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(45)])) for i in range(200)]
    got = latest_on_or_before(spark.createDataFrame(rows, "i int, k string, day int"),
                              spark.createDataFrame(values, "k string, since int, loaded int, v int"), ["k"], "day", "since", ["v"], ["loaded"])

    def plain(key, day):
        fit = [(since, loaded, v) for k, since, loaded, v in values if k == key and day is not None and since <= day]
        return max(fit)[2] if fit else None

    assert sorted((r.i, r.v) for r in got.collect()) == [(i, plain(k, day)) for i, k, day in rows]


RATES = [("EUR", "2024-08-05", "1.1", "2024-08-05"), ("eur ", "2024-08-12", "9.9", "2024-08-12"), ("EUR", "2024-08-12", "1.2", "2024-08-20"),
         ("GBP", "2024-09-02", "1.3", "2024-09-02")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    sales = [("EUR", "2024-08-11"), (" eur", "2024-08-12"), ("usd", "2024-08-12"), ("GBP", "2024-09-01"), ("XXX", "2024-09-01"), ("", "2024-09-01"),
             (None, "2024-09-01"), ("GBP", "2024-11-01")]
    return write_tables(spark, str(tmp_path_factory.mktemp("billing")), {
        "billing_headers": [header(i, day, OPP if i % 2 else OPP2) for i, (_, day) in enumerate([*sales, (None, "2024-09-01")])],
        "billing_lines": [line(i, 1, -1000 * 2**i, None, None) for i in range(len(sales) + 1)],
        # The last transaction has no currency row at all.
        "transaction_currencies": [{"transaction_key": i, "currency_code": c} for i, (c, _) in enumerate(sales)],
        "exchange_rates": [{"rate_key": str(i), "currency_code": c, "rate_date": d(day), "usd_rate": money(rate), "load_date": ts(load)}
                           for i, (c, day, rate, load) in enumerate(RATES)],
        "crm_opportunities": [{"opportunity_id": OPP, "account_id": "A1"}, {"opportunity_id": OPP2, "account_id": "A2"}],
        "catalog_items": [{"item_key": 1, "full_name": "Plan", "product_family": "Subscription", "product_family_subtype_name": "Term"}],
        "ledger_accounts": [{"chart_of_accounts_key": 10, "chart_of_account_full_name": "4000", "type_name": "Income"}],
        "crm_accounts": [{"account_id": "A1"}, {"account_id": "A2"}]})


def test_corrected_and_missing_rates(spark, base):
    t = RJ.Tables(spark, base)
    rates = X.transaction_rates(t["billing_headers"], t["transaction_currencies"], t["exchange_rates"])
    assert {r.transaction_key: (r.currency, r.exchange_rate and float(r.exchange_rate)) for r in rates.collect()} == {
        0: ("EUR", 1.1), 1: ("EUR", 1.2), 2: ("USD", 1.0), 3: ("GBP", None), 4: ("XXX", None), 5: (None, None), 6: (None, None),
        7: ("GBP", 1.3), 8: (None, None)}


def test_arr_counts_converted_lines_and_lists_the_others(spark, base, scratch):
    arr = RJ.arr_in_reporting_currency(spark, base, d("2025-01-31"), f"{scratch}/unconverted")
    assert {(r.account_id, r.fiscal_quarter): r.arr_amount for r in arr.collect()} == {
        ("A2", "2025-Q1"): money(1100 + 4000), ("A2", "2025-Q2"): money(1100 + 4000),
        ("A1", "2025-Q1"): money(2400), ("A1", "2025-Q2"): money(2400 + 166_400)}
    left = spark.read.parquet(f"{scratch}/unconverted")
    assert {(r.transaction_key, r.amount_foreign) for r in left.collect()} == {(i, money(-1000 * 2**i)) for i in (3, 4, 5, 6, 8)}


def test_all_lines_in_dollars_give_the_plain_arr(spark, small, monkeypatch):
    monkeypatch.setattr(RJ.X, "transaction_rates", lambda headers, *_: headers.selectExpr(
        "transaction_key", "'USD' AS currency", "CAST(1 AS decimal(12,6)) AS exchange_rate"))
    columns = ["account_id", "fiscal_quarter", "arb_amount", "arr_amount"]
    plain = RJ.account_arr(spark, small).select(columns).distinct()
    got = RJ.arr_in_reporting_currency(spark, small)
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
