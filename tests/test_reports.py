"""Reports over billings, ARR and snapshots on made-up rows, with results worked out by hand."""

from __future__ import annotations

from builders import d, money
from quarterline.operators import revenue as R
from quarterline.operators import snapshots as S


def values(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_billings_by_quarter_and_family(spark):
    rows = [("Q1", "Support", "Y", 10, 5, None), ("Q1", "Support", "Y", -2, None, 3), ("Q1", None, "N", 1, 1, 1)]
    billings = spark.createDataFrame([(*r[:3], *[x if x is None else money(x) for x in r[3:]]) for r in rows],
                                     "fiscal_quarter string, product_family string, arb_flag string, amount_foreign decimal(30,15), "
                                     "new_amount decimal(30,15), arb_amount decimal(30,15)")
    assert values(R.billings_by_quarter_family(billings)) == {
        ("Q1", "Support", "Y", 2, money(8), money(5), money(3)), ("Q1", None, "N", 1, money(1), money(1), money(1))}


def test_new_and_existing_business(spark):
    lines = spark.createDataFrame([("Q1", f, a, money(x), money(2 * x)) for f, a, x in [("New", "a", 1), ("New", "a", 2), ("New", None, 4), ("Existing", "b", 8)]],
                                  "fiscal_quarter string, new_account_flag string, opp_account_id string, arb_amount decimal(30,15), "
                                  "amount_foreign decimal(30,15)")
    assert values(R.new_existing_by_quarter(lines)) == {("Q1", "New", 3, 1, money(7), money(14)), ("Q1", "Existing", 1, 1, money(8), money(16))}


def test_arr_by_segment_and_its_quantiles(spark):
    amounts = [("a", "SMB", "EU", 1), ("b", "SMB", "EU", 3), ("c", "SMB", "US", 5), ("d", "SMB", "EU", -2), ("e", None, None, 7)]
    arr = spark.createDataFrame([("Q1", a, s, g, money(x)) for a, s, g, x in amounts],
                                "fiscal_quarter string, account_id string, account_segment string, account_geo string, arr_amount decimal(38,15)")
    assert values(R.arr_by_segment_geo(arr)) == {("Q1", "SMB", "EU", money(2), 2), ("Q1", "SMB", "US", money(5), 1), ("Q1", None, None, money(7), 1)}
    assert values(R.arr_quantiles_by_segment(arr)) == {("Q1", "SMB", 3, money(3), money(5)), ("Q1", None, 1, money(7), money(7))}


def test_overlapping_rate_periods_multiply_lines(spark):
    rates = spark.createDataFrame([("i", money("0.5"), d("2024-01-01"), d("2024-06-30")), ("i", money("0.7"), d("2024-06-30"), d("9999-12-31"))],
                                  "full_name string, sw_share decimal(30,15), start_date date, end_date date")
    lines = spark.createDataFrame([("i", d("2023-12-31")), ("i", d("2024-06-29")), ("i", d("2024-06-30")), ("other", d("2024-06-30")), (None, None)],
                                  "item_full_name string, trandate date")
    got = R.effective_lookup(lines, rates).select("item_full_name", "trandate", "rate")
    assert values(got) == {("i", d("2023-12-31"), None), ("i", d("2024-06-29"), money("0.5")), ("i", d("2024-06-30"), money("0.5")),
                           ("i", d("2024-06-30"), money("0.7")), ("other", d("2024-06-30"), None), (None, None, None)}


def test_forecast_and_moves_by_stage(spark):
    rows = [("a", "08-31", "s1", 1, "Transaction"), ("a", "09-30", "s2", 1, "Generated"), ("b", "08-31", None, None, "Transaction"),
            ("b", "09-30", "s2", 4, "Transaction"), ("c", "08-31", "s1", 2, "Generated"), ("c", "10-31", "s2", 2, "Generated")]
    snap = spark.createDataFrame([(k, d(f"2024-{m}"), s, x and money(x), t) for k, m, s, x, t in rows],
                                 "opportunity_hashkey string, fiscal_month_end_date date, stage_name string, forecast_sales_acv decimal(18,2), rowtype string")
    assert values(S.month_end_forecast_by_stage(snap)) == {
        (d("2024-08-31"), "s1", 2, 1, money(3)), (d("2024-08-31"), None, 1, 1, None), (d("2024-09-30"), "s2", 2, 1, money(5)),
        (d("2024-10-31"), "s2", 1, 0, money(2))}
    # The third one skips a month, so it didn't move between consecutive month ends.
    assert values(S.stage_moves(snap)) == {(d("2024-09-30"), "s1", "s2", 1), (d("2024-09-30"), None, "s2", 1)}
