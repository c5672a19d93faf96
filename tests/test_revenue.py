"""Recurring-revenue operators on small hand-built billing data (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, money, table
from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators import calendar as C
from quarterline.operators import revenue as R

OPP = "006A0000001abcdEFG"  # an 18-character CRM id
OPP2 = "006A0000001zzzzXYZ"


def star(spark, lines, headers, items=None, accounts=None, rates=None, opps=None):
    items = items or [
        {"item_key": 1, "full_name": "Platform Subscription", "product_family": "Subscription",
         "product_family_subtype_name": "Term License"},
        {"item_key": 2, "full_name": "Platform Support", "product_family": "Support",
         "product_family_subtype_name": "Support"},
        {"item_key": 3, "full_name": "Rack", "product_family": "Hardware", "product_family_subtype_name": "Box"},
    ]
    opps = opps or [{"opportunity_id": OPP, "account_id": "A1", "opportunity_name": "Deal one",
                     "stage_name": "6-Closed Won"},
                    {"opportunity_id": OPP2, "account_id": "A2", "opportunity_name": "Deal two",
                     "stage_name": "6-Closed Won"}]
    accounts = accounts or [{"account_id": "A1", "name": "Acme", "account_segment": "Enterprise"},
                            {"account_id": "A2", "name": "Bolt", "account_segment": "SMB"}]
    return dict(
        lines=table(spark, "billing_lines", lines),
        headers=table(spark, "billing_headers", headers),
        opportunities=table(spark, "crm_opportunities", opps),
        items=table(spark, "catalog_items", items),
        ledger=table(spark, "ledger_accounts", [{"chart_of_accounts_key": 10,
                                                  "chart_of_account_full_name": "4000 Revenue",
                                                  "type_name": "Income"}]),
        end_customers=table(spark, "end_customers", [{"customer_key": 7, "company_name": "End Co"}]),
        rates=table(spark, "bundle_rates", rates or []),
        accounts=table(spark, "crm_accounts", accounts),
    )


def billings_of(t, start=dt.date(2010, 8, 2), end=dt.date(2030, 12, 31)):
    return R.quarterly_billings(t["lines"], t["headers"], t["opportunities"], t["items"], t["ledger"],
                                t["end_customers"], t["rates"], start, end)


def line(key, line_id, amount, start, end, item=1, coa=10):
    return {"transaction_key": key, "transaction_id": key, "transaction_line_id": line_id,
            "chart_of_accounts_key": coa, "item_key": item, "legacy_term_start_date": d(start) if start else None,
            "legacy_term_end_date": d(end) if end else None, "amount_foreign": money(amount)}


def header(key, trandate, opp=OPP, ttype="Invoice"):
    return {"transaction_key": key, "tranid": f"INV{key}", "transaction_type": ttype, "crm_opportunity": opp,
            "end_user_key": 7, "trandate": d(trandate)}


def test_thirty_month_line_splits_and_rolls_into_arr(spark):
    t = star(spark, [line(1, 1, -3000, "2021-09-15", "2024-03-14")], [header(1, "2021-09-15")])
    billable = R.billable_lines(billings_of(t))
    fact = billable.first()
    assert fact["rounded_legacy_terms_months"] == 30 and fact["rounded_legacy_terms_quarters"] == 10
    assert fact["multi_year"] == "Yes" and fact["arb_amount"] == money(-1200)
    split = R.anniversary_split(billable, t["accounts"])
    got = sorted((r["fiscal_quarter"], r["arb_amount"], r["anniversary_flag"]) for r in split.collect())
    assert got == [("2022-Q1", money(-1200), "Year 1"), ("2023-Q1", money(-1200), "Anniversary"),
                   ("2024-Q1", money(-600), "Anniversary")]
    arr = R.account_arr(R.account_quarter_arb(split), t["accounts"], dt.date(2024, 9, 15))
    by_q = {r["fiscal_quarter"]: r["arr_amount"] for r in arr.collect()}
    assert len(by_q) == 13
    for q, v in by_q.items():
        year = int(q[:4])
        want = 1200 if year in (2022, 2023) else 600 if year == 2024 else 0
        assert v == money(want), q
    assert max(by_q) == "2025-Q1"


def test_annualized_amounts_are_exact(spark):
    rng = random.Random(7)
    lines, headers, expected = [], [], {}
    for i in range(1, 41):
        months = rng.choice([6, 12, 13, 24, 30, 36, 37, 59, 61])
        start = dt.date(2022, 1 + i % 12, 1 + i % 27)
        y, m = start.year + (start.month - 1 + months) // 12, (start.month - 1 + months) % 12 + 1
        end = dt.date(y, m, start.day)
        amount = Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**6)
        lines.append(line(i, 1, amount, start.isoformat(), end.isoformat()))
        headers.append(header(i, start.isoformat()))
        exact = amount * 12 / months if months > 12 else amount
        expected[i] = exact.quantize(Decimal(1).scaleb(-15), rounding=ROUND_HALF_UP)
    got = {r["transaction_id"]: r["arb_amount"] for r in billings_of(star(spark, lines, headers)).collect()}
    assert got == expected


def test_bundle_share_and_missing_rate(spark):
    rates = [{"bundle_hashkey": "h1", "full_name": "Platform Support", "sw_share": money("0.123456789012345"),
              "start_date": d("2020-01-01"), "end_date": d("2022-12-31")}]
    lines = [line(1, 1, "1000.5", "2021-01-01", "2024-01-01", item=2),   # bundle with a rate, 36 months
             line(2, 1, "1000.5", "2023-06-01", "2024-06-01", item=2)]   # bundle, no rate on that day
    headers = [header(1, "2021-01-01"), header(2, "2023-06-01")]
    rows = {r["transaction_id"]: r for r in billings_of(star(spark, lines, headers, rates=rates)).collect()}
    share = Decimal("0.123456789012345")
    assert rows[1]["new_amount"] == (Decimal("1000.5") * share).quantize(Decimal("1e-15"), ROUND_HALF_UP)
    assert rows[1]["arb_amount"] == (Decimal("1000.5") * share * 12 / 36).quantize(Decimal("1e-15"), ROUND_HALF_UP)
    assert rows[1]["amount_change"] == "Yes" and rows[1]["sw_percent"] == share
    assert rows[2]["new_amount"] is None and rows[2]["arb_amount"] is None


def test_recurring_flag_rules(spark):
    cases = [("Subscription", "Term License", "Y"), ("Hardware", "Box", "N"), ("Pay Per Use", "x", "N"),
             ("Professional Services", "TAM", "Y"), ("Professional Services", "Training", "N"),
             ("Support", "HW Support", "N"), ("Support", "Support", "Y"), (None, "x", "N"), ("Support", "", "N"),
             ("support", "Support", "Y")]
    df = spark.createDataFrame([(f, s) for f, s, _ in cases],
                               "product_family string, product_family_subtype_name string")
    got = [r["arb_flag"] for r in R.recurring_flag(df).collect()]
    assert got == [flag for *_, flag in cases]


def test_contract_term_months(spark):
    cases = [("2021-09-15", "2024-03-14", 30, 10, "Yes"), ("2021-01-31", "2021-02-28", 1, 0, "No"),
             ("2021-01-01", "2021-12-31", 12, 4, "No"), ("2021-01-01", "2022-01-17", 13, 4, "Yes"), ("2021-01-01", "2022-01-16", 12, 4, "No"),
             (None, "2022-01-01", None, None, "No"), ("2022-01-01", "2021-01-01", -12, -4, "No")]
    rows = [{"legacy_term_start_date": d(s) if s else None, "legacy_term_end_date": d(e)} for s, e, *_ in cases]
    got = R.contract_term(table(spark, "billing_lines", rows)).collect()
    for r, (_, _, months, quarters, multi) in zip(got, cases):
        assert (r["rounded_legacy_terms_months"], r["rounded_legacy_terms_quarters"], r["multi_year"]) == (
            months, quarters, multi)


def test_short_references_resolve_to_full_ids(spark):
    opps = table(spark, "crm_opportunities", [{"opportunity_id": OPP}, {"opportunity_id": OPP.lower()}])
    refs = [OPP[:15], OPP[:15] + " ", OPP, None, "", "zzzzzzzzzzzzzzz", OPP.lower()]
    headers = spark.createDataFrame([(i, r) for i, r in enumerate(refs)],
                                    "transaction_key bigint, crm_opportunity string")
    got = {(r["transaction_key"], r["opportunity_id"])
           for r in R.resolve_short_ids(headers, opps).collect()}
    assert got == {(0, OPP), (1, None), (2, OPP), (3, None), (4, ""), (5, None), (6, OPP.lower())}


def test_new_and_existing(spark):
    lines = [line(1, 1, -3000, "2021-09-15", "2024-03-14"),   # 2022-Q1, A1
             line(2, 1, -100, "2022-08-15", "2023-08-14"),    # 2023-Q1, A1: prior-year quarter has ARR
             line(3, 1, -100, "2022-06-15", "2023-06-14"),    # 2022-Q4, A1: prior-year quarter has none
             line(4, 1, -100, "2022-08-15", "2023-08-14")]    # 2023-Q1, A2: no history
    headers = [header(1, "2021-09-15"), header(2, "2022-08-15"), header(3, "2022-06-15"),
               header(4, "2022-08-15", opp=OPP2)]
    t = star(spark, lines, headers)
    billable = R.billable_lines(billings_of(t))
    as_of = dt.date(2027, 1, 1)
    cal = FiscalCalendar()
    prior = C.prior_year_quarters(C.quarter_dimension(C.date_spine(spark, cal), cal), cal, as_of)
    arr = R.account_arr(R.account_quarter_arb(R.anniversary_split(billable, t["accounts"])), t["accounts"], as_of)
    got = {r["transaction_id"]: r["new_account_flag"]
           for r in R.classify_new_existing(billable, arr, prior, t["accounts"]).collect()}
    assert got == {1: "New", 2: "Existing", 3: "New", 4: "New"}


def test_billable_lines_filter(spark):
    lines = [line(1, 1, 10, None, None), line(2, 1, 10, None, None), line(3, 1, 10, None, None, coa=99),
             line(4, 1, 10, None, None, item=3), line(5, 1, 10, None, None)]
    headers = [header(1, "2022-01-01"), header(2, "2022-01-01", ttype="Sales Order"),
               header(3, "2022-01-01"), header(4, "2022-01-01"), header(5, "2022-01-01", opp="")]
    got = [r["transaction_id"] for r in R.billable_lines(billings_of(star(spark, lines, headers))).collect()]
    assert got == [1]


def test_repeated_lines_stay_repeated(spark):
    same = line(1, 1, -1200, "2022-01-01", "2023-01-01")
    t = star(spark, [same, same], [header(1, "2022-01-01")])
    split = R.anniversary_split(R.billable_lines(billings_of(t)), t["accounts"])
    assert split.count() == 2
    arb = R.account_quarter_arb(split).collect()
    assert [(r["fiscal_quarter"], r["arb_amount"]) for r in arb] == [("2022-Q2", money(-2400))]


def brute_overlaps(rows):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]:
            lo, hi = sorted([a[0], b[0]])
            out.add((a[1], lo, hi, max(a[2], b[2]), min(a[3], b[3])))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rate_map_overlaps_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(120):
        name = rng.choice(["Support", "Support ", "support", "HW Support - Bundle"])
        s = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 1500))
        e = s + dt.timedelta(days=rng.choice([0, 1, 30, 200, 900]))
        rows.append((f"h{rng.randint(0, 10**9):09d}-{i}", name, s, e))
    rates = table(spark, "bundle_rates", [{"bundle_hashkey": h, "full_name": n, "start_date": s, "end_date": e}
                                          for h, n, s, e in rows])
    got = {tuple(r) for r in R.rate_map_overlaps(rates).collect()}
    assert got == brute_overlaps(rows)


def test_touching_rate_periods_do_not_overlap(spark):
    rows = [("a", "X", d("2020-01-01"), d("2020-12-31")), ("b", "X", d("2021-01-01"), d("2021-12-31")),
            ("c", "X", d("2021-12-31"), d("2022-06-30"))]
    rates = table(spark, "bundle_rates", [{"bundle_hashkey": h, "full_name": n, "start_date": s, "end_date": e}
                                          for h, n, s, e in rows])
    got = [tuple(r) for r in R.rate_map_overlaps(rates).collect()]
    assert got == [("X", "b", "c", d("2021-12-31"), d("2021-12-31"))]


def test_billing_line_key_collisions(spark):
    a = line(1, 1, 5, None, None)
    b = line(1, 2, 5, None, None)
    c = dict(b, amount_foreign=money(6))
    n = line(2, 1, 5, None, None)
    n["item_key"] = None
    lines = table(spark, "billing_lines", [a, a, a, b, c, n, n, line(3, 1, 1, None, None)])
    got = {(r["transaction_id"], r["transaction_line_id"]): (r["rows"], r["distinct_rows"], r["exact_repeat"])
           for r in R.billing_line_key_collisions(lines).collect()}
    assert got == {(1, 1): (3, 1, True), (1, 2): (2, 2, False), (2, 1): (2, 1, True)}


def test_unresolved_opportunity_refs(spark):
    opps = table(spark, "crm_opportunities", [{"opportunity_id": OPP}])
    headers = table(spark, "billing_headers", [header(1, "2022-01-01"), header(2, "2022-01-01", opp=OPP[:15]),
                                               header(3, "2022-01-01", opp="006nothere000000XX"),
                                               header(4, "2022-01-01", opp="nothere00000000"),
                                               header(5, "2022-01-01", opp=None),
                                               header(6, "2022-01-01", opp="")])
    got = sorted(r["transaction_key"] for r in R.unresolved_opportunity_refs(headers, opps).collect())
    assert got == [3, 4]


def test_top_accounts_keeps_ten_per_quarter(spark):
    rows = [(f"A{i:02d}", f"n{i}", "2024-Q1", d("2023-11-01"), money(i)) for i in range(25)]
    arr = spark.createDataFrame(rows, "account_id string, name string, fiscal_quarter string, "
                                      "fiscal_quarter_start_date date, arr_amount decimal(38,15)")
    top = R.top_accounts_by_arr(arr).collect()
    assert [(r["arr_rank"], r["account_id"]) for r in sorted(top, key=lambda r: r["arr_rank"])] == [
        (k, f"A{24 - k + 1:02d}") for k in range(1, 11)]


def test_arr_movements(spark):
    seq = [("2024-Q1", 0), ("2024-Q2", 100), ("2024-Q3", 150), ("2024-Q4", 120), ("2025-Q1", 120), ("2025-Q2", 0)]
    starts = [d("2023-08-01"), d("2023-11-01"), d("2024-02-01"), d("2024-05-01"), d("2024-08-01"), d("2024-11-01")]
    rows = [("A1", q, s, money(v)) for (q, v), s in zip(seq, starts)]
    arr = spark.createDataFrame(rows + rows, "account_id string, fiscal_quarter string, "
                                             "fiscal_quarter_start_date date, arr_amount decimal(38,15)")
    got = {r["fiscal_quarter"]: r["movement"] for r in R.arr_movements(arr).collect()}
    assert got == {"2024-Q2": "new", "2024-Q3": "expansion", "2024-Q4": "contraction", "2025-Q1": "flat",
                   "2025-Q2": "churn"}


def test_arr_waterfall_matches_a_plain_python_bridge(spark):
    # made-up ARR paths of five accounts over four quarters, with negatives, zeros and a re-activation
    rng = random.Random(7)
    quarters = ["2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4"]
    starts = [d("2023-08-01"), d("2023-11-01"), d("2024-02-01"), d("2024-05-01")]
    paths = {f"A{i}": [rng.choice([-50, 0, 0, 40, 100, 100, 250]) for _ in quarters] for i in range(5)}
    rows = [(a, q, s, money(v)) for a, vs in paths.items() for q, s, v in zip(quarters, starts, vs)]
    arr = spark.createDataFrame(rows, "account_id string, fiscal_quarter string, "
                                      "fiscal_quarter_start_date date, arr_amount decimal(38,15)")
    got = {r["fiscal_quarter"]: r for r in R.arr_waterfall(R.arr_movements(arr)).collect()}
    assert set(got) == set(quarters[1:])
    for i, q in enumerate(quarters[1:], start=1):
        opening = sum(max(vs[i - 1], 0) for vs in paths.values())
        closing = sum(max(vs[i], 0) for vs in paths.values())
        new = sum(vs[i] for vs in paths.values() if vs[i - 1] <= 0 < vs[i])
        churn = -sum(vs[i - 1] for vs in paths.values() if vs[i] <= 0 < vs[i - 1])
        up = sum(vs[i] - vs[i - 1] for vs in paths.values() if min(vs[i], vs[i - 1]) > 0 and vs[i] > vs[i - 1])
        down = sum(vs[i] - vs[i - 1] for vs in paths.values() if min(vs[i], vs[i - 1]) > 0 and vs[i] < vs[i - 1])
        r = got[q]
        assert (r["opening_arr"], r["new_arr"], r["expansion_arr"], r["contraction_arr"], r["churned_arr"],
                r["closing_arr"]) == tuple(Decimal(x) for x in (opening, new, up, down, churn, closing))
        assert r["opening_arr"] + r["new_arr"] + r["expansion_arr"] + r["contraction_arr"] + r["churned_arr"] \
            == r["closing_arr"]
        assert r["live_accounts"] == sum(1 for vs in paths.values() if vs[i] > 0)


def test_arr_waterfall_adds_up_on_the_sample_tables(spark, small):
    from quarterline.plans import revenue_jobs as RJ
    rows = RJ.arr_waterfall(spark, small).collect()
    assert rows
    for r in rows:
        assert r["opening_arr"] + r["new_arr"] + r["expansion_arr"] + r["contraction_arr"] + r["churned_arr"] \
            == r["closing_arr"]
        assert r["new_arr"] >= 0 and r["expansion_arr"] >= 0
        assert r["contraction_arr"] <= 0 and r["churned_arr"] <= 0


def test_net_revenue_retention_matches_plain_python(spark):
    # made-up ARR of six accounts in two segments over six consecutive quarters
    rng = random.Random(11)
    quarters = [f"2024-Q{q}" for q in range(1, 5)] + ["2025-Q1", "2025-Q2"]
    starts = [d("2023-08-01"), d("2023-11-01"), d("2024-02-01"), d("2024-05-01"), d("2024-08-01"), d("2024-11-01")]
    paths = {(f"A{i}", "Enterprise" if i % 2 else None): [rng.choice([-20, 0, 60, 100, 300]) for _ in quarters]
             for i in range(6)}
    rows = [(a, seg, q, s, money(v)) for (a, seg), vs in paths.items() for q, s, v in zip(quarters, starts, vs)]
    arr = spark.createDataFrame(rows, "account_id string, account_segment string, fiscal_quarter string, "
                                      "fiscal_quarter_start_date date, arr_amount decimal(38,15)")
    got = {(r["fiscal_quarter"], r["account_segment"]): r for r in R.net_revenue_retention(arr).collect()}
    want = {}
    for i in range(4, len(quarters)):
        for (a, seg), vs in paths.items():
            if vs[i - 4] > 0:
                c = want.setdefault((quarters[i], seg), [0, 0, 0, 0])
                c[0] += 1
                c[1] += vs[i - 4]
                c[2] += max(vs[i], 0)
                c[3] += min(max(vs[i], 0), vs[i - 4])
    assert set(got) == set(want)
    for key, (n, then, now, gross) in want.items():
        r = got[key]
        assert (r["cohort_accounts"], r["starting_arr"], r["retained_arr"]) == (n, Decimal(then), Decimal(now))
        assert r["net_retention"] == pytest.approx(round(now / then, 6))
        assert r["gross_retention"] == pytest.approx(round(gross / then, 6))
