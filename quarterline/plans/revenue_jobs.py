"""Recurring-revenue jobs over the billing star schema and the CRM accounts.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame (jobs that store a table return it read back).
Fiscal periods come from the default fiscal calendar, whose range
(2010-08-02 to 2099-07-31) holds every billing date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators import calendar as C
from quarterline.operators import exchange as X
from quarterline.operators.joins import broadcast_checked
from quarterline.operators import revenue as R
from quarterline.sources.sinks import StoredTable, run_dir, stage
from quarterline.sources.tables import (ACCOUNTS, CURRENCIES, END_CUSTOMERS, EXCHANGE_RATES, HEADERS, ITEMS, LEDGER,
                                        LINES, OPPORTUNITIES, RATES, Tables)

DEFAULT_AS_OF = dt.date(2027, 1, 1)
FACT_PARTITION = "fiscal_quarter_end_date"


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# -- line-level steps --------------------------------------------------------

def resolve_short_ids(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    h = t[HEADERS].select("transaction_key", "crm_opportunity")
    return R.resolve_short_ids(h, t[OPPORTUNITIES]).select("transaction_key", "trans_crm_opportunity",
                                                           "opportunity_id")


def enrich_billing_lines(spark: SparkSession, base: str, start: dt.date = R.DEFAULT_START,
                         end: dt.date = R.DEFAULT_END) -> DataFrame:
    t = _t(spark, base)
    return R.enrich_lines(t[LINES], t[HEADERS], t[OPPORTUNITIES], t[ITEMS], t[LEDGER], t[END_CUSTOMERS],
                          start, end)


def _lines_with_items(t: Tables) -> DataFrame:
    """Lines with an existing header, the header date and the item's product columns."""
    h = t[HEADERS].select("transaction_key", "trandate")
    items = R.item_dimension(t[ITEMS]).select("item_key", "item_full_name", "product_family",
                                              "product_family_subtype_name")
    return (t[LINES].join(h, "transaction_key", "inner")
            .join(broadcast_checked(items), "item_key", "left"))


def effective_rate_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    df = R.effective_lookup(_lines_with_items(t), t[RATES])
    return df.select("transaction_key", "transaction_id", "transaction_line_id", "item_key", "item_full_name",
                     "trandate", F.col("rate").cast("decimal(30,15)").alias("rate"), "rate_start_date",
                     "rate_end_date")


def recurring_flag(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    items = R.item_dimension(t[ITEMS]).select("item_key", "product_family", "product_family_subtype_name")
    df = t[LINES].join(broadcast_checked(items), "item_key", "left")
    return R.recurring_flag(df).select("transaction_key", "transaction_id", "transaction_line_id", "item_key",
                                       "product_family", "product_family_subtype_name", "arb_flag")


def contract_term(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.contract_term(t[LINES]).select(
        "transaction_key", "transaction_id", "transaction_line_id", "legacy_term_start_date",
        "legacy_term_end_date", "rounded_legacy_terms_months", "rounded_legacy_terms_quarters", "multi_year")


def _priced(t: Tables) -> DataFrame:
    df = R.effective_lookup(_lines_with_items(t), t[RATES])
    return R.annualize(R.allocate_bundle(R.contract_term(df)))


def allocate_bundle(spark: SparkSession, base: str) -> DataFrame:
    return _priced(_t(spark, base)).select(
        "transaction_key", "transaction_id", "transaction_line_id", "product_family_subtype_name",
        "amount_foreign", F.col("rate").cast("decimal(30,15)").alias("rate"), "amount_change", "sw_percent",
        "new_sw_support", "new_amount")


def annualize_billings(spark: SparkSession, base: str) -> DataFrame:
    return _priced(_t(spark, base)).select(
        "transaction_key", "transaction_id", "transaction_line_id", "product_family_subtype_name",
        "rounded_legacy_terms_months", "new_amount", "arb_amount")


# -- the fact ----------------------------------------------------------------

def billings(t: Tables, start: dt.date | None = R.DEFAULT_START, end: dt.date | None = R.DEFAULT_END) -> DataFrame:
    """The billings fact computed from the input tables."""
    return R.quarterly_billings(t[LINES], t[HEADERS], t[OPPORTUNITIES], t[ITEMS], t[LEDGER],
                                t[END_CUSTOMERS], t[RATES], start, end)


def all_billable(t: Tables) -> DataFrame:
    """Billable lines of any date; what counts for ARR follows from the as-of date alone."""
    return R.billable_lines(billings(t, None, None))


def quarterly_billings(spark: SparkSession, base: str) -> DataFrame:
    return billings(_t(spark, base))


def billable_lines(spark: SparkSession, base: str) -> DataFrame:
    return R.billable_lines(billings(_t(spark, base)))


def fact_table(spark: SparkSession, path: str, currency: bool = False) -> StoredTable:
    """The stored billings fact at ``path``, partitioned by quarter end; with ``currency``, it has the transactions' currency_code.

    Quarters stored without the currency have NULLs there.
    """
    if not currency:
        return StoredTable(spark, path, FACT_PARTITION, R.FACT_COLUMNS, R.FACT_SCHEMA)
    return StoredTable(spark, path, FACT_PARTITION, [*R.FACT_COLUMNS, "currency_code"], f"{R.FACT_SCHEMA}, currency_code string")


def load_quarter(spark: SparkSession, base: str, fact_path: str, quarter_end: dt.date, currency: bool = False) -> DataFrame:
    """Replace one quarter of the stored fact with that quarter's billings; repeat-safe.

    Only the headers of the quarter are read (the date filter reaches the
    scan). The rows are staged, then written as a static overwrite of the
    named partition, so an empty quarter empties the partition.
    """
    t = _t(spark, base)
    q_start = C.cal_quarter_start(FiscalCalendar(), quarter_end)
    rows = R.keyed_billings(t[LINES], t[HEADERS], t[OPPORTUNITIES], t[ITEMS], t[LEDGER], t[END_CUSTOMERS], t[RATES], q_start, quarter_end)
    fact = fact_table(spark, fact_path, currency)
    if currency:
        rows = rows.join(t[CURRENCIES].select("transaction_key", "currency_code"), "transaction_key", "left")
    fact.replace_partitions(stage(rows.select(fact.columns), run_dir(spark, "billings_stage")), values=[quarter_end])
    return fact.read()


def reload_billing_history(spark: SparkSession, base: str, fact_path: str | None = None,
                           first: str = "2020-Q1", last: str = "2027-Q2") -> DataFrame:
    """Rebuild the stored fact for every quarter from ``first`` to ``last`` in one pass.

    All quarters are computed in one plan, staged, and written with one
    partition overwrite that replaces each quarter with rows and empties each
    named quarter without; a stop before the commit leaves the old table.
    """
    cal = FiscalCalendar()
    fy0, q0 = (int(x) for x in first.split("-Q"))
    fy1, q1 = (int(x) for x in last.split("-Q"))
    idx = range(fy0 * 4 + q0, fy1 * 4 + q1 + 1)
    ends = [_index_end(i, cal) for i in idx]
    starts = [_index_start(i, cal) for i in idx]
    fact_path = fact_path or run_dir(spark, "billings_fact")
    rows = billings(_t(spark, base), starts[0], ends[-1])
    staged = stage(rows, run_dir(spark, "billings_stage"))
    fact = fact_table(spark, fact_path)
    fact.replace_partitions(staged, values=ends)
    return fact.read()


def _index_start(i: int, cal: FiscalCalendar) -> dt.date:
    fy, q = (i - 1) // 4, (i - 1) % 4 + 1
    m = cal.start_month + (q - 1) * 3
    y = fy - 1 if cal.start_month > 1 else fy
    y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
    return dt.date(y, m, 1)


def _index_end(i: int, cal: FiscalCalendar) -> dt.date:
    return _index_start(i + 1, cal) - dt.timedelta(days=1)


# -- anniversaries and ARR ---------------------------------------------------

def term_schedule(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    keyed = R.keyed_billings(t[LINES], t[HEADERS], t[OPPORTUNITIES], t[ITEMS], t[LEDGER], t[END_CUSTOMERS],
                             t[RATES])
    sched = R.term_schedule(R.billable_lines(keyed))
    return sched.select("transaction_key", "transaction_id", "transaction_line_id", "rounded_legacy_terms_months",
                        "no_of_splits", "split_index")


def split_from(billable: DataFrame, t: Tables) -> DataFrame:
    return R.anniversary_split(billable, t[ACCOUNTS])


def anniversary_split(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return split_from(R.billable_lines(billings(t)), t)


def account_quarter_arb(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.account_quarter_arb(R.anniversary_split(R.billable_lines(billings(t))), t[ACCOUNTS])


def staged_arb(billable: DataFrame, t: Tables) -> DataFrame:
    """ARB per account and quarter, written once.

    The grid needs the earliest quarter before the rolling sum is planned, and
    reading it from the staged table spares a second run of the whole billing chain.
    """
    return stage(R.account_quarter_arb(R.anniversary_split(billable), t[ACCOUNTS]), run_dir(t.spark, "account_quarter_arb"))


def arr_from(billable: DataFrame, t: Tables, as_of: dt.date) -> DataFrame:
    """Account ARR from billable lines: split, sum per account and quarter, roll four quarters."""
    return R.account_arr(staged_arb(billable, t), t[ACCOUNTS], as_of)


def account_totals(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ARR per account id and quarter, once each and without account attributes."""
    t = _t(spark, base)
    return R.arr_grid(staged_arb(all_billable(t), t), as_of)


def account_arr(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return arr_from(all_billable(t), t, as_of)


def arr_from_raw_lines(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """End to end from raw lines to account ARR, all quarters in one plan."""
    return account_arr(spark, base, as_of)


def classify_from(billable: DataFrame, t: Tables, as_of: dt.date, arr: DataFrame | None = None) -> DataFrame:
    cal = FiscalCalendar()
    spine = C.date_spine(t.spark, cal)
    prior = C.prior_year_quarters(C.quarter_dimension(spine, cal), cal, as_of)
    arr = arr_from(billable, t, as_of) if arr is None else arr
    return R.classify_new_existing(billable, arr, prior, t[ACCOUNTS])


def classify_new_existing(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    billable = _staged_billable(t)
    return classify_from(billable, t, as_of)


def _staged_billable(t: Tables) -> DataFrame:
    """Billable lines written once and read back, since ARR and classification both read them."""
    return stage(all_billable(t), run_dir(t.spark, "billable_lines"))


def arr_in_reporting_currency(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                              unconverted: str | None = None) -> DataFrame:
    """Account ARR in US dollars, each billing line converted at the exchange rate of its transaction date.

    Billable lines without a currency or a rate can't be counted. They are written
    to the folder ``unconverted``, by default a new one, for somebody to complete.
    """
    t = _t(spark, base)
    lines = R.enrich_lines(t[LINES], t[HEADERS], t[OPPORTUNITIES], t[ITEMS], t[LEDGER], t[END_CUSTOMERS], None, None)
    rates = X.transaction_rates(t[HEADERS], t[CURRENCIES], t[EXCHANGE_RATES])
    billable = R.billable_lines(R.price_lines(X.convert_lines(lines, rates), t[RATES]))
    billable = stage(billable.select("transaction_key", "transaction_line_id", "trandate", "currency", "exchange_rate", "amount_foreign",
                                     *R.ARR_COLUMNS), run_dir(spark, "converted_lines"))
    (billable.filter("exchange_rate IS NULL")
     .select("transaction_key", "transaction_line_id", "trandate", "currency", "amount_foreign", "opp_account_id")
     .write.mode("overwrite").parquet(unconverted or run_dir(spark, "unconverted_lines")))
    arr = R.arr_grid(staged_arb(billable.filter("exchange_rate IS NOT NULL"), t), as_of)
    return arr.select("account_id", "fiscal_quarter", "arb_amount", "arr_amount")


def quarter_close_refresh(spark: SparkSession, base: str, fact_path: str, as_of: dt.date,
                          publish: str | None = None) -> DataFrame:
    """Quarter close: load the last closed quarter, then rebuild split, ARR and New/Existing.

    The results are computed from the whole stored fact and published as
    tables under ``publish`` (replaced whole, so a rerun changes nothing);
    the ARR table is returned read back.
    """
    cal = FiscalCalendar()
    last_closed_end = C.cal_quarter_start(cal, as_of) - dt.timedelta(days=1)
    load_quarter(spark, base, fact_path, last_closed_end)
    t = _t(spark, base)
    fact = fact_table(spark, fact_path).read()
    billable = stage(R.billable_lines(fact), run_dir(spark, "billable_lines"))
    publish = publish or run_dir(spark, "quarter_close")
    split = stage(split_from(billable, t), f"{publish}/anniversary_split")
    arr = stage(R.account_arr(R.account_quarter_arb(split), t[ACCOUNTS], as_of), f"{publish}/account_arr")
    stage(classify_from(billable, t, as_of, arr), f"{publish}/new_existing")
    return arr


# -- reports -----------------------------------------------------------------

def billings_by_quarter_family(spark: SparkSession, base: str) -> DataFrame:
    return R.billings_by_quarter_family(billings(_t(spark, base)))


def _arr(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    t = _t(spark, base)
    return arr_from(all_billable(t), t, as_of)


def top_accounts_by_arr(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.top_accounts_by_arr(_arr(spark, base, as_of))


def arr_quantiles_by_segment(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.arr_quantiles_by_segment(_arr(spark, base, as_of))


def arr_by_segment_geo(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.arr_by_segment_geo(_arr(spark, base, as_of))


def arr_movements(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.arr_movements(_arr(spark, base, as_of))


def arr_waterfall(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Opening ARR, new, expansion, contraction, churn and closing ARR per fiscal quarter."""
    return R.arr_waterfall(arr_movements(spark, base, as_of))


def net_revenue_retention(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Net and gross ARR retention of last year's paying accounts, per fiscal quarter and segment."""
    return R.net_revenue_retention(_arr(spark, base, as_of))


def new_existing_billings_by_quarter(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.new_existing_by_quarter(classify_new_existing(spark, base, as_of))


def rate_map_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return R.rate_map_overlaps(_t(spark, base)[RATES])


def billing_line_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return R.billing_line_key_collisions(_t(spark, base)[LINES])


def unresolved_opportunity_refs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.unresolved_opportunity_refs(t[HEADERS], t[OPPORTUNITIES])
