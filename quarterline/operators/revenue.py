"""Recurring revenue: billing lines to annualised billings, anniversaries and ARR.

The chain is

    lines + headers + dimensions -> quarterly billings fact (one row per line)
      -> billable lines -> anniversary split (one row per contract year)
      -> ARB per account and quarter -> ARR on a dense account x quarter grid
      -> New / Existing flag per billable line.

Plan shape, with scale in mind:

* Headers are resolved and enriched (opportunity, end customer) before they
  meet the lines, so the largest table is shuffled once, on
  ``transaction_key``. The one very large invoice is a skewed key of that join;
  adaptive execution splits its partition (the header side holds one row).
* Items, ledger accounts and bundle rates are fixed-size dimensions joined by
  size-checked broadcasts. Fiscal periods are column expressions of the
  transaction date, never a calendar join.
* ARR aggregates first (account x quarter), then builds the grid and runs one
  sliding four-quarter window per account, so the window never sees line rows.

All money is decimal; products and quotients are typed so that they are exact
and rounded once, half away from zero, at fifteen decimals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.decimals import MONEY, scaled_money
from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators.joins import broadcast_checked

# Default load range of the billings fact.
DEFAULT_START = dt.date(2019, 8, 1)
DEFAULT_END = dt.date(2026, 12, 31)


@dataclass(frozen=True)
class RecurringRules:
    """Which product families and subtypes count as recurring, and which are bundles."""

    # Families never recurring.
    excluded_families: tuple[str, ...] = ("Hardware", "Pay Per Use", "Software", "Adjustment")
    # Professional services recur only for this subtype.
    services_family: str = "Professional Services"
    services_recurring_subtype: str = "TAM"
    # Support lines of this subtype are hardware support, not recurring.
    support_family: str = "Support"
    support_excluded_subtype: str = "HW Support"
    # Subtypes whose amount is split by the bundle software share.
    bundle_subtypes: tuple[str, ...] = ("Support", "HW Support - Bundle")
    # Transaction types that count toward recurring revenue.
    billable_types: tuple[str, ...] = ("Invoice", "Credit Memo")
    # Width of a short CRM opportunity id.
    short_id_width: int = 15


RULES = RecurringRules()

# Columns of the billings fact, in stored order.
CONTEXT_COLUMNS = [
    "trans_crm_opportunity", "end_user_name", "opp_account_id", "opportunity_id", "opp_type",
    "opportunity_name", "transaction_type", "po_number", "trandate", "tranid", "transaction_id",
    "transaction_line_id", "item_key", "product_key", "item_id", "crm_product_id", "subtype",
    "type_name", "saas_product_family", "item_full_name", "item_sales_description",
    "primary_use_case", "secondary_use_cases", "product_family", "product_family_subtype_name",
    "product_category", "sub_renewal", "supposed_to_be_sub_renewal", "chart_of_account_full_name",
    "chart_of_accounts_type_name", "legacy_term_start_date", "legacy_term_end_date", "amount_foreign",
]
QUARTER_COLUMNS = ["fiscal_year", "fiscal_quarter", "fiscal_quarter_start_date", "fiscal_quarter_end_date"]
FACT_COLUMNS = QUARTER_COLUMNS + CONTEXT_COLUMNS + [
    "arb_flag", "rounded_legacy_terms_months", "rounded_legacy_terms_quarters", "amount_change",
    "sw_percent", "new_sw_support", "new_amount", "multi_year", "arb_amount",
]
# Types of the stored fact, which an empty one can't tell by itself.
FACT_SCHEMA = (
    "fiscal_year string, fiscal_quarter string, fiscal_quarter_start_date date, fiscal_quarter_end_date date, "
    "trans_crm_opportunity string, end_user_name string, opp_account_id string, opportunity_id string, "
    "opp_type string, opportunity_name string, transaction_type string, po_number string, trandate date, "
    "tranid string, transaction_id bigint, transaction_line_id bigint, item_key bigint, product_key bigint, "
    "item_id string, crm_product_id string, subtype string, type_name string, saas_product_family string, "
    "item_full_name string, item_sales_description string, primary_use_case string, "
    "secondary_use_cases string, product_family string, product_family_subtype_name string, "
    "product_category string, sub_renewal string, supposed_to_be_sub_renewal string, "
    "chart_of_account_full_name string, chart_of_accounts_type_name string, legacy_term_start_date date, "
    "legacy_term_end_date date, amount_foreign decimal(30,15), arb_flag string, "
    "rounded_legacy_terms_months int, rounded_legacy_terms_quarters int, amount_change string, "
    "sw_percent decimal(30,15), new_sw_support decimal(30,15), new_amount decimal(30,15), multi_year string, "
    "arb_amount decimal(30,15)")
ACCOUNT_ATTRIBUTES = ["name", "industry", "industry_new", "account_geo", "account_segment"]


# ---------------------------------------------------------------------------
# Headers and the star join
# ---------------------------------------------------------------------------

def resolve_short_ids(headers: DataFrame, opportunities: DataFrame, rules: RecurringRules = RULES) -> DataFrame:
    """Add ``opportunity_id``: short (15-character) references resolved to full ids.

    A reference whose trimmed length is the short width is replaced by every
    opportunity id whose prefix equals it exactly as stored (NULL when none);
    anything else passes through. ``trans_crm_opportunity`` keeps the stored
    reference. Only short references enter the join, so the NULL and empty
    references, which are common, never pile up on one shuffle partition.
    """
    w = rules.short_id_width
    ref = F.col("crm_opportunity")
    is_short = F.coalesce(F.length(F.trim(ref)) == w, F.lit(False))
    h = headers.withColumn("trans_crm_opportunity", ref)
    prefixes = opportunities.select(
        F.substring("opportunity_id", 1, w).alias("_prefix"), F.col("opportunity_id"))
    short = (h.filter(is_short)
             .join(prefixes, F.col("crm_opportunity") == F.col("_prefix"), "left")
             .drop("_prefix"))
    other = h.filter(~is_short).withColumn("opportunity_id", ref)
    return short.unionByName(other)


def enrich_headers(headers: DataFrame, opportunities: DataFrame, end_customers: DataFrame,
                   start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END,
                   rules: RecurringRules = RULES) -> DataFrame:
    """Headers dated in ``[start, end]`` with resolved opportunity and end customer; None leaves a side open.

    Runs on headers, which are far fewer than lines, so the opportunity and
    end-customer joins never touch line rows.
    """
    if start:
        headers = headers.filter(F.col("trandate") >= F.lit(start))
    if end:
        headers = headers.filter(F.col("trandate") <= F.lit(end))
    h = headers.filter("trandate IS NOT NULL").select(
        "transaction_key", "tranid", "transaction_type", "crm_opportunity", "end_user_key", "trandate")
    h = resolve_short_ids(h, opportunities, rules)
    opp = opportunities.select(
        "opportunity_id",
        F.col("account_id").alias("opp_account_id"), F.col("type").alias("opp_type"),
        "opportunity_name", "po_number", "primary_use_case", "secondary_use_cases",
        "sub_renewal", "supposed_to_be_sub_renewal")
    cust = end_customers.select(F.col("customer_key").alias("end_user_key"),
                                F.col("company_name").alias("end_user_name"))
    return (h.join(opp, "opportunity_id", "left")
            .join(broadcast_checked(cust), "end_user_key", "left")
            .drop("crm_opportunity", "end_user_key"))


def item_dimension(items: DataFrame) -> DataFrame:
    """Item attributes under the names the fact uses."""
    return items.select(
        "item_key", "product_key", "item_id", "crm_product_id", "subtype", "type_name",
        "saas_product_family", F.col("full_name").alias("item_full_name"),
        F.col("sales_description").alias("item_sales_description"),
        "product_family", "product_family_subtype_name", "product_category")


def ledger_dimension(ledger: DataFrame) -> DataFrame:
    return ledger.select("chart_of_accounts_key", "chart_of_account_full_name",
                         F.col("type_name").alias("chart_of_accounts_type_name"))


def enrich_lines(lines: DataFrame, headers: DataFrame, opportunities: DataFrame, items: DataFrame,
                 ledger: DataFrame, end_customers: DataFrame,
                 start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END,
                 rules: RecurringRules = RULES) -> DataFrame:
    """Every line whose header is dated in ``[start, end]``, with its context columns.

    Lines without such a header drop out (inner join); unmatched dimension
    keys give NULLs. Repeated lines stay repeated.
    """
    hdr = enrich_headers(headers, opportunities, end_customers, start, end, rules)
    ln = lines.select("transaction_key", "transaction_id", "transaction_line_id",
                      "chart_of_accounts_key", "item_key", "legacy_term_start_date",
                      "legacy_term_end_date", "amount_foreign")
    joined = (ln.join(hdr, "transaction_key", "inner")
              .join(broadcast_checked(ledger_dimension(ledger)), "chart_of_accounts_key", "left")
              .join(broadcast_checked(item_dimension(items)), "item_key", "left"))
    return joined.select(*CONTEXT_COLUMNS, "transaction_key")


def effective_lookup(df: DataFrame, rates: DataFrame, key: str = "item_full_name",
                     date: str = "trandate") -> DataFrame:
    """Add ``rate``, ``rate_start_date`` and ``rate_end_date`` valid on ``date``.

    A rate matches on exact name and a closed range holding the date; a row
    with no match is kept once with NULLs, and overlapping ranges multiply
    rows. The rate map is small and fixed, so it is a size-checked broadcast
    hash join on the name with the range as a residual condition.
    """
    r = rates.select(F.col("full_name").alias("_rate_name"), F.col("sw_share").alias("rate"),
                     F.col("start_date").alias("rate_start_date"),
                     F.col("end_date").alias("rate_end_date"))
    cond = ((F.col(key) == F.col("_rate_name"))
            & (F.col(date) >= F.col("rate_start_date")) & (F.col(date) <= F.col("rate_end_date")))
    return df.join(broadcast_checked(r), cond, "left").drop("_rate_name")


# ---------------------------------------------------------------------------
# Line-level rules
# ---------------------------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def recurring_flag_expr(family: Column | None = None, subtype: Column | None = None,
                        rules: RecurringRules = RULES) -> Column:
    """'Y' for a recurring product family and subtype, else 'N'. Exact comparisons."""
    fam = F.col("product_family") if family is None else family
    sub = F.col("product_family_subtype_name") if subtype is None else subtype
    not_recurring = (
        _blank(fam) | _blank(sub)
        | fam.isin(*rules.excluded_families)
        | ((fam == rules.services_family) & (sub != rules.services_recurring_subtype))
        | ((fam == rules.support_family) & (sub == rules.support_excluded_subtype)))
    return F.when(not_recurring, "N").otherwise("Y")


def recurring_flag(df: DataFrame, rules: RecurringRules = RULES) -> DataFrame:
    return df.withColumn("arb_flag", recurring_flag_expr(rules=rules))


def term_months(start: Column | str = "legacy_term_start_date", end: Column | str = "legacy_term_end_date") -> Column:
    """Unrounded months between two dates, with a day fraction over 31 days."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.months_between(e, s, False)


def contract_term(df: DataFrame) -> DataFrame:
    """Rounded term months and quarters, and the multi-year flag."""
    m = term_months()
    months = F.round(m, 0).cast("int")
    return df.withColumns({
        "rounded_legacy_terms_months": months,
        "rounded_legacy_terms_quarters": F.round(m / 3, 0).cast("int"),
        "multi_year": F.when(months > 12, "Yes").otherwise("No"),
    })


def allocate_bundle(df: DataFrame, rules: RecurringRules = RULES) -> DataFrame:
    """Bundle lines take their software share; other lines keep their amount."""
    bundle = F.coalesce(F.col("product_family_subtype_name").isin(*rules.bundle_subtypes), F.lit(False))
    amount = F.col("amount_foreign").cast(MONEY)
    rate = F.col("rate").cast(MONEY)
    one = F.lit(1).cast(MONEY)
    return df.withColumns({
        "amount_change": F.when(bundle, "Yes").otherwise("No"),
        "sw_percent": F.coalesce(rate, one),
        "new_sw_support": F.when(bundle, rate).otherwise(one),
        "new_amount": F.when(bundle, scaled_money(amount, rate)).otherwise(amount),
    })


def annualize(df: DataFrame, rules: RecurringRules = RULES) -> DataFrame:
    """``arb_amount``: terms over 12 months scaled to one year; shorter terms kept whole."""
    subtype = F.col("product_family_subtype_name")
    bundle = subtype.isin(*rules.bundle_subtypes)
    m = F.col("rounded_legacy_terms_months")
    scaled_bundle = scaled_money(F.col("amount_foreign"), F.col("rate"), 12, m)
    scaled_other = scaled_money(F.col("amount_foreign"), times=12, over=m)
    arb = (F.when(subtype.isNull(), F.lit(None).cast(MONEY))
           .when(m > 12, F.when(bundle, scaled_bundle).otherwise(scaled_other))
           .otherwise(F.col("new_amount")))
    return df.withColumn("arb_amount", arb.cast(MONEY))


def fiscal_quarter_columns(cal: FiscalCalendar, date: Column) -> dict[str, Column]:
    """The four fiscal quarter columns of the quarter holding ``date``."""
    return {
        "fiscal_year": cal.fiscal_year_label(date),
        "fiscal_quarter": cal.fiscal_quarter_label(date),
        "fiscal_quarter_start_date": cal.quarter_start(date),
        "fiscal_quarter_end_date": cal.quarter_end(date),
    }


def price_lines(enriched: DataFrame, rates: DataFrame, cal: FiscalCalendar | None = None,
                rules: RecurringRules = RULES) -> DataFrame:
    """Fiscal quarter, recurring flag, term, bundle allocation and ARB of enriched lines."""
    cal = cal or FiscalCalendar()
    df = effective_lookup(enriched, rates)
    df = df.withColumns(fiscal_quarter_columns(cal, F.col("trandate")))
    df = contract_term(recurring_flag(df, rules))
    df = annualize(allocate_bundle(df, rules), rules)
    return df


def quarterly_billings(lines: DataFrame, headers: DataFrame, opportunities: DataFrame, items: DataFrame,
                       ledger: DataFrame, end_customers: DataFrame, rates: DataFrame,
                       start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END,
                       cal: FiscalCalendar | None = None, rules: RecurringRules = RULES) -> DataFrame:
    """The billings fact over every quarter in ``[start, end]`` in one pass (46 columns)."""
    return keyed_billings(lines, headers, opportunities, items, ledger, end_customers, rates, start, end, cal,
                          rules).select(*FACT_COLUMNS)


def keyed_billings(lines: DataFrame, headers: DataFrame, opportunities: DataFrame, items: DataFrame,
                   ledger: DataFrame, end_customers: DataFrame, rates: DataFrame,
                   start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END,
                   cal: FiscalCalendar | None = None, rules: RecurringRules = RULES) -> DataFrame:
    """The billings fact plus the ``transaction_key`` of each line's header."""
    enriched = enrich_lines(lines, headers, opportunities, items, ledger, end_customers, start, end, rules)
    return price_lines(enriched, rates, cal, rules).select("transaction_key", *FACT_COLUMNS)


def billable_lines(billings: DataFrame, rules: RecurringRules = RULES) -> DataFrame:
    """Recurring invoices and credit memos with a ledger account and an opportunity reference."""
    return billings.filter(
        (F.col("arb_flag") == "Y")
        & F.col("transaction_type").isin(*rules.billable_types)
        & ~_blank(F.col("chart_of_account_full_name"))
        & ~_blank(F.col("trans_crm_opportunity")))


# ---------------------------------------------------------------------------
# Anniversaries and ARR
# ---------------------------------------------------------------------------

# Columns that every contract year of a line repeats.
SPLIT_COLUMNS = [
    "transaction_id", "transaction_line_id", "po_number", "trandate", "transaction_type",
    "trans_crm_opportunity", "opp_account_id",
    "item_key", "product_key", "item_id", "crm_product_id", "subtype", "type_name",
    "saas_product_family", "item_full_name", "item_sales_description", "primary_use_case",
    "secondary_use_cases", "product_family", "product_family_subtype_name", "product_category",
    "sub_renewal", "supposed_to_be_sub_renewal", "legacy_term_start_date", "legacy_term_end_date",
    "amount_foreign", "rounded_legacy_terms_months", "rounded_legacy_terms_quarters",
    "sw_percent", "new_amount", "multi_year", "no_of_splits",
]
# What ARR needs to know of a billable line.
ARR_COLUMNS = [*QUARTER_COLUMNS, "opp_account_id", "rounded_legacy_terms_months", "new_amount", "arb_amount"]


def term_schedule(lines: DataFrame, max_months: int | None = 100) -> DataFrame:
    """One row per contract year: ``split_index`` 1..n with n = ceil(months / 12).

    A NULL term counts as one month. A term below one month, or above
    ``max_months``, gives one row with a NULL ``no_of_splits``. Each input row
    is expanded on its own, so repeated lines never run on into extra years.
    """
    m = F.coalesce(F.col("rounded_legacy_terms_months"), F.lit(1))
    in_range = m >= 1 if max_months is None else m.between(1, max_months)
    n = F.when(in_range, F.ceil(m / 12).cast("int"))
    return (lines.withColumn("no_of_splits", n)
            .withColumn("split_index", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("no_of_splits"), F.lit(1))))))


def anniversary_split(billable: DataFrame, accounts: DataFrame | None = None, cal: FiscalCalendar | None = None,
                      max_months: int | None = 100) -> DataFrame:
    """Spread each billable line's ARB over its contract years (47 columns).

    Year k moves the transaction quarter k - 1 fiscal years forward. Every year
    carries the line's ARB except that a final part-year after year 1 carries
    what is left of ``new_amount``. Columns that only describe the line may be
    missing from ``billable``. Account attributes come from a left join
    (duplicate account rows multiply, as they do downstream); without ``accounts``
    there are none.
    """
    cal = cal or FiscalCalendar()
    sched = term_schedule(billable, max_months)
    k = F.col("split_index")
    n = F.col("no_of_splits")
    m = F.col("rounded_legacy_terms_months")
    arb = F.col("arb_amount")
    years = ((k - 1) * 12).cast("int")
    shifted_start = F.add_months(F.col("fiscal_quarter_start_date"), years)
    rest = (F.col("new_amount") - arb * (k - 1).cast("decimal(3,0)")).cast(MONEY)
    split_arb = (F.when(m.isNull() | (m <= 12) | (m % 12 == 0) | (k < n), arb)
                 .when((m > 12) & (k == n) & (n > 1), rest))
    flag = F.when(m.isNull() | (m <= 12) | (k == 1), "Year 1").otherwise("Anniversary")
    df = sched.select(
        F.col("fiscal_year").alias("fiscal_year_transaction"),
        F.col("fiscal_quarter").alias("fiscal_quarter_transaction"),
        F.col("fiscal_quarter_start_date").alias("fiscal_quarter_start_date_transaction"),
        F.col("fiscal_quarter_end_date").alias("fiscal_quarter_end_date_transaction"),
        cal.fiscal_year_label(shifted_start).alias("fiscal_year"),
        cal.fiscal_quarter_label(shifted_start).alias("fiscal_quarter"),
        shifted_start.alias("fiscal_quarter_start_date"),
        F.add_months(F.col("fiscal_quarter_end_date"), years).alias("fiscal_quarter_end_date"),
        *[c for c in SPLIT_COLUMNS if c in sched.columns],
        split_arb.cast(MONEY).alias("arb_amount"), flag.alias("anniversary_flag"))
    if accounts is None:
        return df
    acct = accounts.select(F.col("account_id").alias("opp_account_id"), *ACCOUNT_ATTRIBUTES)
    out = df.join(acct, "opp_account_id", "left")
    cols = df.columns
    pos = cols.index("opp_account_id") + 1
    return out.select(*cols[:pos], *ACCOUNT_ATTRIBUTES, *cols[pos:])


def account_quarter_arb(split: DataFrame, accounts: DataFrame | None = None,
                        cal: FiscalCalendar | None = None) -> DataFrame:
    """Sum of split ARB per account (NULL its own group) and shifted fiscal quarter.

    With ``accounts``, ``split`` comes without account attributes. The lines are
    summed first, before they are shuffled, and only the sums are joined with the
    accounts, so an account with very many lines costs no more than any other. An
    account that appears twice counts twice, as if its lines had been joined.
    """
    cal = cal or FiscalCalendar()

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("account_id", "fiscal_quarter").agg(
            F.min("fiscal_quarter_start_date").alias("fiscal_quarter_start_date"),
            F.min("fiscal_quarter_end_date").alias("fiscal_quarter_end_date"),
            F.sum("arb_amount").alias("arb_amount"))

    sums = summed(split.withColumnRenamed("opp_account_id", "account_id"))
    if accounts is not None:
        sums = summed(sums.join(accounts.select("account_id"), "account_id", "left"))
    return (sums.withColumn("fiscal_year", cal.fiscal_year_label(F.col("fiscal_quarter_start_date")))
            .withColumn("arb_amount", F.col("arb_amount").cast("decimal(38,15)"))
            .select("account_id", "fiscal_year", "fiscal_quarter", "fiscal_quarter_start_date",
                    "fiscal_quarter_end_date", "arb_amount"))


def current_quarter_index(cal: FiscalCalendar, as_of: dt.date) -> int:
    """Index of the fiscal quarter holding ``as_of - 1 day``."""
    return cal.quarter_index_of(as_of - dt.timedelta(days=1))


def arr_grid(arb: DataFrame, as_of: dt.date, cal: FiscalCalendar | None = None, n: int = 4) -> DataFrame:
    """ARR per account id and quarter on a dense grid, from the earliest quarter to the current one.

    ``arr_amount`` is minus the sum of ARB over the quarter and the ``n - 1``
    before it (0 when all are missing). The grid is built per account with
    ``sequence`` over quarter numbers, which needs only the earliest quarter
    as a scalar; one sliding window per account then sums the quarters.
    """
    cal = cal or FiscalCalendar()
    current = current_quarter_index(cal, as_of)
    arb_q = arb.withColumn("_q", cal.quarter_index(F.col("fiscal_quarter_start_date")))
    first = arb_q.agg(F.min("_q")).first()[0]
    if first is None or first > current:
        first = current + 1
    grid = (arb_q.select("account_id").distinct()
            .withColumn("_q", F.explode(F.sequence(F.lit(first), F.lit(current))))
            if first <= current else arb_q.select("account_id", "_q").limit(0))
    cells = grid.join(arb_q.select("account_id", "_q", "arb_amount"), ["account_id", "_q"], "left")
    w = Window.partitionBy("account_id").orderBy("_q").rangeBetween(-(n - 1), 0)
    start = cal.quarter_index_start(F.col("_q"))
    return cells.select(
        "account_id",
        cal.fiscal_year_label(start).alias("fiscal_year"),
        cal.fiscal_quarter_label(start).alias("fiscal_quarter"),
        F.greatest(start, cal.start_lit).alias("fiscal_quarter_start_date"),
        F.least(cal.quarter_index_end(F.col("_q")), cal.end_lit).alias("fiscal_quarter_end_date"),
        F.col("arb_amount").cast("decimal(38,15)").alias("arb_amount"),
        (-F.coalesce(F.sum("arb_amount").over(w), F.lit(0).cast("decimal(38,15)"))).cast("decimal(38,15)").alias("arr_amount"))


def account_arr(arb: DataFrame, accounts: DataFrame, as_of: dt.date, cal: FiscalCalendar | None = None,
                n: int = 4) -> DataFrame:
    """``arr_grid`` with the attributes of every record of the account."""
    out = arr_grid(arb, as_of, cal, n).join(accounts.select("account_id", *ACCOUNT_ATTRIBUTES), "account_id", "left")
    return out.select("account_id", *ACCOUNT_ATTRIBUTES, "fiscal_year", "fiscal_quarter",
                      "fiscal_quarter_start_date", "fiscal_quarter_end_date", "arb_amount", "arr_amount")


def classify_new_existing(billable: DataFrame, arr: DataFrame, prior_quarters: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """Flag each unsplit billable line New or Existing (49 columns).

    Existing when the account had positive ARR in the same quarter a year
    earlier. ``prior_quarters`` pairs quarters with their prior-year quarter
    (at most a few hundred rows, broadcast after a size check). An Existing
    line repeats once per matching ARR row, as the ARR table holds a row per
    account record.
    """
    pq = prior_quarters.select(
        "fiscal_quarter",
        F.col("prior_fiscal_quarter").alias("prev_yr_fiscal_quarter"),
        F.col("prior_fiscal_quarter_start_date").alias("prev_yr_fiscal_quarter_start_date"),
        F.col("prior_fiscal_quarter_end_date").alias("prev_yr_fiscal_quarter_end_date"))
    lines = billable.join(broadcast_checked(pq), "fiscal_quarter", "left")
    positive = (arr.filter(F.col("arr_amount") > 0)
                .select(F.col("account_id").alias("_arr_account"),
                        F.col("fiscal_quarter").alias("_arr_quarter"),
                        F.lit(True).alias("_existing")))
    cond = ((F.col("opp_account_id") == F.col("_arr_account"))
            & (F.col("prev_yr_fiscal_quarter") == F.col("_arr_quarter")))
    flagged = lines.join(positive, cond, "left").withColumn(
        "new_account_flag", F.when(F.col("_existing"), "Existing").otherwise("New"))
    acct = accounts.select(F.col("account_id").alias("opp_account_id"), *ACCOUNT_ATTRIBUTES)
    out = flagged.join(acct, "opp_account_id", "left")
    return out.select(
        *QUARTER_COLUMNS, "trans_crm_opportunity", "end_user_name", "opp_account_id", *ACCOUNT_ATTRIBUTES,
        "opportunity_id", "opp_type", "opportunity_name", "transaction_type", "po_number", "trandate",
        "tranid", "transaction_id", "transaction_line_id", "item_full_name", "item_sales_description",
        "primary_use_case", "secondary_use_cases", "product_family", "product_family_subtype_name",
        "product_category", "sub_renewal", "supposed_to_be_sub_renewal", "chart_of_account_full_name",
        "chart_of_accounts_type_name", "legacy_term_start_date", "legacy_term_end_date", "amount_foreign",
        "arb_flag", "rounded_legacy_terms_months", "rounded_legacy_terms_quarters", "amount_change",
        "sw_percent", "new_sw_support", "new_amount", "multi_year", "arb_amount",
        "prev_yr_fiscal_quarter", "prev_yr_fiscal_quarter_start_date", "prev_yr_fiscal_quarter_end_date",
        "new_account_flag")


# ---------------------------------------------------------------------------
# Reports over the fact and ARR
# ---------------------------------------------------------------------------

def billings_by_quarter_family(billings: DataFrame) -> DataFrame:
    """Billed, allocated and annualised amounts per quarter, product family and flag."""
    return (billings.groupBy("fiscal_quarter", "product_family", "arb_flag")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount_foreign").alias("amount_foreign"),
                 F.sum("new_amount").alias("new_amount"),
                 F.sum("arb_amount").alias("arb_amount")))


def new_existing_by_quarter(classified: DataFrame) -> DataFrame:
    """Lines, accounts and amounts of New and Existing business per quarter."""
    return (classified.groupBy("fiscal_quarter", "new_account_flag")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("opp_account_id").alias("accounts"),
                 F.sum("arb_amount").alias("arb_amount"),
                 F.sum("amount_foreign").alias("amount_foreign")))


def _arr_accounts(arr: DataFrame) -> DataFrame:
    """One row per (account, quarter) with its ARR, NULL account left out."""
    return (arr.filter(F.col("account_id").isNotNull())
            .select("account_id", "fiscal_quarter", "fiscal_quarter_start_date", "arr_amount")
            .distinct())


def top_accounts_by_arr(arr: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest ARR per quarter; only rows equal in every column count once.

    ``row_number() <= k`` lets Spark cut each quarter to its top rows on the
    map side (a window group limit) before the quarter's rows are shuffled.
    """
    rows = arr.filter(F.col("account_id").isNotNull()).distinct()
    w = Window.partitionBy("fiscal_quarter").orderBy(
        F.col("arr_amount").desc(), F.col("account_id").asc(), F.col("name").asc_nulls_first())
    return (rows.withColumn("arr_rank", F.row_number().over(w))
            .filter(F.col("arr_rank") <= k)
            .select("fiscal_quarter", "arr_rank", "account_id", "name", "arr_amount"))


def arr_quantiles_by_segment(arr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive ARR per quarter and segment.

    ``percentile_approx`` is a mergeable sketch, so it aggregates partially on
    the map side; ``accuracy`` bounds the rank error at 1 / accuracy. It works on
    doubles, so its value is taken as a bound: the result is the smallest ARR of
    the group that, as a double, reaches it.
    """
    rows = arr.filter(F.col("arr_amount") > 0).distinct()
    group = ["fiscal_quarter", "account_segment"]
    bounds = (rows.groupBy(group).agg(F.percentile_approx(F.col("arr_amount").cast("double"), [0.5, 0.9], accuracy).alias("_p"))
              .select(F.col("fiscal_quarter").alias("_quarter"), F.col("account_segment").alias("_segment"), "_p"))
    same = F.col("fiscal_quarter").eqNullSafe(F.col("_quarter")) & F.col("account_segment").eqNullSafe(F.col("_segment"))

    def reaching(i: int) -> Column:
        return F.min(F.when(F.col("arr_amount").cast("double") >= F.col("_p")[i], F.col("arr_amount"))).cast("decimal(38,15)")

    return (rows.join(bounds, same).groupBy(group)
            .agg(F.count(F.lit(1)).alias("accounts"), reaching(0).alias("p50"), reaching(1).alias("p90")))


def arr_by_segment_geo(arr: DataFrame) -> DataFrame:
    """Total ARR and accounts with positive ARR per quarter, segment and geography."""
    return (arr.groupBy("fiscal_quarter", "account_segment", "account_geo")
            .agg(F.sum("arr_amount").alias("arr_amount"),
                 F.countDistinct(F.when(F.col("arr_amount") > 0, F.col("account_id"))).alias("accounts_with_arr")))


def arr_movements(arr: DataFrame) -> DataFrame:
    """Quarter-over-quarter ARR movement per account: new, expansion, contraction, churn, flat."""
    rows = _arr_accounts(arr).select("account_id", "fiscal_quarter", "fiscal_quarter_start_date", "arr_amount")
    w = Window.partitionBy("account_id").orderBy("fiscal_quarter_start_date")
    prior = F.lag("arr_amount").over(w)
    rows = rows.withColumn("prior_arr", prior).filter(F.col("prior_arr").isNotNull())
    cur, prev = F.col("arr_amount"), F.col("prior_arr")
    # decimal(38,15) - decimal(38,15) would be typed decimal(38,14) and rounded;
    # operands narrowed to 37 digits keep the difference exact at 15 places
    change = (cur.cast("decimal(37,15)") - prev.cast("decimal(37,15)")).cast("decimal(38,15)")
    movement = (F.when((prev <= 0) & (cur > 0), "new")
                .when((cur <= 0) & (prev > 0), "churn")
                .when((prev > 0) & (cur > 0) & (change > 0), "expansion")
                .when((prev > 0) & (cur > 0) & (change < 0), "contraction")
                .otherwise("flat"))
    return rows.select("account_id", "fiscal_quarter", F.col("prior_arr").cast("decimal(38,15)").alias("prior_arr"),
                       "arr_amount", change.alias("change"), movement.alias("movement"))


def arr_waterfall(movements: DataFrame) -> DataFrame:
    """The ARR bridge per fiscal quarter, summed over accounts.

    Only positive ARR counts as live: opening and closing ARR sum
    ``max(arr, 0)`` over accounts, and each account moves the total by
    ``max(arr, 0) - max(prior, 0)``, booked as new, expansion, contraction or
    churn by its movement. So ``opening + new + expansion + contraction +
    churned = closing`` holds for every quarter. One grouped aggregation with
    map-side partial sums, so a quarter with many accounts is no hot group.
    """
    money = "decimal(38,15)"
    zero = F.lit(0).cast(money)
    cur, prev, change, kind = F.col("arr_amount"), F.col("prior_arr"), F.col("change"), F.col("movement")

    def booked(name: str, amount: Column) -> Column:
        return F.sum(F.when(kind == name, amount).otherwise(zero)).cast(money)

    return (movements.groupBy("fiscal_quarter")
            .agg(F.sum(F.greatest(prev, zero)).cast(money).alias("opening_arr"),
                 booked("new", cur).alias("new_arr"),
                 booked("expansion", change).alias("expansion_arr"),
                 booked("contraction", change).alias("contraction_arr"),
                 booked("churn", -prev).alias("churned_arr"),
                 F.sum(F.greatest(cur, zero)).cast(money).alias("closing_arr"),
                 F.count(F.when(kind == "new", True)).alias("new_accounts"),
                 F.count(F.when(kind == "churn", True)).alias("churned_accounts"),
                 F.count(F.when(cur > 0, True)).alias("live_accounts")))


def net_revenue_retention(arr: DataFrame, years: int = 1) -> DataFrame:
    """Net and gross ARR retention per fiscal quarter and account segment.

    The cohort of a quarter is the accounts with positive ARR ``4 * years``
    quarters earlier. Net retention is their ARR now (negative counted as
    0) over their ARR then; gross retention caps each account at its ARR
    then, so expansion does not hide churn. The earlier ARR comes from a
    ``lag`` over the account's dense quarter grid, so no join is needed, and
    each account's window holds only its own quarters.
    """
    money = "decimal(38,15)"
    zero = F.lit(0).cast(money)
    rows = (arr.filter(F.col("account_id").isNotNull())
            .select("account_id", "account_segment", "fiscal_quarter", "fiscal_quarter_start_date", "arr_amount")
            .distinct())
    w = Window.partitionBy("account_id", "account_segment").orderBy("fiscal_quarter_start_date")
    then = F.lag("arr_amount", 4 * years).over(w)
    cohort = rows.withColumn("_then", then).filter(F.col("_then") > 0)
    now = F.greatest(F.col("arr_amount"), zero)
    out = (cohort.groupBy("fiscal_quarter", "account_segment")
           .agg(F.count(F.lit(1)).alias("cohort_accounts"),
                F.sum("_then").cast(money).alias("starting_arr"),
                F.sum(now).cast(money).alias("retained_arr"),
                F.sum(F.least(now, F.col("_then"))).cast(money).alias("gross_retained_arr")))
    def ratio(c: str) -> Column:
        return F.round(F.col(c).cast("double") / F.col("starting_arr").cast("double"), 6)

    return out.select("fiscal_quarter", "account_segment", "cohort_accounts", "starting_arr", "retained_arr",
                      ratio("retained_arr").alias("net_retention"), ratio("gross_retained_arr").alias("gross_retention"))


# ---------------------------------------------------------------------------
# Validations
# ---------------------------------------------------------------------------

def rate_map_overlaps(rates: DataFrame) -> DataFrame:
    """Pairs of rate periods of one item name whose closed ranges share a day.

    Periods of a name are sorted by start; a period opens a new run when it
    starts after every earlier period has ended. Two periods can only overlap
    inside one run, so pairs are formed within runs, never across a whole
    name: a clean rate map (every run a single period) forms no pair at all.
    """
    order = Window.partitionBy("full_name").orderBy("start_date", "end_date", "bundle_hashkey")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end_date").over(before)
    opens = F.when(reach.isNull() | (F.col("start_date") > reach), 1).otherwise(0)
    runs = (rates.select("full_name", "bundle_hashkey", "start_date", "end_date")
            .withColumn("_opens", opens)
            .withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("full_name", "_run")))
            .filter(F.col("_size") > 1))
    a = runs.select("full_name", "_run", F.col("bundle_hashkey").alias("bundle_hashkey_a"),
                    F.col("start_date").alias("sa"), F.col("end_date").alias("ea"))
    b = runs.select("full_name", "_run", F.col("bundle_hashkey").alias("bundle_hashkey_b"),
                    F.col("start_date").alias("sb"), F.col("end_date").alias("eb"))
    pairs = a.join(b, ["full_name", "_run"]).filter(
        (F.col("bundle_hashkey_a") < F.col("bundle_hashkey_b"))
        & (F.col("sa") <= F.col("eb")) & (F.col("sb") <= F.col("ea")))
    return pairs.select("full_name", "bundle_hashkey_a", "bundle_hashkey_b",
                        F.greatest("sa", "sb").alias("overlap_start"),
                        F.least("ea", "eb").alias("overlap_end"))


def billing_line_key_collisions(lines: DataFrame) -> DataFrame:
    """Line ids held by more than one row, split into exact repeats and distinct lines.

    Rows are first counted per distinct row (all columns, NULL equal to NULL),
    which pre-aggregates the repeats, then per line id.
    """
    per_row = lines.groupBy(*lines.columns).count()
    return (per_row.groupBy("transaction_id", "transaction_line_id")
            .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select("transaction_id", "transaction_line_id", F.col("rows").cast("long").alias("rows"),
                    "distinct_rows", (F.col("distinct_rows") == 1).alias("exact_repeat")))


def unresolved_opportunity_refs(headers: DataFrame, opportunities: DataFrame,
                                rules: RecurringRules = RULES) -> DataFrame:
    """Headers whose opportunity reference is present but resolves to no known opportunity."""
    h = headers.select("transaction_key", "tranid", "transaction_type", "trandate", "crm_opportunity")
    resolved = resolve_short_ids(h, opportunities, rules).filter(~_blank(F.col("trans_crm_opportunity")))
    known = opportunities.select("opportunity_id")
    return (resolved.join(known, "opportunity_id", "left_anti")
            .select("transaction_key", "tranid", "transaction_type", "trandate",
                    "trans_crm_opportunity", "opportunity_id"))
