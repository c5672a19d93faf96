"""Reports that follow customers over time: cohorts, renewals, revenue leakage, revenue by month of service.

All of them pre-aggregate before they shuffle, and none gathers an account's
rows in one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.decimals import scaled_money
from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators.snapshots import ACCOUNT, MONTH, OPPORTUNITY

SUM = "decimal(38,15)"


def account_quarters(arr: DataFrame) -> DataFrame:
    """ARR once per account and quarter, however many records the account has; without the NULL account."""
    return (arr.filter(F.col("account_id").isNotNull())
            .select("account_id", "fiscal_quarter", "fiscal_quarter_start_date", "fiscal_quarter_end_date", "arr_amount").distinct())


def arr_cohorts(arr: DataFrame, cal: FiscalCalendar | None = None) -> DataFrame:
    """Accounts grouped by the quarter of their first positive ARR, followed through all later quarters.

    An account that lapses and returns stays in its first cohort; one that never
    has positive ARR is in none.
    """
    cal = cal or FiscalCalendar()
    live = F.col("arr_amount") > 0
    rows = account_quarters(arr).withColumn("_q", cal.quarter_index(F.col("fiscal_quarter_start_date")))
    first = F.min(F.when(live, F.struct("_q", "fiscal_quarter"))).over(Window.partitionBy("account_id"))
    followed = rows.withColumn("_first", first).filter(F.col("_q") >= F.col("_first._q"))
    return (followed.groupBy(F.col("_first.fiscal_quarter").alias("cohort_quarter"), "fiscal_quarter")
            .agg(F.min(F.col("_q") - F.col("_first._q")).cast("int").alias("quarters_since"),
                 F.count(F.lit(1)).alias("accounts"),
                 F.count(F.when(live, 1)).alias("accounts_with_arr"),
                 F.sum("arr_amount").cast(SUM).alias("arr_amount")))


def entitled_without_arr(scoped: DataFrame, entitled: DataFrame, arr: DataFrame, current_quarter: str) -> DataFrame:
    """Accounts in scope with active paid entitlements and no positive ARR in ``current_quarter``.

    ``last_arr_quarter`` is the latest quarter in which they had some, or NULL.
    """
    last = (arr.filter(F.col("arr_amount") > 0).groupBy("account_id")
            .agg(F.max(F.struct("fiscal_quarter_start_date", "fiscal_quarter"))["fiscal_quarter"].alias("last_arr_quarter")))
    return (entitled.select("account_id", "entitlements", "created_date")
            .join(scoped.select("account_id"), "account_id", "left_semi")
            .join(last, "account_id", "left")
            .filter(~F.col("last_arr_quarter").eqNullSafe(F.lit(current_quarter))))


def renewals_due(billable: DataFrame, cal: FiscalCalendar | None = None) -> DataFrame:
    """Per account and quarter, the lines whose term has run out and the lines that start.

    A line falls due on the day after its term, so a renewal without a gap starts
    on the day on which the old term falls due. Lines without a whole term are
    left out.
    """
    cal = cal or FiscalCalendar()
    start, end = F.col("legacy_term_start_date"), F.col("legacy_term_end_date")
    events = (billable.filter(end >= start)
              .select(F.col("opp_account_id").alias("account_id"), "arb_amount",
                      F.explode(F.array(F.struct(F.date_add(end, 1).alias("day"), F.lit(True).alias("due")),
                                        F.struct(start.alias("day"), F.lit(False).alias("due")))).alias("event"))
              .select("account_id", "arb_amount", "event.due", cal.quarter_start(F.col("event.day")).alias("fiscal_quarter_start_date")))

    def amount(which):
        return F.coalesce(-F.sum(F.when(which, F.col("arb_amount"))), F.lit(0)).cast(SUM)

    due = F.col("due")
    return (events.groupBy("account_id", "fiscal_quarter_start_date")
            .agg(F.count(F.when(due, 1)).alias("due_lines"), amount(due).alias("due_amount"),
                 F.count(F.when(~due, 1)).alias("started_lines"), amount(~due).alias("started_amount"))
            .select("account_id", cal.fiscal_quarter_label(F.col("fiscal_quarter_start_date")).alias("fiscal_quarter"),
                    "fiscal_quarter_start_date", "due_lines", "due_amount", "started_lines", "started_amount"))


def recognition_shares(billable: DataFrame, group: Column) -> DataFrame:
    """Each line's amount in equal shares over the months of its term: (group, trandate, amount, month_end, nth, share).

    Shares are rounded to fifteen decimals and the last takes the remainder, so
    they add up to the amount. A line without a term of a month or more counts
    in the month of its transaction. ``nth`` counts a line's shares from 0. NULL
    amounts are left out.
    """
    term = F.col("rounded_legacy_terms_months").cast("int")
    months = F.when((term >= 1) & F.col("legacy_term_start_date").isNotNull(), term).otherwise(1)
    first = F.when(term >= 1, F.col("legacy_term_start_date"))
    lines = (billable.filter(F.col("new_amount").isNotNull())
             .select(group.alias("group"), "trandate", F.col("new_amount").cast("decimal(30,15)").alias("amount"),
                     months.alias("months"), F.trunc(F.coalesce(first, F.col("trandate")), "month").alias("first"))
             .withColumn("even", scaled_money(F.col("amount"), over=F.col("months")))
             .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("months") - 1))))
    before_last = (F.col("even") * (F.col("months") - 1).cast("decimal(6,0)")).cast("decimal(37,15)")
    share = F.when(F.col("nth") < F.col("months") - 1, F.col("even")).otherwise(F.col("amount") - before_last)
    return lines.select("group", "trandate", "amount", F.last_day(F.add_months("first", F.col("nth"))).alias("month_end"), "nth",
                        share.cast("decimal(30,15)").alias("share"))


def monthly_recognition(billable: DataFrame, arr: DataFrame, cal: FiscalCalendar | None = None) -> DataFrame:
    """The ``recognition_shares`` of each account and month, beside the account's ARR."""
    cal = cal or FiscalCalendar()
    recognized = (recognition_shares(billable, F.col("opp_account_id"))
                  .groupBy(F.col("group").alias("account_id"), F.col("month_end").alias("fiscal_month_end_date"))
                  .agg((-F.sum("share")).cast(SUM).alias("recognized_amount")))

    quarter_months = F.explode(F.sequence(F.trunc("fiscal_quarter_start_date", "month"), F.trunc("fiscal_quarter_end_date", "month"),
                                          F.expr("INTERVAL 1 MONTH")))
    # The NULL account's ARR is 0 in every quarter, from the first to the current one.
    by_month = (arr.select("account_id", "fiscal_quarter_start_date", "fiscal_quarter_end_date", "arr_amount").distinct()
                .select("account_id", quarter_months.alias("_month"), "arr_amount")
                .select("account_id", F.last_day("_month").alias("fiscal_month_end_date"), "arr_amount"))
    # A union and a sum in place of a full join, so that NULL accounts meet.
    both = (recognized.withColumn("arr_amount", F.lit(None).cast(SUM))
            .unionByName(by_month.withColumn("recognized_amount", F.lit(None).cast(SUM))))
    return (both.groupBy("account_id", "fiscal_month_end_date")
            .agg(F.max("recognized_amount").alias("_recognized"), F.max("arr_amount").alias("arr_amount"))
            .filter(F.col("_recognized").isNotNull() | (F.col("arr_amount") != 0))
            .select("account_id", cal.fiscal_month_label(F.col("fiscal_month_end_date")).alias("fiscal_month"), "fiscal_month_end_date",
                    F.coalesce("_recognized", F.lit(0)).cast(SUM).alias("recognized_amount"), "arr_amount"))


def deferred_revenue(billable: DataFrame, cal: FiscalCalendar | None = None) -> DataFrame:
    """What each product family has billed but not yet recognized, rolled forward month by month.

    Lines without a product family form a family of their own. A month's closing
    balance is its opening balance plus what was billed in it less the
    ``recognition_shares`` that fall in it; it is negative where service precedes
    the invoice. Months without either repeat the balance, so a family has every
    month from its first to its last, where nothing is left to recognize.

    Lines are summed per family and month before any row moves, so the running
    balance goes over a family's months, never over its lines.
    """
    cal = cal or FiscalCalendar()
    shares, nothing = recognition_shares(billable, F.col("product_family")), F.lit(0).cast("decimal(30,15)")
    recognized = F.struct("month_end", nothing.alias("billed"), F.col("share").alias("recognized"))
    billed = F.struct(F.last_day("trandate").alias("month_end"), F.col("amount").alias("billed"), nothing.alias("recognized"))
    # The whole amount is billed once, beside the line's first share.
    changes = (shares.select("group", F.inline(F.when(F.col("nth") == 0, F.array(recognized, billed)).otherwise(F.array(recognized))))
               .groupBy("group", "month_end").agg((-F.sum("billed")).cast(SUM).alias("billed"), (-F.sum("recognized")).cast(SUM).alias("recognized"),
                                                  F.sum(F.col("recognized") - F.col("billed")).cast(SUM).alias("change")))

    in_order = Window.partitionBy("group").orderBy("month_end")
    # Sums of the changes keep all fifteen decimals; a difference of two sums would lose some.
    before = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    balances = changes.select("group", "month_end", "billed", "recognized", F.coalesce(before, F.lit(0)).cast(SUM).alias("before"),
                              F.sum("change").over(in_order).cast(SUM).alias("balance"),
                              F.coalesce(F.add_months(F.lead("month_end").over(in_order), -1), "month_end").alias("until"))
    months = F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    own = F.col("fiscal_month_end_date") == F.col("month_end")

    def in_own_month(amount: str) -> Column:
        return F.when(own, F.col(amount)).otherwise(F.lit(0)).cast(SUM)

    return (balances.withColumn("month", F.explode(months)).withColumn("fiscal_month_end_date", F.last_day("month"))
            .select(F.col("group").alias("product_family"), cal.fiscal_month_label(F.col("fiscal_month_end_date")).alias("fiscal_month"),
                    "fiscal_month_end_date",
                    F.when(own, F.col("before")).otherwise(F.col("balance")).alias("opening_balance"),
                    in_own_month("billed").alias("billed_amount"), in_own_month("recognized").alias("recognized_amount"),
                    F.col("balance").alias("closing_balance")))


def won_deals_to_billings(states: DataFrame, billable: DataFrame, won_stage: str = "6-Closed Won") -> DataFrame:
    """Won opportunities beside the recurring lines billed for them, one row per opportunity that is won or billed.

    A won deal with ``billed_lines`` 0 was never billed; a row that isn't ``won``
    was billed without a won deal. ``states`` is ``state_as_of`` the day of
    the comparison; deleted opportunities count as absent, and of several
    vault keys with one opportunity id the smallest counts. Lines and states
    without an opportunity id can't be matched and are left out.
    """
    state = F.min(F.struct(OPPORTUNITY.key, "account_id", "stage_name", "forecast_sales_acv"))
    deals = (states.filter(~F.col("deleted") & F.col("opportunity_id").isNotNull()).groupBy("opportunity_id").agg(state.alias("state"))
             .select("opportunity_id", "state.account_id", F.coalesce(F.col("state.stage_name") == won_stage, F.lit(False)).alias("won"),
                     "state.forecast_sales_acv"))
    billed = (billable.filter("opportunity_id IS NOT NULL").groupBy("opportunity_id")
              .agg(F.count(F.lit(1)).alias("lines"), (-F.sum("arb_amount")).cast(SUM).alias("arb"), F.min("trandate").alias("first_billed")))
    won = F.coalesce("won", F.lit(False))
    return (deals.join(billed, "opportunity_id", "full").filter(won | F.col("lines").isNotNull())
            .select("opportunity_id", "account_id", won.alias("won"), F.when(won, F.col("forecast_sales_acv")).alias("won_acv"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("billed_lines"), F.coalesce("arb", F.lit(0)).cast(SUM).alias("billed_arb"),
                    "first_billed"))


def _account_rows(arr: DataFrame) -> DataFrame:
    """ARR once per account and quarter, without the NULL account."""
    return arr.filter(F.col("account_id").isNotNull()).select("account_id", "fiscal_quarter", "arr_amount").distinct()


def arr_by_parent_customer(arr: DataFrame, tops: DataFrame) -> DataFrame:
    """ARR per topmost owner and quarter; ``tops`` (id, top) names the owner of every account in the ownership tree.

    An account outside the tree is its own owner. The NULL account has none and is left out.
    """
    owned = _account_rows(arr).join(tops.withColumnRenamed("id", "account_id"), "account_id", "left")
    return (owned.groupBy(F.coalesce("top", "account_id").alias("parent_customer_id"), "fiscal_quarter")
            .agg(F.sum("arr_amount").cast(SUM).alias("arr_amount"), F.count(F.when(F.col("arr_amount") > 0, 1)).alias("accounts_with_arr")))


def held_at_quarter_end(snapshot: DataFrame, column: str, last: dt.date, cal: FiscalCalendar | None = None) -> DataFrame:
    """(account_id, fiscal_quarter, ``column``) as the account snapshot has it at each quarter's last month end.

    For the quarter that is still open at month end ``last``, that month counts. If
    several vault keys share an account id, the smallest one counts.
    """
    cal = cal or FiscalCalendar()
    ends = snapshot.filter((F.col(MONTH) <= F.lit(last)) & ((F.col(MONTH) == F.col("fiscal_quarter_end_date")) | (F.col(MONTH) == F.lit(last))))
    return (ends.filter(F.col("account_id").isNotNull()).groupBy("account_id", cal.fiscal_quarter_label(F.col(MONTH)).alias("fiscal_quarter"))
            .agg(F.min(F.struct(ACCOUNT.key, column))[column].alias(column)))


def arr_by_owner(arr: DataFrame, owners: DataFrame) -> DataFrame:
    """ARR per quarter and the owner that each account had at its end; accounts without a known owner form a group."""
    owned = _account_rows(arr).join(owners, ["account_id", "fiscal_quarter"], "left")
    return (owned.groupBy("fiscal_quarter", "owner_id")
            .agg(F.sum("arr_amount").cast(SUM).alias("arr_amount"), F.count(F.lit(1)).alias("accounts"),
                 F.count(F.when(F.col("arr_amount") > 0, 1)).alias("accounts_with_arr")))


def arr_segment_restatement(arr: DataFrame, segments: DataFrame, current_quarter: str) -> DataFrame:
    """ARR per quarter and segment, once by the segment an account had then and once by the one it has now.

    ``segments`` is ``held_at_quarter_end`` of the segment. Each account adds one
    row to its old and one to its new segment, and both are summed in one
    grouping, so the two totals of a quarter are the same.
    """
    now = (segments.filter(F.col("fiscal_quarter") == current_quarter)
           .select("account_id", F.col("account_segment").alias("_now")))
    rows = (_account_rows(arr).join(segments, ["account_id", "fiscal_quarter"], "left").join(now, "account_id", "left"))
    moved = (~F.col("account_segment").eqNullSafe(F.col("_now"))).cast("long")
    none = F.lit(0).cast(SUM)

    def share(segment: str, reported, restated, moves):
        return F.struct(F.col(segment).alias("account_segment"), reported.alias("reported"), restated.alias("restated"), moves.alias("moved"))

    shares = F.array(share("account_segment", F.col("arr_amount"), none, F.lit(0).cast("long")), share("_now", none, F.col("arr_amount"), moved))
    return (rows.select("fiscal_quarter", F.inline(shares)).groupBy("fiscal_quarter", "account_segment")
            .agg(F.sum("reported").cast(SUM).alias("arr_as_reported"), F.sum("restated").cast(SUM).alias("arr_restated"),
                 F.sum("moved").alias("moved_accounts")))


def arr_in_force_daily(billable: DataFrame) -> DataFrame:
    """ARR, lines and accounts in force on every day from the first term's start to the last one's end.

    Each line is an event on the day it starts and one on the day after it ends,
    and sums over the days in order tell what is in force. So no line is ever paired
    with its days. An account's overlapping terms are first joined to stretches, of
    which it has at most one at a time; they come from its start days, so an account
    with very many lines has no more rows than days. Lines without a whole term don't
    count, NULL amounts add nothing.
    """
    terms = billable.select(F.col("opp_account_id").alias("account_id"), F.col("legacy_term_start_date").alias("start"),
                            F.col("legacy_term_end_date").alias("end"), F.coalesce("arb_amount", F.lit(0)).alias("arb")).filter("end >= start")
    nothing, none = F.lit(0).cast(SUM), F.lit(0).cast("long")

    def events(rows: DataFrame, amount, lines, accounts) -> DataFrame:
        def event(day, *changes):
            return F.struct(day.alias("day"), *[c.cast(kind).alias(name) for c, (name, kind) in zip(changes, kinds.items())])

        kinds = {"arr": SUM, "lines": "long", "accounts": "long"}
        return (rows.select(F.inline(F.array(event(F.col("start"), amount, lines, accounts), event(F.date_add("end", 1), -amount, -lines, -accounts))))
                .groupBy("day").agg(F.sum("arr").alias("arr"), F.sum("lines").alias("lines"), F.sum("accounts").alias("accounts")))

    by_start = terms.filter("account_id IS NOT NULL").groupBy("account_id", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("account_id").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.date_sub("start", 1), 0).otherwise(1)
    stretches = (by_start.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(in_order))
                 .groupBy("account_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))

    changes = (events(terms, -F.col("arb"), none + 1, none).unionByName(events(stretches, nothing, none, none + 1))
               .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("arr", "lines", "accounts")]))
    # One row per day on which something starts or ends, however many lines there are.
    days = Window.orderBy("day")
    totals = [F.sum(c).over(days).alias(c) for c in ("arr", "lines", "accounts")]
    return (changes.select("day", F.date_sub(F.lead("day").over(days), 1).alias("until"), *totals).filter("until IS NOT NULL")
            .select(F.explode(F.sequence("day", "until")).alias("day"), F.col("arr").cast(SUM).alias("arr_in_force"), "lines", "accounts"))
