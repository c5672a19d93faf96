"""Jobs that follow customers over time, from the billing tables to one report each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators import customers as U
from quarterline.operators.hierarchy import topmost
from quarterline.operators.snapshots import ACCOUNT, SnapshotRange
from quarterline.plans import quality_jobs, revenue_jobs, snapshot_jobs
from quarterline.plans.revenue_jobs import DEFAULT_AS_OF
from quarterline.sources.tables import ACCOUNT_HUB, Tables


def _quarter(day: dt.date) -> str:
    cal = FiscalCalendar()
    return f"{cal.fiscal_year_of(day)}-Q{cal.quarter_of(day)}"


def arr_cohorts(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return U.arr_cohorts(revenue_jobs.account_arr(spark, base, as_of))


def entitled_without_arr(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return U.entitled_without_arr(
        quality_jobs.accounts_in_scope(spark, base), quality_jobs.entitlement_evidence(spark, base),
        revenue_jobs.account_arr(spark, base, as_of), _quarter(as_of - dt.timedelta(days=1)))


def renewals_due(spark: SparkSession, base: str) -> DataFrame:
    return U.renewals_due(revenue_jobs.all_billable(Tables(spark, base)))


def arr_in_force_daily(spark: SparkSession, base: str) -> DataFrame:
    """Recurring business in force on every day, past and future, and the customers it covers."""
    return U.arr_in_force_daily(revenue_jobs.all_billable(Tables(spark, base)))


def monthly_recognition(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    billable = revenue_jobs.all_billable(Tables(spark, base))
    return U.monthly_recognition(billable, revenue_jobs.account_arr(spark, base, as_of))


def deferred_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Opening balance, billed, recognized and closing balance per product family and month, past and future."""
    return U.deferred_revenue(revenue_jobs.all_billable(Tables(spark, base)))


def won_deals_to_billings(spark: SparkSession, base: str, at: str = "2026-12-31 23:59:59.999999") -> DataFrame:
    """Opportunities won by ``at`` against what was billed for them, to find deals never billed and billings without a won deal."""
    return U.won_deals_to_billings(snapshot_jobs.opportunity_state_as_of(spark, base, at), revenue_jobs.all_billable(Tables(spark, base)))


def arr_by_parent_customer(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ARR per fiscal quarter of the customers at the top of each ownership tree, with everything below them."""
    tops = topmost(Tables(spark, base)[ACCOUNT_HUB], "id", "parent_account_id")
    return U.arr_by_parent_customer(revenue_jobs.account_totals(spark, base, as_of), tops)


def _held(spark: SparkSession, base: str, column: str, snapshot: str | None, rng: SnapshotRange) -> DataFrame:
    return U.held_at_quarter_end(snapshot_jobs.snapshot_of(spark, base, snapshot, rng, ACCOUNT), column, rng.end)


def arr_by_owner(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, snapshot: str | None = None,
                 rng: SnapshotRange = snapshot_jobs.FULL) -> DataFrame:
    """ARR per fiscal quarter and the account owner at its end, to set quotas; ``snapshot`` is a stored account snapshot."""
    return U.arr_by_owner(revenue_jobs.account_totals(spark, base, as_of), _held(spark, base, "owner_id", snapshot, rng))


def arr_segment_restatement(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, snapshot: str | None = None,
                            rng: SnapshotRange = snapshot_jobs.FULL) -> DataFrame:
    """ARR history by the segments of the time against the same history by today's segments."""
    return U.arr_segment_restatement(revenue_jobs.account_totals(spark, base, as_of), _held(spark, base, "account_segment", snapshot, rng),
                                     _quarter(rng.end))
