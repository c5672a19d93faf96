"""Data-quality jobs: evidence per account, the five rules, findings and the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import quality as Q
from quarterline.plans import revenue_jobs
from quarterline.sources.sinks import run_dir
from quarterline.sources.tables import ACCOUNTS, CLUSTERS, ENTITLEMENTS, OPPORTUNITIES, Tables

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def accounts_in_scope(spark: SparkSession, base: str) -> DataFrame:
    return Q.accounts_in_scope(_t(spark, base)[ACCOUNTS])


def claimed_clusters(spark: SparkSession, base: str) -> DataFrame:
    return Q.claimed_clusters(_t(spark, base)[CLUSTERS])


def entitlement_evidence(spark: SparkSession, base: str) -> DataFrame:
    return Q.entitlement_evidence(_t(spark, base)[ENTITLEMENTS])


def opportunity_evidence(spark: SparkSession, base: str) -> DataFrame:
    return Q.opportunity_evidence(_t(spark, base)[OPPORTUNITIES])


def explode_products(spark: SparkSession, base: str) -> DataFrame:
    return Q.explode_products(accounts_in_scope(spark, base))


def customer_mix(spark: SparkSession, base: str) -> DataFrame:
    return Q.customer_mix(explode_products(spark, base))


def _evidence(t: Tables):
    scoped = Q.accounts_in_scope(t[ACCOUNTS])
    entitled = Q.entitlement_evidence(t[ENTITLEMENTS])
    won = Q.opportunity_evidence(t[OPPORTUNITIES])
    claimed = Q.claimed_clusters(t[CLUSTERS])
    return scoped, entitled, won, claimed


def rule_saas_unentitled(spark: SparkSession, base: str) -> DataFrame:
    scoped, entitled, _, _ = _evidence(_t(spark, base))
    return Q.rule_saas_unentitled(Q.customer_mix(Q.class_tokens(Q.product_tokens(scoped))), entitled)


def rule_onprem_entitled(spark: SparkSession, base: str) -> DataFrame:
    scoped, entitled, _, claimed = _evidence(_t(spark, base))
    return Q.rule_onprem_entitled(Q.customer_mix(Q.class_tokens(Q.product_tokens(scoped))), claimed, entitled)


def rule_blank_entitled(spark: SparkSession, base: str) -> DataFrame:
    scoped, entitled, _, _ = _evidence(_t(spark, base))
    return Q.rule_blank_entitled(scoped, entitled)


def rule_paid_without_deal(spark: SparkSession, base: str) -> DataFrame:
    scoped, _, won, _ = _evidence(_t(spark, base))
    return Q.rule_paid_without_deal(scoped, won)


def rule_unpaid_with_deal(spark: SparkSession, base: str) -> DataFrame:
    scoped, _, won, _ = _evidence(_t(spark, base))
    return Q.rule_unpaid_with_deal(scoped, won)


def findings(t: Tables) -> DataFrame:
    return Q.dq_findings(t[ACCOUNTS], t[ENTITLEMENTS], t[OPPORTUNITIES], t[CLUSTERS])


def dq_findings(spark: SparkSession, base: str) -> DataFrame:
    return findings(_t(spark, base))


def nest_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.nest_details(findings(t), t[ENTITLEMENTS], t[OPPORTUNITIES])


def dq_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rebuild the one-row JSON report table (replaced whole) and read it back.

    The flat findings are written first and both the details and the report
    read them, so the rules run once.
    """
    t = _t(spark, base)
    target = target or run_dir(spark, "dq_report")
    flat_path = f"{target}/findings"
    findings(t).write.mode("overwrite").parquet(flat_path)
    flat = spark.read.parquet(flat_path)
    details = Q.nest_details(flat, t[ENTITLEMENTS], t[OPPORTUNITIES])
    report_path = f"{target}/report"
    Q.dq_report(flat, details).coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def dq_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_rule_counts(findings(_t(spark, base)))


def account_quality_revenue(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Flagged accounts with their current-quarter ARR, so fixes start where revenue is."""
    from quarterline.functions.fiscal import FiscalCalendar
    cal = FiscalCalendar()
    quarter = f"{cal.fiscal_year_of(as_of - dt.timedelta(days=1))}-Q{cal.quarter_of(as_of - dt.timedelta(days=1))}"
    arr = revenue_jobs.account_arr(spark, base, as_of)
    return Q.account_quality_revenue(findings(_t(spark, base)), arr, quarter)
