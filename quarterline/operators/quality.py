"""Cross-table data-quality rules over CRM accounts, entitlements, deals and clusters.

Five rules compare what an account's active-product list and customer type
claim with the evidence held elsewhere:

* a SaaS or mixed account with no active paid SaaS entitlement;
* an on-premises-only account with a claimed cluster and such an entitlement;
* an account with no product list that has such an entitlement;
* an account typed Paid with no won SaaS deal of positive value;
* an account not typed Paid that has such a deal.

Evidence is aggregated per account first (partial aggregation on the map
side, so the account that owns far more entitlements and clusters than the
rest costs one small row per task), then rules are semi and anti joins on the
account id. Findings are a flat table; the nested JSON report is a final
fold of the findings, which by its nature ends in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.operators.ranking import join_facts, number_in_groups

FINDING_COLUMNS = ["account_id", "account_name", "customer_active_products", "customer_category",
                   "saas_customer_type", "validation_type", "validation_category", "validation_result",
                   "validation_comment"]

ACTIVE_PRODUCT = "Customer Active Product Validation"
CUSTOMER_TYPE = "SaaS-Customer-Type Validation"


@dataclass(frozen=True)
class Rule:
    """Labels of one rule's findings."""

    validation_type: str
    validation_category: str
    validation_result: str
    validation_comment: str


# The five rules' labels. Sorted by category they run: unpaid with deal,
# SaaS unentitled, blank entitled, on-premises entitled, paid without deal.
SAAS_UNENTITLED = Rule(ACTIVE_PRODUCT,
                       "Cloud or Hybrid Customer Validation Based On Customer Active Product",
                       "Active Entitlement Missing", "Shouldn't be a SaaS Customer")
ONPREM_ENTITLED = Rule(ACTIVE_PRODUCT,
                       "OnPrem Customer Validation Based On Customer Active Product",
                       "Active Entitlements Present. Should be a SaaS Customer", "Should be a SaaS Customer")
BLANK_ENTITLED = Rule(ACTIVE_PRODUCT,
                      "Empty Customer Validation Based On Customer Active Product",
                      "Active Entitlements Present. Should be a SaaS Customer", "Should be a SaaS Customer")
PAID_WITHOUT_DEAL = Rule(CUSTOMER_TYPE, "Paid SaaS-Customer-Type Validation",
                         "Closed Opportunity with Positive Sales SaaS ACV Missing",
                         "SaaS Customer Type Field is incorrectly populated")
UNPAID_WITH_DEAL = Rule(CUSTOMER_TYPE, "Blank/Empty SaaS-Customer-Type Validation",
                        "Closed Opportunity with Positive Sales SaaS ACV Present",
                        "SaaS Customer Type Field is incorrectly populated")


@dataclass(frozen=True)
class EvidenceRules:
    """What counts as evidence."""

    internal_type: str = "Internal"
    active_status: str = "Active"
    # Entitlement names containing any of these (upper-cased) are free trials.
    trial_markers: tuple[str, ...] = ("FREETRIAL", "FREE TRIAL", "FREE-TRIAL")
    won_stage: str = "6-Closed Won"
    saas_classes: tuple[str, ...] = ("SaaS Only", "Hybrid")
    paid_type: str = "Paid"
    # Product tokens containing this (case-sensitive) are trials and dropped.
    trial_token: str = "FreeTrial"
    onprem_token: str = "On-Prem"
    product_separator: str = ";"


EVIDENCE = EvidenceRules()


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def accounts_in_scope(accounts: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """Accounts that are not internal, not reporting duplicates and not churned (NULL excludes)."""
    keep = ((F.col("type") != rules.internal_type)
            & (F.col("reporting_duplicate") == F.lit(False))
            & (F.col("churned") == F.lit(False)))
    return accounts.filter(keep).select(
        "account_id", F.col("name").alias("account_name"), "created_date", "last_modified_date", "type",
        "reporting_duplicate", "churned", "customer_active_products", "saas_customer_type")


def claimed_clusters(clusters: DataFrame) -> DataFrame:
    """One claimed cluster (smallest id) per account, with the account's claimed count."""
    first = F.min(F.struct("cluster_id", "cluster_name", "software_version", "endpoint"))
    return (clusters.filter(F.col("claimed") == F.lit(True))
            .groupBy("account_id")
            .agg(first.alias("_c"), F.count(F.lit(1)).alias("claimed_clusters"))
            .select("account_id", "_c.*", "claimed_clusters"))


def _ordered_lines(order: str, value: str) -> Column:
    """Values of a group each followed by a line feed, concatenated in ``order`` order."""
    items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("k"), F.col(value).alias("v"))))
    return F.array_join(F.transform(items, lambda x: F.concat(x["v"], F.lit("\n"))), "")


def entitlement_evidence(entitlements: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """Per account, its active paid SaaS entitlements: names and families in id order, dates, count."""
    name = F.upper(F.col("entitlement_name"))
    trial = None
    for marker in rules.trial_markers:
        hit = name.contains(marker)
        trial = hit if trial is None else trial | hit
    kept = entitlements.filter(
        (F.col("status") == rules.active_status)
        & ~_blank(F.col("saas_product_family"))
        & F.col("entitlement_name").isNotNull() & ~trial)
    return (kept.groupBy("account_id")
            .agg(_ordered_lines("entitlement_id", "entitlement_name").alias("entitlement_names"),
                 _ordered_lines("entitlement_id", "saas_product_family").alias("saas_product_families"),
                 F.min("created_date").alias("created_date"),
                 F.max("last_modified_date").alias("last_modified_date"),
                 F.count(F.lit(1)).alias("entitlements")))


def opportunity_evidence(opportunities: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """Per account, its won SaaS deals of positive value: names in id order, dates, value, count."""
    kept = opportunities.filter(
        (F.col("stage_name") == rules.won_stage) & (F.col("is_saas") == F.lit(True))
        & F.col("type_classification").isin(*rules.saas_classes) & (F.col("saas_acv") > 0))
    return (kept.groupBy("account_id")
            .agg(_ordered_lines("opportunity_id", "opportunity_name").alias("opportunity_names"),
                 F.min("created_date").alias("created_date"),
                 F.max("last_modified_date").alias("last_modified_date"),
                 F.sum("saas_acv").alias("saas_acv"),
                 F.count(F.lit(1)).alias("opportunities")))


def product_tokens(scoped: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """One row per product token of each in-scope account row, trials included. Tokens are not trimmed."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in rules.product_separator)
    return scoped.select("account_id", "account_name", "customer_active_products", "saas_customer_type",
                         F.explode(F.split(F.col("customer_active_products"), pattern)).alias("token"))


def class_tokens(tokens: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """The tokens that are no trials, classed On-Prem or SaaS."""
    return tokens.filter(~F.col("token").contains(rules.trial_token)).withColumn(
        "customer_category", F.when(F.col("token") == rules.onprem_token, "On-Prem").otherwise("SaaS"))


def explode_products(scoped: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """The classed tokens with their rank and count among all of the account's tokens, trials included."""
    return class_tokens(number_in_groups(product_tokens(scoped, rules), "account_id", "token", "token_rank", "token_count"), rules)


def customer_mix(products: DataFrame) -> DataFrame:
    """Tag each token row with its account's mix: SaaS_Only, OnPrem_Only or Both_SaaS_OnPrem."""
    low, high = F.min("customer_category"), F.max("customer_category")
    mix = F.when(low != high, "Both_SaaS_OnPrem").when(low == "SaaS", "SaaS_Only").otherwise("OnPrem_Only")
    return join_facts(products, products.groupBy("account_id").agg(mix.alias("customer_type")), ["account_id"])


def _finding(df: DataFrame, rule: Rule, products: Column, category: Column) -> DataFrame:
    return df.select(
        "account_id", "account_name", products.alias("customer_active_products"),
        category.alias("customer_category"),
        F.coalesce(F.col("saas_customer_type"), F.lit("")).alias("saas_customer_type"),
        F.lit(rule.validation_type).alias("validation_type"),
        F.lit(rule.validation_category).alias("validation_category"),
        F.lit(rule.validation_result).alias("validation_result"),
        F.lit(rule.validation_comment).alias("validation_comment"))


def rule_saas_unentitled(mix: DataFrame, entitled: DataFrame) -> DataFrame:
    """A SaaS-only or mixed account with no entitlement evidence; one finding per token."""
    rows = mix.filter(F.col("customer_type").isin("SaaS_Only", "Both_SaaS_OnPrem"))
    rows = rows.join(entitled.select("account_id"), "account_id", "left_anti")
    return _finding(rows, SAAS_UNENTITLED, F.col("customer_active_products"), F.col("customer_category"))


def rule_onprem_entitled(mix: DataFrame, claimed: DataFrame, entitled: DataFrame) -> DataFrame:
    """An on-premises-only account with a claimed cluster and entitlement evidence."""
    rows = (mix.filter(F.col("customer_type") == "OnPrem_Only")
            .join(claimed.select("account_id"), "account_id", "left_semi")
            .join(entitled.select("account_id"), "account_id", "left_semi"))
    return _finding(rows, ONPREM_ENTITLED, F.col("customer_active_products"), F.lit("On-Prem"))


def rule_blank_entitled(scoped: DataFrame, entitled: DataFrame) -> DataFrame:
    """An in-scope account with a NULL or blank product list that has entitlement evidence."""
    rows = (scoped.filter(_blank(F.trim(F.col("customer_active_products"))))
            .join(entitled.select("account_id"), "account_id", "left_semi"))
    return _finding(rows, BLANK_ENTITLED, F.lit(""), F.lit("Blank"))


def rule_paid_without_deal(scoped: DataFrame, won: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """An account typed exactly Paid with no won SaaS deal of positive value."""
    rows = (scoped.filter(F.col("saas_customer_type") == rules.paid_type)
            .join(won.select("account_id"), "account_id", "left_anti"))
    return _finding(rows, PAID_WITHOUT_DEAL, F.coalesce(F.col("customer_active_products"), F.lit("")),
                    F.lit("Blank"))


def rule_unpaid_with_deal(scoped: DataFrame, won: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """An account not typed exactly Paid (NULL included) that has a won SaaS deal of positive value."""
    not_paid = F.coalesce(F.col("saas_customer_type") != rules.paid_type, F.lit(True))
    rows = scoped.filter(not_paid).join(won.select("account_id"), "account_id", "left_semi")
    return _finding(rows, UNPAID_WITH_DEAL, F.coalesce(F.col("customer_active_products"), F.lit("")),
                    F.lit("Blank"))


def dq_findings(accounts: DataFrame, entitlements: DataFrame, opportunities: DataFrame,
                clusters: DataFrame, rules: EvidenceRules = EVIDENCE) -> DataFrame:
    """All five rules' findings as one flat table (repeats kept)."""
    scoped = accounts_in_scope(accounts, rules)
    entitled = entitlement_evidence(entitlements, rules)
    won = opportunity_evidence(opportunities, rules)
    claimed = claimed_clusters(clusters)
    mix = customer_mix(class_tokens(product_tokens(scoped, rules), rules))
    parts = [
        rule_saas_unentitled(mix, entitled),
        rule_onprem_entitled(mix, claimed, entitled),
        rule_blank_entitled(scoped, entitled),
        rule_paid_without_deal(scoped, won, rules),
        rule_unpaid_with_deal(scoped, won, rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nest_details(findings: DataFrame, entitlements: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per flagged account, arrays of all its entitlements and all its opportunities, by id.

    NULL text becomes '', NULL flags false and NULL amounts 0; an account with
    no children gets one placeholder element with a NULL id.
    """
    flagged = findings.select("account_id").distinct()
    ent_fields = [F.col("entitlement_id"),
                  F.coalesce(F.col("entitlement_name"), F.lit("")).alias("entitlement_name"),
                  F.coalesce(F.col("status"), F.lit("")).alias("status"),
                  F.coalesce(F.col("saas_product_family"), F.lit("")).alias("saas_product_family")]
    opp_fields = [F.col("opportunity_id"),
                  F.coalesce(F.col("opportunity_name"), F.lit("")).alias("opportunity_name"),
                  F.coalesce(F.col("stage_name"), F.lit("")).alias("stage_name"),
                  F.coalesce(F.col("is_saas"), F.lit(False)).alias("is_saas"),
                  F.coalesce(F.col("type_classification"), F.lit("")).alias("type_classification"),
                  F.coalesce(F.col("saas_acv"), F.lit(0).cast("decimal(18,2)")).alias("saas_acv")]
    ent = (entitlements.join(flagged, "account_id", "left_semi").groupBy("account_id")
           .agg(F.sort_array(F.collect_list(F.struct(*ent_fields))).alias("entitlement_details")))
    opp = (opportunities.join(flagged, "account_id", "left_semi").groupBy("account_id")
           .agg(F.sort_array(F.collect_list(F.struct(*opp_fields))).alias("opportunity_details")))
    ent_blank = F.array(F.struct(F.lit(None).cast("string").alias("entitlement_id"),
                                 F.lit("").alias("entitlement_name"), F.lit("").alias("status"),
                                 F.lit("").alias("saas_product_family")))
    opp_blank = F.array(F.struct(F.lit(None).cast("string").alias("opportunity_id"),
                                 F.lit("").alias("opportunity_name"), F.lit("").alias("stage_name"),
                                 F.lit(False).alias("is_saas"), F.lit("").alias("type_classification"),
                                 F.lit(0).cast("decimal(18,2)").alias("saas_acv")))
    return (flagged.join(ent, "account_id", "left").join(opp, "account_id", "left")
            .select("account_id",
                    F.coalesce(F.col("entitlement_details"), ent_blank).alias("entitlement_details"),
                    F.coalesce(F.col("opportunity_details"), opp_blank).alias("opportunity_details")))


def report_entries(findings: DataFrame, details: DataFrame) -> DataFrame:
    """Findings as report entries (CamelCase structs), still one row per finding."""
    ent = F.transform(F.col("entitlement_details"), lambda e: F.struct(
        e["entitlement_id"].alias("EntitlementId"), e["entitlement_name"].alias("EntitlementName"),
        e["status"].alias("Status"), e["saas_product_family"].alias("SaaSProductFamily")))
    opp = F.transform(F.col("opportunity_details"), lambda o: F.struct(
        o["opportunity_id"].alias("OpportunityId"), o["opportunity_name"].alias("OpportunityName"),
        o["stage_name"].alias("StageName"), o["is_saas"].alias("IsSaas"),
        o["type_classification"].alias("OpportunityTypeClassification"), o["saas_acv"].alias("SaasAcv")))
    active = F.col("validation_type") == ACTIVE_PRODUCT
    entry = F.struct(
        F.col("account_id").alias("AccountId"), F.col("account_name").alias("AccountName"),
        F.col("customer_active_products").alias("CustomerActiveProducts"),
        F.col("customer_category").alias("CustomerType"),
        F.col("saas_customer_type").alias("SaasCustomerType"),
        F.col("validation_result").alias("ValidationResult"),
        F.col("validation_comment").alias("ValidationComment"),
        F.when(active, ent).alias("EntitlementDetails"),
        F.when(~active, opp).alias("OpportunityDetails"))
    return findings.join(details, "account_id", "left").select("validation_category", entry.alias("entry"))


def dq_report(findings: DataFrame, details: DataFrame) -> DataFrame:
    """The whole report as one JSON array, categories ascending, entries by account.

    Entries are folded per category first (one group per rule), then the five
    category rows into the single document. NULL values drop their key.
    """
    per_category = (report_entries(findings, details).groupBy("validation_category")
                    .agg(F.sort_array(F.collect_list("entry")).alias("entries")))
    doc = per_category.agg(F.sort_array(F.collect_list(F.struct(
        F.col("validation_category").alias("ValidationCategory"),
        F.col("entries").alias("ValidationResult")))).alias("doc"))
    return doc.select(F.coalesce(F.to_json("doc"), F.lit("[]")).alias("report"))


def dq_rule_counts(findings: DataFrame) -> DataFrame:
    """Findings and distinct flagged accounts per rule."""
    return (findings.groupBy("validation_category", "validation_type")
            .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("account_id").alias("accounts")))


def account_quality_revenue(findings: DataFrame, arr: DataFrame, quarter: str) -> DataFrame:
    """Flagged accounts with their finding count, rule categories and ARR in ``quarter``."""
    per_account = (findings.groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("findings"),
                        F.sort_array(F.collect_set("validation_category")).alias("categories")))
    current = (arr.filter(F.col("fiscal_quarter") == quarter)
               .select("account_id", F.col("arr_amount").alias("_arr")).distinct())
    return (per_account.join(current, "account_id", "left")
            .select("account_id", "findings", "categories",
                    F.coalesce(F.col("_arr"), F.lit(0).cast("decimal(38,15)")).cast("decimal(38,15)")
                    .alias("arr_amount")))
