"""Data-quality rules on made-up accounts, entitlements, deals and clusters."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from builders import money, table, ts
from quarterline.operators import quality as Q

T0 = ts("2022-01-01 00:00:00")


def account(aid, products, saas_type, **kw):
    row = {"account_id": aid, "name": f"name {aid}", "type": "Customer", "customer_active_products": products,
           "saas_customer_type": saas_type, "reporting_duplicate": False, "churned": False,
           "created_date": T0, "last_modified_date": T0}
    row.update(kw)
    return row


def entitlement(eid, aid, name="Cloud Backup", status="Active", family="Backup"):
    return {"entitlement_id": eid, "account_id": aid, "entitlement_name": name, "status": status,
            "saas_product_family": family, "created_date": T0, "last_modified_date": T0}


def deal(oid, aid, acv="100.00", stage="6-Closed Won", saas=True, cls="SaaS Only"):
    return {"opportunity_id": oid, "account_id": aid, "opportunity_name": f"deal {oid}", "stage_name": stage,
            "is_saas": saas, "type_classification": cls, "saas_acv": money(acv),
            "created_date": T0, "last_modified_date": T0}


ACCOUNTS = [
    account("A1", "On-Prem;Backup", "Trial"),           # mixed, nothing behind it
    account("A2", None, None),                            # blank list, has an entitlement and a deal
    account("A3", "Backup-FreeTrial", "Paid"),            # only a trial token, typed Paid, no deal
    account("A4", "On-Prem", "Paid"),                     # on-prem only with cluster and entitlement; has deal
    account("A5", "Backup", "Paid", type="Internal"),     # out of scope
    account("A6", "Backup", "Paid", churned=None),        # NULL churned is out of scope
    account("A7", "Backup", "Paid"),                      # entitled and won: clean
    account("A7", "Backup", "Paid"),                      # the same account row twice
]
ENTITLEMENTS = [
    entitlement("E1", "A2"), entitlement("E2", "A4"), entitlement("E3", "A7"),
    entitlement("E4", "A1", name="Backup free trial"),    # a trial does not count
    entitlement("E5", "A1", status="Expired"),
    entitlement("E6", "A1", family=""),
]
DEALS = [deal("O1", "A2"), deal("O2", "A4"), deal("O3", "A7"),
         deal("O4", "A3", acv="0.00"), deal("O5", "A3", stage="5-Negotiate")]
CLUSTERS = [{"cluster_id": 2, "account_id": "A4", "cluster_name": "c2", "claimed": True},
            {"cluster_id": 1, "account_id": "A4", "cluster_name": "c1", "claimed": True},
            {"cluster_id": 3, "account_id": "A1", "cluster_name": "c3", "claimed": False}]


@pytest.fixture(scope="module")
def inputs(spark):
    return (table(spark, "crm_accounts", ACCOUNTS), table(spark, "entitlements", ENTITLEMENTS),
            table(spark, "crm_opportunities", DEALS), table(spark, "clusters", CLUSTERS))


def test_findings_per_rule(inputs):
    found = Q.dq_findings(*inputs).collect()
    got = Counter((r["account_id"], r["validation_category"]) for r in found)
    assert got == Counter({
        ("A1", Q.SAAS_UNENTITLED.validation_category): 2,
        ("A2", Q.BLANK_ENTITLED.validation_category): 1,
        ("A2", Q.UNPAID_WITH_DEAL.validation_category): 1,
        ("A3", Q.PAID_WITHOUT_DEAL.validation_category): 1,
        ("A4", Q.ONPREM_ENTITLED.validation_category): 1,
    })
    a1 = sorted(r["customer_category"] for r in found if r["account_id"] == "A1")
    assert a1 == ["On-Prem", "SaaS"]
    a2 = [r for r in found if r["account_id"] == "A2"]
    assert all(r["saas_customer_type"] == "" and r["customer_active_products"] == "" for r in a2)


def test_rule_order_by_category(inputs):
    labels = sorted(r.validation_category for r in [Q.SAAS_UNENTITLED, Q.ONPREM_ENTITLED, Q.BLANK_ENTITLED,
                                                    Q.PAID_WITHOUT_DEAL, Q.UNPAID_WITH_DEAL])
    assert labels == [Q.UNPAID_WITH_DEAL.validation_category, Q.SAAS_UNENTITLED.validation_category,
                      Q.BLANK_ENTITLED.validation_category, Q.ONPREM_ENTITLED.validation_category,
                      Q.PAID_WITHOUT_DEAL.validation_category]


def test_claimed_cluster_is_smallest_id(inputs):
    _, _, _, clusters = inputs
    rows = Q.claimed_clusters(clusters).collect()
    assert [(r["account_id"], r["cluster_id"], r["claimed_clusters"]) for r in rows] == [("A4", 1, 2)]


def test_evidence_lists_in_id_order(spark):
    ents = table(spark, "entitlements", [entitlement("E9", "A1", name="b"), entitlement("E1", "A1", name="a")])
    r = Q.entitlement_evidence(ents).first()
    assert r["entitlement_names"] == "a\nb\n" and r["entitlements"] == 2


def test_explode_keeps_untrimmed_tokens(spark):
    scoped = Q.accounts_in_scope(table(spark, "crm_accounts", [account("A1", "Backup; On-Prem;X-FreeTrial", "")]))
    rows = Q.explode_products(scoped).collect()
    assert sorted((r["token"], r["customer_category"], r["token_count"]) for r in rows) == [
        (" On-Prem", "SaaS", 3), ("Backup", "SaaS", 3)]


def test_report_and_counts(inputs):
    accounts, ents, deals, clusters = inputs
    found = Q.dq_findings(accounts, ents, deals, clusters)
    details = Q.nest_details(found, ents, deals)
    doc = json.loads(Q.dq_report(found, details).first()["report"])
    assert [c["ValidationCategory"] for c in doc] == sorted(c["ValidationCategory"] for c in doc)
    assert sum(len(c["ValidationResult"]) for c in doc) == found.count()
    a4 = [e for c in doc for e in c["ValidationResult"] if e["AccountId"] == "A4"][0]
    assert [x["EntitlementId"] for x in a4["EntitlementDetails"]] == ["E2"]
    assert "OpportunityDetails" not in a4
    counts = {r["validation_category"]: (r["findings"], r["accounts"]) for r in Q.dq_rule_counts(found).collect()}
    assert counts[Q.SAAS_UNENTITLED.validation_category] == (2, 1)


def test_details_placeholder_for_accounts_without_children(inputs):
    accounts, ents, deals, clusters = inputs
    found = Q.dq_findings(accounts, ents, deals, clusters)
    rows = {r["account_id"]: r for r in Q.nest_details(found, ents, deals).collect()}
    assert rows["A3"]["entitlement_details"][0]["entitlement_id"] is None
    assert [o["opportunity_id"] for o in rows["A3"]["opportunity_details"]] == ["O4", "O5"]


def test_empty_findings_give_an_empty_report(spark, inputs):
    _, ents, deals, _ = inputs
    none = Q.dq_findings(*[df.limit(0) for df in inputs])
    assert Q.dq_report(none, Q.nest_details(none, ents, deals)).first()["report"] == "[]"
