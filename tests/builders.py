"""Small hand-built input tables with the same columns and types as the stored ones.

Every row here is made up for the tests. ``table(spark, name, rows)`` takes a
list of dicts; missing keys are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "billing_lines": "transaction_key bigint, transaction_id bigint, transaction_line_id bigint, "
                     "chart_of_accounts_key bigint, item_key bigint, legacy_term_start_date date, "
                     "legacy_term_end_date date, amount_foreign decimal(30,15)",
    "billing_headers": "transaction_key bigint, tranid string, transaction_type string, crm_opportunity string, "
                       "end_user_key bigint, trandate date, trandate_key int",
    "crm_opportunities": "opportunity_id string, account_id string, owner_key bigint, type string, "
                         "opportunity_name string, po_number string, primary_use_case string, "
                         "secondary_use_cases string, sub_renewal string, supposed_to_be_sub_renewal string, "
                         "stage_name string, type_classification string, is_saas boolean, saas_acv decimal(18,2), "
                         "created_date timestamp_ntz, last_modified_date timestamp_ntz",
    "catalog_items": "item_key bigint, product_key bigint, item_id string, crm_product_id string, full_name string, "
                     "sales_description string, subtype string, type_name string, saas_product_family string, "
                     "product_category_key bigint, product_category string, product_family_key bigint, "
                     "product_family string, product_family_full_name string, product_family_subtype_key bigint, "
                     "product_family_subtype_name string",
    "ledger_accounts": "chart_of_accounts_key bigint, chart_of_account_full_name string, type_name string",
    "end_customers": "customer_key bigint, company_name string",
    "bundle_rates": "bundle_hashkey string, full_name string, sw_share decimal(30,15), hw_support decimal(30,15), "
                    "start_date date, end_date date, load_date timestamp_ntz",
    "crm_accounts": "account_id string, name string, industry string, industry_new string, account_geo string, "
                    "account_segment string, type string, customer_active_products string, "
                    "saas_customer_type string, reporting_duplicate boolean, churned boolean, "
                    "created_date timestamp_ntz, last_modified_date timestamp_ntz",
    "entitlements": "entitlement_id string, account_id string, entitlement_name string, status string, "
                    "saas_product_family string, created_date timestamp_ntz, last_modified_date timestamp_ntz",
    "clusters": "cluster_id bigint, account_id string, cluster_name string, software_version string, "
                "endpoint string, claimed boolean",
    "transaction_currencies": "transaction_key bigint, currency_code string",
    "exchange_rates": "rate_key string, currency_code string, rate_date date, usd_rate decimal(18,6), load_date timestamp_ntz",
    "account_hub": "account_hashkey string, id string, parent_account_id string",
    "account_sat": "account_hashkey string, load_date timestamp_ntz, dv_hard_deleted_date timestamp_ntz, "
                   "created_date timestamp_ntz, last_modified_date timestamp_ntz, system_modstamp timestamp_ntz, "
                   "name string, industry string, account_geo string, account_segment string, type string, owner_id string",
    "opportunity_hub": "opportunity_hashkey string, id string",
    "opportunity_sat": "opportunity_hashkey string, load_date timestamp_ntz, dv_hard_deleted_date timestamp_ntz, "
                       "created_date timestamp_ntz, last_modified_date timestamp_ntz, "
                       "system_modstamp timestamp_ntz, close_date date, name string, sourced_by string, "
                       "stage_name string, type string, lead_source string, influenced_by string, "
                       "account_id string, owner_id string, forecast_sales_acv decimal(18,2), "
                       "influenced_value_customer_success decimal(18,2), influenced_value_marketing decimal(18,2), "
                       "influenced_value_partner decimal(18,2), influenced_value_sdr decimal(18,2), "
                       "is_deleted boolean, dv_hard_deleted boolean",
}


def schema(spark: SparkSession, name: str) -> StructType:
    return spark.createDataFrame([], SCHEMAS[name]).schema


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    s = schema(spark, name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def write_tables(spark: SparkSession, base: str, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``<base>/<name>.parquet``; every other known table is written empty."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            f"{base}/{name}.parquet")
    return base


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x))
