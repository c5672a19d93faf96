"""Reading the input tables.

Inputs are Parquet tables stored one per folder or file under a base path,
``<base>/<name>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into each scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, by role.
HUB = "opportunity_hub"
SATELLITE = "opportunity_sat"
HEADERS = "billing_headers"
LINES = "billing_lines"
ITEMS = "catalog_items"
LEDGER = "ledger_accounts"
RATES = "bundle_rates"
END_CUSTOMERS = "end_customers"
ACCOUNTS = "crm_accounts"
OPPORTUNITIES = "crm_opportunities"
ENTITLEMENTS = "entitlements"
CLUSTERS = "clusters"
ACCOUNT_HUB = "account_hub"
CURRENCIES = "transaction_currencies"
EXCHANGE_RATES = "exchange_rates"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table by name from ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """The table's lazy scan, made once per name (its schema is read once)."""
        if name not in self._scans:
            self._scans[name] = scan_table(self.spark, self.base, name)
        return self._scans[name]

    hub = property(lambda self: self[HUB])
    satellite = property(lambda self: self[SATELLITE])
    headers = property(lambda self: self[HEADERS])
    lines = property(lambda self: self[LINES])
    items = property(lambda self: self[ITEMS])
    ledger = property(lambda self: self[LEDGER])
    rates = property(lambda self: self[RATES])
    end_customers = property(lambda self: self[END_CUSTOMERS])
    accounts = property(lambda self: self[ACCOUNTS])
    opportunities = property(lambda self: self[OPPORTUNITIES])
    entitlements = property(lambda self: self[ENTITLEMENTS])
    clusters = property(lambda self: self[CLUSTERS])
