"""Billing lines in one reporting currency, at the exchange rate of their transaction date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.functions.decimals import EXCHANGE, scaled_money
from quarterline.operators.asof import latest_on_or_before

BASE_CURRENCY = "USD"


def currency(code: Column) -> Column:
    """``code`` in upper case without surrounding spaces; NULL when nothing is left."""
    clean = F.upper(F.trim(code))
    return F.when(clean != "", clean)


def transaction_rates(headers: DataFrame, currencies: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """(transaction_key, currency, exchange_rate) of every transaction; the rate is 1 in ``base`` and NULL where none is known.

    ``currencies`` has one row per transaction. The rate is the last one on or
    before the transaction date; of corrected rates, the one loaded last counts.
    Rates are looked up for transactions, which are far fewer than their lines.
    """
    dated = (headers.select("transaction_key", "trandate")
             .join(currencies.select("transaction_key", currency(F.col("currency_code")).alias("currency")), "transaction_key", "left"))
    known = rates.select(currency(F.col("currency_code")).alias("currency"), "rate_date", "load_date", F.col("usd_rate").alias("exchange_rate"))
    found = latest_on_or_before(dated, known, ["currency"], "trandate", "rate_date", ["exchange_rate"], newest=["load_date", "exchange_rate"])
    rate = F.when(F.col("currency") == base, F.lit(1)).otherwise(F.col("exchange_rate"))
    return found.select("transaction_key", "currency", rate.cast(EXCHANGE).alias("exchange_rate"))


def convert_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """``lines`` with their currency and exchange rate, and ``amount_foreign`` converted where there is a rate.

    The lines were joined to their headers on ``transaction_key``, so this join
    finds them in place and shuffles only the rates.
    """
    amount = F.when(F.col("exchange_rate").isNull(), F.col("amount_foreign")).otherwise(
        scaled_money(F.col("amount_foreign"), F.col("exchange_rate"), rate_type=EXCHANGE))
    return lines.join(rates, "transaction_key", "left").withColumn("amount_foreign", amount)
