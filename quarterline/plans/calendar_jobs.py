"""Calendar jobs: the date dimension and the periods reports are cut by.

The dimension's range starts from the default (2010-08-02 to 2099-07-31) and
widens to any transaction date or satellite load date outside it, so every
date a job meets has a calendar row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators import calendar as C
from quarterline.sources.sinks import run_dir
from quarterline.sources.tables import HEADERS, SATELLITE, Tables

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def data_calendar(spark: SparkSession, base: str) -> FiscalCalendar:
    """The default fiscal calendar widened to the dates found in the tables."""
    t = Tables(spark, base)
    return C.calendar_range(spark, [(t[HEADERS], "trandate"), (t[SATELLITE], "load_date")])


def days(spark: SparkSession, base: str) -> tuple[DataFrame, FiscalCalendar]:
    cal = data_calendar(spark, base)
    return C.date_spine(spark, cal), cal


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    """One row per day of the calendar range."""
    d, _ = days(spark, base)
    return d


def calendar_attributes(spark: SparkSession, base: str) -> DataFrame:
    d, _ = days(spark, base)
    return C.calendar_attributes(d)


def fiscal_periods(spark: SparkSession, base: str) -> DataFrame:
    d, cal = days(spark, base)
    return C.fiscal_periods(d, cal)


def fiscal_week_13(spark: SparkSession, base: str) -> DataFrame:
    d, cal = days(spark, base)
    return C.fiscal_week(d, cal)


def quarter_weeks(spark: SparkSession, base: str) -> DataFrame:
    d, cal = days(spark, base)
    return C.quarter_weeks(d, cal)


def period_flags(spark: SparkSession, base: str) -> DataFrame:
    d, cal = days(spark, base)
    return C.period_flags(d, cal)


def build_date_dimension(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build the 42-column date dimension, replace the stored table whole, and read it back.

    Rows are written in date order (a range sort over a generated spine).
    """
    cal = data_calendar(spark, base)
    target = target or run_dir(spark, "date_dimension")
    dim = C.date_dimension(spark, cal).orderBy("date")
    dim.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def reporting_periods(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d, cal = days(spark, base)
    return C.reporting_periods(d, cal, as_of)


def quarters(spark: SparkSession, base: str) -> tuple[DataFrame, FiscalCalendar]:
    d, cal = days(spark, base)
    return C.quarter_dimension(d, cal), cal


def prior_year_quarters(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    q, cal = quarters(spark, base)
    return C.prior_year_quarters(q, cal, as_of)


def trailing_quarters(spark: SparkSession, base: str, first: str = "2020-Q1",
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    q, cal = quarters(spark, base)
    return C.trailing_quarters(q, cal, first, as_of)

