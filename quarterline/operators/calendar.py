"""Fiscal date dimension and the reporting periods derived from it.

The dimension holds one row per day of a closed range. It is generated with
``spark.range`` (whose exact row count Catalyst knows) and every attribute is a
column expression, so building it costs one narrow stage, and joining it is a
broadcast the optimizer can size on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.fiscal import FiscalCalendar, date_key, day_of_week, week_of_year


def calendar_range(spark: SparkSession, dated: list[tuple[DataFrame, str]],
                   base: FiscalCalendar | None = None) -> FiscalCalendar:
    """A calendar whose range covers ``base`` and every date in ``dated``.

    ``dated`` lists (DataFrame, column) pairs; timestamps count by their date.
    One aggregate job returns the extreme dates, a single row to the driver.
    """
    base = base or FiscalCalendar()
    if not dated:
        return base
    parts = [df.select(F.to_date(F.col(c)).alias("d")) for df, c in dated]
    bounds = parts[0]
    for p in parts[1:]:
        bounds = bounds.unionByName(p)
    row = bounds.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return base.widened(row["lo"], row["hi"])


def date_spine(spark: SparkSession, cal: FiscalCalendar) -> DataFrame:
    """One row per day from ``cal.start`` to ``cal.end``, both included."""
    n = cal.days
    parts = max(1, min(64, n // 50_000 + 1))
    days = spark.range(0, n, 1, parts).select(
        F.date_add(F.lit(cal.start), F.col("id").cast("int")).alias("date"))
    return days.select("date", date_key("date").alias("date_key"))


def _calendar_exprs(week_start: int) -> list:
    d = F.col("date")
    woy = week_of_year(d, week_start)
    return [
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("calendar_quarter_short"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("calendar_year_quarter"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "yyyy-MM").alias("calendar_year_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("calendar_month_short"),
        F.dayofmonth(d).alias("calendar_day_of_month"),
        day_of_week(d, 1).alias("calendar_day_of_week_start_monday"),
        day_of_week(d, 7).alias("calendar_day_of_week_start_sunday"),
        F.date_format(d, "EEE").alias("day_name"),
        F.date_format(d, "EEEE").alias("calendar_day_of_week"),
        woy.alias("calendar_week_of_year"),
        F.concat(F.year(d).cast("string"), F.lit("-"), woy.cast("string")).alias("calendar_year_week"),
        F.dayofyear(d).alias("calendar_day_of_year"),
    ]


def _fiscal_exprs(cal: FiscalCalendar) -> list:
    d = F.col("date")
    return [
        cal.fiscal_year_num(d).alias("fiscal_year_num"),
        cal.fiscal_year_label(d).alias("fiscal_year"),
        cal.fiscal_year_start(d).alias("fiscal_year_start_date"),
        cal.fiscal_year_end(d).alias("fiscal_year_end_date"),
        cal.fiscal_quarter_num_label(d).alias("fiscal_quarter_num"),
        cal.fiscal_quarter_label(d).alias("fiscal_quarter"),
        cal.fiscal_quarter_finance_label(d).alias("fiscal_quarter_finance"),
        cal.quarter_start(d).alias("fiscal_quarter_start_date"),
        cal.quarter_end(d).alias("fiscal_quarter_end_date"),
        cal.quarter_sequence(d).alias("fiscal_quarter_sequence_num"),
        F.date_format(d, "MMM").alias("fiscal_month"),
        cal.fiscal_month_num(d).alias("fiscal_month_num"),
        cal.fiscal_month_sequence(d).alias("fiscal_month_sequence"),
        cal.month_start(d).alias("fiscal_month_start_date"),
        cal.month_end(d).alias("fiscal_month_end_date"),
        d.alias("fiscal_date"),
        cal.fiscal_day_num(d).alias("fiscal_day_num"),
    ]


def _week13_exprs(cal: FiscalCalendar) -> list:
    w = cal.fiscal_week_13("date")
    return [
        w.alias("fiscal_week"),
        F.concat(F.lit("W-"), w.cast("string")).alias("fiscal_week_period"),
    ]


def _quarter_week_exprs(cal: FiscalCalendar) -> list:
    d = F.col("date")
    number, start, end = cal.quarter_week(d)
    return [
        number.alias("quarter_week_no"),
        F.concat(cal.fiscal_year_label(d), F.lit("-"), cal.fiscal_quarter_num_label(d),
                 F.lit("-WK-"), number.cast("string")).alias("quarter_week_id"),
        start.alias("week_start_date"),
        end.alias("week_end_date"),
        F.when(d == end, "Y").otherwise("N").alias("week_end_ind"),
    ]


def calendar_attributes(days: DataFrame, week_start: int = 6) -> DataFrame:
    """Calendar year, quarter, month, week and day attributes of each ``date``.

    ``week_start`` (Monday 1 ... Sunday 7; Saturday by default) fixes the weeks
    behind the week-of-year number, which counts weeks by their fourth day. The
    ``year-week`` label keeps the date's own calendar year.
    """
    return days.select("date", *_calendar_exprs(week_start))


def fiscal_periods(days: DataFrame, cal: FiscalCalendar) -> DataFrame:
    """Fiscal year, quarter, month and day attributes, with clipped period bounds."""
    return days.select("date", *_fiscal_exprs(cal))


def fiscal_week(days: DataFrame, cal: FiscalCalendar) -> DataFrame:
    """Thirteen weeks counted back from each quarter end; week 1 holds the slack."""
    return days.select("date", *_week13_exprs(cal))


def quarter_weeks(days: DataFrame, cal: FiscalCalendar) -> DataFrame:
    """Sunday-Saturday weeks cut at quarter bounds, 1-2 day stubs merged."""
    return days.select("date", *_quarter_week_exprs(cal))


def date_dimension(spark: SparkSession, cal: FiscalCalendar, week_start: int = 6) -> DataFrame:
    """The 42-column date dimension: spine, calendar, fiscal, 13-week and quarter-week columns.

    One projection over the spine; no join is planned.
    """
    return date_spine(spark, cal).select(
        "date", "date_key", *_calendar_exprs(week_start), *_fiscal_exprs(cal),
        *_week13_exprs(cal), *_quarter_week_exprs(cal))


def period_flags(days: DataFrame, cal: FiscalCalendar) -> DataFrame:
    """Fiscal month and week labels, week bounds and first/last-day flags per day."""
    d = F.col("date")
    qs, qe = cal.quarter_start(d), cal.quarter_end(d)
    ms, me = cal.month_start(d), cal.month_end(d)
    ws, we = cal.fiscal_week_13_bounds(d)
    w = cal.fiscal_week_13(d)

    def flag(c):
        return F.when(d == c, "Y").otherwise("N")

    return days.select(
        d,
        date_key(d).alias("date_key"),
        cal.fiscal_year_label(d).alias("fiscal_year"),
        cal.fiscal_quarter_label(d).alias("fiscal_quarter"),
        cal.fiscal_quarter_num_label(d).alias("fiscal_quarter_num"),
        qs.alias("fiscal_quarter_start_date"),
        qe.alias("fiscal_quarter_end_date"),
        cal.fiscal_month_label(d).alias("fiscal_month"),
        cal.fiscal_month_num(d).alias("fiscal_month_num"),
        ms.alias("fiscal_month_start_date"),
        me.alias("fiscal_month_end_date"),
        F.concat(cal.fiscal_year_label(d), F.lit("-"), cal.fiscal_quarter_num_label(d),
                 F.lit("-W-"), w.cast("string")).alias("fiscal_week"),
        ws.alias("fiscal_week_start_date"),
        we.alias("fiscal_week_end_date"),
        flag(qs).alias("fiscal_qtr_strt_ind"),
        flag(qe).alias("fiscal_qtr_end_ind"),
        flag(ms).alias("fiscal_mo_strt_ind"),
        flag(me).alias("fiscal_mo_end_ind"),
        flag(ws).alias("fiscal_wk_strt_ind"),
        flag(we).alias("fiscal_wk_end_ind"),
    )


def previous_month_end(as_of: dt.date) -> dt.date:
    """The day before the first day of the month holding ``as_of``."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def quarter_dimension(days: DataFrame, cal: FiscalCalendar) -> DataFrame:
    """One row per fiscal quarter of the calendar: labels, clipped bounds and sequence number.

    At most a few hundred rows for any realistic range, so jobs broadcast it.
    """
    d = F.col("date")
    return (days.select(
        cal.fiscal_year_label(d).alias("fiscal_year"),
        cal.fiscal_quarter_label(d).alias("fiscal_quarter"),
        cal.quarter_start(d).alias("fiscal_quarter_start_date"),
        cal.quarter_end(d).alias("fiscal_quarter_end_date"),
        cal.quarter_sequence(d).alias("fiscal_quarter_sequence_num"))
        .distinct())


def reporting_periods(days: DataFrame, cal: FiscalCalendar, as_of: dt.date) -> DataFrame:
    """One row of reporting dates derived from ``as_of``, read off the calendar.

    The last closed month end; the quarter holding ``as_of - 1 day``; the
    quarter before the one holding ``as_of``; and that quarter a year earlier.
    The three quarters are picked by one filtered aggregate over the calendar.
    """
    yesterday = as_of - dt.timedelta(days=1)
    as_of_quarter_start = cal_quarter_start(cal, as_of)
    previous_day = as_of_quarter_start - dt.timedelta(days=1)
    prior_year_day = previous_day.replace(year=previous_day.year - 1)
    d = F.col("date")
    picks = {"current_quarter": yesterday, "previous_quarter": previous_day,
             "previous_quarter_prior_year": prior_year_day}
    aggs = [F.lit(as_of).alias("as_of"), F.lit(previous_month_end(as_of)).alias("last_closed_month_end")]
    for name, day in picks.items():
        hit = d == F.lit(day)
        aggs += [
            F.max(F.when(hit, cal.fiscal_quarter_label(d))).alias(name),
            F.max(F.when(hit, cal.quarter_start(d))).alias(f"{name}_start_date"),
            F.max(F.when(hit, cal.quarter_end(d))).alias(f"{name}_end_date"),
        ]
    return days.filter(d.isin(*picks.values())).agg(*aggs)


def cal_quarter_start(cal: FiscalCalendar, day: dt.date) -> dt.date:
    """Unclipped first day of the fiscal quarter holding ``day``."""
    months_in = (day.month - cal.start_month) % 3
    y, m = day.year, day.month - months_in
    if m < 1:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def prior_year_quarters(quarters: DataFrame, cal: FiscalCalendar, as_of: dt.date) -> DataFrame:
    """Each quarter up to the current one paired with the same quarter a year earlier.

    Both clipped bounds must equal this quarter's moved back 12 months, so a
    quarter whose partner is clipped (or missing) has no row.
    """
    current_end = cal.quarter_end(F.lit(as_of - dt.timedelta(days=1)))
    q = quarters.filter(F.col("fiscal_quarter_end_date") <= current_end).select(
        "fiscal_quarter", "fiscal_quarter_start_date", "fiscal_quarter_end_date")
    p = quarters.select(
        F.col("fiscal_quarter").alias("prior_fiscal_quarter"),
        F.col("fiscal_quarter_start_date").alias("prior_fiscal_quarter_start_date"),
        F.col("fiscal_quarter_end_date").alias("prior_fiscal_quarter_end_date"))
    cond = ((F.add_months(F.col("fiscal_quarter_start_date"), -12) == F.col("prior_fiscal_quarter_start_date"))
            & (F.add_months(F.col("fiscal_quarter_end_date"), -12) == F.col("prior_fiscal_quarter_end_date")))
    return q.join(p, cond, "inner")


def trailing_quarters(quarters: DataFrame, cal: FiscalCalendar, first: str, as_of: dt.date,
                      n: int = 4) -> DataFrame:
    """Bridge each reporting quarter from ``first`` to the current one to itself and the n - 1 before.

    ``quarter_rank`` is 1 for the quarter itself. The bridge is an equi-join on
    the quarter sequence number after exploding the ranks.
    """
    year, quarter = first.split("-Q")
    first_idx = int(year) * 4 + int(quarter)
    current_idx = cal.quarter_index_of(as_of - dt.timedelta(days=1))
    idx = cal.quarter_index(F.col("fiscal_quarter_start_date"))
    reporting = (quarters.filter(idx.between(first_idx, current_idx))
                 .withColumn("quarter_rank", F.explode(F.sequence(F.lit(1), F.lit(n))))
                 .withColumn("_running_seq", F.col("fiscal_quarter_sequence_num") - F.col("quarter_rank") + 1))
    running = quarters.select(
        F.col("fiscal_quarter_sequence_num").alias("_running_seq"),
        F.col("fiscal_year").alias("running_fiscal_year"),
        F.col("fiscal_quarter").alias("running_fiscal_quarter"),
        F.col("fiscal_quarter_start_date").alias("running_fiscal_quarter_start_date"),
        F.col("fiscal_quarter_end_date").alias("running_fiscal_quarter_end_date"))
    return (reporting.join(running, "_running_seq", "inner")
            .select("fiscal_year", "fiscal_quarter", "fiscal_quarter_start_date", "fiscal_quarter_end_date",
                    "running_fiscal_year", "running_fiscal_quarter", "running_fiscal_quarter_start_date",
                    "running_fiscal_quarter_end_date", F.col("quarter_rank").cast("int")))
