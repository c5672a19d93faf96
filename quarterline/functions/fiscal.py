"""Fiscal calendar arithmetic as Spark column expressions.

The fiscal year starts on 1 August and is named for the calendar year in which
it ends (fiscal 2022 runs 2021-08-01 to 2022-07-31). Quarters are three fiscal
months each. Period bounds are clipped to the calendar's date range, so the
first quarter of a range that starts mid-quarter begins on the range start.

Every attribute is a pure expression of a date column plus the range literals,
so jobs attach fiscal periods to fact rows without joining a calendar table:
the work stays inside whole-stage codegen and nothing is shuffled or broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default range of the date dimension: day numbers start at 1 after
# 2010-08-01, and the dimension stops at the end of fiscal 2099.
DEFAULT_START = dt.date(2010, 8, 2)
DEFAULT_END = dt.date(2099, 7, 31)

# Sentinel delete date meaning "not deleted".
OPEN_END = dt.date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


@dataclass(frozen=True)
class FiscalCalendar:
    """A fiscal calendar over a closed date range.

    ``start_month`` is the calendar month in which the fiscal year begins.
    """

    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    start_month: int = 8

    # -- python-side helpers for literal dates --------------------------------
    def fiscal_year_of(self, d: dt.date) -> int:
        return d.year + (1 if self.start_month > 1 and d.month >= self.start_month else 0)

    def quarter_of(self, d: dt.date) -> int:
        return ((d.month - self.start_month) % 12) // 3 + 1

    def quarter_index_of(self, d: dt.date) -> int:
        return self.fiscal_year_of(d) * 4 + self.quarter_of(d)

    @property
    def start_lit(self) -> Column:
        return F.lit(self.start)

    @property
    def end_lit(self) -> Column:
        return F.lit(self.end)

    # -- numbers ----------------------------------------------------------------
    def fiscal_year_num(self, d: Column | str) -> Column:
        d = _col(d)
        if self.start_month == 1:
            return F.year(d)
        return (F.year(d) + F.when(F.month(d) >= self.start_month, 1).otherwise(0)).cast("int")

    def fiscal_month_num(self, d: Column | str) -> Column:
        """1 for the first fiscal month (August) up to 12."""
        return (F.pmod(F.month(_col(d)) - self.start_month, F.lit(12)) + 1).cast("int")

    def fiscal_quarter_no(self, d: Column | str) -> Column:
        return (F.floor((self.fiscal_month_num(d) - 1) / 3) + 1).cast("int")

    def fiscal_month_sequence(self, d: Column | str) -> Column:
        """1 to 3: position of the month within its quarter."""
        return (F.pmod(self.fiscal_month_num(d) - 1, F.lit(3)) + 1).cast("int")

    def quarter_index(self, d: Column | str) -> Column:
        """A number that increases by one per fiscal quarter."""
        return (self.fiscal_year_num(d) * 4 + self.fiscal_quarter_no(d)).cast("int")

    def quarter_sequence(self, d: Column | str) -> Column:
        """Quarters numbered 1, 2, ... from the first quarter of the range."""
        return (self.quarter_index(d) - F.lit(self.quarter_index_of(self.start) - 1)).cast("int")

    # -- bounds -----------------------------------------------------------------
    def fiscal_year_start(self, d: Column | str) -> Column:
        """First day of the fiscal year, never clipped."""
        return F.make_date(self.fiscal_year_num(d) - (1 if self.start_month > 1 else 0),
                           F.lit(self.start_month), F.lit(1))

    def fiscal_year_end(self, d: Column | str) -> Column:
        """Last day of the fiscal year, never clipped."""
        return F.date_sub(F.add_months(self.fiscal_year_start(d), 12), 1)

    def _quarter_start_raw(self, d: Column | str) -> Column:
        return F.add_months(self.fiscal_year_start(d), (self.fiscal_quarter_no(d) - 1) * 3)

    def quarter_start(self, d: Column | str) -> Column:
        """First day of the fiscal quarter inside the range."""
        return F.greatest(self._quarter_start_raw(d), self.start_lit)

    def quarter_end(self, d: Column | str) -> Column:
        """Last day of the fiscal quarter inside the range."""
        raw = F.date_sub(F.add_months(self._quarter_start_raw(d), 3), 1)
        return F.least(raw, self.end_lit)

    def month_start(self, d: Column | str) -> Column:
        return F.greatest(F.trunc(_col(d), "month"), self.start_lit)

    def month_end(self, d: Column | str) -> Column:
        return F.least(F.last_day(_col(d)), self.end_lit)

    def fiscal_day_num(self, d: Column | str) -> Column:
        """1 on the first day of the fiscal year inside the range."""
        return (F.datediff(_col(d), F.greatest(self.fiscal_year_start(d), self.start_lit)) + 1).cast("int")

    # -- labels -----------------------------------------------------------------
    def fiscal_year_label(self, d: Column | str) -> Column:
        """'FY22' for fiscal 2022."""
        return F.concat(F.lit("FY"), F.lpad(F.pmod(self.fiscal_year_num(d), F.lit(100)).cast("string"), 2, "0"))

    def fiscal_quarter_num_label(self, d: Column | str) -> Column:
        """'Q1' to 'Q4'."""
        return F.concat(F.lit("Q"), self.fiscal_quarter_no(d).cast("string"))

    def fiscal_quarter_label(self, d: Column | str) -> Column:
        """'2022-Q1'."""
        return F.concat(self.fiscal_year_num(d).cast("string"), F.lit("-Q"), self.fiscal_quarter_no(d).cast("string"))

    def fiscal_quarter_finance_label(self, d: Column | str) -> Column:
        """'Q1-FY22'."""
        return F.concat(self.fiscal_quarter_num_label(d), F.lit("-"), self.fiscal_year_label(d))

    def fiscal_month_label(self, d: Column | str) -> Column:
        """'FY22-01' for August 2021: fiscal year and two-digit fiscal month."""
        return F.concat(self.fiscal_year_label(d), F.lit("-"), F.lpad(self.fiscal_month_num(d).cast("string"), 2, "0"))

    # -- weeks ------------------------------------------------------------------
    def fiscal_week_13(self, d: Column | str) -> Column:
        """Thirteen weeks counted back from the quarter end; week 1 takes the slack."""
        days_to_end = F.datediff(self.quarter_end(d), _col(d))
        return F.greatest(F.lit(13) - F.floor(days_to_end / 7), F.lit(1)).cast("int")

    def fiscal_week_13_bounds(self, d: Column | str) -> tuple[Column, Column]:
        """First and last date carrying the same thirteen-week label as ``d``."""
        qs, qe = self.quarter_start(d), self.quarter_end(d)
        back = (F.lit(13) - self.fiscal_week_13(d)) * 7
        end = F.date_sub(qe, back.cast("int"))
        start = F.when(self.fiscal_week_13(d) == 1, qs).otherwise(
            F.greatest(qs, F.date_sub(end, 6)))
        return start, end

    def quarter_week(self, d: Column | str) -> tuple[Column, Column, Column]:
        """Sunday-Saturday weeks cut at quarter bounds, 1-2 day stubs merged.

        Returns (week number, week start date, week end date). With ``i`` the
        zero-based day of the quarter, ``n`` its length and ``o`` the weekday
        of its first day (Sunday 0), week ``j = (i + o) div 7`` is clamped to
        ``[lo, hi]``, where ``lo``/``hi`` skip a first/last stub of at most two
        days.
        """
        d = _col(d)
        qs, qe = self.quarter_start(d), self.quarter_end(d)
        i = F.datediff(d, qs)
        n = F.datediff(qe, qs) + 1
        o = F.dayofweek(qs) - 1
        lo = F.when(F.lit(7) - o <= 2, 1).otherwise(0)
        last = n - 1 + o
        hi = F.floor(last / 7) - F.when(F.pmod(last, F.lit(7)) + 1 <= 2, 1).otherwise(0)
        j = F.least(F.greatest(F.floor((i + o) / 7), lo), hi)
        number = (j - lo + 1).cast("int")
        start_i = F.when(j == lo, 0).otherwise(j * 7 - o)
        end_i = F.when(j == hi, n - 1).otherwise(j * 7 - o + 6)
        return number, F.date_add(qs, start_i.cast("int")), F.date_add(qs, end_i.cast("int"))

    # -- quarters by index ------------------------------------------------------
    def quarter_index_start(self, idx: Column | str) -> Column:
        """First day (unclipped) of the quarter numbered ``idx`` by ``quarter_index``."""
        idx = _col(idx)
        fy = F.floor((idx - 1) / 4)
        q = idx - fy * 4
        first = F.make_date((fy - (1 if self.start_month > 1 else 0)).cast("int"),
                            F.lit(self.start_month), F.lit(1))
        return F.add_months(first, ((q - 1) * 3).cast("int"))

    def quarter_index_end(self, idx: Column | str) -> Column:
        """Last day (unclipped) of the quarter numbered ``idx``."""
        return F.date_sub(F.add_months(self.quarter_index_start(idx), 3), 1)

    # -- range ------------------------------------------------------------------
    def widened(self, lo: dt.date | None, hi: dt.date | None) -> "FiscalCalendar":
        """The same calendar with its range widened to cover [lo, hi]."""
        start = min(self.start, lo) if lo else self.start
        end = max(self.end, hi) if hi else self.end
        return FiscalCalendar(start, end, self.start_month)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def week_of_year(d: Column | str, week_start: int = 6) -> Column:
    """Week of year for weeks starting on ``week_start`` (Monday 1 ... Sunday 7).

    The week is numbered by the day of year of its fourth day, as ISO weeks
    are; with ``week_start=1`` this is the ISO week number.
    """
    d = _col(d)
    dow = day_of_week(d, week_start)
    fourth = F.date_add(F.date_sub(d, dow.cast("int")), 4)
    return (F.floor((F.dayofyear(fourth) - 1) / 7) + 1).cast("int")


def day_of_week(d: Column | str, week_start: int = 1) -> Column:
    """1 on ``week_start`` (Monday 1 ... Sunday 7) up to 7."""
    # weekday(): Monday 0 ... Sunday 6
    return (F.pmod(F.weekday(_col(d)) + 1 - week_start, F.lit(7)) + 1).cast("int")
