"""Fiscal calendar columns checked day by day against plain-Python rules.

The Python side states each rule the simple way (walk the days of a quarter,
cut weeks at Sundays, merge short stubs), while the library computes the same
values as closed-form column expressions.
"""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from quarterline.functions.fiscal import FiscalCalendar
from quarterline.operators import calendar as C

DAY = dt.timedelta(days=1)
# A range that starts and ends inside quarters, so clipping is exercised.
CAL = FiscalCalendar(dt.date(2019, 9, 14), dt.date(2024, 2, 10))


def days_of(cal: FiscalCalendar):
    d = cal.start
    while d <= cal.end:
        yield d
        d += DAY


def fiscal_year(d: dt.date) -> int:
    return d.year + 1 if d.month >= 8 else d.year


def quarter_no(d: dt.date) -> int:
    return ((d.month - 8) % 12) // 3 + 1


def quarter_bounds(d: dt.date, cal: FiscalCalendar) -> tuple[dt.date, dt.date]:
    first_month = 8 + (quarter_no(d) - 1) * 3
    y = fiscal_year(d) - 1 + (first_month - 1) // 12
    m = (first_month - 1) % 12 + 1
    qs = dt.date(y, m, 1)
    ny, nm = (y + 1, m + 3 - 12) if m + 3 > 12 else (y, m + 3)
    qe = dt.date(ny, nm, 1) - DAY
    return max(qs, cal.start), min(qe, cal.end)


def quarter_weeks_by_walking(qs: dt.date, qe: dt.date) -> dict[dt.date, tuple[int, dt.date, dt.date]]:
    """Cut [qs, qe] at Sundays, merge a first or last piece of 1-2 days into its neighbour."""
    pieces, cur = [], []
    d = qs
    while d <= qe:
        if cur and d.weekday() == 6:
            pieces.append(cur)
            cur = []
        cur.append(d)
        d += DAY
    pieces.append(cur)
    if len(pieces) > 1 and len(pieces[0]) <= 2:
        pieces[1] = pieces[0] + pieces[1]
        pieces.pop(0)
    if len(pieces) > 1 and len(pieces[-1]) <= 2:
        pieces[-2] = pieces[-2] + pieces[-1]
        pieces.pop()
    out = {}
    for n, p in enumerate(pieces, start=1):
        for day in p:
            out[day] = (n, p[0], p[-1])
    return out


@pytest.fixture(scope="module")
def dim(spark):
    rows = C.date_dimension(spark, CAL).collect()
    return {r["date"]: r for r in rows}


def test_spine_has_every_day_once(spark):
    rows = C.date_spine(spark, CAL).collect()
    dates = [r["date"] for r in rows]
    assert sorted(dates) == list(days_of(CAL))
    assert all(r["date_key"] == int(r["date"].strftime("%Y%m%d")) for r in rows)


def test_default_range_length(spark):
    assert C.date_spine(spark, FiscalCalendar()).count() == 32506


def test_dimension_has_42_columns(spark):
    assert len(C.date_dimension(spark, CAL).columns) == 42


def test_fiscal_periods(dim):
    seq, last_q = 0, None
    for d in days_of(CAL):
        r = dim[d]
        fy, q = fiscal_year(d), quarter_no(d)
        qs, qe = quarter_bounds(d, CAL)
        if (fy, q) != last_q:
            seq, last_q = seq + 1, (fy, q)
        assert r["fiscal_year_num"] == fy
        assert r["fiscal_year"] == f"FY{fy % 100:02d}"
        assert r["fiscal_year_start_date"] == dt.date(fy - 1, 8, 1)
        assert r["fiscal_year_end_date"] == dt.date(fy, 7, 31)
        assert r["fiscal_quarter"] == f"{fy}-Q{q}"
        assert r["fiscal_quarter_num"] == f"Q{q}"
        assert r["fiscal_quarter_finance"] == f"Q{q}-FY{fy % 100:02d}"
        assert (r["fiscal_quarter_start_date"], r["fiscal_quarter_end_date"]) == (qs, qe)
        assert r["fiscal_quarter_sequence_num"] == seq
        assert r["fiscal_month_num"] == (d.month - 8) % 12 + 1
        assert r["fiscal_month_sequence"] == ((d.month - 8) % 12) % 3 + 1
        assert r["fiscal_month"] == calendar.month_abbr[d.month]
        assert r["fiscal_month_start_date"] == max(d.replace(day=1), CAL.start)
        last = d.replace(day=calendar.monthrange(d.year, d.month)[1])
        assert r["fiscal_month_end_date"] == min(last, CAL.end)
        assert r["fiscal_day_num"] == (d - max(dt.date(fy - 1, 8, 1), CAL.start)).days + 1


def test_calendar_attributes(dim):
    for d in days_of(CAL):
        r = dim[d]
        # Weeks run Saturday to Friday; the week's fourth day is its Tuesday.
        saturday = d - dt.timedelta(days=(d.weekday() - 5) % 7)
        tuesday = saturday + 3 * DAY
        week = (tuesday.timetuple().tm_yday - 1) // 7 + 1
        assert r["calendar_week_of_year"] == week
        assert r["calendar_year_week"] == f"{d.year}-{week}"
        assert r["calendar_day_of_week_start_monday"] == d.isoweekday()
        assert r["calendar_day_of_week_start_sunday"] == d.isoweekday() % 7 + 1
        assert r["day_name"] == calendar.day_abbr[d.weekday()]
        assert r["calendar_day_of_week"] == calendar.day_name[d.weekday()]
        assert r["month_name"] == calendar.month_name[d.month]
        assert r["calendar_year_month"] == f"{d.year}-{d.month:02d}"
        assert r["calendar_year_quarter"] == f"{d.year}-Q{(d.month - 1) // 3 + 1}"
        assert r["calendar_day_of_year"] == d.timetuple().tm_yday


def test_thirteen_week_numbers(dim):
    for d in days_of(CAL):
        _, qe = quarter_bounds(d, CAL)
        assert dim[d]["fiscal_week"] == max(1, 13 - (qe - d).days // 7)
        assert dim[d]["fiscal_week_period"] == f"W-{dim[d]['fiscal_week']}"


def test_quarter_weeks_match_walking(dim):
    seen = set()
    for d in days_of(CAL):
        qs, qe = quarter_bounds(d, CAL)
        if (qs, qe) in seen:
            continue
        seen.add((qs, qe))
        expected = quarter_weeks_by_walking(qs, qe)
        for day, (n, ws, we) in expected.items():
            r = dim[day]
            assert (r["quarter_week_no"], r["week_start_date"], r["week_end_date"]) == (n, ws, we), day
            assert r["week_end_ind"] == ("Y" if day == we else "N")
            assert r["quarter_week_id"] == f"{r['fiscal_year']}-{r['fiscal_quarter_num']}-WK-{n}"


def test_quarter_week_examples(spark):
    rows = {r["date"]: r for r in C.date_dimension(spark, FiscalCalendar()).filter(
        "date between '2021-08-01' and '2021-10-31'").collect()}
    first, last = rows[dt.date(2021, 8, 1)], rows[dt.date(2021, 10, 31)]
    assert (first["quarter_week_no"], first["week_start_date"], first["week_end_date"]) == (
        1, dt.date(2021, 8, 1), dt.date(2021, 8, 7))
    assert (last["quarter_week_no"], last["week_start_date"], last["week_end_date"]) == (
        13, dt.date(2021, 10, 24), dt.date(2021, 10, 31))


def test_period_flags(spark):
    rows = {r["date"]: r for r in C.period_flags(C.date_spine(spark, CAL), CAL).collect()}
    by_label: dict[str, list[dt.date]] = {}
    for d, r in rows.items():
        by_label.setdefault(r["fiscal_week"], []).append(d)
    for d, r in rows.items():
        label_days = by_label[r["fiscal_week"]]
        assert (r["fiscal_week_start_date"], r["fiscal_week_end_date"]) == (min(label_days), max(label_days))
        assert r["fiscal_wk_strt_ind"] == ("Y" if d == min(label_days) else "N")
        assert r["fiscal_wk_end_ind"] == ("Y" if d == max(label_days) else "N")
        assert r["fiscal_qtr_end_ind"] == ("Y" if d == r["fiscal_quarter_end_date"] else "N")
        assert r["fiscal_month"] == f"{r['fiscal_year']}-{r['fiscal_month_num']:02d}"


def test_reporting_periods(spark):
    cal = FiscalCalendar()
    r = C.reporting_periods(C.date_spine(spark, cal), cal, dt.date(2027, 1, 1)).first()
    assert r["last_closed_month_end"] == dt.date(2026, 12, 31)
    assert (r["current_quarter"], r["current_quarter_start_date"], r["current_quarter_end_date"]) == (
        "2027-Q2", dt.date(2026, 11, 1), dt.date(2027, 1, 31))
    assert (r["previous_quarter"], r["previous_quarter_start_date"]) == ("2027-Q1", dt.date(2026, 8, 1))
    assert (r["previous_quarter_prior_year"], r["previous_quarter_prior_year_end_date"]) == (
        "2026-Q1", dt.date(2025, 10, 31))
    r2 = C.reporting_periods(C.date_spine(spark, cal), cal, dt.date(2026, 11, 1)).first()
    assert r2["current_quarter"] == "2027-Q1"


def test_trailing_and_prior_quarters(spark):
    cal = FiscalCalendar()
    q = C.quarter_dimension(C.date_spine(spark, cal), cal)
    bridge = C.trailing_quarters(q, cal, "2020-Q1", dt.date(2027, 1, 1)).collect()
    assert len(bridge) == 120
    first = sorted((r["quarter_rank"], r["running_fiscal_quarter"]) for r in bridge
                   if r["fiscal_quarter"] == "2020-Q1")
    assert first == [(1, "2020-Q1"), (2, "2019-Q4"), (3, "2019-Q3"), (4, "2019-Q2")]
    prior = {r["fiscal_quarter"]: r["prior_fiscal_quarter"]
             for r in C.prior_year_quarters(q, cal, dt.date(2027, 1, 1)).collect()}
    assert prior["2027-Q2"] == "2026-Q2"
    assert "2012-Q1" not in prior and "2011-Q4" not in prior and "2012-Q2" in prior
    assert max(prior) == "2027-Q2"
