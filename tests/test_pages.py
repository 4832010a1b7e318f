"""Page extraction on small pages written for the test (made-up content)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import pages as ops
from ledgerline.sources.html import page_parts

TABLE_PAGE = """<html><body><nav><a href="/x">menu</a></nav>
<table><thead><tr><th>Parameter</th><th>Mar 2023</th><th></th><th>Mar 2025</th></tr></thead>
<tbody>
<tr><td>Total Revenues</td><td>1,000</td><td>5</td><td>(2.5 Cr)</td></tr>
<tr><td>Short Row</td><td>7</td></tr>
<tr><td>Assets</td><td>1</td><td>2</td><td>3</td></tr>
<tr><td>Net Income<span> extra</span></td><td>N/A</td><td>x</td><td>12%</td>
</tbody></table></body></html>"""

ARIA_PAGE = """<div><table></table><div role="table"><div role="row"><span role="columnheader">Metric</span>
<span role="columnheader">Mar 2024</span></div><div role="row"><span role="rowheader">EBITDA</span>
<span role="cell">10</span></div></div></div>"""

WRAPPER_PAGE = """<div class="table-wrapper big"><div role="row"><span role="columnheader">Name</span>
<span role="cell">FY2022</span></div><div role="row"><span role="cell">Gross Profit</span><span role="cell">3k</span></div></div>"""

CONSOLIDATED = """<div data-row-company-id="abc"></div><a href="/company/source/quarter/77/1/2/">q</a>
<a href="/company/55/">x</a>
<section id="profit-loss"><table><thead><tr><th></th><th>Mar 2017</th><th>Mar 2018</th></tr></thead><tbody>
<tr><td>Expenses<button onclick="Company.showSchedule('Expenses', 'profit-loss', this)">+</button></td><td>1,2</td><td>3</td><td>4</td></tr>
<tr><td>Other</td><td>9</td></tr>
<tr><td>Sales<button onclick="Company.showSchedule('Sales', 'other', this)">+</button></td></tr>
</tbody></table></section>
<section id="balance-sheet"><table><thead><tr><th></th><th>TTM</th></tr></thead>
<tr><td>Total Assets</td><td>5</td></tr></table></section>
<button onclick="Company.showSchedule('Expenses', 'profit-loss', this)">+</button>"""


def _pages(spark):
    rows = [
        (1, "https://s.test/company/AAA/financials", TABLE_PAGE),
        (2, "https://s.test/company/BBB/financials", ARIA_PAGE),
        (3, "https://s.test/company/CCC/financials", WRAPPER_PAGE),
        (4, "https://s.test/company/DDD/consolidated/", CONSOLIDATED),
        (5, "https://s.test/company/EEE?x=1", "<a href='/company/9/'>x</a>"),
    ]
    return page_parts(spark.createDataFrame(rows, "page_id long, url string, html string")).cache()


def test_statement_extract(spark):
    got = {(r.page_id, r.parameter, r.report_date): r.value for r in ops.page_statement_facts(_pages(spark)).collect()}
    assert got == {
        (1, "Total Revenues", dt.date(2023, 3, 31)): Decimal("1000.000000"),
        (1, "Total Revenues", dt.date(2025, 3, 31)): Decimal("-25000000.000000"),
        (1, "Net Incomeextra", dt.date(2025, 3, 31)): Decimal("0.120000"),
        (1, "Short Row", dt.date(2023, 3, 31)): Decimal("7.000000"),
        (3, "Gross Profit", dt.date(2022, 3, 31)): Decimal("3000.000000"),
    }
    # The empty <table> on page 2 wins over its role=table grid, so that page yields nothing.


def test_section_extract(spark):
    got = sorted(
        (r.page_id, r.section, r.parameter, r.position, r.report_date, r.value)
        for r in ops.page_section_facts(_pages(spark)).collect()
    )
    assert got == [
        (4, "balance-sheet", "Total Assets", 0, None, Decimal("5.000000")),
        (4, "profit-loss", "Expenses", 0, dt.date(2017, 3, 31), Decimal("12.000000")),
        (4, "profit-loss", "Expenses", 1, dt.date(2018, 3, 31), Decimal("3.000000")),
    ]


def test_company_keys(spark):
    got = {r.page_id: (r.site_company_id, r.symbol) for r in ops.page_company_keys(_pages(spark)).collect()}
    assert got[4] == (77, "DDD")
    assert got[5] == (9, None)
    assert got[1] == (None, "AAA")


def test_schedule_items(spark):
    got = sorted((r.page_id, r.occurrence, r.parent, r.section) for r in ops.page_schedule_items(_pages(spark)).collect())
    assert got == [(4, 1, "Expenses", "profit-loss"), (4, 2, "Expenses", "profit-loss")]
