"""Returns, valuations, forecasts and board changes on small tables with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from ledgerline.operators import disclosures, facts, filings, portfolio, returns, valuation

PRICE = "company_id long, trade_date date, value double"
FACT = "company_id long, statement string, report_date date, parameter string, value decimal(28,6)"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def revenue(company: int, year: int, value: float, account: str = "total revenues") -> tuple:
    return company, "profit_and_loss", dt.date(year, 3, 31), account, Decimal(str(value))


def test_bonus_issues_and_splits_become_ratios(spark):
    purposes = [
        ("BONUS 1:2", 2 / 3), ("Face Value Split From Rs 10 To Re 1", 0.1), ("Bonus 0:1", None), ("Split From Rs 10 To Rs 0", None),
        ("Interim Dividend - Rs 2.50 Per Share", None), (None, None), ("Bonus issue", None),
    ]
    rows = [(i, text, day("2024-01-02")) for i, (text, _) in enumerate(purposes)]
    rows += [(0, "Bonus 2:4", day("2024-01-02")), (50, "Bonus 1:1 / Split From Rs 5 To Rs 1", day("2024-01-02")), (51, "Bonus 1:1", None)]
    actions = spark.createDataFrame(rows, "company_id long, purpose string, ex_date date")
    got = sorted((r["company_id"], r["ratio"]) for r in returns.share_ratios(actions).collect())
    assert got == [(0, 2 / 3), (1, 0.1), (50, 0.2), (50, 0.5)]
    prices = spark.createDataFrame([(50, day(d), v) for d, v in [("2024-01-01", 100.0), ("2024-01-02", 10.0), ("2023-01-01", None)]], PRICE)
    adjusted = {str(r["trade_date"]): (r["factor"], r["adjusted_price"]) for r in returns.adjusted_prices(prices, actions).collect()}
    assert adjusted == {"2024-01-01": (0.1, 10.0), "2024-01-02": (1.0, 10.0), "2023-01-01": (0.1, None)}


def test_market_value_carries_prices_over_months_without_any(spark):
    prices = spark.createDataFrame(
        [(1, day("2024-01-10"), 10.0), (1, day("2024-01-20"), 12.0), (1, day("2024-04-05"), 20.0), (1, day("2024-04-06"), None), (2, day("2024-05-31"), 7.0)], PRICE)
    positions = spark.createDataFrame([
        (8, "Equity", "A Ltd", 2.0, 5.0, day("2023-06-01")), (8, "Bond", "A Ltd", 1.0, 100.0, day("2024-02-29")),
        (8, "Equity", "B Ltd", 1.0, 3.0, day("2024-04-30")), (9, "Equity", "A Ltd", 1.0, 1.0, day("2024-06-01")),
    ], "portfolio_id long, asset_type string, name string, quantity double, price double, opened_on date")
    owners = spark.createDataFrame([("A Ltd", 1), ("B Ltd", 2)], "name string, company_id long")
    got = sorted(tuple(r) for r in portfolio.market_value(positions, owners, prices).collect())
    assert got == [
        (8, day("2024-01-31"), 10.0, 24.0, 1), (8, day("2024-02-29"), 110.0, 124.0, 1), (8, day("2024-03-31"), 110.0, 124.0, 1),
        (8, day("2024-04-30"), 113.0, 143.0, 1), (8, day("2024-05-31"), 113.0, 147.0, 2),
    ]
    assert portfolio.market_value(positions, owners, prices.limit(0)).count() == 0


def test_discounted_cash_flow(spark):
    rows = [revenue(c, y, v) for c in (1, 2, 3) for y, v in [(2021, 1000), (2024, 1331)]] + [revenue(2, 2025, 9)]
    rows += [revenue(c, 2024, v, a) for c in (1, 2) for a, v in [("operating income", 100), ("total shares outstanding", 10)]]
    prices = spark.createDataFrame([(1, day("2024-01-10"), 50.0), (1, day("2024-01-11"), None), (2, day("2024-01-10"), 0.0)], PRICE)
    got = valuation.discounted_cash_flow(spark.createDataFrame(rows, FACT), prices).collect()
    assert {r["company_id"] for r in got} == {1, 2} and len(got) == 18 and {r["fiscal_year"] for r in got} == {2024}
    for r in got:
        w, h = float(r["discount_rate"]), float(r["terminal_growth"])
        flows = [75 * 1.1 ** t for t in range(1, 6)]
        value = (sum(f / (1 + w) ** t for t, f in enumerate(flows, 1)) + flows[-1] * (1 + h) / (w - h) / (1 + w) ** 5) / 10
        assert math.isclose(r["intrinsic_value"], value, rel_tol=1e-9)
        assert r["upside_pct"] is None if r["company_id"] == 2 else math.isclose(r["upside_pct"], 100 * (value / 50 - 1), rel_tol=1e-9)


def test_forecasts_learn_only_from_earlier_years(spark):
    # Revenue grows by a tenth; one company in five once reports in a unit a million times smaller.
    rows = [revenue(c, y, round(1e9 * 1.1 ** (y - 2016) * (1e-6 if c % 5 == 0 and y == 2018 + c % 4 else 1), 6))
            for c in range(200) for y in range(2016, 2026)]
    reported = spark.createDataFrame(rows + [revenue(900, 2024, -5), revenue(901, 2025, 100)], FACT)
    got = {(r["company_id"], r["fiscal_year"]): r for r in valuation.revenue_forecast(reported).collect()}
    assert len(got) == 200 * 6 + 1 and all(r["predicted_revenue"] > 0 for r in got.values())
    assert got[1, 2026]["actual_revenue"] is None and math.isclose(got[1, 2026]["predicted_revenue"], 1.1 * float(got[1, 2026]["base_revenue"]), rel_tol=1e-3)
    # The small figure of 2021 is taken back to its old size: others did the same before.
    assert math.isclose(got[15, 2022]["predicted_revenue"], float(got[15, 2022]["actual_revenue"]), rel_tol=1e-2)
    earlier = valuation.revenue_forecast(reported.filter("year(report_date) < 2023")).filter("fiscal_year <= 2023").collect()
    assert len(earlier) == 600 and all(r["predicted_revenue"] == got[r["company_id"], r["fiscal_year"]]["predicted_revenue"] for r in earlier)


def test_pledge_brief(spark):
    trades = spark.createDataFrame(
        [(1, "pledge_invocation", 5, day("2024-01-15")), (1, "pledge_invocation", 7, day("2024-02-15")), (2, "buy", 1, day("2024-01-01")),
         (3, "pledge_invocation", 1, day("2024-01-01")), (4, "pledge_invocation", 1, day("2024-01-01"))],
        "company_id long, action string, shares long, reported_on date")
    companies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "company_id long, full_name string")
    ratios = spark.createDataFrame([(1, 2023, "cash_ratio", 1.0), (1, 2024, "cash_ratio", None), (1, 2024, "debt_to_equity", 0.5), (1, 2024, "other", 9.0)],
                                   "company_id long, fiscal_year int, ratio string, value double")
    prices = spark.createDataFrame([(1, day("2024-02-14"), 10.0), (1, day("2024-02-15"), None), (1, day("2024-03-01"), 5.0), (3, day("2024-03-01"), 5.0)], PRICE)
    got = disclosures.pledge_risk_brief(disclosures.invoked_pledges(trades, companies), ratios, prices).orderBy("company_id").collect()
    assert [tuple(r) for r in got] == [
        (1, "A", 2, 12, day("2024-02-15"), 2024, 0.5, None, None, 10.0, 5.0, -50.0),
        (3, "C", 1, 1, day("2024-01-01"), None, None, None, None, None, 5.0, None)]


def test_board_changes_between_filed_quarters(spark):
    loaded = spark.createDataFrame([(f"/f/cg/{q}/T{n}.xml", 1) for q, n in [("2024-Q1", 1), ("2024-Q1", 2), ("2024-Q3", 1), ("2024-Q4", 1)]]
                                   + [("/f/cg/2024-Q1/U.xml", 2)], "path string, company_id long")
    seats = [("2024-Q1", 1, "d1", None), ("2024-Q1", 2, "d2", None), ("2024-Q1", 2, None, None), ("2024-Q3", 1, "d1", None),
             ("2024-Q3", 1, "d2", day("2024-05-01")), ("2024-Q3", 1, "d3", None)]
    board = spark.createDataFrame([(f"/f/cg/{q}/T{n}.xml", 1, din, f"name of {din}", end) for q, n, din, end in seats]
                                  + [("/f/cg/2024-Q1/U.xml", 2, "d9", "x", None)],
                                  "path string, company_id long, din string, director_name string, cessation_date date")
    got = sorted((r["quarter"], r["din"], r["previous_quarter"], r["change"], r["director_name"]) for r in filings.board_changes(board, loaded).collect())
    assert got == [
        ("2024-Q3", "d2", "2024-Q1", "left", "name of d2"), ("2024-Q3", "d3", "2024-Q1", "joined", "name of d3"),
        # A quarter filed without any director empties the board.
        ("2024-Q4", "d1", "2024-Q3", "left", "name of d1"), ("2024-Q4", "d3", "2024-Q3", "left", "name of d3")]


@pytest.mark.parametrize("values,shift", [
    ((("a", "100"), ("b", "100.5")), "agree"), ((("a", "100"), ("b", "102")), None), ((("a", "5"), ("b", "5000000")), 6),
    ((("a", "-5"), ("b", "-50.4")), 1), ((("a", "-5"), ("b", "50")), None), ((("a", "0"), ("b", "50")), None), ((("a", "1"), ("a", "7")), "agree"),
    ((("a", "1"), ("b", "N/A")), "agree"), ((("a", "10"), ("b", "101")), 1), ((("a", "10"), ("b", "101.1")), None),
])
def test_sources_disagree(spark, values, shift):
    rows = [(seq, 1, "balance_sheet", "Total Assets", "Mar 2024", text, None, source) for seq, (source, text) in enumerate(values)]
    cells = spark.createDataFrame(rows, "seq long, company_id long, statement string, parameter string, period_label string, value_text string, "
                                        "scraped_at timestamp, source string")
    got = [r["unit_shift"] for r in facts.source_disagreements(cells).collect()]
    assert got == ([] if shift == "agree" else [shift])
