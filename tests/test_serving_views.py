"""Ratio, portfolio, disclosure and document views against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.operators import disclosures, documents, exports, portfolio, ratios


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame([(1, "Alpha Ltd", "ALP"), (2, "Beta Ltd", "BET")], "company_id long, full_name string, ticker string")


@pytest.fixture(scope="module")
def derived(spark):
    rows = [(1, 2024, "current_ratio", Decimal("1.5"), False), (1, 2025, "current_ratio", Decimal("2"), False),
            (1, 2025, "return_on_equity", Decimal("0.197531"), True), (9, 2025, "current_ratio", Decimal("7"), False)]
    return spark.createDataFrame(rows, "company_id long, fiscal_year int, ratio string, value decimal(28,6), percent_or_not boolean")


def test_ratio_table_shows_numbers_and_texts(derived, companies):
    rows = {r["ratio"]: r for r in ratios.ratio_table(derived, companies, 2024, 2025).collect()}
    assert set(rows) == {"current_ratio", "return_on_equity"}
    assert (rows["current_ratio"]["text_24"], rows["current_ratio"]["text_25"]) == ("1.500000", "2.000000")
    assert (rows["return_on_equity"]["text_24"], rows["return_on_equity"]["text_25"]) == (None, "0.197531%")
    only = ratios.ratio_table(derived, companies, 2024, 2025, ["return_on_equity", "Current_Ratio"])
    assert [r["ratio"] for r in only.collect()] == ["return_on_equity"]


def test_stored_ratio_table_has_ten_years(derived):
    row = ratios.ratio_table_refresh(derived).where("company_id = 1 AND name = 'current_ratio'").first()
    assert (row["mar_16"], row["mar_24"], row["mar_25"]) == (None, Decimal("1.5"), Decimal("2"))


def test_matrix_and_series(derived, companies):
    matrix = ratios.series_matrix(ratios.ratio_table(derived, companies, 2023, 2025), ["current_ratio", "return_on_equity"])
    assert sorted(tuple(r)[:4] for r in matrix.collect()) == [
        (1, 2024, Decimal("1.5"), None), (1, 2025, Decimal("2"), Decimal("0.197531"))]
    series = ratios.ratio_series(derived, companies, ["current_ratio"], 2023, 2025).orderBy("fiscal_year").collect()
    assert [(r["series_name"], r["fiscal_year"], r["value"]) for r in series] == [
        ("Alpha Ltd - current_ratio", 2023, None), ("Alpha Ltd - current_ratio", 2024, Decimal("1.5")),
        ("Alpha Ltd - current_ratio", 2025, Decimal("2"))]


def test_companies_without_ratios_get_an_empty_list(spark, derived, companies):
    requests = spark.createDataFrame([(2, 0), (1, 1), (77, 2)], "company_id long, position int")
    table = ratios.ratio_table(derived, companies, 2024, 2025)
    rows = ratios.nest_by_company(table, companies, requests).orderBy("position").collect()
    assert [(r["company_id"], r["headers_json"]) for r in rows] == [(2, '["Mar 2024","Mar 2025"]'), (1, '["Mar 2024","Mar 2025"]')]
    assert json.loads(rows[0]["data_json"]) == []
    assert [r["name"] for r in json.loads(rows[1]["data_json"])] == ["current_ratio", "return_on_equity"]


def test_movers_compare_the_last_two_trading_rows(spark):
    days = [(1, 1, 10.0), (1, 2, 12.0), (1, 5, 11.0), (2, 1, 3.0), (2, 9, 4.5), (3, 1, 8.0)]
    prices = spark.createDataFrame([(c, dt.date(2024, 1, d), v) for c, d, v in days], "company_id long, trade_date date, value double")
    changes = portfolio.day_changes(prices)
    assert [(r["company_id"], r["ltp"], r["change"]) for r in portfolio.watchlist_movers(changes, "gainers").collect()] == [(2, 4.5, 1.5)]
    assert [r["company_id"] for r in portfolio.watchlist_movers(changes, "losers").collect()] == [1]
    assert portfolio.watchlist_movers(changes, "all").count() == 3


def test_last_points_count_points_not_months(spark):
    opened = [(1, dt.date(2020, 1, 5), 10.0), (1, dt.date(2020, 1, 9), 5.0), (1, dt.date(2021, 3, 1), 1.0), (1, dt.date(2023, 6, 1), 4.0), (1, dt.date(2023, 7, 1), None)]
    positions = spark.createDataFrame(opened, "portfolio_id long, opened_on date, value double")
    points = portfolio.portfolio_last_points(portfolio.value_timeline(positions), "3M").orderBy("month")
    assert [tuple(r) for r in points.collect()] == [(1, "2021-03", 16.0), (1, "2023-06", 20.0)]


def test_pledges_match_companies_by_filed_name(spark, companies):
    trades = [(1, "Alpha Ltd", "pledge_creation"), (2, "alpha ltd", "pledge_release"), (3, "Beta Ltd", "buy"), (4, "Beta Ltd", "pledge_invocation")]
    table = spark.createDataFrame(trades, "trade_id long, company_name string, action string").selectExpr(
        "*", "'p' AS person_name", "'c' AS category_of_person", "1L AS shares", "0.1D AS pct", "2.0D AS amount", "DATE'2024-01-01' AS reported_on")
    got = disclosures.pledged_shares(table, companies).select("trade_id", "matched_company_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (4, 2)]


def test_document_views(spark, companies):
    call = {"ticker": "alp", "quarter": "Q1", "year": 2024}
    june = {"ticker": "ALP", "year": 2024, "month": 6, "source_file": "s"}
    docs = [{**june, "risk": "a"}, {**june, "tax": {"b": 1}}, {**june, "risk": "c", "_id": 5}, {**june, "month": 7, "risk": "d"},
            {**call, "text": "first"}, {**call, "ticker": "ALP", "text": "second"}, [1]]
    lines = spark.createDataFrame([("f", i, json.dumps(d)) for i, d in enumerate(docs, 1)], "export_file string, line_no long, line string")
    parsed = documents.parse_lines(lines)
    merged = documents.merged_documents(parsed)
    assert sorted((r["category"], r["value"]) for r in documents.classified_documents(merged, "ALP", "202406").collect()) == [("risk", '"c"'), ("tax", '{"b":1}')]
    assert documents.classified_documents(merged, "alp").isEmpty() and documents.classified_documents(merged, None, "2024").count() == 3
    assert {r["ticker"] for r in documents.document_tickers(parsed).collect()} == {"ALP", "alp"}
    assert [tuple(r) for r in documents.earnings_call(documents.earnings_calls(parsed), companies).collect()] == [(1, "Q1", 2024, "first")]
    assert [r["line_no"] for r in documents.quarantined_lines(parsed).collect()] == [7]


def test_statement_csv_round_trip(spark, tmp_path):
    rows = [(1, "cashflow", 'a "b", c', dt.date(2024, 3, 31), Decimal("1.5")), (1, "balance_sheet", "cash", dt.date(2024, 3, 31), Decimal("-2"))]
    facts = spark.createDataFrame(rows, "company_id long, statement string, parameter string, report_date date, value decimal(28,6)")
    got = exports.export_statement_csv(facts, f"{tmp_path}/csv").collect()
    assert sorted(map(tuple, got)) == [(1, "BS", "cash", "2024-03-31", "-2.000000"), (1, "CF", 'a "b", c', "2024-03-31", "1.500000")]
