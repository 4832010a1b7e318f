"""Statement, search, market and ordering operators on small inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import market, search, statements
from ledgerline.operators.ordering import ordinal

FACT_SCHEMA = "company_id long, statement string, report_date date, parameter string, value decimal(28,6), updated_at timestamp, seq long"
TS = dt.datetime(2025, 1, 1)


def _facts(spark, rows):
    return spark.createDataFrame(
        [(c, s, dt.date(y, 3, 31), p, Decimal(str(v)), TS, i) for i, (c, s, y, p, v) in enumerate(rows)], FACT_SCHEMA
    )


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame([(1, "Acme Steel", "ACM"), (2, "beta_steel%", None)], "company_id long, full_name string, ticker string")


def test_statement_wide_ranges(spark, companies):
    facts = _facts(spark, [(1, "profit_and_loss", 2016, "net income", 5), (1, "profit_and_loss", 2024, "net income", 7),
                           (3, "profit_and_loss", 2020, "net income", 1), (1, "balance_sheet", 2020, "total assets", 9)])
    wide = statements.statement_wide(facts, companies, "profit_and_loss", 2018, 2022).collect()
    assert [(r.company_id, r.account) for r in wide] == [(1, "net income")]  # row exists from other years; unknown company dropped
    assert all(getattr(wide[0], f"mar_{y}") is None for y in range(18, 23))
    inverted = statements.statement_wide(facts, companies, "profit_and_loss", 2024, 2018)
    assert [c for c in inverted.columns if c.startswith("mar_")] == [f"mar_{y}" for y in range(16, 26)]
    with pytest.raises(ValueError):
        statements.statement_wide(facts, companies, "income", 2018, 2022)


def test_statement_accounts_match_without_case(spark, companies):
    facts = _facts(spark, [(1, "balance_sheet", 2020, "total assets", 9), (1, "balance_sheet", 2020, "inventory", 2)])
    got = statements.statement_accounts(facts, companies, "balance_sheet", [" Total Assets ", "NOPE"], 2016, 2025)
    assert [r.account for r in got.collect()] == ["total assets"]


def test_fiscal_year_reshape_inverts_wide(spark):
    facts = _facts(spark, [(1, "profit_and_loss", 2016, "net income", 5), (1, "balance_sheet", 2025, "net income", 6),
                           (1, "cashflow", 2015, "capex", 1), (3, "profit_and_loss", 2020, "net income", 2),
                           (2, "balance_sheet", 2020, "minority interest", -3.5)])
    got = sorted(tuple(r) for r in statements.fiscal_year_reshape(facts, 2016, 2025).collect())
    assert got == [
        (1, "balance_sheet", "net income", 2025, dt.date(2025, 3, 31), Decimal("6.000000")),
        (1, "profit_and_loss", "net income", 2016, dt.date(2016, 3, 31), Decimal("5.000000")),
        (2, "balance_sheet", "minority interest", 2020, dt.date(2020, 3, 31), Decimal("-3.500000")),
        (3, "profit_and_loss", "net income", 2020, dt.date(2020, 3, 31), Decimal("2.000000")),
    ]  # fiscal 2015 is out of range; company 3 has facts though it is not registered


def test_fiscal_year_reshape_equals_facts(spark, small):
    from ledgerline.plans import statements as plans

    facts = plans.facts(spark, small)
    known = plans.companies(spark, small).select("company_id")
    expected = facts.join(known, "company_id", "left_semi").select(
        "company_id", "statement", F.col("parameter").alias("account"),
        F.year(F.add_months("report_date", 9)).cast("int").alias("fiscal_year"), "report_date", "value",
    ).filter(F.col("fiscal_year").between(2016, 2025))
    got = plans.fiscal_year_reshape(spark, small)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_route_and_series(spark, companies):
    facts = _facts(spark, [(1, "balance_sheet", 2020, "minority interest", 3), (1, "profit_and_loss", 2021, "minority interest", 4)])
    assert {r.parameter: r.statement for r in statements.route_accounts(facts).collect()} == {"minority interest": "profit_and_loss"}
    series = statements.account_series(facts, companies, ["MINORITY INTEREST", "Unknown"], 2020, 2022).collect()
    got = sorted((r.fiscal_year, r.value, r.series_name) for r in series)
    assert got == [(2020, None, "Acme Steel - MINORITY INTEREST"), (2021, Decimal("4.000000"), "Acme Steel - MINORITY INTEREST"),
                   (2022, None, "Acme Steel - MINORITY INTEREST")]
    assert statements.account_series(facts, companies, ["Minority Interest"], 2022, 2020).count() == 0


def test_yearly_growth(spark):
    facts = _facts(spark, [(1, "profit_and_loss", y, "total revenues", v) for y, v in
                           [(2018, 100), (2019, 112.345), (2020, -5), (2021, 10), (2023, 20)]])
    got = {r.fiscal_year: r.growth for r in statements.yearly_growth(facts, ["Total Revenues"]).collect()}
    assert got == {2018: None, 2019: Decimal("12.3"), 2020: None, 2021: None, 2023: None}


def test_search_patterns(spark, companies):
    assert [r.company_id for r in search.search_companies(companies, "STEEL").collect()] == [1, 2]
    assert [r.company_id for r in search.search_companies(companies, "e_s").collect()] == [1]  # '_' is a wildcard
    assert [r.company_id for r in search.search_companies(companies, "a_s").collect()] == [2]
    assert [r.company_id for r in search.search_companies(companies, "l%").collect()] == [1, 2]
    assert search.search_companies(companies, "\\").count() == 0  # backslash is literal
    assert [r.rank for r in search.search_companies(companies, "steel", 1).collect()] == [1]
    with pytest.raises(ValueError):
        search.search_companies(companies, "", 10)
    with pytest.raises(ValueError):
        search.search_companies(companies, "x", 51)


def test_trailing_period_clamps_day(spark):
    rows = [(1, "price", dt.date(2024, 2, d), float(d), TS) for d in (28, 29)] + [(1, "price", dt.date(2024, 3, 31), 1.0, TS)]
    q = spark.createDataFrame(rows, "company_id long, series string, trade_date date, value double, received_at timestamp")
    got = sorted(r.trade_date for r in market.trailing_period(q.drop("received_at"), "1month").collect())
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    with pytest.raises(ValueError):
        market.trailing_period(q, "2yr")


def test_price_with_volume_sides(spark):
    rows = [
        (1, "price", dt.date(2024, 3, 28), 10.0), (1, "volume", dt.date(2024, 1, 10), 5.0),
        (1, "volume", dt.date(2024, 3, 1), 6.0), (2, "volume", dt.date(2024, 3, 1), 7.0), (3, "price", dt.date(2024, 3, 1), 1.0),
    ]
    q = spark.createDataFrame(rows, "company_id long, series string, trade_date date, value double")
    got = sorted(tuple(r) for r in market.price_with_volume(q, "price", "1month").collect())
    assert got == [(1, dt.date(2024, 3, 1), None, 6.0), (1, dt.date(2024, 3, 28), 10.0, None), (3, dt.date(2024, 3, 1), 1.0, None)]


def test_moving_average_needs_full_frame(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(52)]
    rows[51] = (1, rows[51][1], None)
    prices = spark.createDataFrame(rows, "company_id long, trade_date date, value double")
    got = {r.trade_date: r.dma50 for r in market.moving_averages(prices, (50,)).collect()}
    days = sorted(got)
    assert got[days[48]] is None and got[days[49]] == pytest.approx(24.5) and got[days[50]] == pytest.approx(25.5)
    assert got[days[51]] is None


def test_ordinal_matches_row_number(spark):
    rows = [(g, k) for g in range(3) for k in range(0, 300 if g == 0 else 7)]
    df = spark.createDataFrame(rows, "g long, k long")
    mine = {(r.g, r.k): r.ordinal for r in ordinal(df, ["g"], ["k"], ranges=8).collect()}
    plain = {(r.g, r.k): r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()}
    assert mine == plain


def test_ordinal_splits_text_keys_equal_leading_keys_and_null_groups(spark):
    rows = [(g, "same" if k % 3 else f"path {k:04d}", k) for g in ("a", None) for k in range(400)]
    df = spark.createDataFrame(rows, "g string, path string, k long")
    window = Window.partitionBy("g").orderBy(F.desc("path"), "k")
    plain = {(r.g, r.k): r.rn for r in df.withColumn("rn", F.row_number().over(window)).collect()}
    for ranges in (None, 7):
        numbered = ordinal(df, ["g"], [F.desc("path"), "k"], ranges=ranges)
        assert numbered.columns == ["g", "path", "k", "ordinal"]
        assert {(r.g, r.k): r.ordinal for r in numbered.collect()} == plain
    assert sorted(r.n for r in ordinal(df, [], ["path", "k", "g"], "n").collect()) == list(range(1, 801))
    assert ordinal(df.limit(0), ["g"], ["k"]).count() == 0
