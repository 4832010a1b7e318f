"""Interrupted loads, folder tables, odd amounts, and the views over disclosures and portfolios."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.amounts import with_amounts
from ledgerline.operators import filings as filing_ops
from ledgerline.operators import pages, portfolio
from ledgerline.plans import companies, filings, market, statements, streams
from ledgerline.sources.xbrl import filings_of_kind


def test_amounts_too_large_are_null(spark):
    texts = ["9" * 23, "9" * 26 + " Cr", "9" * 60, "(12.5)", "2 Cr"]
    rows = with_amounts(spark.createDataFrame([(t,) for t in texts], "t string"), "t", accounting="a", digits="d", plain="p", reason="r").collect()
    assert [r["a"] for r in rows] == [None, None, None, Decimal("-12.5"), Decimal(20_000_000)]
    assert all(r["d"] is None and r["p"] is None and r["r"] == "unparsed" for r in rows[:3])


@pytest.mark.parametrize("stop_at", range(4))
def test_interrupted_governance_load_is_repeated_whole(spark, small, tmp_path, monkeypatch, stop_at):
    files = filings_of_kind(filings.filings(spark, small), "cg").limit(12)
    comp, store, calls, table = filings.companies(spark, small), f"{tmp_path}/store", [], filing_ops.governance_table

    def failing(*args):
        calls.append(args)
        if len(calls) == stop_at + 1:
            raise RuntimeError("stopped for the test")
        return table(*args)

    monkeypatch.setattr(filing_ops, "governance_table", failing)
    with pytest.raises(RuntimeError):
        filings.load_governance(spark, files, comp, store)
    monkeypatch.setattr(filing_ops, "governance_table", table)
    manifest = filings.load_governance(spark, files, comp, store).agg(F.sum("n_board"), F.sum("n_committee")).first()
    assert filings.load_governance(spark, files, comp, store).count() == 0
    stored = [filings.loaded_rows(spark, store, name) for name in ("board_composition", "committee_composition")]
    assert tuple(manifest) == tuple(rows.count() for rows in stored) and manifest[0] > 0
    assert all(rows.count() == rows.select("path", "record").distinct().count() for rows in stored)


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    for name in ("quotes", "statement_cells"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    quotes = streams.quotes_stream_dedup(spark, str(tmp_path))
    want = market.deduped(spark, small).select(*quotes.columns)
    assert quotes.count() == want.count() > 0 and quotes.exceptAll(want).isEmpty()
    facts = streams.facts_stream_upsert(spark, str(tmp_path))
    assert facts.exceptAll(statements.facts(spark, small).select(*facts.columns)).isEmpty() and not facts.isEmpty()


def test_financials_pages_are_told_by_the_path(spark):
    urls = {"https://x.test/company/A/financials": True, "https://x.test/company/A/financials?p=1": True,
            "https://x.test/company/A/?src=feed/financials": False, "https://x.test/company/A/consolidated/": False}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", pages.is_financials_page().alias("yes"))
    assert {r["url"]: r["yes"] for r in rows.collect()} == urls


def test_every_schedule_call_of_a_handler_counts(spark):
    clicks = ["Company.showSchedule('Sales', 'quarters', this); Company.showSchedule('Tax', 'cash-flow', this)", "x()", "Other.showSchedule('B', 'quarters', this)", "Company.showSchedule('A', 'peers', this)"]
    found = pages.page_schedule_items(spark.createDataFrame([(1, clicks)], "page_id long, onclicks array<string>"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, "Sales", "quarters"), (1, 2, "Tax", "cash-flow")]


def test_registered_companies_keep_all_columns(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(filings, "job_dir", lambda *_: str(tmp_path))
    new = filings.register_companies(spark, small).filter("is_new").count()
    before, after = (spark.read.parquet(p) for p in (f"{small}/companies.parquet", f"{tmp_path}/companies"))
    assert after.columns == before.columns and after.count() == before.count() + new


@pytest.mark.parametrize("key,descending,want", [("date", True, [3, 1, 2]), ("date", False, [2, 1, 3]), ("value", True, [2, 3, 1]), ("category", False, [1, 2, 3])])
def test_holdings_sort_by_every_key(spark, key, descending, want):
    rows = [(1, 1, "Gold", "A", "a", None, "Active", "2020-02-01"), (1, 2, "Gold", "B", "b", 9.0, "Active", "2020-01-01"),
            (1, 3, "Gold", "C", None, 5.0, "Active", "2021-01-01")]
    table = spark.createDataFrame(rows, "portfolio_id long, seq long, asset_type string, name string, category string, value double, status string, day string")
    view = portfolio.holdings_view(table.withColumn("opened_on", F.to_date("day")), sort_by=key, descending=descending)
    assert [r["seq"] for r in view.orderBy("rank").collect()] == want


def test_indicator_panel_hides_adds_and_points(spark):
    settings = spark.createDataFrame([(1, "US"), (2, None)], "portfolio_id long, region string")
    known = spark.createDataFrame([(10, "US", "CPI", "3%", -0.1), (11, "US", "Jobs", "5", 0.0), (12, "India", "GDP", "7%", 0.4)],
                                  "indicator_id long, region string, name string, value string, change double")
    own = spark.createDataFrame([(90, 1, 10, None, None, None), (91, 1, 10, None, None, None), (92, 2, None, "Steel", "9", " -0.5%"),
                                 (93, 2, None, "Tea", "1", "n/a"), (94, 2, None, "", "1", "1")],
                                "entry_id long, portfolio_id long, hidden_indicator_id long, name string, value string, change_text string")
    got = portfolio.indicator_panel(settings, known, own).collect()
    assert sorted((r["portfolio_id"], r["name"], r["direction"]) for r in got) == [(1, "Jobs", "up"), (2, "GDP", "up"), (2, "Steel", "down"), (2, "Tea", "up")]


def test_dividends_keep_actions_of_unregistered_companies(spark, small):
    rows = companies.dividends(spark, small)
    assert rows.count() == spark.read.parquet(os.path.join(small, "corporate_actions.parquet")).count()
    assert rows.columns[:4] == ["action_id", "company_id", "full_name", "ticker"]
