"""Merges into stored tables, restated figures, peers, and exports that must come back unchanged."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import documents as ops
from ledgerline.operators import exports, facts, ratios
from ledgerline.plans import documents, filings
from ledgerline.sources.xbrl import filings_of_kind


def _lines(spark, docs, first=1):
    rows = [("f", i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs, first)]
    return ops.with_compact_dates(ops.parse_lines(spark.createDataFrame(rows, "export_file string, line_no long, line string")))


def test_export_is_merged_into_the_store(spark, tmp_path):
    march = {"ticker": "A", "year": 2024, "month": 3, "source_file": "a"}
    first = documents.write_document_store(
        _lines(spark, [{**march, "risk": "low", "tax": {"x": 1}, "metadata": {"classification_model": "m1"}}]), f"{tmp_path}/1")
    export = _lines(spark, [
        {"ticker": "A", "date": "202403", "source_file": "a", "risk": "high", "cash": None, "metadata": {"classification_model": "m2"}},
        {"ticker": "B", "date": "20", "risk": "high"}, '{"cut": ',
    ])
    for run, again in (("2", "added"), ("3", "replaced")):
        store = spark.read.parquet(first["documents"])
        first = documents.write_document_store(export, f"{tmp_path}/{run}", store)
        rows = spark.read.parquet(first["documents"]).select(*ops.DOC_KEY, "category", "value", "classification_model", "origin")
        assert {tuple(r) for r in rows.collect()} == {
            ("A", 2024, 3, "a", "cash", "null", "m2", again), ("A", 2024, 3, "a", "tax", '{"x":1}', "m2", "kept"),
            ("A", 2024, 3, "a", "risk", '"high"', "m2", "replaced"), ("B", 9999, 1, None, "risk", '"high"', None, again),
        }
        assert spark.read.parquet(first["quarantine"]).select("line_no").collect() == [(3,)]


def test_restatements_across_stretches(spark):
    values = ["5", "5", "7", "-", "7", "5", "5.0", "8"]
    cells = [(seq, 1, "balance_sheet", " Cash ", "Mar 2024", v, dt.datetime(2024, 5, seq)) for seq, v in enumerate(values, 1)]
    table = spark.createDataFrame(
        cells + cells[2:4], "seq long, company_id long, statement string, parameter string, period_label string, value_text string, scraped_at timestamp")
    for stretch in (1, 2, 3, 100):
        rows = facts.restatements(table, stretch).orderBy("restatement").collect()
        assert [(r["restatement"], int(r["previous_value"]), int(r["value"]), r["seq"]) for r in rows] == [(1, 5, 7, 3), (2, 7, 5, 6), (3, 5, 8, 8)]


def test_peers_share_ranks(spark):
    companies = spark.createDataFrame([(i, f"C{i}", "Steel" if i < 5 else "Tea") for i in range(1, 6)], "company_id long, full_name string, sector string")
    rows = [(1, "3"), (2, "9"), (3, "3"), (4, "1"), (5, "4"), (6, "99")]
    table = spark.createDataFrame([(i, 2024, "r", Decimal(v)) for i, v in rows] + [(1, 2023, "r", None)],
                                  "company_id long, fiscal_year int, ratio string, value decimal(28,6)")
    got = {r["company_id"]: (r["sector_rank"], r["n_peers"], r["sector_median"]) for r in ratios.peer_comparison(table, companies).collect()}
    assert got == {1: (2, 4, 3.0), 2: (1, 4, 3.0), 3: (2, 4, 3.0), 4: (4, 4, 3.0), 5: (1, 1, 4.0)}


def test_holdings_come_back_unchanged(spark, tmp_path):
    names = ['a,b', ' "q" ', "two\nlines", "", "back\\slash\\", "\r\ncr\r", "'", " ", "\t", '"', "#x", "\\\"", "null"]
    rows = [(1 + i % 2, i, "Equity", n, None if i % 3 else "", 0.1 + i, 1e-17, None, "Active", dt.date(2024, 1, 1 + i // 4)) for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, "portfolio_id long, seq long, asset_type string, name string, category string, "
                                        "quantity double, price double, value double, status string, opened_on date")
    got = exports.export_holdings_csv(table, f"{tmp_path}/csv").orderBy("portfolio_id", "line_no").collect()
    want = sorted(rows, key=lambda r: (r[0], -r[9].toordinal(), r[1]))
    assert [(r["portfolio_id"], *r[2:]) for r in got] == [(r[0], *r[2:]) for r in want]
    assert [r["line_no"] for r in got] == [*range(1, 8), *range(1, 7)]
    assert len(list(tmp_path.glob("csv/*/*.csv"))) == 2


def test_transactions_take_the_columns_of_the_stored_table(spark, small, tmp_path):
    table, files = f"{tmp_path}/table", filings_of_kind(filings.filings(spark, small), "rpt")
    spark.sql("SELECT 'old' AS path, 7L AS TransactionID, CAST(1 AS decimal(28,6)) AS AmountOfRelatedPartyTransaction_Outstanding, "
              "'x' AS NameOfCounterParty, 'y' AS Unfiled, 5L AS company_id").write.parquet(table)
    filings.append_transactions(spark, files, filings.companies(spark, small), table, f"{tmp_path}/dropped")
    rows, loaded = spark.read.parquet(table), filings.related_party_filing_load(spark, small)
    assert rows.where("path = 'old' AND Unfiled = 'y'").count() == 1
    same = ["path", "transaction_id", "amount_outstanding", "counterparty_name", "company_id"]
    added = rows.where("path != 'old' AND Unfiled IS NULL").select(
        "path", "TransactionID", "AmountOfRelatedPartyTransaction_Outstanding", "NameOfCounterParty", "company_id").toDF(*same)
    assert added.count() == loaded.count() > 0 and added.exceptAll(loaded.select(*same)).isEmpty()
    dropped = {r["element"] for r in spark.read.parquet(f"{tmp_path}/dropped").collect()}
    assert "TypeOfRelatedPartyTransaction" in dropped and "NameOfCounterParty" not in dropped


def test_long_form_has_every_column(spark, small):
    rows = filings.related_party_table_append(spark, small)
    per_row = rows.groupBy("path", "transaction_id").agg(F.count("*").alias("n")).select("n").distinct().collect()
    assert per_row == [(23,)]
    assert rows.where("amount IS NOT NULL AND column_name NOT RLIKE '^(Amount|Value)'").isEmpty()
