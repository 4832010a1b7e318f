"""Stream upserts survive stops, restarts and replayed input files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.facts import statement_facts
from ledgerline.operators.market import dedup_quotes
from ledgerline.streaming import jobs, snapshots

T0 = dt.datetime(2024, 4, 1, 10, 0, 0)


def _cells(rows):
    return [
        (b, s, c, "profit_and_loss", p, label, text, "web_table", T0 + dt.timedelta(days=d))
        for b, s, c, p, label, text, d in rows
    ]


# Two scrapes of one company; the second batch arrives late (lower scraped_at) but has higher seq.
PART1 = _cells([
    (1, 1, 7, "Total Revenues", "Mar 2024", "100", 5),
    (1, 2, 7, "Net Income", "FY2024", "(5)", 5),
    (1, 3, 7, "Net Income", "TTM", "9", 5),
])
PART2 = _cells([
    (2, 4, 7, " total revenues ", "2024-03-31", "1.5 Cr", 1),
    (2, 5, 7, "Net Income", "Mar 2023", "N/A", 1),
    (2, 6, 8, "Gross Profit", "Mar 2023", "12%", 1),
])


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_facts_stream_restart_and_replay(spark):
    src = tempfile.mkdtemp(prefix="cells-")
    store = tempfile.mkdtemp(prefix="store-")
    _write(spark, src, "part1", PART1, jobs.CELLS_SCHEMA)
    jobs.drained(jobs.run_facts_stream(spark, f"{src}/*", store, files_per_trigger=1))
    first = {(r.parameter, str(r.report_date)): r.value for r in jobs.current_facts(spark, store).collect()}
    assert len(first) == 2
    # Restart with new input and a replay of the first file.
    _write(spark, src, "part2", PART2, jobs.CELLS_SCHEMA)
    _write(spark, src, "part1_replay", PART1, jobs.CELLS_SCHEMA)
    jobs.drained(jobs.run_facts_stream(spark, f"{src}/*", store, files_per_trigger=1))
    got = sorted(jobs.current_facts(spark, store).collect())
    all_cells = spark.createDataFrame(PART1 + PART2 + PART1, jobs.CELLS_SCHEMA)
    want = sorted(statement_facts(all_cells).collect())
    assert got == want
    by_key = {(r.company_id, r.parameter, str(r.report_date)): r for r in got}
    assert by_key[(7, "total revenues", "2024-03-31")].seq == 4


def test_quotes_stream_matches_batch(spark):
    src = tempfile.mkdtemp(prefix="quotes-")
    store = tempfile.mkdtemp(prefix="qstore-")
    day = dt.date(2024, 3, 28)
    part1 = [(1, "price", day, 10.0, T0), (1, "price", day, 10.0, T0), (2, "volume", day, None, T0)]
    part2 = [
        (1, "price", day, 11.0, T0 + dt.timedelta(hours=1)),  # a correction
        (2, "volume", day, 5.0, T0),  # same receipt time: the greater value wins over NULL
        (1, "price", day - dt.timedelta(days=20), 9.0, T0),  # arrives twenty days late
    ]
    _write(spark, src, "a", part1, jobs.QUOTES_SCHEMA)
    jobs.drained(jobs.run_quotes_stream(spark, f"{src}/*", store, files_per_trigger=1))
    _write(spark, src, "b", part2, jobs.QUOTES_SCHEMA)
    jobs.drained(jobs.run_quotes_stream(spark, f"{src}/*", store, files_per_trigger=1))
    got = sorted(jobs.current_quotes(spark, store).collect())
    want = sorted(dedup_quotes(spark.createDataFrame(part1 + part2, jobs.QUOTES_SCHEMA)).collect())
    assert got == want
    values = {(r.company_id, r.trade_date): r.value for r in got}
    assert values[(1, day)] == 11.0 and values[(2, day)] == 5.0


def _latest_per_key(rows):
    return rows.groupBy("company_id").agg(F.max("value").alias("value"))


def test_a_batch_writes_only_what_it_brings(spark, monkeypatch):
    table, schema = tempfile.mkdtemp(prefix="batches-"), "company_id long, value long"

    def merge(batch_id, rows):
        snapshots.append(spark.createDataFrame(rows, schema), batch_id, table, schema, _latest_per_key)
        return dict(snapshots.read_latest(spark, table, schema, _latest_per_key).collect())

    def written(batch_id):
        folders = [d for d in os.listdir(table) if d.startswith(f"{batch_id:012d}-")]
        assert len(folders) == 1
        return spark.read.parquet(f"{table}/{folders[0]}").count()

    assert snapshots.read_latest(spark, table, schema, _latest_per_key).count() == 0
    first = {i: 1 for i in range(200)}
    assert merge(0, list(first.items())) == first
    assert merge(1, [(5, 9), (5, 2), (1000, 3)]) == {**first, 5: 9, 1000: 3}
    assert written(1) == 2
    # A batch that was already applied changes nothing when it is run again.
    assert merge(1, [(5, 50)]) == {**first, 5: 9, 1000: 3}
    # After some batches the whole table is written, and later reads start from there.
    monkeypatch.setattr(snapshots, "REBUILD_AFTER", 2)
    assert merge(2, [(6, 4)]) == {**first, 5: 9, 1000: 3, 6: 4} and written(2) == 201
    assert merge(3, [(6, 3), (7, 8)]) == {**first, 5: 9, 1000: 3, 6: 4, 7: 8} and written(3) == 2


def test_a_batch_that_stopped_half_way_is_applied_once(spark):
    table, schema = tempfile.mkdtemp(prefix="batches-"), "company_id long, value long"

    def total(rows):
        return rows.groupBy("company_id").agg(F.sum("value").alias("value"))

    snapshots.append(spark.createDataFrame([(1, 1)], schema), 0, table, schema, total)
    # What an interrupted batch leaves behind: files without Spark's mark of completion.
    spark.createDataFrame([(1, 100)], schema).write.parquet(f"{table}/{1:012d}-stopped-part")
    os.remove(f"{table}/{1:012d}-stopped-part/_SUCCESS")
    assert snapshots.read_latest(spark, table, schema, total).collect() == [(1, 1)]
    snapshots.append(spark.createDataFrame([(1, 10)], schema), 1, table, schema, total)
    assert snapshots.read_latest(spark, table, schema, total).collect() == [(1, 11)]
