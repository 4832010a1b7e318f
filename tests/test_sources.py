"""Relational source: partitioned JDBC reads against an in-memory embedded database."""

from __future__ import annotations

import tracemalloc
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import relational
from ledgerline.sources.tables import read_jdbc_table
from ledgerline.sources.xbrl import _facts_of

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _database(spark, rows):
    url = f"jdbc:derby:memory:ll{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame(rows, "company_id bigint, full_name string, ticker string")
    df.write.format("jdbc").options(url=url, dbtable="company_detail", **DRIVER).mode("overwrite").save()
    return url


def test_jdbc_range_read_returns_every_row(spark):
    rows = [(i, f"Company {i}", None if i % 7 == 0 else f"T{i}") for i in range(1, 101)]
    url = _database(spark, rows)
    df = read_jdbc_table(spark, url, "company_detail", ["company_id", "ticker"], partition_column="company_id",
                         num_partitions=4, properties=DRIVER)
    assert df.rdd.getNumPartitions() == 4
    got = sorted((r.company_id, r.ticker) for r in df.collect())
    assert got == [(i, t) for i, _, t in rows]


def test_jdbc_filters_reach_the_database(spark):
    url = _database(spark, [(1, "Acme", "ACM"), (2, "Beta", None), (3, "Gamma", "GAM")])
    df = read_jdbc_table(spark, url, "company_detail", properties=DRIVER).filter(F.col("company_id") == 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "company_id" in plan.split("PushedFilters", 1)[1]
    assert [(r.company_id, r.full_name, r.ticker) for r in df.collect()] == [(2, "Beta", None)]


def test_jdbc_empty_table_reads_nothing(spark):
    url = _database(spark, [(1, "Acme", "ACM")])
    df = read_jdbc_table(spark, url, "company_detail", properties=DRIVER).filter(F.col("company_id") > 5)
    assert df.count() == 0


def test_rows_written_twice_are_appended_once(spark, monkeypatch):
    url = _database(spark, [(1, "Acme", "ACM")])
    new = spark.createDataFrame([(2, "Beta"), (2, "Beta"), (None, "Gamma")], "company_id long, full_name string").repartition(3)

    def retried(*args):
        # What Spark does when it loses an executor after its task was committed.
        once(*args)
        once(*args)

    once = relational.staged
    monkeypatch.setattr(relational, "staged", retried)
    relational.append_jdbc_table(new, url, "company_detail", DRIVER, "full_name VARCHAR(100)")
    table = read_jdbc_table(spark, url, "company_detail", properties=DRIVER)
    assert sorted(map(tuple, table.collect()), key=str) == [(1, "Acme", "ACM"), (2, "Beta", None), (2, "Beta", None), (None, "Gamma", None)]

    monkeypatch.setattr(relational, "staged", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        relational.append_jdbc_table(new, url, "company_detail", DRIVER)
    assert table.count() == 4


def test_nested_elements_keep_their_place_and_memory_stays_flat():
    nested = b'<a><b contextRef="1">x<!-- note --> y<c contextRef="2">z</c></b><d><e contextRef="3"> q </e></d><f contextRef="4">r</f></a>'
    assert sorted(_facts_of("p", nested))[0] == ("p", 2, "b", "1", "x y", None)
    assert sorted(f[1:5] for f in _facts_of("p", nested)) == [(2, "b", "1", "x y"), (3, "c", "2", "z"), (5, "e", "3", "q"), (6, "f", "4", "r")]

    def peak(n: int) -> int:
        content = b"<r>" + b'<a contextRef="c">v</a>' * n + b"</r>"
        tracemalloc.start()
        assert sum(1 for _ in _facts_of("p", content)) == n
        most = tracemalloc.get_traced_memory()[1] - len(content)
        tracemalloc.stop()
        return most

    assert peak(50_000) < peak(5_000) + 100_000
