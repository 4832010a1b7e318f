"""JSON-lines export reader: exact line numbers, also when files are split across tasks."""

from __future__ import annotations

import json
import os
import tempfile

from ledgerline.operators import documents
from ledgerline.sources.jsonl import export_lines


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_line_numbers_match_the_files(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    # Made-up documents; one line is cut short and one repeats the line before it.
    big = [json.dumps({"_id": i, "ticker": f"T{i % 5}", "year": 2024, "month": 1 + i % 12, "note": "x" * (i % 40)})
           for i in range(400)]
    big[17] = big[17][:10]
    big[30] = big[29]
    small = ['{"_id": "a", "ticker": "ABC"}', "", '{"_id": "b"}']
    _write(root, "exports/part-000-00.jsonl", big)
    _write(root, "exports/part-000-01.jsonl", small)
    _write(root, "exports/readme.txt", ["not an export"])
    expected = sorted([("exports/part-000-00.jsonl", i + 1, s) for i, s in enumerate(big)]
                      + [("exports/part-000-01.jsonl", i + 1, s) for i, s in enumerate(small)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many splits per file
    try:
        assert spark.read.text(os.path.join(root, "exports")).rdd.getNumPartitions() > 2
        lines = export_lines(spark, root)
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_round_trip_through_files(spark, small):
    stored = spark.read.parquet(os.path.join(small, "doc_lines.parquet")).select("export_file", "line_no", "line")
    rows = sorted(tuple(r) for r in stored.collect())
    root = tempfile.mkdtemp(prefix="jsonl-")
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    for f, items in by_file.items():
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        _write(root, f, [line for _, line in items])
    back = export_lines(spark, root)
    assert sorted(tuple(r) for r in back.collect()) == rows
    merged_files = documents.merged_documents(documents.parse_lines(back))
    merged_table = documents.merged_documents(documents.parse_lines(stored))
    assert merged_files.exceptAll(merged_table).count() == 0 and merged_table.exceptAll(merged_files).count() == 0
