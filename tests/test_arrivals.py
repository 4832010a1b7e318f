"""Company matching for many texts, exports that arrive in any order, and the filing inbox."""

from __future__ import annotations

import json
import os
import random
import re

from ledgerline.operators import search
from ledgerline.plans import documents, filings
from ledgerline.streaming import inbox, jobs


def test_many_texts_find_what_comparing_all_pairs_finds(spark):
    draw = random.Random(8)
    words = ["Steel", "steel", "Ära", "A_B", "50%", "Co\\op", "Agro", "ag", "X"]
    names = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3]))) for _ in range(60)] + ["", "Last"]
    firms = [(i, n, draw.choice([None, "AGX", "ST_L", "q"])) for i, n in enumerate(names)]
    texts = ["steel", "STEEL", "st%l", "a_b", "%", "_", "__%", "ära", "co\\op", "o\\", "50%", "zzz", "eel a", "q", "agro x", "", "steel"]
    hits = set()
    for text in texts:
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in text.lower())
        found = [f for f in firms if any(re.search(pattern, v.lower(), re.S) for v in f[1:] if v is not None)] if text else []
        hits |= {(text, f[0], i) for i, f in enumerate(sorted(found, key=lambda f: (f[1].encode(), f[0])), 1)}
    got = search.match_companies(spark.createDataFrame([(t,) for t in texts], "name string"),
                                 spark.createDataFrame(firms, "company_id long, full_name string, ticker string"))
    rows = got.collect()
    assert {(r["name"], r["company_id"], r["rank"]) for r in rows} == hits and len(rows) == len(hits)


def test_exports_merge_alike_in_any_order(spark, tmp_path):
    def line(month, **categories):
        return json.dumps({"ticker": "T", "year": 2024, "month": month, "source_file": "f", **categories})

    # Made up: the late export carries older and newer values, a cut line and a blank one.
    early = ["", line(1, a="old", b=1), "", line(1, c=[2])]
    late = [line(1, a="older", d=4), "", '{"ticker": "T", ', "", line(1, b="new"), line(2, a="x")]
    for name, lines in (("early", early), ("late", late)):
        os.makedirs(tmp_path / name)
        (tmp_path / name / "part.jsonl").write_text("\n".join(lines) + "\n")
    results = []
    for order in (["early", "late"], ["late", "early"], ["early", "late", "early"]):
        store = str(tmp_path / "-".join(order))
        for name in order:
            merged = documents.merge_export(spark, str(tmp_path / name), store)
        results.append(sorted((r["month"], r["category"], r["value"], r["line_no"]) for r in merged.collect()))
    want = [(1, "a", '"old"', 2), (1, "b", '"new"', 5), (1, "c", "[2]", 4), (1, "d", "4", 1), (2, "a", '"x"', 6)]
    assert results == [want] * 3
    bad = spark.read.parquet(str(tmp_path / "early-late" / "*" / "quarantine")).collect()
    assert [(r["export_file"], r["line_no"]) for r in bad] == [("part.jsonl", 3)]


def test_inbox_loads_every_file_once(spark, small, tmp_path):
    files = filings.filings(spark, small).filter("path NOT LIKE '%:%'").collect()
    root, store, companies = tmp_path / "inbox", str(tmp_path / "store"), filings.companies(spark, small)
    half = len(files) // 2
    for part in (files[:half], files[half:], []):
        for row in part:
            path = root / row["path"].lstrip("/")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(bytes(row["content"]))
        jobs.drained(inbox.run_inbox(spark, str(root), companies, store, files_per_trigger=80))
    listed = inbox.loaded_files(spark, store).collect()
    kinds = [next((k for k in inbox.TARGETS if f"/{k}/" in row["path"]), None) for row in files]
    assert sorted((r["path"], r["target"]) for r in listed) == sorted(
        (row["path"], target) for row, kind in zip(files, kinds) if kind for target in inbox.TARGETS[kind])
    assert {r["status"] for r in listed} <= {"loaded", "unmatched", "malformed"}
    # Every table holds what the loads of stored filings give.
    loads = {"board_composition": filings.xbrl_board_composition, "committee_meetings": filings.xbrl_committee_meetings,
             "related_party": filings.related_party_filing_load}
    for table, load in loads.items():
        own = inbox.inbox_table(spark, store, table)
        expected = load(spark, small).select(*own.columns)
        assert own.exceptAll(expected).isEmpty() and expected.exceptAll(own).isEmpty()
        assert own.count() == sum(r["n_rows"] for r in listed if r["target"] == table)


def test_interrupted_inbox_batch_leaves_nothing_to_readers(spark, small, tmp_path, monkeypatch):
    files = filings.filings(spark, small).filter("path LIKE '%/cg/%.xml'").limit(3)
    store, companies = str(tmp_path), filings.companies(spark, small)
    real = inbox.ops.brsr_datasets
    monkeypatch.setattr(inbox.ops, "brsr_datasets", lambda facts: 1 / 0)
    try:
        inbox.load_filings(files, companies, store, 0)
    except ZeroDivisionError:
        pass
    monkeypatch.setattr(inbox.ops, "brsr_datasets", real)
    inbox.load_filings(files, companies, store, 0)
    inbox.load_filings(files, companies, store, 0)
    rows = inbox.inbox_table(spark, store, "board_composition")
    assert inbox.loaded_files(spark, store).count() == 12 and rows.count() == rows.distinct().count()


def test_many_small_filings_take_few_tasks(spark, tmp_path):
    # Made up for this test: filings of one element, each in a file of its own.
    folder = tmp_path / "inbox" / "brsr"
    folder.mkdir(parents=True)
    for i in range(300):
        (folder / f"T{i}.xml").write_text('<x><A contextRef="Main">1</A></x>')
    companies = spark.createDataFrame([(1, "Test", "T1")], "company_id long, full_name string, ticker string")
    query = inbox.run_inbox(spark, str(tmp_path / "inbox"), companies, str(tmp_path / "store"))
    jobs.drained(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 100
    general = inbox.inbox_table(spark, str(tmp_path / "store"), "general")
    assert general.count() == general.select("path").distinct().count() == 300


def test_inbox_keeps_the_settings_of_its_session(spark):
    listing, before = spark.conf.get(inbox.LISTING_TASKS, None), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("fs.example.setting", "x")
    try:
        own = inbox.listing_session(spark)
        assert own.conf.get("spark.sql.shuffle.partitions") == "7" and own.conf.get("fs.example.setting") == "x"
        assert int(own.conf.get(inbox.LISTING_TASKS)) == 4 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(inbox.LISTING_TASKS, None) == listing
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("fs.example.setting")
