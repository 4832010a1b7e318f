"""Mixing, near-duplicates, language, contamination and the pipeline against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import contamination, language, mixing, simhash
from ledgerline.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def filled(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    """Targets by resharing the excess again and again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if most * sizes[i] <= level * weights[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def test_targets_match_repeated_resharing(spark):
    sizes = {"a": 900, "b": 40, "c": 5, "d": 70, None: 30, "e": 0}
    rows = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    order = ["a", "b", "c", "d", "e", None]
    want = filled([sizes[s] for s in order], [3, 1, 2, 3, 1, 2], 1.5, 2.0)
    assert [got[s] for s in order] == pytest.approx(want)


def test_mix_repeats_whole_documents_and_reruns_agree(spark):
    rows = [(i, "big" if i % 3 else None, 10, "x") for i in range(600)] + [(7, "big", 10, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mix = mixing.mixed(docs).collect()
    assert sorted(mix) == sorted(mixing.mixed(docs).collect()) and len(mix) == 601
    assert all(0 <= r["copies"] <= 2 for r in mix)
    for source in ("big", None):
        own = [r for r in mix if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)
    assert mixing.emitted(mixing.mixed(docs)).count() == sum(r["copies"] for r in mix)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_sources_with_few_uneven_documents_meet_their_targets(spark):
    draw = random.Random(3)
    rows = [(i, "abc"[i % 3], int(10 ** draw.uniform(1, 3.5)), i) for i in range(150)]
    mix = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, size long, draw int")).collect()
    assert sorted((r["doc_id"], r["draw"]) for r in mix) == [(i, i) for i in range(150)]
    for source in "abc":
        own = [r for r in mix if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (302, 301), (301, 302)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 301: 301, 302: 301}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(1)
    rows = []
    for i in range(60):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([1, 2, 40, 300]))]
        rows += [(10 * i + 1, " ".join(words)), (10 * i + 2, "\t".join(words).upper()), (10 * i + 3, " ".join(words + ["end"]))]
    rows += [(5, None), (4, ""), (None, " \n"), (9, "one two three " * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component_id string")
    marks = [simhash.fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((marks[i] ^ marks[j]) & (1 << 64) - 1).bit_count() <= simhash.MAX_DISTANCE:
                group = [group[j] if g == group[i] else g for g in group]
    want = {(r[0], m, min(x[0] for x, h in zip(rows, group) if h == g and x[0] is not None)) for r, m, g in zip(rows, marks, group)}
    got = simhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == want and len(got) == len(rows)
    kept = simhash.deduplicated(docs.unionAll(docs))
    assert kept.count() == len(set(group)) and kept.columns == docs.columns


def test_languages_and_their_mixture(spark):
    draw = random.Random(2)
    words = {"aa": "lorem bade cofi dagu hela".split(), "bb": "xyst qort zwep vrix kwuz".split()}
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    rows = [(i, lang, text(lang, 50)) for i in range(30) for lang in words] + [(99, None, text("aa", 5)), (98, "aa", None)]
    model = language.learned(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = [text("aa", 9), text("bb", 9).upper(), text("aa", 60) + " " + text("bb", 30), None, "", "12 34!", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(asked)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in language.identified(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[2]["shares"]["bb"] == pytest.approx(1 / 3, abs=0.1) and set(got[0]["shares"]) == {"aa"}
    unlabelled = language.learned(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert {r["lang_pred"] for r in language.identified(docs, unlabelled).collect()} == {"und"}


def test_every_language_is_learned_however_many_there_are(spark):
    draw = random.Random(7)
    words = {f"l{i:03}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for i in range(230)}
    rows = [(i, lang, " ".join(words[lang] * 5)) for i, lang in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.learned(docs)
    assert model.languages == list(words)
    assert language.identified(docs, model).where("lang_pred != lang").count() == 0


def test_tiles_cover_reordered_passages():
    item, other = np.arange(1, 31, dtype=np.uint64), np.arange(100, 120, dtype=np.uint64)
    found = contamination.tiles(item, [np.concatenate([item[15:], other, item[:15]])])
    assert sorted(t[0::3] for t in found) == [(0, 15), (15, 15)]
    same = np.full(12, 7, np.uint64)
    assert sum(t[3] for t in contamination.tiles(same, [same[:6], same[:7]])) == 12
    assert contamination.tiles(item, [item[:4], other]) == []


def test_leaks_are_found_in_any_order(spark):
    words = [f"word{i}" for i in range(40)]
    item, filler = " ".join(words), " ".join(f"other{i}" for i in range(300))
    texts = [f"{filler} {item.upper()}!", f"{' '.join(words[20:])}. {filler} {' '.join(words[:20])}", " ".join(words[:20]), filler, None, "", "Yes, two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "yes two"), (1, item)], "item_id long, text string")
    found = contamination.leaks(docs, items).join(docs.select("doc_id", contamination.text_digest()), "digest")
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found.collect()) == [(0, 1, 1.0), (1, 1, 1.0), (6, 4, 1.0)]
    assert {r["doc_id"] for r in contamination.clean(docs, items).collect()} == {2, 3, 4, 5}
    assert contamination.leaks(docs, items.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_apply_decisions(spark, tmp_path):
    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    leak = text(20)
    # The key is made up for this test.
    texts = [text(60), text(60), text(60) + " token = 0123456789abcdef0123", text(40) + " " + leak, None, "123"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(50, texts[0], None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 50], [0, 1, 2, 3], [0, 1, 2], [0, 1, 2]]
    changed = docs.where("doc_id = 2").first()
    assert changed["text"].endswith(" [removed]") and changed["n_chars"] == len(changed["text"])
    assert set(corpus_pipeline.run(spark, str(tmp_path)).columns) == {*docs.columns, "copy"}


def test_texts_in_no_known_language_are_dropped(spark):
    draw = random.Random(12)
    words = {"aa": "lorem bade cofi dagu hela mino poru".split(), "bb": "xyst qort zwep vrix kwuz blomf".split()}
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    rows = [(i, lang, text(lang, draw.choice([4, 50])), "clash") for i in range(60) for lang in words]
    junk = ["".join(draw.choices("ghjknptuvy", k=6)) for _ in range(40)]
    rows += [(900, "aa", "ghjk tyvn puhg", "clash"), (901, None, " ".join(junk), "clash"), (902, "aa", f"{text('aa', 40)} {text('bb', 15)}", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, lang_pred string")
    kept = language.recognised(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in rows if r[0] not in (900, 901))
    assert {r["lang"] for r in language.recognised(docs, ["bb"]).collect()} == {"bb"}
    assert 902 not in {r["doc_id"] for r in language.recognised(docs, min_share=0.9).collect()}


def test_a_short_item_leaks_only_as_a_whole_text(spark):
    docs = spark.createDataFrame([(1, "Paris is a large city in France"), (2, "paris!"), (3, "We met in Paris")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris")], "item_id long, text string")
    assert {r["doc_id"] for r in contamination.clean(docs, items).collect()} == {1, 3}
