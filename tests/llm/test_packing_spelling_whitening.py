"""Sequence packing, spelling variants and whitening against brute force on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing, spelling, whitening


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def one_by_one(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-two-fit, one sequence after the other, over a plain list."""
    left, sequences = sorted(lengths, reverse=True), []
    while left:
        taken = []
        for length in list(left):
            if sum(taken) + length <= capacity:
                taken.append(length)
                left.remove(length)
        room = capacity - sum(taken[:-1])
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:] if taken[-1] < a + b <= room]
        if sum(taken) < capacity and pairs:
            _, *pair = max(pairs)
            left = sorted([*left, taken[-1]], reverse=True)
            taken[-1:] = pair
            for length in pair:
                left.remove(length)
        sequences.append(sorted(taken))
    return sequences


@pytest.mark.parametrize("seed", range(40))
def test_repeated_plans_equal_packing_one_by_one(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 37, 100])
    lengths = [min(capacity, 1 + int(draw.expovariate(3 / capacity))) for _ in range(draw.choice([1, 30, 150]))]
    plan = [sorted(Counter(taken).elements()) for n, taken in packing.planned(Counter(lengths), capacity) for _ in range(n)]
    want = one_by_one(lengths, capacity)
    assert Counter(x for s in plan for x in s) == Counter(lengths)
    assert [sum(s) for s in plan] == [sum(s) for s in want]


def test_packed_sequences_hold_every_token(spark, tokenizer):
    draw = random.Random(5)
    words = ["the", "Don't", " ", "\n\n", "\t x", "naïve", "12,5", "—", "<|endoftext|>", "\x1c", " ", "  ", "日本語", "we'll!!", "\x85"]
    texts = ["".join(draw.choice([" ", "", " "]) + draw.choice(words) for _ in range(draw.choice([0, 3, 40, 900]))) for _ in range(60)]
    texts += [None, "", "x" * 5000, "two words " * 130_000, "a" + " " * 1_000_000 + "b"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, offset int")
    pieces = packing.packed(packing.tokenised(docs, tokenizer, 64), 64).collect()
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    own = {}
    for row in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        own.setdefault(row["doc_id"], []).append(row)
    for key, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r["ids"] for r in own[key]), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r["start"] for r in own[key]] == np.cumsum([0, *[r["length"] for r in own[key]]])[:-1].tolist()
        assert all(r["length"] == 64 for r in own[key][1:])
    filled = {}
    for row in sorted(pieces, key=lambda r: r["offset"]):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64 and len(filled) <= 1.01 * sum(filled.values()) / 64 + 1


def test_sequences_join_their_pieces_in_order(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    packed = packing.packed(packing.tokenised(docs, tokenizer, 16), 16)
    whole = packing.sequences(packed).first()
    parts = sorted((r["offset"], r["ids"]) for r in packed.collect())
    assert whole["ids"] == b"".join(ids for _, ids in parts) and whole["length"] * 4 == len(whole["ids"])
    assert packing.packed(packing.tokenised(docs.limit(0), tokenizer)).count() == 0


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def test_variants_match_every_edit_of_every_word(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abé", k=draw.choice([3, 4, 5]))): int(10 ** draw.uniform(0, 4)) for _ in range(160)}
    counts |= {"aaaa": 5000, "aaa": 300, "aa": 9, "once": 1, "longest": 7}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("", 1)]
    got = spelling.variants(spark.createDataFrame(rows, "word string, n int"), min_length=3).collect()
    known = {w: n for w, n in counts.items() if n > 1 and len(w) > 2}
    want = {}
    for word, n in known.items():
        near = sorted((-known[w], w) for w in edits(word, "abé") if w in known)
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        want[word] = (form, n, len(near), known.get(form))
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in got} == want and len(got) == len(want)
    for row in got:
        root = row["word"]
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root


def test_letter_runs_are_whole_and_only_ascii_is_lowered(spark):
    docs = spark.createDataFrame([(1, "ÀbC dÉf-GHI_jkl4mn"), (2, None), (3, ""), (1, "abc")], "doc_id long, text string")
    assert sorted(spelling.letter_runs(docs, 3).collect()) == [(1, "abc"), (1, "dÉf"), (1, "ghi"), (1, "jkl"), (1, "Àbc")]
    assert spelling.variants(spelling.letter_runs(docs.limit(0))).count() == 0


def test_whitening_matches_numpy_on_distinct_vectors(spark):
    draw = np.random.default_rng(6)
    values = (draw.normal(size=(3000, 5)) @ draw.normal(size=(5, 6)) * 100).round().astype(int).tolist()
    rows = [(i, v) for i, v in enumerate(values + [values[0]] * 2000)]
    odd = [(-1, None), (-2, [1, None, 2, 3, 4, 5]), (-3, []), (-4, [1, 2])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "id long, vector array<long>, row string")
    found, model = whitening.whitened(vectors, components=6)
    distinct = np.unique(np.array(values), axis=0)
    centre = distinct.mean(0)
    variances, directions = np.linalg.eigh((distinct - centre).T @ (distinct - centre) / len(distinct))
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist() and model.identity_error < 1e-9
    # Five factors make six dimensions, and rounding adds a little to the last.
    assert model.variances == pytest.approx(variances[::-1]) and model.explained.sum() == pytest.approx(1)
    got = {r["id"]: r["whitened"] for r in found.collect()}
    want = (np.array([v for _, v in rows]) - centre) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    assert sorted(got) == [i for i, _ in rows]
    assert np.abs([got[i] for i, _ in rows]) == pytest.approx(np.abs(want), abs=1e-8)


def test_whitening_of_vectors_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [float("nan"), 1.0])], "id long, vector array<double>")
    found, model = whitening.whitened(vectors)
    assert {r["id"]: r["whitened"] for r in found.collect()} == {1: [], 2: []} and model.n == 1
    found, model = whitening.whitened(vectors.limit(0))
    assert found.count() == 0 and model is None
