"""Language identification for texts that may mix languages.

A text is modelled as a mixture: each of its character trigrams comes from one
of its languages, and every language has its own trigram frequencies.
Expectation-maximisation estimates the proportions. Which languages are in the
mixture at all is decided by likelihood less a penalty for each language, so a
few shared trigrams do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import held_out, unit_draw
from ledgerline.sources.tables import read_table, spread

UNDETERMINED = "und"
# Trigrams are hashed into this many cells.
CELLS = 1 << 14
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Trigram frequencies of each learned language; ``frequencies`` has one column per language."""

    languages: list[str]
    frequencies: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter, or 0 if it is not a letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed trigrams of lower-case letters, words set apart by a gap.

    None if the text is null or has no letter. Long texts are read in blocks.
    """
    text, counts, lettered = text or "", np.zeros(CELLS, np.int64), False
    for start in range(0, len(text), _BLOCK):
        points = np.frombuffer(text[max(0, start - 2):start + _BLOCK].encode("utf-32-le", "replace"), np.uint32)
        codes = np.zeros(len(points) + 2, np.uint32)
        np.take(_letters(), points, out=codes[1:-1])
        letter = codes != 0
        lettered = lettered or bool(letter.any())
        letter[1:] |= letter[:-1].copy()
        codes = codes[letter]
        grams = codes[:-2] * np.uint32(0x9E3779B1)
        grams += codes[1:-1] * np.uint32(0x85EBCA77)
        grams += codes[2:] * np.uint32(0xC2B2AE3D)
        grams ^= grams >> np.uint32(15)
        counts += np.bincount(grams & np.uint32(CELLS - 1), minlength=CELLS)
    return counts if lettered else None


def learned(docs: DataFrame, per_language: int = 2000, smoothing: float = 0.5, seed: int = 5) -> LanguageModel:
    """Trigram frequencies of every language in ``docs``, which has ``doc_id``, ``lang`` and ``text``.

    Rows without a language teach nothing. The frequencies are fitted on a
    sample: about ``per_language`` documents of each language, all documents of
    a language with fewer. The model takes 128 KiB for each language.
    """
    labelled = docs.where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in sizes)
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0)))
    shares = docs.sparkSession.createDataFrame(
        pa.table({"lang": [row["lang"] for row in sizes], "share": [per_language / row["count"] for row in sizes]}))
    # One row for each language of the model, which the driver holds anyway.
    sample = labelled.join(F.broadcast(shares), "lang").where(unit_draw("doc_id", seed=seed) < F.col("share"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if (counts := trigram_counts(text.as_py())) is not None:
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            cells = counts.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells)), pa.array(cells), pa.array(counts[cells])],
                                             ["lang", "cell", "n"])

    counts, column = np.full((CELLS, len(languages)), smoothing), {lang: i for i, lang in enumerate(languages)}
    cells = sample.select("lang", "text").mapInArrow(counted, "lang string, cell long, n long")
    for row in cells.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["cell"], column[row["lang"]]] += row["n"]
    return LanguageModel(languages, counts / counts.sum(0))


def proportions(counts: np.ndarray, frequencies: np.ndarray, rounds: int = 40, settled: float = 1e-3) -> tuple[np.ndarray, float]:
    """Each language's share of a text by expectation-maximisation, and the text's log-likelihood.

    ``counts`` holds the text's trigrams and ``frequencies`` their rows in the model.
    """
    shares = np.full(frequencies.shape[1], 1 / frequencies.shape[1])
    for _ in range(rounds if len(shares) > 1 and len(counts) else 0):
        before = shares
        shares = shares * ((counts / (frequencies @ shares)) @ frequencies) / counts.sum()
        if np.abs(shares - before).max() < settled:
            break
    return shares, float(counts @ np.log(frequencies @ shares))


def mixture(counts: np.ndarray, model: LanguageModel, penalty: float = 3.0) -> dict[str, float]:
    """The text's languages with their shares, largest first.

    Sets of languages grow in the order of their shares when all take part. A
    set is better if its log-likelihood, less ``penalty`` times the logarithm
    of the text's length for each language, is higher. Growth stops at the
    first set that is no better, or when even the likelihood of all languages
    together could not make up for one more.
    """
    cells = counts.nonzero()[0]
    counts, frequencies = counts[cells].astype(float), model.frequencies[cells]
    shares, ceiling = proportions(counts, frequencies)
    order = np.argsort(-shares, kind="stable")
    cost = penalty * np.log(counts.sum() + 1)
    best, found = -np.inf, None
    for size in range(1, len(order) + 1):
        if ceiling - size * cost <= best:
            break
        shares, likelihood = proportions(counts, frequencies[:, order[:size]])
        if likelihood - size * cost <= best:
            break
        best, found = likelihood - size * cost, shares
    shares = {model.languages[i]: float(s) for i, s in zip(order, found)}
    return dict(sorted(shares.items(), key=lambda x: (-x[1], x[0])))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred``, ``score`` and ``shares``.

    ``lang_pred`` is the language with the largest share, ``score`` that share,
    and ``shares`` holds all languages of the text. Only the text is looked at.
    A null text, one without a letter, and any text under a model without
    languages give ``und``, score 0 and no shares. Repeated rows get equal
    results. The results replace columns of those names.
    """
    docs = docs.drop("lang_pred", "score", "shares")
    kept = [c for c in docs.columns if c != "text"]
    model = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                mixture(counts, model.value) if model.value.languages and counts is not None else {}
                for counts in (trigram_counts(t.as_py()) for t in batch["text"])
            ]
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in kept),
                pa.array([next(iter(f), UNDETERMINED) for f in found], pa.string()),
                pa.array([min(1.0, next(iter(f.values()), 0.0)) for f in found], pa.float64()),
                pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64())),
            ], [*kept, "lang_pred", "score", "shares"])

    added = "'' AS lang_pred", "0D AS score", "map('', 0D) AS shares"
    return docs.mapInArrow(named, docs.selectExpr(*[f"`{c}`" for c in kept], *added).schema)


def with_noise(model: LanguageModel) -> LanguageModel:
    """The model with one more language, ``und``, in which all trigrams are equally frequent.

    Text in a language that was not learned, and text in none, is likelier
    under it than under any learned language.
    """
    if not model.languages:
        return model
    return LanguageModel([*model.languages, UNDETERMINED], np.column_stack([model.frequencies, np.full(CELLS, 1 / CELLS)]))


def recognised(docs: DataFrame, languages: list[str] | None = None, min_share: float = 0.5) -> DataFrame:
    """The documents written in a known language, with their own columns.

    Languages are learned from the documents' own ``lang``. A document stays if
    its main language is one of ``languages`` (default: any learned one) and
    makes up ``min_share`` of the text or more. Texts that are null, have no
    letter, or resemble no learned language are left out. If no document has a
    ``lang``, all texts with letters stay.
    """
    model = learned(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identified(docs.select("text", F.struct(*docs.columns).alias("document")), with_noise(model))
    wanted = F.col("lang_pred").isin(model.languages if languages is None else languages)
    return found.where(wanted & (F.col("score") >= min_share)).select("document.*")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out quarter is not learned from."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "lang", "text"])
    model = learned(docs.where(~held_out()))
    return identified(spread(docs.select("doc_id", held_out().alias("held_out"), "text")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "shares"
    )
