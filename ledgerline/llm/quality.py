"""Text quality by positive-unlabelled learning.

Only good documents are trusted as labels. All other text is unlabelled: it
holds good documents too, in a proportion called the class prior. The risk of a
classifier can be estimated from these two sets and the prior alone; where the
part that stands for bad documents turns negative, which only overfitting can
cause, the training steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.samples import labelled_ids
from ledgerline.llm.storage import held_out, stored, unit_draw
from ledgerline.llm.words import word_hashes
from ledgerline.sources.tables import read_table, spread

GOOD_SCORE = 0.7
_SYMBOLS = [ord(c) for c in "!#$%&*|<>{}=~^"]


def features(text: str | None) -> list[float]:
    """How a text is written: its length, characters, and repetition of words, phrases and lines."""
    text = text or ""
    data, words, lines = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), word_hashes(text), text.split("\n")
    share = np.bincount(data, minlength=256) / max(1, len(data))
    _, repeats = np.unique(words, return_counts=True)
    phrases = (words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:] if len(words) > 2 else words
    count = len(words) + 1
    return [
        np.log1p(len(words)), len(data) / count,
        share[65:91].sum(), share[48:58].sum(), share[128:].sum(), share[_SYMBOLS].sum(),
        share[33:48].sum() + share[58:65].sum() + share[91:97].sum() + share[123:127].sum(),
        share[10], share[32], share[44], share[46],
        len(repeats) / count, repeats.max(initial=0) / count, (repeats == 1).sum() / count,
        len(np.unique(phrases)) / (len(phrases) + 1), len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row of features is a good document."""
        return 1 / (1 + np.exp(-_network(self.weights, self.scaled(rows))[1].clip(-50, 50)))

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.spread).clip(-5, 5)


def _network(weights: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(rows @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def fitted(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500,
           batch: int = 512, rate: float = 5e-3, seed: int = 0) -> QualityModel:
    """Minimise the non-negative risk over features of trusted and unlabelled documents.

    Without trusted documents, the model scores every text by the prior.
    """
    draws = np.random.default_rng(seed)
    rows = unlabelled if len(unlabelled) else positive
    width = rows.shape[1] if len(rows) else len(features(""))
    mean, spread_ = (rows.mean(0), rows.std(0) + 1e-6) if len(rows) else (np.zeros(width), np.ones(width))
    odds = np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))
    weights = [draws.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array([odds])]
    model = QualityModel(mean, spread_, weights)
    if not len(positive) or not len(unlabelled):
        return model
    weights[2], weights[3] = draws.normal(0, 0.1, hidden), np.zeros(1)
    trusted, others = model.scaled(positive), model.scaled(unlabelled)
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        sample = np.vstack([trusted[draws.integers(0, len(trusted), batch)], others[draws.integers(0, len(others), batch)]])
        inner, output = _network(weights, sample)
        # Sigmoid loss: what is called good counts as an error if it is bad, and the reverse.
        called_good = 1 / (1 + np.exp(-output))
        slope = called_good * (1 - called_good) / batch
        if called_good[batch:].mean() >= prior * called_good[:batch].mean():
            slope[:batch] *= -2 * prior
        else:
            # The risk of bad documents is negative, so undo what made it so.
            slope[:batch] *= prior
            slope[batch:] *= -1
        back = np.outer(slope, weights[2]) * (1 - inner * inner)
        slopes = [sample.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)]
        for i, gradient in enumerate(slopes):
            first[i] += 0.1 * (gradient - first[i])
            second[i] += 0.001 * (gradient ** 2 - second[i])
            change = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
            weights[i] = weights[i] - rate * (change + 1e-4 * weights[i])
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 0, least: int = 20) -> float:
    """The share of good documents among unlabelled ones, told from trusted and unlabelled documents alone.

    A classifier is fitted on one half of both sets. In the other half, the part
    of unlabelled documents above a threshold is at least the prior times the
    part of trusted ones there. The threshold at which the two come closest
    gives the prior. Thresholds keep half of the trusted documents or more, so
    that chance has little say. With fewer than ``least`` documents in either
    set, the prior is 0.5.
    """
    if min(len(positive), len(unlabelled)) < least:
        return 0.5
    scorer = fitted(positive[::2], unlabelled[::2], 0.5, seed=seed)
    trusted, others = np.sort(scorer.scores(positive[1::2])), np.sort(scorer.scores(unlabelled[1::2]))
    thresholds = trusted[:len(trusted) // 2 + 1]
    above = lambda scores: 1 - np.searchsorted(scores, thresholds) / len(scores)
    return float(np.clip((above(others) / above(trusted)).min(), 0.01, 0.99))


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``features``."""
    kept = [c for c in docs.columns if c not in ("text", "features")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), rows], [*kept, "features"])

    return docs.select(*kept, "text").mapInArrow(
        measured, docs.select(*kept, F.expr("CAST(array() AS array<double>)").alias("features")).schema
    )


def learned(rows: DataFrame, labels: DataFrame, per_class: int = 10000, seed: int = 3) -> QualityModel:
    """Fit on about ``per_class`` trusted and ``per_class`` unlabelled documents; held-out ones teach nothing.

    ``rows`` holds ``doc_id`` and ``features``, ``labels`` holds ``doc_id`` and
    ``quality``, of which only 1 is looked at: bad documents need no labels.
    """
    known = labelled_ids(labels.where("quality = 1"), "quality", per_class, seed)
    training = rows.where(~held_out())
    share = per_class / max(1, training.count())
    trusted = training.join(known.select("doc_id"), "doc_id").select("features").collect()
    others = training.where(unit_draw("doc_id", seed=seed + 1) < share).select("features").collect()
    samples = [np.array([r[0] for r in sample]).reshape(len(sample), len(features(""))) for sample in (trusted, others)]
    return fitted(*samples, estimated_prior(*samples))


def scored(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``features`` replaced by ``score``, the chance that the document is good.

    Empty and null texts have features like any other text, and so a score. The
    result replaces a column of that name.
    """
    kept = [c for c in rows.columns if c not in ("features", "score")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["features"].to_pylist()).reshape(batch.num_rows, -1)
            scores = pa.array(model.scores(values) if len(values) else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "score"])

    return rows.select(*kept, "features").mapInArrow(judged, rows.select(*kept, F.lit(0.0).alias("score")).schema)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spread(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    rows = stored(described(docs), "quality_features")
    model = learned(rows, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))
    return scored(rows, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
