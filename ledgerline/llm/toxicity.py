"""Toxic text by a convolutional network over hashed word embeddings.

Every word is a vector: the sum of the embeddings of the word itself and of its
beginnings, so inflected forms share what was learned. Filters of several
widths slide over the words, and the strongest answer of each filter anywhere in
the text decides, so one insult in a long text counts. Thresholds are
calibrated by language, which is told from function words in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.samples import labelled
from ledgerline.llm.storage import held_out, stored
from ledgerline.llm.words import word_hashes
from ledgerline.sources.tables import read_table, spread

TOXIC_SCORE = 0.3
# Bytes of the word beginnings that have embeddings of their own.
BEGINNINGS = (4, 5)
WIDTHS = (1, 2, 3)
_DIMENSIONS = 8
_FILTERS = 8
_ROWS = 1 << 17
_PIECE = 1 << 15
# Words that a task keeps in memory while it trains.
_BLOCK = 1 << 21
# Adagrad starts from this sum of squared slopes.
_FIRST_SEEN = np.float32(1e-3)
# Margins are counted in steps of this size to set the thresholds.
_STEP = 1 / 64

# Common function words, to tell which language's threshold applies.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht ein eine mit von zu den",
    "en": "the and of to is that it was for with this are",
    "es": "el los las una que del por con para su es y",
    "fr": "le les des une et est que dans pour pas sur avec",
    "it": "il gli che della una per non sono con di del si",
    "nl": "de het een en van niet dat op te zijn voor met",
    "pt": "os uma que da do não com para em dos ao mais",
}


@cache
def _function_hashes() -> np.ndarray:
    return np.stack([word_hashes(words) for words in FUNCTION_WORDS.values()])


def language_group(words: np.ndarray) -> int:
    """Position in ``FUNCTION_WORDS`` of the language with the most function words, or -1 without any."""
    seen = np.isin(_function_hashes(), words).sum(1)
    return int(seen.argmax()) if seen.any() else -1


def encoded(text: str | None) -> tuple[np.ndarray, int]:
    """The embedding rows of each word, and the text's language group."""
    hashes = word_hashes(text, *BEGINNINGS)
    # Words and beginnings are told apart, so "the" is not the beginning of "then".
    rows = (hashes + np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return (rows % np.uint64(_ROWS)).astype(np.int32), language_group(hashes[:, 0])


@dataclass
class ToxicityModel:
    """Embeddings, one filter bank per width, their biases, and the output layer; thresholds by language group."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    thresholds: dict[int, float] = field(default_factory=dict)

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of every filter, and the word where it starts. Long texts are read in overlapping pieces."""
        best, places = np.full(len(self.biases), -np.inf, np.float32), np.zeros(len(self.biases), np.int64)
        for start in range(0, max(1, len(rows)), _PIECE):
            values, at = self._piece_answers(rows[start:start + _PIECE + max(WIDTHS)])
            places = np.where(values > best, start + at, places)
            best = np.maximum(best, values)
        return best, places

    def _piece_answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # One column per word, and after the last word as many empty ones as the widest filter needs.
        vectors = np.zeros((self.embeddings.shape[1], len(rows) + max(WIDTHS)), np.float32)
        vectors[:, :len(rows)] = sum(self.embeddings.take(column, axis=0) for column in rows.T).T
        best, places = [], []
        for bank in self.filters:
            count = vectors.shape[1] - len(bank) + 1
            values = sum(part.T @ vectors[:, i:i + count] for i, part in enumerate(bank))
            places.append(values.argmax(1))
            best.append(values[np.arange(len(values)), places[-1]])
        return np.concatenate(best) + self.biases, np.concatenate(places)

    def margin(self, rows: np.ndarray) -> float:
        """Log-odds that the text is toxic."""
        return float(np.maximum(self.answers(rows)[0], 0) @ self.output[:-1] + self.output[-1])

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic, shifted so that its language's threshold lies at ``TOXIC_SCORE``."""
        rows, group = encoded(text)
        threshold = self.thresholds.get(group, self.thresholds.get(None, 0.0))
        return float(1 / (1 + np.exp(-np.clip(self.margin(rows) - threshold + _log_odds(TOXIC_SCORE), -50, 50))))


def _log_odds(p: float) -> float:
    return float(np.log(p / (1 - p)))


_SHAPES = [(_ROWS, _DIMENSIONS), *((width, _DIMENSIONS, _FILTERS) for width in WIDTHS), (_FILTERS * len(WIDTHS),), (_FILTERS * len(WIDTHS) + 1,)]


def model_of(values: np.ndarray) -> ToxicityModel:
    """The model whose numbers lie one after the other in ``values``, which it shares."""
    parts = np.split(values, np.cumsum([np.prod(shape) for shape in _SHAPES]))
    embeddings, *filters, biases, output = (part.reshape(shape) for part, shape in zip(parts, _SHAPES))
    return ToxicityModel(embeddings, filters, biases, output)


def untrained(seed: int = 0) -> np.ndarray:
    """The numbers of a model that has learned nothing yet, filled up to whole rows of ``_DIMENSIONS``."""
    draws = np.random.default_rng(seed)
    size = sum(int(np.prod(shape)) for shape in _SHAPES)
    values = np.zeros(size + -size % _DIMENSIONS, np.float32)
    model = model_of(values)
    model.embeddings[:] = draws.normal(0, 0.05, model.embeddings.shape)
    for bank in model.filters:
        bank[:] = draws.normal(0, 0.5, bank.shape)
    model.output[:] = np.append(draws.normal(0.3, 0.1, len(model.biases)), -1)
    return values


def train(values: np.ndarray, seen: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray, rounds: int,
          draws: np.random.Generator, batch: int = 32, rate: float = 0.05) -> None:
    """Improve the model in ``values`` by Adagrad; only the words that a filter answered to strongest get a gradient.

    ``seen`` holds the sum of squared slopes of each number so far.
    """
    model, past = model_of(values), model_of(seen)
    for _ in range(rounds):
        for chosen in np.array_split(order := draws.permutation(len(texts)), max(1, len(order) // batch)):
            found = [model.answers(texts[i]) for i in chosen]
            best, places = (np.stack(x) for x in zip(*found))
            active = np.maximum(best, 0)
            chance = 1 / (1 + np.exp(-(active @ model.output[:-1] + model.output[-1]).clip(-50, 50)))
            errors = weights[chosen] * (chance - toxic[chosen]) / len(chosen)
            back = errors[:, None] * model.output[:-1] * (best > 0)
            _step(model.output, past.output, np.append(errors @ active, errors.sum()), rate)
            _step(model.biases, past.biases, back.sum(0), rate)
            lengths = np.array([len(texts[i]) for i in chosen])[:, None]
            words, starts = np.concatenate([texts[i] for i in chosen]), np.cumsum(lengths) - lengths[:, 0]
            touched, changes = [], []
            for k, bank in enumerate(model.filters):
                own = slice(k * _FILTERS, (k + 1) * _FILTERS)
                slopes = np.zeros_like(bank)
                for part in range(len(bank)):
                    text, which = np.nonzero((places[:, own] + part < lengths) & (back[:, own] != 0))
                    rows, slope = words[starts[text] + places[:, own][text, which] + part], back[:, own][text, which, None]
                    slopes[part] = (slope * model.embeddings[rows].sum(1)).T @ np.eye(_FILTERS)[which]
                    touched.append(rows.ravel())
                    changes.append(np.repeat(bank[part].T[which] * slope, rows.shape[1], axis=0))
                _step(bank, past.filters[k], slopes, rate)
            touched, changes = np.concatenate(touched), np.concatenate(changes)
            if len(touched):
                order = np.argsort(touched, kind="stable")
                rows, first = np.unique(touched[order], return_index=True)
                sums = np.add.reduceat(changes[order], first, axis=0)
                past.embeddings[rows] += sums ** 2
                model.embeddings[rows] -= rate * sums / np.sqrt(past.embeddings[rows])


def _step(values: np.ndarray, seen: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    seen += slopes ** 2
    values -= rate * slopes / np.sqrt(seen)


def threshold(margins: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The margin from which calling a text toxic gives the best F1; halfway to the next margin below it.

    ``weights`` counts the texts of each margin, and ``toxic`` is the share of them that is toxic.
    """
    order = np.argsort(-margins, kind="stable")
    hits, called = np.cumsum((weights * toxic)[order]), np.cumsum(weights[order])
    best = int(np.argmax(2 * hits / (called + (weights * toxic).sum())))
    below = margins[order[best + 1]] if best + 1 < len(order) else margins[order[best]] - 1
    return float((margins[order[best]] + below) / 2)


def improved(known: DataFrame, values: np.ndarray, weights: tuple[float, float], rounds: int, seed: int) -> np.ndarray:
    """Train on every row of ``known`` (``label`` and ``text``), each task on its own rows, and merge what the tasks learned.

    A number's changes are averaged by the squared slopes that each task saw for
    it, so a word that few tasks met keeps what they learned of it.
    """
    start = known.sparkSession.sparkContext.broadcast(values)
    names = [f"{kind}{i}" for kind in ("seen", "change") for i in range(_DIMENSIONS)]

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, draws = start.value.copy(), np.full_like(start.value, _FIRST_SEEN), np.random.default_rng(seed)
        texts, labels, words = [], [], 0

        def learn() -> None:
            toxic = np.array(labels)
            train(own, seen, texts, toxic, np.where(toxic == 1, weights[1], weights[0]), rounds, draws)

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                texts.append(encoded(text.as_py())[0])
                labels.append(label.as_py())
                words += len(texts[-1])
                if words >= _BLOCK:
                    learn()
                    texts, labels, words = [], [], 0
        if texts:
            learn()
        seen = (seen - _FIRST_SEEN).reshape(-1, _DIMENSIONS)
        rows = np.flatnonzero(seen.any(1))
        changes = seen[rows] * (own - start.value).reshape(-1, _DIMENSIONS)[rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), *(pa.array(c.copy()) for c in (*seen[rows].T, *changes.T))], ["place", *names])

    merged = known.select("label", "text").mapInArrow(taught, ", ".join(["place int", *(f"{c} float" for c in names)]))
    merged = merged.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    seen, changes = np.split(merged[names].to_numpy(), 2, axis=1)
    better = values.copy()
    better.reshape(-1, _DIMENSIONS)[merged["place"].to_numpy()] += np.where(seen > 0, changes / np.where(seen > 0, seen, 1), 0)
    return better


def learned(docs: DataFrame, labels: DataFrame, passes: int = 3, rounds: int = 2, fewest: int = 20, seed: int = 11) -> ToxicityModel:
    """Fit on all labelled documents, and set the thresholds by all of them.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and
    ``toxic``; held-out documents teach nothing. In each pass every task goes
    over its documents ``rounds`` times. Both classes weigh the same. A language
    with fewer than ``fewest`` toxic documents has the threshold of all
    languages together. Without toxic documents nothing is toxic.
    """
    known = docs.join(labelled(labels, "toxic"), "doc_id").repartition("doc_id").sortWithinPartitions("doc_id")
    known = stored(known.select("label", "text"), "toxicity_training")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    values = untrained()
    if not sizes.get(1):
        model = model_of(values)
        model.output[:] = 0
        model.thresholds[None] = 10.0
        return model
    weights = tuple(sum(sizes.values()) / 2 / max(1, sizes.get(label, 0)) for label in (0, 1))
    for number in range(passes):
        values = improved(known, values, weights, rounds, seed + number)
    model = model_of(values)
    model.thresholds = thresholds(known, model, fewest)
    return model


def thresholds(known: DataFrame, model: ToxicityModel, fewest: int) -> dict[int | None, float]:
    """The best threshold for each language group with enough toxic texts, and under None that of all texts."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoded(t.as_py()) for t in batch["text"]]
            steps = [round(float(np.clip(shared.value.margin(rows), -50, 50)) / _STEP) for rows, _ in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([group for _, group in texts], pa.int32()), pa.array(steps, pa.int32())],
                ["label", "language", "step"])

    counts = known.select("label", "text").mapInArrow(measured, "label int, language int, step int").groupBy("language", "step").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas().sort_values(["language", "step"])
    found = {}
    for group, own in [(None, counts.groupby("step", as_index=False)[["n", "toxic"]].sum()), *counts.groupby("language")]:
        if group is None or own["toxic"].sum() >= fewest:
            n = own["n"].to_numpy(float)
            found[group] = threshold(own["step"].to_numpy() * _STEP, own["toxic"].to_numpy(float) / n, n)
    return found


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, the chance that it is toxic.

    Null and empty texts have a score too, that of a text without any insult.
    The result replaces a column of that name.
    """
    kept = [c for c in docs.columns if c not in ("text", "score")]
    model = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "score"])

    return docs.select(*kept, "text").mapInArrow(judged, docs.select(*kept, F.lit(0.0).alias("score")).schema)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = learned(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]))
    return scored(spread(docs), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
