"""Benchmark passages in training documents, found by greedy string tiling.

Texts are compared as sequences of word hashes. Runs of a document's words that
may also stand in a benchmark item are the seeds; documents and items that
share seeds are then tiled: the longest match not yet covered is marked, again
and again, until no match of the minimum length is left. An item counts as
leaked when the marked tiles cover enough of it, in whatever order they stand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import word_hashes
from ledgerline.sources.tables import read_table, spread

MATCH_WORDS = 5
COVERAGE = 0.8

_BASE = 0x9E3779B97F4A7C15
# The filter of benchmark seeds has this many bits (2 MB).
_FILTER_BITS = 1 << 24


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` words in a row: a polynomial over their hashes, modulo 2^64."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(_BASE) + words[i:i + count]
    return hashes ^ (hashes >> np.uint64(29))


def tiles(item: np.ndarray, runs: list[np.ndarray], shortest: int = MATCH_WORDS) -> list[tuple[int, int, int, int]]:
    """Greedy tiling of ``item`` by matches with ``runs``: (item start, run, run start, length).

    Each round marks the longest matches between words that are not marked yet,
    from left to right. Matches of a length are found by comparing the hashes
    of all windows of that length (running Karp-Rabin) and are checked word by
    word. The length to look for is halved in on, as a match of some length
    implies matches of every smaller one.
    """
    free, run_free, found = np.ones(len(item), bool), [np.ones(len(r), bool) for r in runs], []

    def matches(length: int) -> Iterator[tuple[int, int, int, int]]:
        places = defaultdict(list)
        for start, key in _open_windows(item, free, length):
            places[key].append(start)
        for i, run in enumerate(runs):
            for start, key in _open_windows(run, run_free[i], length):
                for at in places.get(key, ()):
                    if free[at:at + length].all() and run_free[i][start:start + length].all() and (
                        item[at:at + length] == run[start:start + length]
                    ).all():
                        yield at, i, start, length

    longest = len(item)
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if next(matches(middle), None) else (low, middle - 1)
        if low < shortest:
            break
        for tile in matches(low):
            at, i, start, length = tile
            free[at:at + length] = run_free[i][start:start + length] = False
            found.append(tile)
        longest = low - 1
    return found


def _open_windows(words: np.ndarray, free: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of the windows in which every word is free."""
    keys = window_hashes(words, length)
    taken = np.append(0, np.cumsum(~free))
    starts = np.flatnonzero(taken[length:] == taken[:-length]) if len(keys) else keys
    return zip(starts.tolist(), keys[starts].tolist()) if len(keys) else iter(())


def leaks(docs: DataFrame, items: DataFrame, match_words: int = MATCH_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """Documents' texts that hold benchmark items: ``digest``, ``item_id`` and the item's ``coverage``.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``.
    ``digest`` is the MD5 of the document's text, so copies appear once, and
    join back with :func:`text_digest`. Matches have ``match_words`` words or
    more, and together cover ``coverage`` of the item or more. An item shorter
    than a match, such as a single name, leaks only in a text that is nothing else. Null, empty and
    wordless texts neither leak nor hold anything. Items with equal ids are
    one item if their texts are equal, else separate ones.

    A filter of fixed size that knows all benchmark seeds picks the runs of
    words worth comparing out of each document in one pass, so only those are
    shuffled. It may let others through, and never leaves one out.
    """
    def as_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t.as_py()) for t in batch["text"]]
            seeds = [window_hashes(w, min(match_words, len(w))) if len(w) else w for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], *(_lists(x) for x in (words, seeds)), pa.array([len(w) for w in words], pa.int32())],
                ["item_id", "words", "seeds", "n_words"])

    id_type = items.schema["item_id"].dataType.simpleString()
    known = stored(
        items.select("item_id", "text").distinct()
        .mapInArrow(as_words, f"item_id {id_type}, words array<long>, seeds array<long>, n_words int")
        .where("n_words > 0").withColumn("item", F.xxhash64("item_id", "words")),
        "benchmark_words",
    )
    lengths = sorted(row[0] for row in known.select(F.least("n_words", F.lit(match_words))).distinct().collect())
    mask = docs.sparkSession.sparkContext.broadcast(_seed_filter(known))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, text in zip(batch["digest"].to_pylist(), batch["text"]):
                words = word_hashes(text.as_py())
                inside, seeds = np.zeros(len(words) + 1, np.int64), []
                for length in lengths:
                    keys = window_hashes(words, length)
                    hits = np.flatnonzero(_is_set(mask.value, keys))
                    np.add.at(inside, hits, 1)
                    np.add.at(inside, hits + length, -1)
                    seeds.append(keys[hits])
                if seeds and sum(map(len, seeds)):
                    edges = np.flatnonzero(np.diff(np.pad((np.cumsum(inside[:-1]) > 0).astype(np.int8), 1)))
                    runs = [words[a:b].view(np.int64) for a, b in edges.reshape(-1, 2)]
                    rows.append((digest, runs, np.unique(np.concatenate(seeds)).view(np.int64), len(words)))
            digests, runs, seeds, text_lengths = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.string()), pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(seeds, pa.list_(pa.int64())),
                 pa.array(text_lengths, pa.int64())],
                ["digest", "runs", "seeds", "text_words"])

    candidates = stored(
        spread(docs.select(text_digest(), "text")).mapInArrow(reduced, "digest string, runs array<array<long>>, seeds array<long>, text_words long")
        .dropDuplicates(["digest"]),
        "benchmark_candidates",
    )
    # Every seed covers at most its own words, so too few shared seeds rule a pair out before tiling.
    shared = (
        candidates.select("digest", "text_words", F.explode("seeds").alias("seed"))
        .join(known.select("item", "n_words", F.explode("seeds").alias("seed")), "seed")
        .where((F.col("n_words") >= match_words) | (F.col("text_words") == F.col("n_words")))
        .groupBy("digest", "item").agg(F.count("*").alias("seeds"), F.first("n_words").alias("n_words"))
        .where(F.col("seeds") * match_words >= coverage * F.col("n_words"))
        .select("digest", "item")
    )

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = [
                sum(t[3] for t in tiles(_unsigned(item), [_unsigned(r) for r in runs], min(match_words, len(item)))) / len(item)
                for item, runs in zip(batch["words"].to_pylist(), batch["runs"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["item_id"], pa.array(covered, pa.float64())],
                                             ["digest", "item_id", "coverage"])

    return (
        stored(shared, "benchmark_pairs").join(candidates.select("digest", "runs"), "digest")
        .join(known.select("item", "item_id", "words"), "item").select("digest", "item_id", "words", "runs")
        .mapInArrow(tiled, f"digest string, item_id {id_type}, coverage double")
        .where(F.col("coverage") >= coverage)
    )


def text_digest():
    """The key of a text in :func:`leaks`."""
    return F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("digest")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.view(np.int64) for r in rows], pa.list_(pa.int64()))


def _unsigned(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.int64).view(np.uint64)


def _seed_filter(known: DataFrame) -> np.ndarray:
    """A bit for every benchmark seed, gathered as at most 512 bitmaps of 4 KB."""
    seeds = known.select(F.explode("seeds").alias("seed"))
    bits = seeds.select((F.col("seed").bitwiseAND(_FILTER_BITS - 1) + 1).alias("bit"))
    bitmaps = bits.groupBy(F.bitmap_bucket_number("bit").alias("no")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )
    mask = np.zeros((_FILTER_BITS >> 15, 4096), np.uint8)
    for no, bitmap in bitmaps.collect():
        mask[no - 1] = np.frombuffer(bitmap, np.uint8)
    return mask.ravel()


def _is_set(mask: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = (keys & np.uint64(_FILTER_BITS - 1)).astype(np.int64)
    return (mask[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = stored(leaks(docs.select("text"), items).select("digest").distinct(), "leaked_texts")
    keyed = docs.select(F.struct(*docs.columns).alias("document"), text_digest())
    return keyed.join(found, "digest", "left_anti").select("document.*")


def leaked_benchmark_items(spark, tables_dir: str) -> DataFrame:
    """Every document that holds benchmark items, with each item and how much of it is covered."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = stored(leaks(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"])), "leaks")
    return docs.select("doc_id", text_digest()).join(found, "digest").select("doc_id", "item_id", "coverage")
