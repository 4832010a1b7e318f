"""Near-duplicate documents by SimHash.

Two fingerprints of 64 bits are linked when they differ in few bits. Candidates
come from an embedding: the fingerprint is cut into segments of two bits, and
each segment is replaced by its number of ones. The Manhattan distance between
two such vectors never exceeds the number of differing bits, so vectors that
are too far apart are ruled out, and the rest are checked bit by bit.

Counts are stored as sorted bits (0 as 00, 1 as 01, 2 as 11). A vector then fits
in 64 bits, and the Manhattan distance of two vectors is the number of bits in
which their sorted forms differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from ledgerline.llm.components import components
from ledgerline.llm.storage import stored
from ledgerline.llm.words import text_blocks
from ledgerline.sources.tables import read_table, spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Seed of the 64-bit XXH64 shingle hash.
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: each bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is hashed as one shingle, and a text
    without words gives 0. Texts are read in blocks, so memory does not grow
    with their length.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in text_blocks((text or "").encode().lower()):
        words = words[max(0, len(words) - shingle_words + 1):] + block.split()
        if len(words) < shingle_words:
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        ones, total = ones + _ones(shingles), total + len(words) - shingle_words + 1
    if not total and words:
        ones, total = _ones([b" ".join(words)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _ones(shingles) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``fingerprint``, a long."""
    kept = [c for c in docs.columns if c != "text"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), marks], [*kept, "fingerprint"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.mapInArrow(hashed, schema)


def _counts(fingerprint: Column) -> Column:
    """Number of ones in each two-bit segment, as sorted bits."""
    low, shifted = F.lit(0x5555555555555555), F.shiftrightunsigned(fingerprint, 1)
    both, either = fingerprint.bitwiseAND(shifted).bitwiseAND(low), fingerprint.bitwiseOR(shifted).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(either)


def _ranges(max_distance: int) -> list[tuple[int, int]]:
    """Bit ranges, cut between segments, of which one differs by at most 1 if all together differ by ``max_distance``."""
    parts = max_distance // 2 + 1
    cuts = [2 * (32 * i // parts) for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def linked(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at ``max_distance`` or fewer bits.

    ``marks`` holds each ``fingerprint`` once. The count vectors are cut into
    ranges such that a close pair is at most 1 apart in one of them. In that
    range the vectors lie in the same grid cell or in cells one step apart, so
    every vector looks up its own cell and those one step above it.
    """
    cells = marks.select(F.col("fingerprint").alias("a"), _counts(F.col("fingerprint")).alias("counts")).withColumn(
        "part",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("no"), F.lit(lo).alias("lo"), F.lit(hi - 2).alias("hi"),
                     F.lit(((1 << hi) - (1 << lo) + (1 << 63)) % (1 << 64) - (1 << 63)).alias("mask"))
            for i, (lo, hi) in enumerate(_ranges(max_distance))
        ])),
    ).select("a", "counts", "part", F.expr("counts & part.mask").alias("cell"))
    # One more in segment i: 00 becomes 01, and 01 becomes 11.
    above = F.expr(
        "transform(filter(sequence(part.lo, part.hi, 2), i -> shiftrightunsigned(cell, i + 1) & 1 = 0), "
        "i -> cell | shiftleft(1L + (shiftrightunsigned(cell, i) & 1), i))"
    )
    lookups = cells.select("a", "counts", F.col("part.no").alias("no"), F.explode(F.concat(F.array("cell"), above)).alias("cell"))
    points = cells.select(F.col("a").alias("b"), F.col("counts").alias("other"), F.col("part.no").alias("no"), "cell")
    return (
        lookups.join(points, ["no", "cell"])
        .where(F.bit_count(F.col("counts").bitwiseXOR(F.col("other"))) <= max_distance)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .where("a != b")
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its ``fingerprint``, its group, and the smallest ``doc_id`` in the group, ``component_id``.

    ``component`` names the group by its smallest fingerprint. ``docs`` needs
    ``doc_id`` and ``text``; its other columns but the text are kept, and the
    results replace columns of their names. Documents belong
    to one group when steps of ``max_distance`` or fewer differing bits lead
    from one to the other. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. A null id takes part, but only names a group if
    no other id is in it. An empty table gives an empty result.

    Equal fingerprints are merged before any search, so copies cost one row.
    """
    docs = docs.drop("fingerprint", "component", "component_id")
    marked = stored(fingerprints(spread(docs), shingle_words), "simhash_marks")
    marks = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash_distinct")
    groups = components(linked(marks, max_distance)).withColumnRenamed("node", "fingerprint")
    named = marks.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = stored(named.join(smallest, "component").select("fingerprint", "component", "component_id"), "simhash_groups")
    return marked.join(ids, "fingerprint").select(*marked.columns, "component", "component_id")


def deduplicated(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest ``doc_id``, with its own columns.

    A null id comes last. Of rows that share id and text, one stays.
    """
    # The columns go along in a struct, so none can clash with those needed here.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    key = F.md5(F.encode(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"), "UTF-8"))
    groups = near_duplicates(docs.select("doc_id", "text", key.alias("row_key")), shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = stored(groups.groupBy("component").agg(first).select(F.col("first.row_key").alias("kept_key")), "simhash_kept")
    return (
        rows.withColumn("row_key", key).join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
        .withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
        .where("copy = 1").select("document.*")
    )


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
