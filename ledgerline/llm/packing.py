"""Packing tokenised documents into sequences of fixed capacity.

Sequences are planned by best-two-fit. A sequence is filled greedily, the
largest piece that still fits first. Then its smallest piece is replaced by two
unpacked pieces, if a pair fits the gap that this leaves more tightly.

The plan needs only how many pieces there are of each length, which is at most
one number per token of capacity, however large the corpus. Sequences that hold
the same lengths are planned once and repeated. Pieces are then numbered within
their length over the whole cluster, and each number has its place in the plan.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import stored
from ledgerline.operators.ordering import ordinal
from ledgerline.sources.tables import read_table, spread

CAPACITY = 1024
# Ends every document.
END_ID = 2

# How byte-level tokenizers part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts under a byte-level tokenizer whose ids rise in the order of its merges.

    The vocabulary is read from the tokenizer's definition and handed to tiktoken,
    which gives the same ids in a third of the time. A run of white space too long
    for it goes to the tokenizer itself. Special tokens written out in a text are
    ordinary text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        special = {token["content"] for token in json.loads(definition)["added_tokens"]}
        vocabulary = json.loads(definition)["model"]["vocab"]
        # Printable bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self._fast = tiktoken.Encoding("byte_level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit numbers."""
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @cached_property
    def _exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The tokenizer's encoder, kept for a worker's next task."""
    return Encoder(definition)


def tokenised(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity``: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` is the definition (JSON) of a byte-level tokenizer. Every
    document ends with ``end_id``. Only documents longer than ``capacity`` are
    cut, and then all pieces but the first are full. ``start`` counts the
    document's tokens before the piece, and ``ids`` are little-endian unsigned
    32-bit numbers. A null text is an empty one, repeated rows are documents of
    their own, and an empty table gives no pieces. Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(shipped.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, rows = [], []
            for at, text in enumerate(batch["text"]):
                ids = encoder.ids(text.as_py() or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    keys.append(at)
                    rows.append((piece, a, b - a, ids[4 * a:4 * b]))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(keys, pa.int64())), *map(pa.array, columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return spread(docs.select("doc_id", "text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def planned(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[int, dict[int, int]]]:
    """Sequences by best-two-fit, as (how many alike, pieces of each length), for ``counts`` pieces of each length.

    The result is what packing one sequence after the other gives.
    """
    left = {length: n for length, n in counts.items() if n}
    present = sum(1 << length for length in left)

    def largest(limit: int) -> int:
        """The largest length that is left, at most ``limit``; 0 if there is none."""
        return max(0, (present & ((2 << limit) - 1)).bit_length() - 1)

    while left:
        gap, taken, length = capacity, {}, largest(capacity)
        while length:
            taken[length] = min(left[length], gap // length)
            gap -= taken[length] * length
            length = largest(min(gap, length - 1))
        used, smallest = dict(taken), min(taken)
        if gap and (pair := _best_pair(left, largest, smallest, gap + smallest)):
            # Both are shorter than the smallest piece, so the sequence has none of their lengths yet.
            taken[smallest] -= 1
            taken |= Counter(pair)
            used |= Counter(pair)
        alike = min(left[length] // n for length, n in used.items())
        yield alike, {length: n for length, n in taken.items() if n}
        for length, n in taken.items():
            left[length] -= alike * n
            if not left[length]:
                del left[length]
                present ^= 1 << length


def _best_pair(left: dict[int, int], largest, smallest: int, room: int) -> tuple[int, int] | None:
    """The two lengths that fill ``room`` best, if they fill it better than ``smallest``."""
    best, filled, long = None, smallest, largest(smallest - 1)
    while 2 * long > filled and filled < room:
        short = largest(min(room - long, long))
        if short == long and left[long] < 2:
            short = largest(long - 1)
        if short and long + short > filled:
            best, filled = (long, short), long + short
        long = largest(long - 1)
    return best


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, from 1 to
    ``capacity``; other columns are kept, but for earlier ones called
    ``sequence_id`` or ``offset``. Which of equally long pieces goes where
    follows from ``doc_id`` and ``piece``. Offsets in a sequence have no gaps.
    An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = ordinal(pieces, ["length"], ["doc_id", "piece"], "_nth", kind="long")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    # Pieces in order of length, then number: where each length begins, and which run of places holds a piece.
    lengths = sorted(counts)
    begins = dict(zip(lengths, np.cumsum([0] + [counts[length] for length in lengths]).tolist()))
    runs, sequences, next_free = [], 0, dict(begins)
    for alike, taken in planned(counts, capacity):
        offset = 0
        for length, n in taken.items():
            runs.append((next_free[length], sequences, n, offset))
            next_free[length] += alike * n
            offset += n * length
        sequences += alike
    table = pieces.sparkSession.sparkContext.broadcast((np.array(sorted(runs), np.int64).reshape(-1, 4), begins))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        runs, begins = table.value
        at = length.map(begins).to_numpy(np.int64) + nth.to_numpy(np.int64) - 1
        first, sequence, each, offset = runs[np.searchsorted(runs[:, 0], at, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // each,
                             "offset": offset + (at - first) % each * length.to_numpy(np.int64)})

    return numbered.withColumn("_place", place("length", "_nth")).select(*pieces.columns, "_place.*")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and ``ids``, its pieces joined in order."""
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("reduce(array_sort(collect_list(struct(offset, ids))), binary(''), (whole, part) -> concat(whole, part.ids))").alias("ids"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in sequences of at most 1024 tokens, one row per piece with a checksum of its ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``. Without it, the environment
    variable TOKENIZER_DIR names the folder.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = tokenised(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), tokenizer)
    return packed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces"))
