"""Secrets in text: credential patterns, and strings too novel for their context.

Three patterns find what looks like a secret by form. A second test looks at
what else stands near words such as "key" or "auth": each long string there is
compressed together with the text around it, by Zstandard primed with a
dictionary of common identifiers. Ordinary names and repeated strings add few
bytes. A random key adds nearly as many as it has information, and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table, spread

# Kinds of span, in the order they are listed when they start at the same place.
KINDS = ["assign", "access", "hex", "novel", "private_key"]
# Kinds that a pattern of fixed form finds.
FORMS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A private key from its first to its last line, or as far as it goes if the last line is missing.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----(?:(?:(?!-----)[\s\S])*-----END \1-----|(?:\s*[A-Za-z0-9+/=]{16,})*)"
)

# Words that make their surroundings a place for credentials.
_SENSITIVE = re.compile(
    r"api|auth|bearer|cert|cookie|credential|key|login|passphrase|passw|private|pwd|secret|session|signature|signing|ssh|token",
    re.ASCII | re.IGNORECASE,
)
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# The parts of a string between equals signs, as in NAME=value; those at its end are padding.
_PART = re.compile(r"[^=]+(?:=+\Z)?")
# What leads up to a string that is part of a web address, not of its query.
_ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s?#\"'<>]*\Z")
# Stretches of a string that a word or number may be: words are long, while random characters change kind all the time.
_STRETCH = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_SHORTEST = 20
_AROUND = 200
_NEAR = 40

# Identifiers and fragments common in code and configuration, the compressor's prior knowledge.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 public static final private protected void "
    "return import export function const class interface implements extends self this null None true false default "
    "application configuration environment production development connection database username hostname address "
    "timestamp identifier description parameters arguments response request session context message content headers "
    "access_key secret_key api_key api_token auth_token client_id client_secret private_key public_key password "
    "credentials certificate signature authorization authentication authenticate encryption repository directory "
    "filename resource attribute collection transaction management service controller component container "
    "getElementById addEventListener toString hashCode valueOf setProperty getProperty http https www com org net "
    "example localhost github json yaml xml html utf-8 base64 sha256 md5 uuid index value name type size length count"
)


def _novelty(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bits that the string adds to the text around it, per character."""
    around = text[max(0, start - _AROUND):start] + "\n" + text[end:end + _AROUND]
    without = around.encode("utf-8", "replace")
    whole = without + b"\n" + text[start:end].encode()
    return 8 * (len(compressor.compress(whole)) - len(compressor.compress(without))) / (end - start)


def _is_path(text: str, start: int, end: int) -> bool:
    """Whether the string is a web address, a file path, or words joined by slashes."""
    if _ADDRESS.search(text, max(0, start - _AROUND), start):
        return True
    stretches = _STRETCH.findall(text, start, end)
    return "/" in text[start:end] and sum(map(len, stretches)) >= 3 * len(stretches)


def found(text: str | None, compressor: zstandard.ZstdCompressor, novelty: float = 4.0) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; kinds are positions in ``KINDS``, ends are exclusive.

    Matches of one pattern do not overlap. A novel string is reported only if
    no pattern's span touches it, and it is no path or web address. In ``NAME=value`` the name is context, and
    only the value is measured. A null text has no secrets.
    """
    text = text or ""
    lower = text.lower()
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if "PRIVATE KEY" in text:
        spans += [(m.start(), 4, m.end()) for m in _PRIVATE_KEY.finditer(text)]
    spans.sort()

    def is_novel(context: int, start: int, end: int) -> bool:
        string = text[start:end]
        return bool(
            len(string) >= _SHORTEST and re.search("[0-9]", string) and re.search("[A-Za-z]", string)
            and _SENSITIVE.search(text, max(0, context), start) and not _is_path(text, start, end)
            and _novelty(text, start, end, compressor) >= novelty
        )

    novel, ahead, covered = [], 0, 0
    for match in _STRING.finditer(text):
        first, last = match.span()
        name, reported, touched = first, False, False
        for part in _PART.finditer(text, first, last):
            start, end = part.span()
            while ahead < len(spans) and spans[ahead][0] < end:
                covered = max(covered, spans[ahead][2])
                ahead += 1
            if covered > start:
                touched = True
            # What follows a novel part belongs to the same value.
            elif reported or is_novel(min(name, start - _NEAR), start, end):
                novel.append((start, 3, end))
                reported = True
            name = start
        # A key may itself hold equals signs.
        if not reported and not touched and "=" in match[0].rstrip("=") and is_novel(first - _NEAR, first, last):
            novel.append((first, 3, last))
    return sorted(spans + novel)


def secrets(docs: DataFrame, novelty: float = 4.0, redact: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, kind, end) in code points, added.

    ``docs`` needs ``text``. With ``redact``, every span in the text is replaced
    by that string, spans that touch or overlap by one. Null and empty texts
    stay as they are and have no secrets, and repeated rows get equal results. A column named ``secrets`` is
    replaced, and other columns pass through untouched.
    """
    docs = docs.drop("secrets")
    names = docs.columns
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        for batch in batches:
            columns = {name: batch[name] for name in names}
            spans = [found(t.as_py(), compressor, novelty) for t in batch["text"]]
            if redact is not None:
                texts = (redacted(t.as_py(), s, redact) if s else t.as_py() for t, s in zip(batch["text"], spans))
                columns["text"] = pa.array(texts, batch["text"].type)
            columns["secrets"] = pa.array([[(a, KINDS[k], b) for a, k, b in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    added = F.expr("CAST(array() AS array<struct<start: int, kind: string, end: int>>)").alias("secrets")
    return docs.mapInArrow(scanned, docs.select("*", added).schema)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with each run of overlapping or touching spans replaced by ``mark``."""
    pieces, at = [], 0
    for start, _, end in spans:
        if start > at or not pieces:
            pieces.append(text[at:start])
        at = max(at, end)
    return mark.join([*pieces, text[at:]])


def without_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``, and ``n_chars``, if there is one, kept true to the text."""
    # The columns go along in a struct, so none can clash with the result's.
    clean = secrets(docs.select("text", F.struct(*docs.columns).alias("document")), redact=mark)
    changed = F.size("secrets") > 0
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("document")["n_chars"])
           if "n_chars" in docs.columns else None}
    return clean.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = spread(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    shown = "s -> concat_ws(':', s.kind, s.start, s.end)"
    return secrets(docs).select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in FORMS],
        F.expr(f"sha2(array_join(transform(filter(secrets, s -> s.kind IN ('assign', 'access', 'hex')), {shown}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(secrets, {shown}), ',')").alias("spans"),
    )
