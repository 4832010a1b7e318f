"""XBRL filing corpora to an ordered fact table.

A filing is parsed inside an executor task (``mapInArrow``) with the standard
library XML parser; the task emits one row per fact and Spark does all further
routing and pivoting. ``seq`` is the element's 1-based position in document
order among all elements of the file, so "last value wins" and "first
appearance" rules stay exact after any shuffle. A file that does not parse
yields a single row with ``error`` set and no facts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_SCHEMA = "path string, seq bigint, element string, context string, value string, error string"

# Elements kept even without a contextRef: the filer's name and scrip code.
CONTEXT_FREE_ELEMENTS = ("NameOfTheCompany", "ScripCode")

_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("seq", pa.int64()),
        ("element", pa.string()),
        ("context", pa.string()),
        ("value", pa.string()),
        ("error", pa.string()),
    ]
)

_FLUSH_ROWS = 20_000


def _facts_of(path: str, content: bytes):
    """Yield (path, seq, element, context, value, error) for one file.

    The file is checked first, as one that does not parse gives its error alone.
    Elements are dropped once read, so a large filing takes no more memory than a small one.
    """
    import io
    import xml.etree.ElementTree as ET
    from xml.parsers import expat

    try:
        expat.ParserCreate(None, "}").Parse(content, True)
    except (expat.ExpatError, ValueError, TypeError) as exc:
        yield (path, None, None, None, None, f"{type(exc).__name__}: {exc}")
        return
    open_elements = []
    # The parser outlives its last event in a reference cycle; closing the source frees the file's bytes at once.
    with io.BytesIO(content) as source:
        for number, (event, elem) in enumerate(ET.iterparse(source, events=("start", "end"))):
            if event == "start":
                # Half of the events before this one, if all elements were closed again, and the open ones count once.
                open_elements.append((elem, (number + len(open_elements)) // 2 + 1))
                continue
            _, seq = open_elements.pop()
            if open_elements:
                open_elements[-1][0].remove(elem)
            text = elem.text
            if text is None or not text.strip():
                continue
            local = elem.tag.rsplit("}", 1)[-1]
            context = elem.get("contextRef") or ""
            if context or local in CONTEXT_FREE_ELEMENTS:
                yield (path, seq, local, context or None, text.strip(), None)


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [[] for _ in _ARROW_SCHEMA.names]

    def flush():
        batch = pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)
        for c in columns:
            c.clear()
        return batch

    for batch in batches:
        # One file at a time is copied out of the batch.
        for path, content in zip(batch.column("path"), batch.column("content")):
            for row in _facts_of(path.as_py(), content.as_py() or b""):
                for col, v in zip(columns, row):
                    col.append(v)
                if len(columns[0]) >= _FLUSH_ROWS:
                    yield flush()
    if columns[0]:
        yield flush()


def xbrl_facts(files: DataFrame) -> DataFrame:
    """Flatten (path, content) filing rows into (path, seq, element, context, value, error)."""
    return files.select("path", "content").mapInArrow(_flatten, FACT_SCHEMA)


def is_side_file(path_col) -> F.Column:
    """Alternate-stream side files ('<name>:Zone.Identifier') hold no XML."""
    return F.col(path_col).endswith(":Zone.Identifier")


def file_stem(path_col: str = "path") -> F.Column:
    """The file name without its directory and without a trailing '.xml'."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.xml$", "")


def scan_filings(spark: SparkSession, root: str, glob: str = "*.xml") -> DataFrame:
    """Filing files under ``root`` (recursively) as (path, content, modified_at)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    files = files.select("path", "content", F.col("modificationTime").alias("modified_at"))
    return files.filter(~is_side_file("path"))


def filings_of_kind(filings: DataFrame, kind: str) -> DataFrame:
    """Stored filings under ``/<kind>/`` (cg, rpt, brsr), side files removed."""
    return filings.filter(F.col("path").contains(f"/{kind}/") & ~is_side_file("path"))
