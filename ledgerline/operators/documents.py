"""JSON-lines exports of the document store: parse, merge, and serve.

Lines are applied in (export_file, line_no) order. A classified document is
keyed by (ticker, year, month, source_file); each line replaces the top-level
keys it carries and keeps the rest, so the merged value of every key is the
one from the last line that carries it. That is a grouped ``max_by`` on the
line position per (document, key): no ordering of whole documents is needed,
and a repeated identical line cannot change anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.periods import compact_period

DOC_KEY = ["ticker", "year", "month", "source_file"]

# Top-level keys that are not categories.
RESERVED_KEYS = ["ticker", "year", "month", "source_file", "metadata", "_id"]

METADATA_SCHEMA = "struct<classification_model: string, classified_on: string>"


def parse_lines(doc_lines: DataFrame) -> DataFrame:
    """Each line as a top-level map of JSON texts; ``doc`` is NULL when the line is not a JSON object.

    Nested values keep their compact JSON text; string values are re-quoted so
    every map value is valid JSON text.
    """
    raw = F.from_json("line", "map<string,string>")
    typed = F.from_json("line", "map<string,variant>")
    parsed = doc_lines.select("export_file", "line_no", raw.alias("_raw"), typed.alias("_typed"))
    as_json = F.transform_values(
        "_raw",
        lambda k, v: F.when(F.schema_of_variant(F.col("_typed")[k]) == "STRING", F.to_json(F.col("_typed")[k]))
        .when(v.isNull(), F.lit("null"))
        .otherwise(v),
    )
    return parsed.select(
        "export_file", "line_no",
        F.when(F.col("_raw").isNotNull(), as_json).alias("doc"),
        F.col("_raw").alias("plain"),
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("doc").isNull()).select(
        "export_file", "line_no", F.lit("not a JSON object").alias("reason")
    )


def _keys(parsed: DataFrame) -> DataFrame:
    p = F.col("plain")
    return parsed.filter(F.col("doc").isNotNull()).select(
        "export_file", "line_no", "doc",
        p["ticker"].alias("ticker"),
        p["year"].try_cast("int").alias("year"),
        p["month"].try_cast("int").alias("month"),
        p["source_file"].alias("source_file"),
        p["quarter"].alias("quarter"),
        F.map_contains_key(p, "quarter").alias("is_call"),
        p["text"].alias("text"),
        p["metadata"].alias("metadata"),
    )


def with_compact_dates(parsed: DataFrame) -> DataFrame:
    """Give documents that carry a ``date`` such as 202406 in place of year and month those two keys.

    ``date`` is then no category. Documents with a year or a month stay as they are.
    """
    plain = F.col("plain")
    dated = (
        F.map_contains_key(plain, "date") & ~F.map_contains_key(plain, "year") & ~F.map_contains_key(plain, "month")
    )
    year, month = compact_period(plain["date"])
    parts = F.create_map(F.lit("year"), year.cast("string"), F.lit("month"), month.cast("string"))
    return parsed.withColumns({
        "plain": F.when(dated, F.map_concat("plain", parts)).otherwise(plain),
        "doc": F.when(dated, F.map_filter("doc", lambda k, v: k != "date")).otherwise(F.col("doc")),
    })


def _category_entries(parsed: DataFrame) -> DataFrame:
    """Every category that a line of a classified document carries, with the line's place in the exports."""
    docs = _keys(parsed).filter(~F.col("is_call"))
    return docs.select(*DOC_KEY, F.struct("export_file", "line_no").alias("_at"), F.explode(F.map_filter(
        "doc", lambda k, v: ~k.isin(RESERVED_KEYS)
    )).alias("category", "value"))


def document_categories(parsed: DataFrame) -> DataFrame:
    """One row per classified document and category, with the value of the last line that carries it."""
    return _category_entries(parsed).groupBy(*DOC_KEY, "category").agg(F.max_by("value", "_at").alias("value"))


def latest_categories(parsed: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Each document's categories with their latest value and the ``export_file`` and ``line_no`` that it comes from.

    ``store`` holds an earlier result. As every value keeps its place in the
    exports, they can be merged in any order, and any of them again: an older
    value never replaces a newer one.
    """
    entries = _category_entries(parsed)
    if store is not None:
        entries = entries.unionByName(store.select(*DOC_KEY, F.struct("export_file", "line_no").alias("_at"), "category", "value"))
    latest = entries.groupBy(*DOC_KEY, "category").agg(F.max_by("value", "_at").alias("value"), F.max("_at").alias("_at"))
    return latest.select(*DOC_KEY, "category", "value", "_at.*")


def document_metadata(parsed: DataFrame) -> DataFrame:
    """``classification_model`` and ``classified_on`` of each document's last line with metadata."""
    docs = _keys(parsed).filter(~F.col("is_call") & F.col("metadata").isNotNull())
    last = docs.groupBy(*DOC_KEY).agg(F.max_by("metadata", F.struct("export_file", "line_no")).alias("_meta"))
    return last.select(*DOC_KEY, F.from_json("_meta", METADATA_SCHEMA).alias("_m")).select(*DOC_KEY, "_m.*")


def _with_metadata(categories: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join documents' metadata to their categories; a NULL in a key equals another NULL."""
    renamed = metadata.withColumnsRenamed({k: f"_m_{k}" for k in DOC_KEY})
    same = [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in DOC_KEY]
    return categories.join(renamed, same, "left").drop(*[f"_m_{k}" for k in DOC_KEY])


def merged_documents(parsed: DataFrame) -> DataFrame:
    """One row per classified document and category, with the last metadata seen."""
    return _with_metadata(document_categories(parsed), document_metadata(parsed))


def merged_into_store(store: DataFrame, parsed: DataFrame) -> DataFrame:
    """``store``, a table of merged documents, after applying the lines of a new export.

    A document's categories and metadata are replaced where the export carries
    them and stay otherwise. ``origin`` tells what became of each category:
    ``kept``, ``replaced`` (also by an equal value) or ``added``. Applying the
    same export again changes no value.
    """
    def latest(old: DataFrame, new: DataFrame, key: list[str], values: list[str]) -> DataFrame:
        both = old.select(*key, *values, F.lit(0).alias("_new")).unionByName(new.select(*key, *values, F.lit(1).alias("_new")))
        return both.groupBy(*key).agg(
            F.max_by(F.struct(*values), "_new").alias("_v"), F.min("_new").alias("_first"), F.max("_new").alias("_last")
        )

    origin = F.when(F.col("_last") == 0, "kept").when(F.col("_first") == 0, "replaced").otherwise("added")
    categories = latest(store, document_categories(parsed), [*DOC_KEY, "category"], ["value"])
    metadata = latest(store, document_metadata(parsed), DOC_KEY, ["classification_model", "classified_on"])
    return _with_metadata(
        categories.select(*DOC_KEY, "category", "_v.value", origin.alias("origin")), metadata.select(*DOC_KEY, "_v.*")
    )


def earnings_calls(parsed: DataFrame) -> DataFrame:
    """Readable lines with a quarter key, with their position in the export."""
    calls = _keys(parsed).filter(F.col("is_call"))
    return calls.select("export_file", "line_no", "ticker", "quarter", "year", "text")


def classified_documents(merged: DataFrame, ticker: str | None = None, date: str | None = None) -> DataFrame:
    """Merged documents filtered by an exact ticker and a YYYYMM date; a date under six characters is ignored."""
    out = merged
    if ticker is not None:
        out = out.filter(F.col("ticker") == ticker)
    if date is not None and len(date) >= 6:
        out = out.filter((F.col("year") == int(date[:4])) & (F.col("month") == int(date[4:6])))
    return out.select(*DOC_KEY, "category", "value")


def document_tickers(parsed: DataFrame) -> DataFrame:
    """Distinct non-NULL tickers of every readable line, case kept."""
    return _keys(parsed).select("ticker").filter(F.col("ticker").isNotNull()).distinct()


def earnings_call(calls: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company, quarter and year: the first call text (in export order) whose ticker matches without case.

    Calls are reduced to one row per (upper ticker, quarter, year) before the
    join, so the company join sees at most one row per key.
    """
    first = calls.groupBy(F.upper("ticker").alias("_t"), "quarter", "year").agg(
        F.min_by("text", F.struct("export_file", "line_no")).alias("text")
    )
    comp = companies.filter(F.col("ticker").isNotNull()).select("company_id", F.upper("ticker").alias("_t"))
    return first.join(comp, "_t", "inner").select("company_id", "quarter", "year", "text")
