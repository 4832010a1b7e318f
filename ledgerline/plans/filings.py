"""Filing jobs: flatten XBRL corpora once, then load governance, related-party and
sustainability tables from the flattened facts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import filings as ops
from ledgerline.operators.companies import register_companies as register
from ledgerline.operators.companies import with_company
from ledgerline.operators.ordering import ordinal
from ledgerline.session import job_dir
from ledgerline.sources.tables import read_table, spread
from ledgerline.sources.xbrl import file_stem, filings_of_kind, is_side_file, xbrl_facts as flatten


def filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored filing files, spread over all cores when stored in fewer splits (parsing is CPU-bound).

    Path filters applied by the jobs still reach the scan, before any shuffle.
    """
    return spread(read_table(spark, tables_dir, "filings", ["path", "content"]))


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies", ["company_id", "full_name", "ticker"])


def xbrl_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored filing flattened to ordered facts, one error row per unparseable file."""
    return flatten(filings(spark, tables_dir).filter(~is_side_file("path")))


def flattened(spark: SparkSession, files: DataFrame, job: str) -> DataFrame:
    """Parse the files once and keep the facts as a written table for every later step."""
    out = f"{job_dir(spark, job)}/facts"
    flatten(files).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---- governance -------------------------------------------------------------------------


def load_governance(spark: SparkSession, files: DataFrame, company_table: DataFrame, store: str,
                    facts: DataFrame | None = None) -> DataFrame:
    """Append the four governance tables for files not loaded before; return the run's manifest.

    ``store`` holds ``manifest``, ``quarantine`` and one folder per table, each
    carrying ``path`` and ``company_id``. Paths already in the manifest are
    skipped, so loading a file again appends nothing. Every run writes folders
    of its own and its part of the manifest last. What an interrupted run left
    is in no manifest: ``loaded_rows`` does not read it, and the next run loads
    those files again.
    """
    from ledgerline.sources.paths import exists

    if exists(spark, f"{store}/manifest"):
        done = spark.read.parquet(f"{store}/manifest").select("path")
        files = files.join(done, "path", "left_anti")
    if facts is None:
        facts = flattened(spark, files, "governance_facts")
    manifest = ops.governance_manifest(facts, files, company_table)
    run = f"run=r{uuid.uuid4().hex}"
    manifest.write.parquet(f"{store}/pending/{run}")
    current = spark.read.parquet(f"{store}/pending/{run}")
    loaded = current.filter(F.col("status") == "loaded")
    for cls, (table, _) in ops.GOVERNANCE_TABLES.items():
        ops.governance_table(facts, loaded, cls).write.parquet(f"{store}/{table}/{run}")
    reasons = current.filter(F.col("status") != "loaded")
    reasons.select("path", F.col("status").alias("reason")).write.parquet(f"{store}/quarantine/{run}")
    current.write.parquet(f"{store}/manifest/{run}")
    return spark.read.parquet(f"{store}/manifest/{run}")


def loaded_rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One governance table of ``store``, without what interrupted runs left."""
    runs = spark.read.parquet(f"{store}/manifest").select("run").distinct()
    return spark.read.parquet(f"{store}/{table}").join(runs, "run", "left_semi").drop("run")


def governance_filing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = filings_of_kind(filings(spark, tables_dir), "cg")
    store = f"{job_dir(spark, 'governance')}/store"
    return load_governance(spark, files, companies(spark, tables_dir), store)


def _parsed_governance(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Facts of all governance filings, and path and company of those that load."""
    files = filings_of_kind(filings(spark, tables_dir), "cg")
    facts = flattened(spark, files, "governance_facts")
    manifest = ops.governance_manifest(facts, files, companies(spark, tables_dir))
    return facts, manifest.filter(F.col("status") == "loaded")


def _governance(spark: SparkSession, tables_dir: str, record_class: str) -> DataFrame:
    return ops.governance_table(*_parsed_governance(spark, tables_dir), record_class)


def board_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors who joined or left each board from one filed quarter to the next."""
    facts, loaded = _parsed_governance(spark, tables_dir)
    return ops.board_changes(ops.governance_table(facts, loaded, "CompBOD"), loaded)


def xbrl_board_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _governance(spark, tables_dir, "CompBOD")


def xbrl_committee_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _governance(spark, tables_dir, "CompComit")


def xbrl_board_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _governance(spark, tables_dir, "MeetingBOD")


def xbrl_committee_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _governance(spark, tables_dir, "MeetingComit")


def governance_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four governance tables read back per company with name, ticker and record ordinal."""
    files = filings_of_kind(filings(spark, tables_dir), "cg")
    comp = companies(spark, tables_dir)
    store = f"{job_dir(spark, 'governance')}/store"
    load_governance(spark, files, comp, store)
    person = {
        "board_composition": F.col("director_name"),
        "committee_composition": F.col("director_name"),
        "board_meetings": F.lit(None).cast("string"),
        "committee_meetings": F.col("committee_name"),
    }
    event = {
        "board_composition": "appointment_date",
        "committee_composition": "appointment_date",
        "board_meetings": "meeting_date",
        "committee_meetings": "meeting_date",
    }
    parts = []
    for table, _ in ops.GOVERNANCE_TABLES.values():
        rows = loaded_rows(spark, store, table).filter(F.col("company_id").isNotNull())
        parts.append(rows.select(
            F.lit(table).alias("source_table"), "company_id", "path", "record",
            person[table].alias("person_or_committee"), F.col(event[table]).alias("event_date"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    named = with_company(union, comp)
    numbered = ordinal(named, ["source_table", "company_id"], ["path", "record"])
    return numbered.select(
        "source_table", "company_id", "full_name", "ticker", "ordinal", "path", "record",
        "person_or_committee", "event_date",
    )


def governance_filing_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """General fields and classified records of every governance filing, one dataset per class."""
    files = filings_of_kind(filings(spark, tables_dir), "cg")
    rows = ops.governance_export(flattened(spark, files, "governance_export_facts"))
    out = f"{job_dir(spark, 'governance_export')}/records"
    rows.write.mode("errorifexists").partitionBy("class").parquet(out)
    back = spark.read.parquet(out)
    return back.select("path", "class", "record", "element", "value", "first_seq")


# ---- related-party transactions ---------------------------------------------------------------


def related_party_filing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse related-party filings into one row per filing and transaction; quarantine the rest."""
    files = filings_of_kind(filings(spark, tables_dir), "rpt")
    comp = companies(spark, tables_dir)
    facts = flattened(spark, files, "related_party_facts")
    store = f"{job_dir(spark, 'related_party')}/store"
    rows = ops.related_party_transactions(facts, files, comp)
    rows.write.mode("errorifexists").parquet(f"{store}/related_party_transactions")
    bad = ops.malformed_files(facts).select("path", F.lit("malformed").alias("reason"))
    unmatched = ops.resolve_companies(files.select("path"), comp).filter(F.col("company_id").isNull())
    unmatched = unmatched.join(bad, "path", "left_anti").select("path", F.lit("unmatched").alias("reason"))
    bad.unionByName(unmatched).write.mode("errorifexists").parquet(f"{store}/quarantine")
    return spark.read.parquet(f"{store}/related_party_transactions").select(*ops.RPT_COLUMNS)


def append_transactions(spark: SparkSession, files: DataFrame, company_table: DataFrame, table_dir: str, report_dir: str) -> None:
    """Append the files' related-party transactions to the stored table, in the columns that it has.

    Elements without a column are counted in a table written to ``report_dir``.
    """
    facts = flattened(spark, files, "related_party_facts")
    rows, dropped = ops.conformed_transactions(facts, files, company_table, spark.read.parquet(table_dir))
    dropped.write.parquet(report_dir)
    rows.write.mode("append").parquet(table_dir)


def related_party_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all related-party filings to a new transaction table; return its rows column by column."""
    store = job_dir(spark, "related_party_table")
    spark.createDataFrame([], ops.RPT_TABLE_SCHEMA).write.parquet(f"{store}/transactions")
    files = filings_of_kind(filings(spark, tables_dir), "rpt")
    append_transactions(spark, files, companies(spark, tables_dir), f"{store}/transactions", f"{store}/dropped_elements")
    return ops.transaction_columns(spark.read.parquet(f"{store}/transactions"))


def related_party_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions of resolved companies with name and per-company ordinal."""
    files = filings_of_kind(filings(spark, tables_dir), "rpt")
    comp = companies(spark, tables_dir)
    facts = flattened(spark, files, "related_party_facts")
    rows = ops.related_party_transactions(facts, files, comp).filter(F.col("company_id").isNotNull())
    named = with_company(rows, comp, ("full_name",))
    numbered = ordinal(named, ["company_id"], ["path", "transaction_id"])
    return numbered.select(
        "company_id", "full_name", "ordinal", "path", "transaction_id", "counterparty_name", "transaction_type",
        "amount_during_period", "amount_previous_year", "amount_outstanding",
    )


# ---- sustainability -------------------------------------------------------------------------------


def brsr_filing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route sustainability facts into four datasets and write each as one table."""
    files = filings_of_kind(filings(spark, tables_dir), "brsr")
    facts = flattened(spark, files, "brsr_facts")
    store = f"{job_dir(spark, 'brsr')}/store"
    ops.malformed_files(facts).write.mode("errorifexists").parquet(f"{store}/quarantine")
    rows = ops.brsr_datasets(facts)
    rows.write.mode("errorifexists").partitionBy("dataset").parquet(f"{store}/datasets")
    back = spark.read.parquet(f"{store}/datasets")
    return back.select("path", "dataset", "grp", "element", "value")


# ---- company registration -------------------------------------------------------------------------


def register_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for every filing stem, appending new companies to a new snapshot of the company table."""
    stems = read_table(spark, tables_dir, "filings", ["path"]).filter(~is_side_file("path"))
    tickers = stems.select(file_stem("path").alias("ticker"))
    comp = read_table(spark, tables_dir, "companies")
    result = register(comp.select("company_id", "ticker"), tickers)
    out = f"{job_dir(spark, 'companies')}/companies"
    new_rows = result.filter("is_new").select("company_id", "ticker", F.col("ticker").alias("full_name"))
    comp.unionByName(new_rows, allowMissingColumns=True).write.mode("errorifexists").parquet(out)
    return result
