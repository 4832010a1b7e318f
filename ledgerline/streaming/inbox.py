"""Filings of every kind, loaded from the folder they arrive in.

The folder is read as a stream of files, and the stream's checkpoint remembers
which files were taken. Each batch writes folders of its own and lists its
files last. A batch that stopped half-way is in no list, so readers pass over
what it wrote, and it is loaded again at the next start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import filings as ops
from ledgerline.sources.paths import exists, qualified
from ledgerline.sources.xbrl import FACT_SCHEMA, is_side_file, xbrl_facts

BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"

# Folder name that tells the kind of filing, and the tables that it fills.
TARGETS = {
    "cg": ["board_composition", "committee_composition", "board_meetings", "committee_meetings"],
    "rpt": ["related_party"],
    "brsr": ["employees", "general", "holdings", "csr"],
}


# A stream lists the files of each batch once more, with a task for every file up to this number (10,000 if not set).
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _kind() -> F.Column:
    return F.coalesce(*[F.when(F.col("path").contains(f"/{kind}/"), kind) for kind in TARGETS])


def listing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that lists many files in four tasks a core.

    What was fixed when Spark started holds for all sessions and cannot be set again.
    """
    session = spark.newSession()
    own = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if own.get(key) != value and (spark.conf.isModifiable(key) or not key.startswith("spark.")):
            session.conf.set(key, value)
    session.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    return session


def gathered(files: DataFrame) -> DataFrame:
    """The files in fewer, longer tasks: Spark reads at most 32 small files in one.

    A task takes up to 16 of Spark's, as long as every core still gets four.
    """
    tasks = files.rdd.getNumPartitions()
    return files.coalesce(max(4 * files.sparkSession.sparkContext.defaultParallelism, tasks // 16))


def load_filings(files: DataFrame, companies: DataFrame, store: str, batch_id: int) -> None:
    """Load one batch of ``path`` and ``content`` into the nine tables of ``store``."""
    spark = files.sparkSession
    if exists(spark, f"{store}/files") and not spark.read.parquet(f"{store}/files").filter(F.col("batch") == batch_id).isEmpty():
        return
    run = f"run=r{uuid.uuid4().hex}"
    known = gathered(files).filter(~is_side_file("path")).withColumn("kind", _kind()).filter("kind IS NOT NULL")
    known.select("path", "kind").write.parquet(f"{store}/taken/{run}")
    # Every table below reads the facts of its own kind only.
    xbrl_facts(known).withColumn("kind", _kind()).write.partitionBy("kind").parquet(f"{store}/facts/{run}")
    taken = spark.read.parquet(f"{store}/taken/{run}")
    facts = spark.read.schema(f"{FACT_SCHEMA}, kind string").parquet(f"{store}/facts/{run}")

    def of_kind(kind: str) -> DataFrame:
        return facts.filter(F.col("kind") == kind).drop("kind")

    bad = ops.malformed_files(facts).select("path", F.lit("malformed").alias("_bad"))
    state = F.coalesce("_bad", F.when(F.col("company_id").isNull(), "unmatched"), F.lit("loaded")).alias("status")
    states = ops.resolve_companies(taken, companies).join(bad, "path", "left").select("path", "kind", "company_id", state)
    states.write.parquet(f"{store}/states/{run}")
    states = spark.read.parquet(f"{store}/states/{run}")

    loaded = states.filter("kind = 'cg' AND status = 'loaded'")
    for record_class, (table, _) in ops.GOVERNANCE_TABLES.items():
        ops.governance_table(of_kind("cg"), loaded, record_class).write.parquet(f"{store}/{table}/{run}")
    related = ops.related_party_transactions(of_kind("rpt"), taken.filter("kind = 'rpt'"), companies)
    related.write.parquet(f"{store}/related_party/{run}")
    datasets = ops.brsr_datasets(of_kind("brsr"))
    for table in TARGETS["brsr"]:
        datasets.filter(F.col("dataset") == table).drop("dataset").write.parquet(f"{store}/{table}/{run}")
    states.filter("status != 'loaded'").select("path", F.col("status").alias("reason")).write.parquet(f"{store}/quarantine/{run}")

    counts = None
    for table in [t for tables in TARGETS.values() for t in tables]:
        rows = spark.read.parquet(f"{store}/{table}/{run}").groupBy("path").agg(F.count("*").alias("n")).withColumn("target", F.lit(table))
        counts = rows if counts is None else counts.unionByName(rows)
    targets = F.create_map(*[x for kind, tables in TARGETS.items() for x in (F.lit(kind), F.array(*map(F.lit, tables)))])
    listed = states.withColumn("target", F.explode(targets[F.col("kind")])).join(counts, ["path", "target"], "left")
    listed.select(
        "path", "target", "company_id", "status", F.coalesce("n", F.lit(0)).cast("int").alias("n_rows"), F.lit(batch_id).alias("batch")
    ).write.parquet(f"{store}/files/{run}")


def run_inbox(spark: SparkSession, inbox: str, companies: DataFrame, store: str, files_per_trigger: int | None = None,
              available_now: bool = True):
    """Load the files that have arrived in ``inbox`` since the last run. Paths are kept as they are below that folder.

    The query runs in a session of its own: use the returned handle, as ``spark.streams`` does not list it.
    """
    reader = listing_session(spark).readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    below = F.expr(f"substring(path, {len(qualified(spark, inbox)) + 1})").alias("path")
    writer = reader.load(inbox).select(below, "content").writeStream.foreachBatch(
        lambda batch, batch_id: load_filings(batch, companies, store, batch_id)
    ).option("checkpointLocation", f"{store}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def inbox_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One of the store's tables, without what interrupted batches left."""
    runs = spark.read.parquet(f"{store}/files").select("run").distinct()
    return spark.read.parquet(f"{store}/{table}").join(runs, "run", "left_semi").drop("run")


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """What every file gave: one row per file and table that it fills."""
    return spark.read.parquet(f"{store}/files").select("path", "target", "company_id", "status", "n_rows")
