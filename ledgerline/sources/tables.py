"""Stored Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table; selecting columns here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


# Company ids asked for: a list, a table with the column company_id, or None for all companies.
Requested = list[int] | DataFrame | None


def requested(df: DataFrame, company_ids: Requested) -> DataFrame:
    """The rows of the requested companies, picked before anything is parsed.

    A list becomes a filter that the scan applies to its row groups. A table may
    be of any size and is joined, so only requested rows go further.
    """
    if company_ids is None:
        return df
    if isinstance(company_ids, DataFrame):
        return df.join(company_ids.select("company_id"), "company_id", "left_semi").select(df.columns)
    return df.filter(F.col("company_id").isin(company_ids))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin a thinly split input over the cluster's cores before CPU-heavy row work.

    A table stored as a few large row groups scans in a few tasks, and parsing
    it would then run on a few cores. A table already split into at least
    ``partitions`` (default: the cluster's default parallelism) is returned
    as it is, so a large table is never shuffled here.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    partition_column: str | None = None, num_partitions: int | None = None,
                    bounds: tuple[int, int] | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into parallel range reads.

    With ``partition_column`` (a numeric key such as ``company_id``) the table
    is read as ``num_partitions`` key ranges, each in its own task and
    connection; ``bounds`` are the key's (min, max), looked up with one small
    aggregate query when not given. Column selection and later filters on the
    result are pushed into the SQL sent to the database.
    """
    opts = {"url": url, **(properties or {})}
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column is not None:
        parts = num_partitions or spark.sparkContext.defaultParallelism
        if bounds is None:
            # One aggregate pushed into the database (the dialect quotes the column).
            keys = spark.read.format("jdbc").options(**opts).option("dbtable", table).option("pushDownAggregate", "true")
            row = keys.load().agg(F.min(partition_column), F.max(partition_column)).first()
            bounds = (row[0], row[1]) if row[0] is not None else (0, 0)
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(parts))
        )
    df = reader.option("dbtable", table).load()
    return df.select(*columns) if columns else df
