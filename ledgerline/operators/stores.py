"""Tables that grow by runs: every run writes a folder of its own, and the last part of it marks the run as complete.

Nothing that an earlier run wrote is rewritten, so readers are never disturbed.
What an interrupted run left behind is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.paths import exists, list_dirs


def complete_runs(spark: SparkSession, store: str, last_part: str) -> list[str]:
    """Folders of the runs whose ``last_part`` was written to the end, oldest first."""
    runs = [f"{store}/{name}" for name in sorted(list_dirs(spark, store))]
    return [run for run in runs if exists(spark, f"{run}/{last_part}/_SUCCESS")]


def next_run(spark: SparkSession, store: str) -> str:
    """The folder for a new run, after all others in order."""
    taken = [int(name) for name in list_dirs(spark, store) if name.isdigit()]
    return f"{store}/{max(taken, default=-1) + 1:08d}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
