"""Row numbering that does not put a whole group into one task.

``row_number().over(Window.partitionBy(g).orderBy(k))`` sorts every row of a
group inside a single task, so one company holding a third of a table would
hold a third of the job. Here all rows are sorted by group and order key over
the whole cluster, with ranges that Spark samples from the data. A row's place
within its task is then known, and what is left to add is how many rows of its
group lie in earlier tasks: a table with one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import job_dir


def ordinal(df: DataFrame, partition_cols: list[str | Column], order_cols: list[str | Column], name: str = "ordinal",
            ranges: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    ``partition_cols`` may be empty (one global numbering), and nulls form a
    group of their own. The order columns may be of any sortable type and should
    make rows unique within a group. The sorted rows are written to the shared
    folder once, so the input is not computed again and lost executors do not
    change the numbering. ``ranges`` fixes the number of tasks. ``kind`` is the
    number's type: ``long`` for groups of more than two billion rows.
    """
    groups = [f"_g{i}" for i in range(len(partition_cols))]
    keys = [(F.col(c) if isinstance(c, str) else c).alias(g) for c, g in zip(partition_cols, groups)]
    order = [*groups, *order_cols]
    path = job_dir(df.sparkSession, "numbering")
    in_order = df.select("*", *keys).repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
    # This id holds the task in its upper bits and counts rows within the task in the lower 33.
    in_order.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))

    runs = rows.groupBy(*groups, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"{c}_run") for c in [*groups, "_task"]],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same_run = [F.col(c).eqNullSafe(F.col(f"{c}_run")) for c in groups] + [F.col("_task") == F.col("_task_run")]
    return rows.join(runs, same_run).select(*df.columns, (F.col("_at") + F.col("_shift")).cast(kind).alias(name))
