"""JSON-lines export files to numbered lines, the input of the document-store jobs.

Reads every file under a folder with the text source, so large exports are
split across tasks. A line's place in its file is recovered exactly from the
split it was read from (``_metadata.file_block_start``) and its position
inside that split (``monotonically_increasing_id`` rises within a task); the
dense 1-based ``line_no`` is then assigned with the skew-safe ``ordinal``, so
one very large export file is not numbered inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordering import ordinal
from ledgerline.sources.paths import qualified


def export_lines(spark: SparkSession, root: str, glob: str = "*.jsonl") -> DataFrame:
    """(export_file, line_no, line) for every line of the files under ``root`` named like ``glob``.

    ``export_file`` is the file's path relative to ``root``.
    """
    prefix = qualified(spark, root) + "/"
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    numbered = ordinal(raw, ["_path"], ["_block", "_pos"], "line_no")
    relative = F.expr(f"substring(_path, {len(prefix) + 1})")
    return numbered.select(relative.alias("export_file"), F.col("line_no").cast("long"), "line")
