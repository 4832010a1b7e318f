"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts stay on (parsers use try_ functions),
# adaptive execution re-plans joins and coalesces small shuffles at run time,
# skewed sort-merge joins are split, and Arrow batches sent to the XML and HTML
# parsers stay small because one stored filing or page can be megabytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting gets
    a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is invisible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerline jobs")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _looks_generated(path: str) -> bool:
    """SparkContext appends a random UUID folder to the configured checkpoint dir."""
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of one job under the shared folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark).rstrip('/')}/ledgerline/{job}/{run}"
