"""Appending to a relational table, so that tasks which Spark runs twice add nothing twice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.stores import written
from ledgerline.session import job_dir


def staged(df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None) -> None:
    """Write rows with a number of their own to a staging table; a task that runs again writes equal rows again."""
    writer = df.write.format("jdbc").options(url=url, dbtable=table, **properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("append").save()


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      column_types: str | None = None) -> None:
    """Append ``df`` to an existing table in one statement, matching columns by name.

    Rows first go to a staging table over many connections. One ``INSERT`` then
    moves them, each once, so readers see all of the rows or none. If the job
    stops before that, the table is as it was. Columns of ``df`` that the table
    lacks must be dropped before; columns of the table that ``df`` lacks are
    filled by the database's defaults.

    ``column_types`` sets types of the staging table, such as ``name
    VARCHAR(200)``, where the database cannot compare its default type for text.
    """
    spark, properties = df.sparkSession, properties or {}
    staging = f"staging_{uuid.uuid4().hex[:16]}"
    # Rows are stored before they are numbered, so a task that runs again numbers them alike.
    rows = written(df, f"{job_dir(spark, 'jdbc_append')}/rows").withColumn("row_number_", F.monotonically_increasing_id())
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, value)
    staged(rows, url, staging, properties, column_types)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        columns = ", ".join(f'"{c}"' for c in df.columns)
        statement = connection.createStatement()
        statement.executeUpdate(
            f'INSERT INTO {table} ({columns}) SELECT {columns} FROM (SELECT DISTINCT "row_number_", {columns} FROM {staging}) s')
        statement.executeUpdate(f"DROP TABLE {staging}")
    finally:
        connection.close()
