"""End-to-end jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir/<name>.parquet``, composes operators with the job's
parameters, writes what the job persists, and returns its result DataFrame.
"""
