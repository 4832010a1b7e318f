"""ledgerline: company financials and regulatory filings as Spark DataFrame jobs.

Every public operator is a function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and run over all companies at once.
"""

__version__ = "0.1.0"
