"""Statement and ratio views of a few companies: the same rows as for all, from those companies' cells alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ratios, statements

VIEWS = [statements.statement_wide, statements.statement_accounts, statements.account_series,
         ratios.ratio_table, ratios.ratio_table_named, ratios.ratio_series]


@pytest.mark.parametrize("view", VIEWS, ids=lambda v: v.__name__)
def test_views_of_requested_companies(spark, small, view):
    ids = [r[0] for r in statements.companies(spark, small).select("company_id").orderBy("company_id").limit(3).collect()] + [-1]
    everything = view(spark, small)
    want = sorted(map(str, everything.filter(F.col("company_id").isin(ids)).collect()))
    assert want and sorted(map(str, view(spark, small, ids).collect())) == want
    table = spark.createDataFrame([(i,) for i in ids + ids], "company_id long")
    assert sorted(map(str, view(spark, small, table).collect())) == want


def test_a_request_reaches_the_scan(spark, small):
    plan = ratios.ratio_table(spark, small, [500001, 500002, 500003])._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and ("value_text" in line or "received_at" in line)]
    assert scans and all("In(company_id, [500001,500002,500003])" in line for line in scans)
