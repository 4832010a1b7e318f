"""Name search over companies and over account and ratio names.

Patterns are case-insensitive substring matches in which '%' and '_' typed by
the user keep their wildcard meaning and a backslash is literal. Results are a
top-k: Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k merged on
one task, so no full sort of the candidates happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import ordinal

MAX_LIMIT = 50


def like_pattern(query: str) -> str:
    if not query:
        raise ValueError("search query must not be empty")
    return "%" + query.replace("\\", "\\\\") + "%"


def _check_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the (at most MAX_LIMIT) rows of a top-k result."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search_companies(companies: DataFrame, query: str, limit: int = 10) -> DataFrame:
    _check_limit(limit)
    pattern = like_pattern(query)
    hits = companies.filter(F.col("full_name").ilike(pattern) | F.col("ticker").ilike(pattern))
    order = [F.col("full_name").asc_nulls_last(), F.col("company_id").asc()]
    top = hits.select("company_id", "full_name", "ticker").orderBy(*order).limit(limit)
    return _ranked(top, order).select("rank", "company_id", "full_name", "ticker")


def search_parameters(facts: DataFrame, ratio_names: DataFrame, query: str, limit: int = 10) -> DataFrame:
    """Distinct (name, source table) pairs matching the pattern; a name in two tables appears twice."""
    _check_limit(limit)
    pattern = like_pattern(query)
    accounts = facts.select("parameter", F.col("statement").alias("source_table"))
    ratios = ratio_names.select(F.col("name").alias("parameter"), F.lit("financial_ratios").alias("source_table"))
    hits = accounts.unionByName(ratios).filter(F.col("parameter").ilike(pattern)).distinct()
    order = [F.col("parameter").asc(), F.col("source_table").asc()]
    top = hits.orderBy(*order).limit(limit)
    return _ranked(top, order).select("rank", "parameter", "source_table")


def _grams(text: str) -> str:
    """SQL for the distinct runs of up to three characters of ``text``, and the empty one that every text holds."""
    return (f"array_distinct(concat(array(''), flatten(transform(sequence(1, 3), n -> transform("
            f"sequence(1, greatest(length({text}) - n + 1, 1)), i -> substring({text}, i, n))))))")


def match_companies(texts: DataFrame, companies: DataFrame) -> DataFrame:
    """Every company that each search text finds, ranked by name: ``name``, ``company_id``, ``rank``, ``full_name``, ``ticker``.

    ``texts`` has one search text per row in ``name``. Texts match as in
    ``search_companies``. Comparing every text with every company grows with
    their product, so companies are looked up first by runs of three characters:
    a text is compared only with companies that hold its rarest run. Texts
    without three characters between wildcards use shorter runs, and those of
    wildcards alone meet all companies.
    """
    names = companies.select("company_id", "full_name", "ticker")
    index = names.selectExpr("company_id", f"""explode(array_union({_grams('lower(full_name)')},
        {_grams("lower(coalesce(ticker, ''))")})) AS gram""")
    # The same company can be found by name and by ticker, so runs are counted once per company.
    sizes = index.groupBy("gram").agg(F.count("*").alias("_size"))
    parts = f"flatten(transform(split(lower(name), '[%_]'), part -> {_grams('part')}))"
    asked = texts.filter("name != ''").select("name").distinct()
    wanted = asked.selectExpr("name", f"explode(array_distinct({parts})) AS gram").join(sizes, "gram", "left")
    # A run that no company holds counts as the rarest: its text has no match.
    rarest = wanted.groupBy("name").agg(F.min_by("gram", F.struct(F.coalesce("_size", F.lit(0)), F.col("gram"))).alias("gram"))
    candidates = rarest.join(index, "gram").select("name", "company_id").join(names, "company_id")
    pattern = r"concat('%', replace(name, '\\', '\\\\'), '%')"
    hits = candidates.filter(F.expr(f"full_name ILIKE {pattern} OR ticker ILIKE {pattern}"))
    return ordinal(hits, ["name"], [F.col("full_name").asc_nulls_last(), "company_id"], "rank").select(
        "name", "company_id", "rank", "full_name", "ticker")
