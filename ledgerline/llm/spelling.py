"""Spelling variants of words, found through rotated words.

A word is marked with a terminator and rotated so that one character comes
last: for the ``u`` of "colour" that gives ``r$colo``, then ``u``. All words
that differ from it in that place alone have rotations that begin alike, and so
has the word without the character. After sorting, such words lie side by side.
Every group is read once, and each word is told its neighbours there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import spread

# Marks the end of a word in its rotations. No word may hold it.
END = "\x00"
LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Every maximal run of Latin letters in the texts, with A-Z in lower case: ``doc_id`` and ``word``.

    Runs of fewer than ``min_length`` letters are left out. A null or empty text
    has none. Repeated documents count as often as they occur.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_length},}})"), 1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return spread(docs.select("doc_id", "text")).select("doc_id", runs.alias("word")).select(
        "doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word, how many others differ by one character, and the commonest: ``word``, ``n_near``, ``near``, ``near_n``.

    ``counts`` holds distinct words and their number ``n``. One character may be
    inserted, deleted or replaced. Of equally common neighbours the first in
    code-point order is taken. Words without neighbours have no row.

    A group holds at most one word for each character of the alphabet, and one
    without it, so no group grows with the corpus.
    """
    # A rotation ending in the character at ``i`` stands for that place. The whole
    # rotation stands for the word that lacks a character there. In a run of equal
    # characters only the first counts as deleted, or the shorter word would be met repeatedly.
    rotations = counts.where(~F.contains("word", F.lit(END))).withColumn("end", F.lit(END)).selectExpr(
        "word", "struct(-n AS rank, word) AS this",
        """inline(flatten(transform(sequence(0, length(word)), i -> array(
            struct(concat(substring(word, i + 1), end, left(word, i)) AS beginning, 'shorter' AS role),
            struct(CASE WHEN i < length(word) THEN concat(substring(word, i + 2), end, left(word, i)) END AS beginning,
                   CASE WHEN i > 0 AND substring(word, i, 1) = substring(word, i + 1, 1) THEN 'replaced' ELSE 'deleted' END AS role)
        ))))""",
    ).where("beginning IS NOT NULL")
    group = Window.partitionBy("beginning").orderBy("this").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)

    def members(condition: str, name: str) -> list:
        """The number of members, and the two commonest."""
        own = F.expr(f"CASE WHEN {condition} THEN this END")
        return [F.count(own).over(group).alias(f"{name}_n"), *[
            F.nth_value(own, i, ignoreNulls=True).over(group).alias(f"{name}_{i}") for i in (1, 2)]]

    found = rotations.select(
        "word", "this", "role", *members("true", "any"), *members("role != 'shorter'", "same"), *members("role = 'deleted'", "longer")
    ).where("any_n > 1").selectExpr(
        "word",
        """CASE role WHEN 'shorter' THEN longer_n WHEN 'deleted' THEN any_n - 1 ELSE same_n - 1 END AS n_near""",
        """CASE role WHEN 'shorter' THEN longer_1
                     WHEN 'deleted' THEN if(any_1 = this, any_2, any_1)
                     ELSE if(same_1 = this, same_2, same_1) END AS near""",
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).selectExpr(
        "word", "n_near", "near.word AS near", "-near.rank AS near_n")


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group words with the common word they are a misspelling of: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence in column ``word``; other columns are
    ignored. Words of fewer than ``min_length`` characters or ``min_count``
    occurrences are left out, and so are null words. A word's ``form`` is its
    commonest near word, if that is at least ``times`` (above 1) as common. ``root`` is
    where forms lead in the end, or the word itself. An empty table gives an
    empty result.
    """
    counts = stored(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
        "word_counts")
    near = stored(near_words(counts), "near_words")
    forms = near.join(counts, "word").where(F.col("near_n") >= times * F.col("n")).select("word", F.col("near").alias("root"))
    # Each step doubles how far a root is followed. Counts grow tenfold from form to form, so a few steps reach every end.
    forms = stored(forms, "word_roots")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = forms.join(further, "root")
        if longer.isEmpty():
            break
        forms = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    is_form = F.col("near_n") >= times * F.col("n")
    return counts.join(near, "word", "left").join(forms, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"))
