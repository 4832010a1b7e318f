"""Amount text to decimal, under three parsing profiles.

accounting  scraped statement cells: currency marks, Indian or Western commas,
            (x) negatives, a trailing %, and Cr / L / K unit suffixes.
digits      keep only digits, '.' and '-', then parse.
plain       the trimmed text must already be a number.

All results are ``decimal(28,6)``, rounded half up. Text that does not parse,
or is too large, is NULL, never an error, so the expressions are safe with ANSI mode on.

The parsers are DataFrame transforms that stage their intermediate strings as
columns: each intermediate is computed once per row and the generated code
stays small, instead of one expression tree repeating its sub-expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(28,6)"
_WORK = "decimal(38,12)"

# Cell texts that mean "no value" once surrounding white space is removed.
PLACEHOLDERS = ["", "-", "—", "N/A"]

# Unit suffixes of the accounting profile, tested in this order, case ignored:
# crore, lakh, thousand.
UNIT_SUFFIXES = [("cr", 10_000_000), ("l", 100_000), ("k", 1_000)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters Python's str.strip() treats as white space, listed so that trimming
# is a character-set trim rather than a Unicode-class regular expression.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WS_CLASS = "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE)


def strip_ws(c) -> Column:
    """Remove white space (any Unicode space) at both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def _try_decimal(text: Column) -> Column:
    return text.try_cast(_WORK)


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


# The white-space set as a SQL string literal (the characters themselves), for trim(BOTH ... FROM x).
_WS_SQL = "'" + WHITESPACE + "'"

_UNITS_SQL = " ".join(
    f"WHEN endswith(_amt_lower, '{suffix}') THEN "
    f"try_multiply(try_cast(substr(_amt_signed, 1, _amt_len - {len(suffix)}) AS {_WORK}), CAST({factor} AS decimal(10,0)))"
    for suffix, factor in UNIT_SUFFIXES
)

_PLACEHOLDERS_SQL = ", ".join("'" + p + "'" for p in PLACEHOLDERS)


def with_amounts(df: DataFrame, text_col: str, accounting: str | None = None, digits: str | None = None,
                 plain: str | None = None, reason: str | None = None) -> DataFrame:
    """Add the requested profile columns parsed from ``text_col``.

    ``reason`` is NULL when the accounting profile reads a number, else
    'placeholder' (NULL text or a marker) or 'unparsed'.

    The expressions are SQL text, one expression per staged column, so building
    the plan costs a handful of calls into the JVM rather than one per operator.
    """
    text = _q(text_col)
    staged = df.withColumns({
        "_amt_trim": F.expr(f"trim(BOTH {_WS_SQL} FROM {text})"),
        "_amt_sq": F.expr(f"regexp_replace({text}, r'[₹$,{_WS_CLASS}]', '')"),
    })
    staged = staged.withColumn("_amt_hole", F.expr(f"{text} IS NULL OR _amt_trim IN ({_PLACEHOLDERS_SQL})"))
    temps = ["_amt_trim", "_amt_sq", "_amt_hole"]
    need_accounting = accounting is not None or reason is not None
    acc_name = accounting or "_amt_acc"
    if need_accounting:
        staged = staged.withColumn("_amt_signed", F.expr(
            "CASE WHEN contains(_amt_sq, '(') AND contains(_amt_sq, ')') "
            "THEN concat('-', regexp_replace(_amt_sq, r'[()]', '')) ELSE _amt_sq END"
        )).withColumns({"_amt_len": F.expr("length(_amt_signed)"), "_amt_lower": F.expr("lower(_amt_signed)")})
        value = (
            f"CASE WHEN endswith(_amt_signed, '%') THEN try_cast(substr(_amt_signed, 1, _amt_len - 1) AS {_WORK}) / 100 "
            f"{_UNITS_SQL} ELSE try_cast(_amt_signed AS {_WORK}) END"
        )
        staged = staged.withColumn(
            acc_name, F.expr(f"CASE WHEN _amt_hole THEN CAST(NULL AS {AMOUNT}) ELSE try_cast({value} AS {AMOUNT}) END")
        )
        temps += ["_amt_signed", "_amt_len", "_amt_lower"]
        if accounting is None:
            temps.append(acc_name)
    extra = {}
    if digits is not None:
        extra[digits] = F.expr(f"try_cast(try_cast(regexp_replace({text}, r'[^0-9.\\-]', '') AS {_WORK}) AS {AMOUNT})")
    if plain is not None:
        extra[plain] = F.expr(
            f"CASE WHEN _amt_hole THEN CAST(NULL AS {AMOUNT}) ELSE try_cast(try_cast(_amt_trim AS {_WORK}) AS {AMOUNT}) END"
        )
    if reason is not None:
        extra[reason] = F.expr(
            f"CASE WHEN {_q(acc_name)} IS NOT NULL THEN CAST(NULL AS string) "
            "WHEN _amt_hole THEN 'placeholder' ELSE 'unparsed' END"
        )
    if extra:
        staged = staged.withColumns(extra)
    return staged.drop(*temps)


def digits_amount(c) -> Column:
    """Digits profile as a single column expression (it has no shared parts)."""
    return _try_decimal(F.regexp_replace(_col(c), r"[^0-9.\-]", "")).try_cast(AMOUNT)


def plain_amount(c) -> Column:
    """Plain profile as a single column expression."""
    trimmed = strip_ws(c)
    return F.when(_col(c).isNull() | trimmed.isin(PLACEHOLDERS), F.lit(None).cast(AMOUNT)).otherwise(
        _try_decimal(trimmed).try_cast(AMOUNT)
    )
