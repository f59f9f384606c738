"""Typing rules of the price feed as Spark SQL expressions.

Each rule is written once, as SQL text over a column expression (the ``*_sql``
functions), and used two ways: the typing stages put many of them into one
``selectExpr`` (a single call to the JVM per stage), and the Column helpers wrap
them with ``F.expr`` for use in DataFrame code. Everything runs inside
whole-stage codegen; no row goes through Python. Rules:

* text keeps its exact value; only the date, the code and the prices are parsed;
* trimming removes leading and trailing whitespace, tabs included (``trim`` does
  not remove tabs);
* dates are day/month/four-digit year with one- or two-digit day and month and
  must be real calendar dates;
* codes are an optional sign and digits that fit an int, leading zeros allowed;
* prices are decimal numbers with optional sign, fraction and exponent, rounded
  half up to two places and below 10^10 in absolute value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SQL_TYPE = "decimal(12,2)"

# Shapes the trimmed text must have, as Spark SQL raw string literals.
DATE_SHAPE = r"r'^\d{1,2}/\d{1,2}/\d{4}$'"
CODE_SHAPE = r"r'^[+-]?\d+$'"
NUMBER_SHAPE = r"r'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
# A record holding any bare (unquoted) JSON number with a fraction or exponent.
BARE_FLOAT = r"r':\s*-?\d+[.eE]'"


def strip_ws_sql(c: str) -> str:
    """Remove leading and trailing whitespace, tabs included."""
    return rf"regexp_replace({c}, r'^\s+|\s+$', '')"


def bare_number_text_sql(record: str, name: str) -> str:
    """Literal text of field ``name`` when its value is a bare JSON number, else ''.

    Spark re-serialises bare JSON floats (``1.50`` becomes ``1.5``), so the literal
    is read from the raw JSON. Quoted values never match: the pattern requires a
    digit or minus sign right after the colon.
    """
    return rf"""regexp_extract({record}, r'"{name}"\s*:\s*(-?\d[0-9.eE+-]*)', 1)"""


def day_first_date_sql(trimmed: str) -> str:
    """Trimmed ``d/M/yyyy`` text as a date; NULL when not a real calendar date."""
    parsed = f"try_to_date({trimmed}, 'd/M/yyyy')"
    return f"CASE WHEN {trimmed} RLIKE {DATE_SHAPE} AND year({parsed}) >= 1 THEN {parsed} END"


def int_code_sql(trimmed: str) -> str:
    """A trimmed commodity code: optional sign and digits fitting an int."""
    return f"CASE WHEN {trimmed} RLIKE {CODE_SHAPE} THEN try_cast({trimmed} AS int) END"


def price_decimal_sql(trimmed: str) -> str:
    """A trimmed price as decimal(12,2), rounded half up; NULL when invalid or too large."""
    return f"CASE WHEN {trimmed} RLIKE {NUMBER_SHAPE} THEN try_cast({trimmed} AS {PRICE_SQL_TYPE}) END"


def price_overflows_sql(c: str) -> str:
    """True when the text is a number whose value rounded to cents has ten or more integer digits."""
    t = strip_ws_sql(c)
    return f"({t} RLIKE {NUMBER_SHAPE} AND coalesce(abs(try_cast({t} AS {PRICE_SQL_TYPE})) >= 1000000000, true))"


def trimmed_bigint_sql(c: str) -> str:
    """A reported total: trimmed integer text as bigint, NULL when absent or not an integer."""
    t = strip_ws_sql(c)
    return f"CASE WHEN {t} RLIKE {CODE_SHAPE} THEN try_cast({t} AS bigint) END"


def redact_url_sql(c: str) -> str:
    """Cut a request URL before its first '?', dropping the query string and its API key."""
    return f"substring_index({c}, '?', 1)"


def strip_ws(col: str) -> Column:
    return F.expr(strip_ws_sql(col))


def price_overflows(col: str) -> Column:
    return F.expr(price_overflows_sql(col))


def trimmed_bigint(col: str) -> Column:
    return F.expr(trimmed_bigint_sql(col))


def redact_url(col: str) -> Column:
    return F.expr(redact_url_sql(col))
