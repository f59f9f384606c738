"""Pick, name and type the fields of delivered JSON records.

Records are parsed once into ``map<string,string>`` with an explicit schema (a map,
unlike a struct, tells a missing field from a JSON null). Typing runs in staged
projections so every expensive expression (JSON parse, trims, parses) is evaluated
once per record; a failed field becomes NULL and its name is listed in
``invalid_fields`` so callers can quarantine a record or gate its page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.functions import (
    bare_number_text_sql,
    day_first_date_sql,
    int_code_sql,
    price_decimal_sql,
    price_overflows_sql,
    strip_ws_sql,
)
from price_warehouse.functions.parsing import BARE_FLOAT
from price_warehouse.schemas import API_FIELDS, KEY_FIELDS, MAX_TEXT_LENGTH, PRICE_COLUMNS, RECORD_COLUMNS

_RECORD_MAP = "map<string,string>"
_REQUIRED_TEXT = ["state", "district", "market", "variety"]
_OPTIONAL_TEXT = ["commodity", "grade"]
_PARSED = ["arrival_date", "commodity_code"] + PRICE_COLUMNS
RAW = [f"raw_{c}" for c in RECORD_COLUMNS]


def _array_of_present(items: list[tuple[str, str]]) -> str:
    """``array_compact(array(...))`` of the names whose condition holds, in the given order."""
    return "array_compact(array(" + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for cond, name in items) + "))"


def rename_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """Read the eleven API fields by exact name into ``raw_<column>`` strings.

    A JSON string gives its value unchanged, a bare number its literal text, a JSON
    null or a missing field NULL. Adds ``missing_fields`` (absent API names in field
    order) and ``present_<column>`` flags. Extra fields are ignored. The JSON is
    parsed once, into a map with an explicit type (a map, unlike a struct, tells a
    missing field from a JSON null).
    """
    parsed = records.selectExpr(*keep, f"from_json(record, '{_RECORD_MAP}') AS _fields",
                                f"record RLIKE {BARE_FLOAT} AS _bare")
    literals = parsed.selectExpr(
        *keep, "_fields",
        *[f"CASE WHEN _bare THEN {bare_number_text_sql('record', api)} END AS _lit_{col}" for api, col in API_FIELDS],
    )
    present = {col: f"coalesce(map_contains_key(_fields, '{api}'), false)" for api, col in API_FIELDS}
    return literals.selectExpr(
        *keep,
        *[f"CASE WHEN _lit_{col} != '' THEN _lit_{col} ELSE _fields['{api}'] END AS raw_{col}"
          for api, col in API_FIELDS],
        *[f"{present[col]} AS present_{col}" for _, col in API_FIELDS],
        _array_of_present([(f"NOT {present[col]}", api) for api, col in API_FIELDS]) + " AS missing_fields",
    )


def type_fields(named: DataFrame, keep: list[str], lenient: bool = False) -> DataFrame:
    """Type ``raw_<column>`` strings into the record columns plus validity information.

    Strict rules: state, district, market and variety must be present, non-null and
    at most 100 characters; commodity and grade may be null but must be present and
    at most 100 characters; a price may be JSON null but not missing or empty.
    ``lenient`` makes missing or empty prices and missing commodity or grade NULL
    instead of invalid. Adds ``invalid_fields`` (column order), ``key_invalid`` and
    ``other_invalid``. Each stage evaluates every expensive expression once.
    """
    carry = keep + RAW + [f"present_{c}" for c in RECORD_COLUMNS]
    trimmed = named.selectExpr(*carry, *[f"{strip_ws_sql(f'raw_{c}')} AS _t_{c}" for c in _PARSED])
    parsed = trimmed.selectExpr(
        *carry, *[f"_t_{c}" for c in _PARSED],
        f"{day_first_date_sql('_t_arrival_date')} AS _p_arrival_date",
        f"{int_code_sql('_t_commodity_code')} AS _p_commodity_code",
        *[f"{price_decimal_sql(f'_t_{c}')} AS _p_{c}" for c in PRICE_COLUMNS],
    )
    valid, value = {}, {}
    for c in RECORD_COLUMNS:
        raw, present = f"raw_{c}", f"present_{c}"
        if c in _REQUIRED_TEXT:
            valid[c] = f"{present} AND {raw} IS NOT NULL AND char_length({raw}) <= {MAX_TEXT_LENGTH}"
            value[c] = raw
        elif c in _OPTIONAL_TEXT:
            fits = f"({raw} IS NULL OR char_length({raw}) <= {MAX_TEXT_LENGTH})"
            valid[c] = fits if lenient else f"{present} AND {fits}"
            value[c] = raw
        elif c in PRICE_COLUMNS:
            if lenient:
                valid[c] = f"NOT {present} OR {raw} IS NULL OR _t_{c} = '' OR _p_{c} IS NOT NULL"
            else:
                valid[c] = f"{present} AND ({raw} IS NULL OR _p_{c} IS NOT NULL)"
            value[c] = f"_p_{c}"
        else:
            valid[c] = f"_p_{c} IS NOT NULL"
            value[c] = f"_p_{c}"
    flagged = parsed.selectExpr(
        *carry,
        *[f"{value[c]} AS _v_{c}" for c in RECORD_COLUMNS],
        *[f"NOT coalesce({valid[c]}, false) AS _bad_{c}" for c in RECORD_COLUMNS],
    )
    return flagged.selectExpr(
        *keep,
        *[f"CASE WHEN NOT _bad_{c} THEN _v_{c} END AS {c}" for c in RECORD_COLUMNS],
        _array_of_present([(f"_bad_{c}", c) for c in RECORD_COLUMNS]) + " AS invalid_fields",
        "(" + " OR ".join(f"_bad_{c}" for c in KEY_FIELDS) + ") AS key_invalid",
        "(" + " OR ".join(f"_bad_{c}" for c in RECORD_COLUMNS if c not in KEY_FIELDS) + ") AS other_invalid",
        *RAW,
    )


TYPED_COLUMNS = ["fetch_id", "rec_index", *RECORD_COLUMNS, "invalid_fields", "key_invalid", "other_invalid"]


def parse_landed(records: DataFrame, lenient: bool = False, extra: list[str] | tuple = ()) -> DataFrame:
    """Keep one row per (fetch_id, rec_index), then name and type every record.

    Rows repeated in the landing are whole-row copies, so a plain ``distinct`` (a
    hash aggregate without buffers, combined map-side) removes them before any
    parsing. The result is fenced (see :func:`predicate_fence`), so filters on
    typed columns run on the typed rows instead of re-evaluating the typing.
    Columns: fetch_id, rec_index, the record columns, invalid_fields, key_invalid,
    other_invalid, plus any of ``extra``: record, missing_fields and the raw strings
    ``raw_<column>`` (the fence would otherwise keep unused columns alive).
    """
    # The JVM only interprets methods of over 8000 bytes, and the typing stage would be one. With this
    # limit Spark splits it into methods that get compiled, which halves the time of typing.
    records.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    keep = ["fetch_id", "rec_index", "record"]
    named = rename_fields(records.select(*keep).distinct(), keep)
    typed = type_fields(named, keep + ["missing_fields"], lenient=lenient)
    return predicate_fence(typed.select(*TYPED_COLUMNS, *extra))


def predicate_fence(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, but stop filters above it from being pushed into its projections.

    Catalyst pushes a filter below a projection by substituting each referenced
    column with its defining expression. For the typing projection that inlines the
    JSON parse and every trim and cast into the filter, many times over. A generator
    is a boundary for predicates on its output, so the rows are passed through a
    one-element ``inline``; it is evaluated inside the same code-generated stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def column_violations(named: DataFrame, keep: list[str]) -> DataFrame:
    """Bronze column rules on the raw strings: required values, text length, price overflow.

    ``violations`` lists '<column>:null', then '<column>:length', then
    '<column>:overflow' entries, each group in its column order; rows without any
    violation are dropped.
    """
    rules = [(f"raw_{c} IS NULL", f"{c}:null") for c in KEY_FIELDS]
    rules += [(f"char_length(raw_{c}) > {MAX_TEXT_LENGTH}", f"{c}:length")
              for c in ["state", "district", "market", "commodity", "variety", "grade"]]
    rules += [(f"coalesce({price_overflows_sql(f'raw_{c}')}, false)", f"{c}:overflow") for c in PRICE_COLUMNS]
    return (named.selectExpr(*keep, _array_of_present(rules) + " AS violations")
            .where(F.size("violations") > 0))


def _typed_records_sql(lenient: bool) -> str:
    """DuckDB statement typing ``feed_records`` by the same rules, one row per (fetch_id, rec_index)."""
    num = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    named, typed, bad = [], [], []
    for api, c in API_FIELDS:
        lit = f"""regexp_extract(record, '"{api}"\\s*:\\s*(-?\\d[0-9.eE+-]*)', 1)"""
        named.append(f"json_exists(record, '$.\"{api}\"') AS present_{c}")
        named.append(f"CASE WHEN {lit} <> '' THEN {lit} ELSE json_extract_string(record, '$.\"{api}\"') END AS raw_{c}")
    for c in RECORD_COLUMNS:
        raw, present = f"raw_{c}", f"present_{c}"
        t = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
        if c in _REQUIRED_TEXT:
            ok = f"({present} AND {raw} IS NOT NULL AND length({raw}) <= {MAX_TEXT_LENGTH})"
            val = raw
        elif c in _OPTIONAL_TEXT:
            fits = f"({raw} IS NULL OR length({raw}) <= {MAX_TEXT_LENGTH})"
            ok = fits if lenient else f"({present} AND {fits})"
            val = raw
        elif c == "arrival_date":
            val = (f"CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
                   f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")
            ok = f"({val} IS NOT NULL)"
        elif c == "commodity_code":
            val = f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS INTEGER) END"
            ok = f"({val} IS NOT NULL)"
        else:
            val = f"CASE WHEN regexp_full_match({t}, '{num}') THEN TRY_CAST({t} AS DECIMAL(12,2)) END"
            if lenient:
                ok = f"(NOT {present} OR {raw} IS NULL OR {t} = '' OR {val} IS NOT NULL)"
                val = f"CASE WHEN {present} AND {raw} IS NOT NULL AND {t} <> '' THEN {val} END"
            else:
                ok = f"({present} AND ({raw} IS NULL OR {val} IS NOT NULL))"
        typed.append(f"CASE WHEN coalesce({ok}, false) THEN {val} END AS {c}")
        bad.append(f"NOT coalesce({ok}, false) AS bad_{c}")
    invalid = "list_filter([" + ", ".join(f"CASE WHEN bad_{c} THEN '{c}' END" for c in RECORD_COLUMNS) + "], lambda x: x IS NOT NULL)"
    key_bad = " OR ".join(f"bad_{c}" for c in KEY_FIELDS)
    other_bad = " OR ".join(f"bad_{c}" for c in RECORD_COLUMNS if c not in KEY_FIELDS)
    raws = ", ".join(f"raw_{c}" for c in RECORD_COLUMNS)
    cols = ", ".join(RECORD_COLUMNS)
    missing = "list_filter([" + ", ".join(f"CASE WHEN NOT present_{c} THEN '{a}' END" for a, c in API_FIELDS) + "], lambda x: x IS NOT NULL)"
    return f"""
SELECT fetch_id, rec_index, record, missing_fields, {cols}, {invalid} AS invalid_fields,
       ({key_bad}) AS key_invalid, ({other_bad}) AS other_invalid, {raws}
FROM (
  SELECT *, {", ".join(typed)}, {", ".join(bad)}
  FROM (
    SELECT fetch_id, rec_index, record, {", ".join(named)}
    FROM (SELECT DISTINCT fetch_id, rec_index, record FROM feed_records)
  )
) AS n, LATERAL (SELECT {missing} AS missing_fields)
"""


# Every landed record typed by the strict rules (DuckDB), one row per (fetch_id, rec_index).
TYPED_RECORDS_SQL = _typed_records_sql(lenient=False)
# The same under the lenient rules of the older pipeline.
LENIENT_RECORDS_SQL = _typed_records_sql(lenient=True)

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

# Typed records of successful fetches with pipeline, page offset, feed position and total (DuckDB).
LANDED_RECORDS_SQL = f"""
SELECT t.*, p.pipeline_name, p.page_offset, p.page_offset + t.rec_index AS pos,
       CASE WHEN regexp_full_match({_TRIM.format("p.total")}, '[+-]?\\d+')
            THEN TRY_CAST({_TRIM.format("p.total")} AS BIGINT) END AS total
FROM ({TYPED_RECORDS_SQL}) t JOIN feed_pages p USING (fetch_id)
WHERE p.http_status = 200 AND p.status = 'ok'
"""

# rename_fields: the eleven API fields as strings and the missing ones (DuckDB).
RENAMED_FIELDS_SQL = f"""
SELECT fetch_id, pos, {", ".join(f"raw_{c} AS {c}" for c in RECORD_COLUMNS)}, missing_fields
FROM ({LANDED_RECORDS_SQL})
"""

# type_records: typed values and the invalid fields of every delivered record (DuckDB).
TYPED_FIELDS_SQL = f"""
SELECT fetch_id, pos, {", ".join(RECORD_COLUMNS)}, invalid_fields FROM ({LANDED_RECORDS_SQL})
"""

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _violation_sql() -> str:
    rules = [f"CASE WHEN raw_{c} IS NULL THEN '{c}:null' END" for c in KEY_FIELDS]
    rules += [f"CASE WHEN length(raw_{c}) > {MAX_TEXT_LENGTH} THEN '{c}:length' END"
              for c in ["state", "district", "market", "commodity", "variety", "grade"]]
    for c in PRICE_COLUMNS:
        t = _TRIM.format(f"raw_{c}")
        rules.append(f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
                     f"AND coalesce(abs(TRY_CAST({t} AS DECIMAL(12,2))) >= 1000000000, true) "
                     f"THEN '{c}:overflow' END")
    return "list_filter([" + ", ".join(rules) + "], lambda x: x IS NOT NULL)"


# check_columns: delivered records breaking the bronze column rules (DuckDB).
COLUMN_VIOLATIONS_SQL = f"""
SELECT fetch_id, pos, violations FROM (
  SELECT fetch_id, pos, {_violation_sql()} AS violations FROM ({LANDED_RECORDS_SQL})
) WHERE len(violations) > 0
"""

# quarantine_stream: every delivered record of a successful fetch that fails typing (DuckDB).
QUARANTINED_RECORDS_SQL = f"""
SELECT pipeline_name, fetch_id, pos, record, invalid_fields FROM ({LANDED_RECORDS_SQL}) WHERE len(invalid_fields) > 0
"""
