"""Column expressions (JVM-side, codegen-friendly) used by the operators."""

from price_warehouse.functions.parsing import (
    bare_number_text_sql,
    day_first_date_sql,
    int_code_sql,
    price_decimal_sql,
    price_overflows,
    price_overflows_sql,
    redact_url,
    redact_url_sql,
    strip_ws,
    strip_ws_sql,
    trimmed_bigint,
    trimmed_bigint_sql,
)

__all__ = [
    "bare_number_text_sql",
    "day_first_date_sql",
    "int_code_sql",
    "price_decimal_sql",
    "price_overflows",
    "price_overflows_sql",
    "redact_url",
    "redact_url_sql",
    "strip_ws",
    "strip_ws_sql",
    "trimmed_bigint",
    "trimmed_bigint_sql",
]
