"""Strict timestamp and JSON parsing helpers for the DuckDB reference queries used in tests."""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def parse_timestamp_sql(text: str) -> str:
    """The time that `text` gives exactly as `yyyy-MM-dd HH:mm:ss`."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) >= 1"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def json_field(document: str, name: str, sql_type: str) -> str:
    """Return SQL that reads a JSON field as VARCHAR, BIGINT or DOUBLE (null on type mismatch)."""
    type_matches = f"json_type({document}, '$.{name}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {type_matches} THEN TRY_CAST(({document} ->> '$.{name}') AS {sql_type}) END"


def json_text_timestamp(document: str, name: str) -> str:
    """Return SQL that parses a JSON string field as a timestamp."""
    return parse_timestamp_sql(f"({document} ->> '$.{name}')")


def json_epoch_timestamp(document: str, name: str) -> str:
    """Return SQL that converts an epoch-millisecond JSON field to a timestamp (years 1 to 9999)."""
    millis = json_field(document, name, "BIGINT")
    in_range = f"{millis} BETWEEN -62135596800000 AND 253402300799999"
    return f"CASE WHEN {in_range} THEN epoch_ms({millis}) END"


def rounded_sum_sql(amount: str) -> str:
    """Return a SQL aggregate for the exact sum, rounded to two decimal places."""
    return f"round(sum({amount}::DECIMAL(28, 10)), 2)::DOUBLE"
