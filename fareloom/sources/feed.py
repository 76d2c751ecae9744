"""Decode the loader's messages, each of which holds one JSON record for one raw table."""

from pyspark.sql import DataFrame

from fareloom.functions.money import MONEY_TYPE
from fareloom.functions.payloads import parse_payload_struct, quote_fractional_numbers
from fareloom.functions.text import literal_sql
from fareloom.sources.schemas import FEED, RAW_TABLES

LANDED = "landed"

# The required string format for each data type. Spark's casts alone would also accept padded
# numbers, "yes" as a boolean, a bare year as a date and a timestamp without a time zone.
_VALUE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    MONEY_TYPE: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?",
    "boolean": r"true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)",
}

# A column name has the same type in every raw table that uses it.
_FIELD_TYPES = {
    name: data_type
    for table in RAW_TABLES.values()
    for name, data_type in table.record_columns.items()
}


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed by message ID. Redelivered messages are exact duplicates."""
    return feed_df.select(*FEED.columns).dropDuplicates([FEED.key])


def _cast_field_sql(name: str, data_type: str) -> str:
    raw_value = f"fields.{name}"
    if data_type == "string":
        return f"{raw_value} AS {name}"
    is_well_formed = f"{raw_value} RLIKE " + literal_sql(
        rf"\A(?:{_VALUE_PATTERNS[data_type]})\z"
    )
    if data_type == "timestamp":
        # Seconds are optional in ISO 8601, but Spark only parses a zone offset that follows them.
        with_seconds = f"overlay({raw_value} PLACING ':00' FROM 17 FOR 0)"
        raw_value = f"if(substr({raw_value}, 17, 1) = ':', {raw_value}, {with_seconds})"
    return f"if({is_well_formed}, try_cast({raw_value} AS {data_type}), NULL) AS {name}"


def _case_by_table_sql(exprs_by_table: dict[str, str]) -> str:
    branches = (f"WHEN '{table}' THEN {expr}" for table, expr in exprs_by_table.items())
    return f"CASE source_table {' '.join(branches)} END"


def _outcome_sql() -> str:
    has_bad_value = {
        table.name: " OR ".join(
            f"(fields.{name} IS NOT NULL AND {name} IS NULL)"
            for name, data_type in table.record_columns.items()
            if data_type != "string"
        )
        for table in RAW_TABLES.values()
    }
    return f"""
        CASE WHEN source_table NOT IN ({", ".join(map(literal_sql, RAW_TABLES))})
                 THEN 'unknown_table'
             WHEN fields IS NULL THEN 'malformed'
             WHEN {_case_by_table_sql(has_bad_value)} THEN 'bad_value'
             ELSE '{LANDED}'
        END
    """


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each payload, adding ``outcome``, ``record_id`` and one typed column per raw field.

    The outcome is the first match among ``unknown_table``, ``malformed`` (the payload is not a
    single JSON object), ``bad_value`` (a field cannot be cast to its declared type) and ``landed``.
    Values may be quoted or unquoted. Missing fields are null and undeclared fields are ignored.
    """
    fields = parse_payload_struct(quote_fractional_numbers("payload"), _FIELD_TYPES)
    record_id = _case_by_table_sql(
        {table.name: table.key for table in RAW_TABLES.values()}
    )
    return (
        messages_df.withColumn("fields", fields)
        .selectExpr("*", *(_cast_field_sql(*field) for field in _FIELD_TYPES.items()))
        .selectExpr("* EXCEPT (fields)", f"{_outcome_sql()} AS outcome")
        .selectExpr("*", f"if(outcome = '{LANDED}', {record_id}, NULL) AS record_id")
    )
