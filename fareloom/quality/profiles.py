"""Profile raw source data for completeness and schema drift, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, max_by, posexplode

from fareloom.functions.payloads import parse_payload_map
from fareloom.functions.text import trimmed_sql
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.sources.feed import deduplicate_messages
from fareloom.sources.schemas import FEED, RAW_TABLES, SourceTable


def _profile_completeness(rows: DataFrame, table: SourceTable) -> DataFrame:
    def build_counts_sql(column: str, data_type: str) -> str:
        blank_count_sql = (
            f"count_if({trimmed_sql(column)} = '')" if data_type == "string" else "0L"
        )
        return f"'{column}', '{data_type}', count(1), count_if({column} IS NULL), {blank_count_sql}"

    stack_args = ", ".join(
        build_counts_sql(*column) for column in table.columns.items()
    )
    output_columns = "column_name, data_type, row_count, null_count, blank_count"
    return rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(table.columns)}, {stack_args}) AS ({output_columns})",
    )


def read_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Read the six raw tables with their declared schemas and count nulls and blanks per column."""
    tables = resolve_relations(spark, source)
    return union_all(
        _profile_completeness(tables[name], table) for name, table in RAW_TABLES.items()
    )


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each top-level feed field, whether the schema declares it and when it was seen.

    If a payload has duplicate fields, the last value is used, as it is when the message is landed.
    """
    messages_df = deduplicate_messages(resolve_relations(spark, source)[FEED.name])
    fields_df = messages_df.select(
        "message_id",
        "source_table",
        "emitted_at",
        posexplode(parse_payload_map("payload")).alias(
            "position", "field_name", "value"
        ),
    )
    deduplicated_df = fields_df.groupBy(
        "message_id", "source_table", "emitted_at", "field_name"
    ).agg(max_by(isnull("value"), "position").alias("is_null"))
    is_declared_sql = " OR ".join(
        f"(source_table = '{table.name}' AND field_name IN {tuple(table.columns)})"
        for table in RAW_TABLES.values()
    )
    return deduplicated_df.groupBy("source_table", "field_name").agg(
        expr(is_declared_sql).alias("declared"),
        count("*").alias("messages"),
        count_if("is_null").alias("null_messages"),
        F.min("emitted_at").alias("first_seen"),
        F.max("emitted_at").alias("last_seen"),
    )
