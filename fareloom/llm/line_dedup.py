"""Deduplicate runs of lines across a corpus using only DataFrame operations.

Every line that occurs more than once is assigned an id. Unique lines cannot be part of a duplicate
run, so they only delimit sequences of ids. A suffix array over those sequences finds the maximal
repeated runs. Document text is shuffled only once, in the final join with the runs to remove.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
)

from fareloom.llm.columns import (
    covered_length,
    document_key,
    pack_row,
    unpack_row,
    text_or_empty,
)
from fareloom.llm.suffix_array import find_repeated_runs
from fareloom.operators.joins import join_lookup
from fareloom.session import prompt_shuffle_cleanup
from fareloom.storage import materialize, release

# Keep the lines between removed runs. Maximal runs sorted by start are also sorted by end.
# The outer transform binds the split lines once. Otherwise Spark would inline the column's
# definition into a filter on it and split the whole text again for every retained line.
_DEDUPLICATED_TEXT_SQL = r"""
    transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(runs.end, 0),
        array_append(runs.start, size(lines)),
        (start, end) -> if(start < end, transform(sequence(start, end - 1), n -> lines[n]), array())
    )), '\n'))[0]
"""
_NEWLINE_COUNT_SQL = (
    r"octet_length(row.text) - octet_length(replace(row.text, '\n', ''))"
)


def drop_repeated_lines(
    docs_df: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove runs of lines from ``text`` that also start earlier in the corpus.

    A run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters, so a lone
    brace or blank line is kept unless it is part of a longer duplicate. Lines are split on line
    feeds, and are compared and measured after trimming spaces, tabs and carriage returns. Runs
    never span documents and are detected on the original input. Adds ``n_lines``, ``n_removed``
    and ``removed_runs`` (zero-based line ranges, which may overlap).

    Corpus order is by ``doc_id``, then line number. Null ids sort first, and texts that share an
    id are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Null and empty texts have no lines, and null text stays null. Texts and runs may have
    any length. Other columns pass through, and empty input produces empty output.
    """
    with prompt_shuffle_cleanup(docs_df.sparkSession):
        removals_df = _find_duplicate_runs(docs_df, min_lines, min_chars)
    joined_df = (
        pack_row(docs_df, doc=document_key())
        .join(removals_df, "doc", "left")
        .withColumn("runs", coalesce("runs", array()))
    )
    return unpack_row(
        joined_df,
        {
            "text": expr(f"if(size(runs) = 0, row.text, {_DEDUPLICATED_TEXT_SQL})"),
            "n_lines": expr(f"if(row.text != '', {_NEWLINE_COUNT_SQL} + 1L, 0L)"),
            "n_removed": covered_length("runs"),
            "removed_runs": col("runs"),
        },
    )


def _find_duplicate_runs(
    docs_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the sorted ``runs`` to remove from each affected ``doc``."""
    sequences_df = _line_sequences(docs_df)
    duplicates_df = find_repeated_runs(sequences_df)
    starts_df = sequences_df.selectExpr(
        "position AS start", "doc", "line", "through - chars AS before"
    )
    ends_df = sequences_df.selectExpr("position + 1 AS end", "through")
    removals_df = materialize(
        duplicates_df.filter(col("end") - col("start") >= min_lines)
        .join(ends_df, "end")
        .join(starts_df, "start")
        .filter(col("through") - col("before") >= min_chars)
        .selectExpr(
            "doc", "struct(line AS start, int(line + end - start) AS end) AS run"
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )
    release(sequences_df, duplicates_df)
    return removals_df


def _line_sequences(docs_df: DataFrame) -> DataFrame:
    """Return the non-unique lines, numbered in corpus order, with running character counts."""
    trimmed_content = btrim("content", lit(" \t\r"))
    lines_df = materialize(
        docs_df.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .filter("text != ''")
        .select("doc", posexplode(split("text", "\n")).alias("line", "content"))
        .withColumn("content", trimmed_content)
        .selectExpr(
            "doc",
            "line",
            "length(content) AS chars",
            "unhex(left(sha2(content, 256), 32)) digest",
        )
    )
    line_ids_df = materialize(
        lines_df.groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest", monotonically_increasing_id().alias("symbol"))
    )
    # Gaps and islands: positions skip unique lines, so position minus line identifies a sequence.
    running_window = Window.partitionBy("doc", col("position") - col("line")).orderBy(
        "line"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequences_df = materialize(
        join_lookup(lines_df, line_ids_df, ["digest"], "inner")
        .drop("digest")
        .distinct()
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "line")
        .withColumn("position", monotonically_increasing_id())
        .withColumns(
            {
                "end": F.max("position").over(full_window) + 1,
                "through": F.sum("chars").over(running_window),
            }
        )
    )
    release(lines_df, line_ids_df)
    return sequences_df
