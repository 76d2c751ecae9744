"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs in at most one bit. Replacing that bit with a wildcard makes the two segments equal,
so an equi-join on all single-wildcard variants finds every match, and a bit count verifies it.
Segments are longer than with the usual ``k + 1`` split, so buckets have far fewer false positives.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, from_json, lit

from fareloom.llm.columns import document_key, pack_row, unpack_row
from fareloom.llm.words import shingle_hashes
from fareloom.llm.workers import add_computed_columns, repartition_for_compute
from fareloom.operators.graphs import connected_components
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import top_n_per_key
from fareloom.storage import materialize, release

FINGERPRINT_BITS = 64
# Maximum number of distinct fingerprints per segment value to compare pairwise.
BUCKET_LIMIT = 512

_FIRST_DOC_SQL = "min_by(doc, struct(doc.doc_id IS NULL, doc))"


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of :func:`shingle_hashes`."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Fingerprints match within Hamming distance ``max_distance``; identical ones are a single node.
    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are kept.
    Rows with a null id are clustered too, but ``component_id`` is null only if all its ids are.
    Long texts are not truncated. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints, members = _cluster_fingerprints(docs, shingle_words, max_distance)
    clusters = join_lookup(
        members.drop("doc"), _select_representatives(members), ["component"]
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"]).select(
        "doc.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the lowest id in each :func:`group_near_duplicates` cluster.

    Ties on id are broken by a hash of the text, and duplicate rows are reduced to one. All columns
    are preserved regardless of name, and the texts are shuffled only once.
    """
    fingerprints, members = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = materialize(
        _select_representatives(members).selectExpr("keeper AS doc")
    )
    release(fingerprints, members)
    # Materialized keys have nullable fields. An implicit cast in the join would add a shuffle.
    keyed = pack_row(
        docs, doc=document_key().cast(representatives.schema["doc"].dataType)
    )
    return unpack_row(
        top_n_per_key(keyed, ["doc"], ["doc"], 1, "copy").join(representatives, "doc"),
        {},
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    """Select the lowest-id document of each ``component`` as its representative (``keeper``)."""
    return members.groupBy("component").agg(expr(_FIRST_DOC_SQL).alias("keeper"))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints, and each fingerprint's first ``doc`` and ``component``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    keyed = docs.select(document_key().alias("doc"), "text")
    fingerprints = materialize(
        add_computed_columns(keyed, compute_fingerprints, "fingerprint long").drop(
            "text"
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(expr(_FIRST_DOC_SQL).alias("doc"))
    )
    edges = materialize(find_similar_fingerprints(nodes, max_distance))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        nodes.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    release(nodes, edges)
    return fingerprints, members


def find_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all pairs ``a < b`` of ``fingerprint`` values within ``max_distance`` bits.

    Input values must be distinct. To handle skew, fingerprints in buckets over ``bucket_limit`` are
    excluded from the index and matched by probing every value within the distance instead. Probing
    misses no pairs, and its cost per fingerprint is independent of bucket size.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("The bit distance must be from 0 to 3.")
    fingerprints = distinct_fingerprints.select("fingerprint")
    boundaries = [
        FINGERPRINT_BITS * n // (max_distance // 2 + 1)
        for n in range(max_distance // 2 + 2)
    ]
    segments = [range(start, end) for start, end in pairwise(boundaries)]

    exact_signatures = _signatures(
        fingerprints, [(segment, None) for segment in segments]
    )
    skewed_buckets = (
        exact_signatures.groupBy("variant", "value")
        .count()
        .filter(col("count") > bucket_limit)
    )
    skewed = materialize(
        join_lookup(exact_signatures, skewed_buckets, ["variant", "value"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    indexed = repartition_for_compute(fingerprints, "fingerprint").join(
        skewed, "fingerprint", "left_anti"
    )
    pairs = _find_pairs_by_variants(indexed, segments).union(
        _find_pairs_by_probing(skewed, fingerprints, max_distance)
    )
    return (
        pairs.filter(expr("bit_count(a ^ b)").between(1, max_distance))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _mask(bits) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _signatures(
    fingerprints: DataFrame, variants: list[tuple[range, int | None]]
) -> DataFrame:
    """Emit a row per variant with the masked segment (``value``) and wildcard bit (``hidden``)."""
    structs_sql = ", ".join(
        f"struct({variant_id} AS variant,"
        f" fingerprint & {_mask(bit for bit in segment if bit != wildcard)}L AS value,"
        f" {'tinyint(NULL)' if wildcard is None else f'getbit(fingerprint, {wildcard})'} AS hidden)"
        for variant_id, (segment, wildcard) in enumerate(variants)
    )
    return fingerprints.selectExpr("fingerprint", f"inline(array({structs_sql}))")


def _find_pairs_by_variants(
    fingerprints: DataFrame, segments: list[range]
) -> DataFrame:
    """Return candidate pairs with a segment that differs in at most one bit.

    Signatures whose wildcard bit is 0 join only those whose wildcard bit is 1. Equal segments thus
    match once, on the variant without a wildcard, rather than once per variant.
    """
    variants = [
        (segment, wildcard) for segment in segments for wildcard in (None, *segment)
    ]
    index = _signatures(fingerprints, variants)
    zeros = index.filter("hidden IS DISTINCT FROM 1").withColumnRenamed(
        "fingerprint", "a"
    )
    ones = index.filter("hidden IS DISTINCT FROM 0").withColumnRenamed(
        "fingerprint", "b"
    )
    # Force a sort-merge join: the planner greatly underestimates the size of the exploded index.
    return zeros.join(ones.hint("merge"), ["variant", "value"]).select("a", "b")


def _find_pairs_by_probing(
    probes: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    flip_masks = [
        _mask(bits)
        for n in range(max_distance)
        for bits in combinations(range(FINGERPRINT_BITS), n + 1)
    ]
    flip_mask = explode(from_json(lit(str(flip_masks)), "array<long>"))
    neighbours = (
        repartition_for_compute(probes, "fingerprint")
        .select("fingerprint", flip_mask.alias("flip"))
        .selectExpr("fingerprint AS a", "fingerprint ^ flip AS b")
    )
    return neighbours.join(fingerprints.toDF("b"), "b", "left_semi").select("a", "b")
