"""Passage-based toxicity scoring for documents.

A :class:`Lexicon` assigns log-odds to each word, and a linear scan finds every maximal-scoring
segment. Longer texts are more likely to score highly by chance, so segments are tested against the
extreme-value distribution of Karlin and Altschul (1990): ``n`` non-toxic words contain on average
``rate * n * exp(-decay * s)`` segments scoring above ``s``. The surprisal (negative log p-value) of
the significant passages is summed, and logistic calibration converts the sum to a probability.
Unlike a document-level average, this detects a single abusive paragraph in a book.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from fareloom.llm.arrays import flatten_bytes
from fareloom.llm.columns import pack_row, unpack_row, text_or_empty
from fareloom.llm.lexicon import NUM_FOLDS, Lexicon, count_tokens, lower_case_words
from fareloom.llm.segments import Segment, maximal_segments
from fareloom.llm.words import shingle_hashes, split_words
from fareloom.llm.workers import add_computed_columns
from fareloom.operators.rows import top_n_per_key
from fareloom.storage import materialize, release, replace_materialized

# Maximum p-value for a significant passage, relative to non-toxic text of the same length.
SIGNIFICANCE_LEVEL = 0.05

_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class NullDistribution:
    """Per-word segment rate and exponential decay of segment scores in non-toxic text."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log p-value of the segment's score in ``n_words`` non-toxic words."""
        log_expected = (
            log(self.rate * col("n_words")) - self.decay * segment["log_odds"]
        )
        exact_surprisal = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact_surprisal)

    def passages(self) -> Column:
        """Return the significant ``segments``, each with an added ``surprise`` field."""
        scored = transform(
            "segments", lambda s: s.withField("surprise", self.surprise(s))
        )
        return F.filter(
            scored, lambda passage: passage["surprise"] >= -math.log(SIGNIFICANCE_LEVEL)
        )

    def evidence(self) -> Column:
        """Return ``log1p`` of the total passage surprisal, falling back to the top segment's."""
        total_surprisal = aggregate(
            self.passages(), lit(0.0), lambda acc, p: acc + p["surprise"]
        )
        max_surprisal = array_max(
            transform("segments", lambda segment: self.surprise(segment))
        )
        return log1p(greatest(total_surprisal, max_surprisal))


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model returned by :func:`fit_toxicity`."""

    lexicon: Lexicon
    null_law: NullDistribution
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` code point offsets, ``log_odds`` and ``surprise``.
    Null or empty text has no passages and scores the same as any text with no toxic words.
    Rows are scored independently on their text, without a shuffle, so IDs and duplicates have no
    effect. Long texts are not truncated. Other columns pass through, and empty input returns an
    empty DataFrame.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    segmented = add_computed_columns(
        pack_row(docs, text=text_or_empty()),
        lambda texts: _find_segments(lexicon.value, texts),
        _SEGMENTS_SCHEMA,
    )
    logit = model.intercept + model.slope * model.null_law.evidence()
    return unpack_row(
        segmented,
        {"score": 1 / (1 + exp(-logit)), "passages": model.null_law.passages()},
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_tokens: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_labelled`` labels are sampled by ID hash, and the lexicon has at most
    ``max_tokens`` entries; these limits bound the size of all broadcasts. Null IDs and labels are
    ignored, and conflicting labels resolve to 1. If either class is missing, the model is
    uninformative and every score is at most 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels, max_labelled))
    counts = count_tokens(examples, max_tokens)

    # Calibrate on out-of-fold scores, so no example is scored by a lexicon trained on it.
    lexicons = docs.sparkSession.sparkContext.broadcast(
        list(map(counts.lexicon, range(NUM_FOLDS)))
    )
    segmented = add_computed_columns(
        examples,
        lambda rows: _find_segments_by_fold(lexicons.value, rows),
        _SEGMENTS_SCHEMA,
        struct("text", "fold"),
    )
    segmented = replace_materialized(
        examples, segmented.select("toxic", "n_words", "segments")
    )
    null_dist = _fit_null_distribution(segmented.filter("toxic = 0"))
    bins = segmented.groupBy(F.round(null_dist.evidence(), 2)).agg(
        count("*"), F.sum("toxic")
    )
    coefficients = _fit_logistic_regression(
        *np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    release(segmented)
    return ToxicityModel(counts.lexicon(), null_dist, *coefficients)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled texts, deduplicate by minimum shingle hash and label, and assign folds."""
    sampled_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = docs.select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    hashed = add_computed_columns(labelled, _min_shingle_hashes, "family long")
    deduplicated = top_n_per_key(
        hashed, ["family", "toxic"], ["doc_id", "text"], 1, "copy"
    )
    return deduplicated.selectExpr(
        "text", "toxic", f"int(family % {NUM_FOLDS}) AS fold"
    )


def _min_shingle_hashes(texts: pa.Array) -> list[list[int]]:
    min_hashes = (
        min((int(hashes.min()) for hashes in shingle_hashes(text, 5)), default=0)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [[value >> 1 for value in min_hashes]]


def _find_segments(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[np.ndarray, list[list[Segment]]]:
    """Return each text's word count and maximal-scoring segments, with code point offsets."""
    words = lower_case_words(texts)
    weights = lexicon.weigh(words.values)
    candidate_rows = np.unique(words.text_of(np.flatnonzero(weights > 0)))

    # Lowercasing can change a character's bytes, so compute offsets from the original texts.
    original_texts = texts.take(candidate_rows)
    spans, (data, offsets) = split_words(
        original_texts, wide_punctuation=True
    ), flatten_bytes(original_texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    starts, ends, text_starts = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (spans.starts, spans.ends, offsets)
    )
    segments: list[list[Segment]] = [[] for _ in range(len(texts))]
    for row, first_word, text_start in zip(candidate_rows, spans.bounds, text_starts):
        segments[row] = [
            Segment(
                starts[first_word + start] - text_start,
                ends[first_word + end - 1] - text_start,
                score,
            )
            for start, end, score in maximal_segments(
                weights[slice(*words.bounds[row : row + 2])]
            )
        ]
    return np.diff(words.bounds), segments


def _find_segments_by_fold(
    lexicons: list[Lexicon], rows: pa.StructArray
) -> tuple[list, list]:
    """Apply :func:`_find_segments` using the lexicon for each row's fold."""
    folds, results = rows.field("fold").to_numpy(), {}
    for fold in np.unique(folds):
        indices = np.flatnonzero(folds == fold)
        results.update(
            zip(
                indices,
                zip(*_find_segments(lexicons[fold], rows.field("text").take(indices))),
            )
        )
    return tuple(zip(*(results[row] for row in range(len(rows)))))


def _fit_null_distribution(non_toxic_docs: DataFrame) -> NullDistribution:
    """Fit Poisson arrivals with exponential scores by maximum likelihood with add-one smoothing."""
    num_words, num_segments, total_log_odds = non_toxic_docs.selectExpr(
        "nvl(sum(n_words), 0)",
        "nvl(sum(size(segments)), 0)",
        "nvl(sum(aggregate(segments, 0D, (total, segment) -> total + segment.log_odds)), 0)",
    ).first()
    return NullDistribution(
        (num_segments + 1) / (num_words + 1),
        round((num_segments + 1) / (total_log_odds + 1), 9),
    )


def _fit_logistic_regression(
    evidence: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression on binned evidence and return its intercept and slope."""
    if toxic_counts.sum() == counts.sum():
        return 0.0, 0.0
    features = np.stack([np.ones_like(evidence), evidence], 1)
    weights = np.zeros(2)
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (toxic_counts - counts * probs) - _RIDGE_PENALTY * weights
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
