"""Estimate the log-odds that a word comes from toxic rather than clean text.

Per-class token frequencies are smoothed with a Dirichlet prior. Tokens are counted once per
document, so the topic of a single toxic document is not mistaken for abuse. Rare words fall back
to the log-odds of their stem. All remaining words share a slightly negative background weight,
which makes a passage's score decay over clean text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, when

from fareloom.llm.arrays import bounded_slices, distinct_pairs
from fareloom.llm.words import Words, split_words
from fareloom.llm.workers import configure_executors
from fareloom.storage import materialize, release

NUM_FOLDS = 5
STEM_CHARACTERS = 4
# Pseudo-count per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Minimum likelihood-ratio statistic (p = 0.0001) and effect size for a token to get its own weight.
MIN_STATISTIC = 15.0
MIN_LOG_ODDS = 1.5
MAX_BACKGROUND = -0.01

_CELL_COLUMNS = [f"cell_{i}" for i in range(2 * NUM_FOLDS)]
# Sentinel token for the total over all words; no real word or stem is empty.
_TOTAL_TOKEN = ""


def lower_case_words(texts: pa.Array) -> Words:
    """Lowercase and tokenize texts for lexicon scoring."""
    return split_words(pc.utf8_lower(texts), wide_punctuation=True)


def _stems(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS), "*", ""
    )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights for words and stems. Stems are stored as ``stem*``."""

    tokens: pa.Array
    log_odds: pa.Array
    background: float

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-odds, falling back to its stem and then the background weight."""
        encoded = words.dictionary_encode()
        forms = (encoded.dictionary, _stems(encoded.dictionary))
        token_ids = pc.coalesce(*(pc.index_in(form, self.tokens) for form in forms))
        return (
            self.log_odds.take(token_ids)
            .fill_null(self.background)
            .take(encoded.indices)
            .to_numpy()
        )


@dataclass(frozen=True)
class TokenCounts:
    """``counts[token, fold, toxic]`` for discriminative tokens, and ``totals`` over all words."""

    tokens: pa.Array
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, holdout_fold: int | None = None) -> Lexicon:
        """Fit a lexicon on all folds, excluding ``holdout_fold`` if given."""
        folds = [fold for fold in range(NUM_FOLDS) if fold != holdout_fold]
        counts = self.counts[:, folds].sum(1)
        totals = np.maximum(self.totals[folds].sum(0), 1)
        class_priors = totals / totals.sum()
        log_p_clean, log_p_toxic = np.log(
            (counts + PRIOR_COUNT * class_priors) / totals
        ).T
        log_odds = log_p_toxic - log_p_clean

        expected = np.maximum(counts.sum(1, keepdims=True), 1) * class_priors
        g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
        is_selected = (g_statistic >= MIN_STATISTIC) & (abs(log_odds) >= MIN_LOG_ODDS)

        is_stem = pc.ends_with(self.tokens, "*").to_numpy(zero_copy_only=False)
        background_counts = totals - counts[is_selected & ~is_stem].sum(0)
        clean_background, toxic_background = np.log(
            (background_counts + PRIOR_COUNT * class_priors) / totals
        )
        background = min(float(toxic_background - clean_background), MAX_BACKGROUND)
        return Lexicon(
            self.tokens.filter(is_selected), pa.array(log_odds[is_selected]), background
        )


def count_tokens(examples_df: DataFrame, max_tokens: int) -> TokenCounts:
    """Count words and stems in ``text, fold, toxic`` rows and keep the most discriminative."""
    configure_executors(examples_df.sparkSession)
    counts_df = materialize(
        examples_df.selectExpr("text", "2 * fold + toxic AS cell")
        .mapInArrow(
            _count_batches,
            ", ".join(["token string", *(f"{c} long" for c in _CELL_COLUMNS)]),
        )
        .groupBy("token")
        .agg(*(F.sum(cell).alias(cell) for cell in _CELL_COLUMNS))
    )
    totals = _as_matrix(counts_df.filter(col("token") == _TOTAL_TOKEN).toArrow()).sum(0)

    class_sizes = np.maximum(totals.sum(0), 1)
    class_counts = [expr(" + ".join(_CELL_COLUMNS[label::2])) for label in (0, 1)]
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (sum(class_counts) * float(prior)))
        for count, prior in zip(class_counts, class_sizes / class_sizes.sum())
    )
    # Halve the threshold to include tokens that are significant only when a fold is held out.
    candidates_df = counts_df.filter(
        when(col("token") != _TOTAL_TOKEN, g_statistic) >= MIN_STATISTIC / 2
    )
    top_tokens = (
        candidates_df.orderBy(g_statistic.desc(), "token").limit(max_tokens).toArrow()
    )
    release(counts_df)
    return TokenCounts(
        top_tokens["token"].combine_chunks(), _as_matrix(top_tokens), totals
    )


def _as_matrix(counts: pa.Table) -> np.ndarray:
    return np.stack([counts[cell].to_numpy() for cell in _CELL_COLUMNS], 1).reshape(
        -1, NUM_FOLDS, 2
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in bounded_slices(batch["text"]):
            words = lower_case_words(texts)
            cells = batch["cell"].slice(start, len(texts)).to_numpy()
            encoded = words.values.dictionary_encode()
            stems = _stems(encoded.dictionary).dictionary_encode().take(encoded.indices)
            counts = [
                _document_frequencies(tokens, words.bounds, cells)
                for tokens in (encoded, stems)
            ]
            tokens = pa.concat_arrays(
                [encoded.dictionary, stems.dictionary, pa.array([_TOTAL_TOKEN])]
            )
            columns = np.hstack([*counts, counts[0].sum(1, keepdims=True)])
            yield pa.record_batch([tokens, *columns], ["token", *_CELL_COLUMNS])


def _document_frequencies(
    tokens: pa.DictionaryArray, offsets: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Count the documents containing each distinct token, per (fold, class) cell."""
    vocab_size = len(tokens.dictionary)
    rows = np.repeat(np.arange(len(cells)), np.diff(offsets))
    rows, token_ids = distinct_pairs(rows, tokens.indices.to_numpy())
    counts = np.bincount(
        cells[rows] * vocab_size + token_ids, minlength=len(_CELL_COLUMNS) * vocab_size
    )
    return counts.reshape(len(_CELL_COLUMNS), vocab_size)
