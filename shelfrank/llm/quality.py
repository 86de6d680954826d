"""Quality filtering with heuristic text metrics and per-language perplexity bands.

Two n-gram models are trained on the corpus itself. The word model gives noise unusually high
perplexity. The word-shape model gives lists, menus and all-caps text unusually low perplexity, even
when their vocabulary is as varied as prose. Repetition across documents does not make prose look
too predictable, so duplicates and shared passages are left to deduplication.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import find_runs
from shelfrank.llm.batches import (
    Batches,
    TokenizedTexts,
    as_bytes,
    lengths_to_bounds,
    iter_chunks,
    hash_pairs,
    factorize,
    reduce_sliding_windows,
    split_words,
    find_window_starts,
)
from shelfrank.llm.corpus import (
    KEY_DDL,
    select_keyed_texts,
    null_to_empty,
    store,
    exclude_documents,
)
from shelfrank.llm.folds import FAMILY_BIT, assign_folds
from shelfrank.llm.kneser_ney import ORDER, KneserNey
from shelfrank.llm.ngrams import Tokenize
from shelfrank.llm.word_classes import (
    COMMON_SHARE,
    SHAPES,
    fit_word_classes,
    word_tokens,
)
from shelfrank.sources.scratch import materialize_with_cleanup, scratch_scope

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

# A near-duplicate family is scored by the folds of one side, and perplexities are only comparable
# when computed from the same n-gram counts.
_BAND_KEY = ["lang", "side"]
_OF_SHAPES = {name: f"shape_{name}" for name in ("perplexity", "lower", "upper")}
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for rejecting low-quality documents.

    Attributes:
        min_words: minimum word count to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated phrases to pass the base rules.
        order: order of the n-gram models.
        common_share: per-language frequency below which the shape model replaces a word with its
            shape.
        fence: how far a band extends past the quartiles of log perplexity, in interquartile ranges.
        min_margin: minimum factor by which a band extends past the quartiles, so that a uniform
            corpus is not over-filtered.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = ORDER
    common_share: float = COMMON_SHARE
    fence: float = 3.0
    min_margin: float = 1.75


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules on the full text of every ``doc_id, text, lang`` row.

    Returns ``doc_id``, the metrics, ``base_failed``, ``kept``, and the word model's ``perplexity``
    with its inclusive ``lower`` and ``upper`` bounds. The shape model has the same three columns,
    prefixed with ``shape_``; a kept text lies within both bands. Only shape perplexity can be too
    low, so ``lower`` is 1. The metrics count words, word characters, symbols, duplicate non-blank
    lines, and words in repeated trigrams.

    Null text is treated as empty. Null and empty languages are grouped together, and a language
    whose texts all fail the base rules has no band. Duplicate texts and rows get identical results;
    each counts in the model, but a near-duplicate family counts once in the band. Null ids are
    preserved. Other columns are ignored, and empty input returns an empty result.
    """
    result_cols = ("base_failed", "kept", *_OF_SHAPES, *_OF_SHAPES.values())
    return _evaluate_rules(docs, rules).select("key.doc_id", *MEASURES, *result_cols)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return exclude_documents(docs, _evaluate_rules(docs, rules).where(~F.col("kept")))


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = select_keyed_texts(docs, null_to_empty("lang"))
    with scratch_scope(docs.sparkSession):
        word_classes = fit_word_classes(texts, rules.common_share)
    word_perplexities = _compute_perplexities(texts, word_tokens, rules.order, SHAPES)
    shape_perplexities = _compute_perplexities(texts, word_classes, rules.order)
    numeric_fields = (f"{name} bigint" for name in (*MEASURES, "family"))
    ddl = ", ".join([KEY_DDL, "lang string", *numeric_fields])
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = store(
        texts.mapInArrow(_compute_metrics, ddl)
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("side", F.col("family").bitwiseAND(FAMILY_BIT))
        .join(word_perplexities, "key")
        .join(shape_perplexities.withColumnsRenamed(_OF_SHAPES), "key")
    )
    passed = scored.where(~F.col("base_failed"))
    # No lower bound: a near-duplicate assigned to a different family gets very low word perplexity
    # through leakage, which does not indicate low quality.
    word_bands = _compute_perplexity_bands(passed, rules).withColumn(
        "lower", F.lit(1.0)
    )
    shape_bands = _compute_perplexity_bands(
        passed.withColumn("perplexity", F.col("shape_perplexity")), rules
    )
    bands = store(
        word_bands.join(shape_bands.withColumnsRenamed(_OF_SHAPES), _BAND_KEY)
    )
    passes_rules = (
        ~F.col("base_failed")
        & F.col("perplexity").between(F.col("lower"), F.col("upper"))
        & F.col("shape_perplexity").between(F.col("shape_lower"), F.col("shape_upper"))
    )
    return scored.join(bands, _BAND_KEY, "left").withColumn("kept", passes_rules)


def _compute_perplexities(
    texts: DataFrame, tokenize: Tokenize, order: int, shapes: int = 1
) -> DataFrame:
    """Compute perplexities under a model trained on the texts, then remove the model from disk."""
    score_fn = partial(KneserNey.own_perplexities, texts, tokenize, order, shapes)
    return materialize_with_cleanup(texts.sparkSession, score_fn)


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each band's ``lower, upper`` from the quartiles of a histogram with 0.1% bins.

    Each near-duplicate family counts once, at its mean log perplexity, so that heavily duplicated
    low-quality text cannot dominate the quartiles.
    """
    # Round to whole bins first so that the mean does not depend on summation order.
    mean_log_perplexity = F.round(F.avg(F.round(1000 * F.log("perplexity")))) / 1000
    families = scored.groupBy(*_BAND_KEY, "family").agg(
        mean_log_perplexity.alias("level")
    )
    histogram = families.groupBy(*_BAND_KEY, "level").count()
    q1, q3 = (
        F.percentile("level", quantile, F.col("count")) for quantile in (0.25, 0.75)
    )
    margin = F.greatest(rules.fence * (q3 - q1), F.log(F.lit(rules.min_margin)))
    return histogram.groupBy(*_BAND_KEY).agg(
        F.exp(q1 - margin).alias("lower"), F.exp(q3 + margin).alias("upper")
    )


def _compute_metrics(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        basic_metrics = np.array(
            [_compute_basic_metrics(text) for text in as_bytes(chunk["text"])], np.int64
        )
        numeric_cols = (
            np.diff(words.bounds),
            *basic_metrics.T,
            _count_repeated_words(words),
            assign_folds(words).families,
        )
        columns = [chunk["key"], chunk["lang"], *map(pa.array, numeric_cols)]
        yield pa.record_batch(columns, ["key", "lang", *MEASURES, "family"])


def _compute_basic_metrics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""

    def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return factorize(left.astype(np.int64) << 32 | right)[0]

    rows, starts = find_window_starts(words.bounds, REPEAT_WORDS)
    hashes = reduce_sliding_windows(
        words.codes.astype(np.uint64), REPEAT_WORDS, hash_pairs
    )[starts]
    candidates = _find_duplicate_candidates(hash_pairs(hashes, rows.view(np.uint64)))
    windows = starts[candidates, None] + np.arange(REPEAT_WORDS)
    ngram_ids = reduce(factorize_pairs, words.codes[windows].T, rows[candidates])
    covered = np.zeros(len(words.codes), bool)
    covered[windows[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return np.diff(lengths_to_bounds(covered)[words.bounds])


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes whose upper 32 bits are not unique.

    The index is packed into the lower 32 bits so that it can be recovered after sorting.
    """
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    _, run_lengths = find_runs(sorted_keys >> 32)
    return sorted_keys[np.repeat(run_lengths > 1, run_lengths)].astype(np.uint32)
