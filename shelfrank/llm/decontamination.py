"""Detect benchmark contamination by winnowing (Schleimer et al., 2003), in pure Spark SQL.

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. Identical
windows select the same k-gram, so joining document and benchmark fingerprints cannot miss a shared
window. Each candidate match is then extended to its enclosing windows and verified word for word.

A word is a sequence of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    select_keyed_texts,
    null_to_empty,
    store,
    exclude_documents,
)

WINDOW = 10
# Broadcast the benchmark windows up to this total size to avoid shuffling the documents.
MAX_BROADCAST_BYTES = 64 << 20

# A fingerprint's low bits hold its k-gram's position, so the minimum also carries its position.
_PLACE_BITS = 31
_ROW_BYTES = 64
_WINDOWS_AT_ONCE = 6
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Check every document against all windows of a benchmark table (``item_id, text``).

    An item shorter than ``window`` words is a single window. Returns ``doc_id, n_words, n_hit``,
    the word ``spans`` (``start``, exclusive ``end``) covered by matching windows, and the sorted
    ``item_ids`` of those windows, as strings.

    Texts are not truncated, and a null text has no words. An item with a null id still matches but
    is not listed, and duplicate items count once. Duplicate documents each get a row, and null
    document ids are preserved. Other columns are ignored. An empty benchmark matches nothing, and
    an empty ``docs`` returns no rows.
    """
    texts = select_keyed_texts(docs)
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matches = (
        _find_window_matches(texts, benchmark, window)
        .groupBy("key")
        .agg(
            _sorted_union(positions).alias("places"),
            _sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    matches = matches.select(
        "key",
        F.size("places").alias("n_hit"),
        _positions_to_spans("places"),
        "item_ids",
    )
    word_counts = texts.select(
        "key", F.size(_tokenize(F.col("text"))).cast("bigint").alias("n_words")
    )
    return word_counts.join(store(matches), "key", "left").select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, keeping all columns."""
    matches = _find_window_matches(select_keyed_texts(docs), benchmark, window)
    return exclude_documents(docs, matches.select("key").distinct())


def winnow(df: DataFrame, window: int) -> DataFrame:
    """Emit a row per ``fingerprint`` of ``words``, at least one in every ``window`` words.

    A few windows at a time are unrolled into scalar columns. Spark generates code for those,
    whereas it would interpret a higher-order function over the array at twenty times the cost.
    """
    k = (window + 1) // 2
    num_kgrams = window - k + 1
    last_start = F.size("words") - window
    offset = F.col("at")
    word_cols = [f"word_{n}" for n in range(_WINDOWS_AT_ONCE + window - 1)]
    kgram_cols = [f"gram_{n}" for n in range(_WINDOWS_AT_ONCE + num_kgrams - 1)]
    min_cols = [f"least_{n}" for n in range(_WINDOWS_AT_ONCE)]

    def hash_kgram(n: int) -> Column:
        return F.shiftleft(F.xxhash64(*word_cols[n : n + k]), _PLACE_BITS).bitwiseOR(
            offset + n
        )

    def get_window_min(n: int) -> Column:
        return (
            F.least(*kgram_cols[n : n + num_kgrams])
            if num_kgrams > 1
            else F.col(kgram_cols[n])
        )

    def select_if_new(n: int) -> Column:
        is_new = (offset + n <= last_start) & (
            F.col(min_cols[n]) != F.col(min_cols[n - 1])
        )
        return F.when(is_new, F.col(min_cols[n])) if n else F.col(min_cols[n])

    batch_offsets = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_AT_ONCE))
    )
    fingerprint = F.explode(
        F.array(*map(select_if_new, range(_WINDOWS_AT_ONCE)))
    ).alias("fingerprint")
    return (
        df.withColumn("at", F.explode(batch_offsets))
        .withColumns(
            {
                name: F.xxhash64(F.get("words", offset + n))
                for n, name in enumerate(word_cols)
            }
        )
        .withColumns({name: hash_kgram(n) for n, name in enumerate(kgram_cols)})
        .withColumns({name: get_window_min(n) for n, name in enumerate(min_cols)})
        .select(*df.columns, fingerprint)
        .dropna(subset="fingerprint")
    )


def _tokenize(text: Column) -> Column:
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _unpack_fingerprint(fingerprint: Column) -> tuple[Column, Column]:
    position = fingerprint.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
    return F.shiftright(fingerprint, _PLACE_BITS).alias("hash"), position


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``key, start, length, item_ids`` for every occurrence of a benchmark window."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = store(_build_benchmark_windows(benchmark, window))
    is_short = F.col("length") < window
    item_ids_bytes = F.octet_length(F.array_join("item_ids", "")) + 16 * F.size(
        "item_ids"
    )
    min_short_length, estimated_bytes = windows.agg(
        F.min(F.when(is_short, F.col("length"))),
        F.zeroifnull(F.sum(F.octet_length("phrase") + item_ids_bytes + _ROW_BYTES)),
    ).first()
    maybe_broadcast = (
        F.broadcast if estimated_bytes <= MAX_BROADCAST_BYTES else (lambda df: df)
    )
    # Short items need denser fingerprints; match them separately so full windows avoid that cost.
    tiers = {window: ~is_short} | (
        {min_short_length: is_short} if min_short_length else {}
    )
    tier_matches = (
        _matches(texts, windows.where(condition), min_length, window, maybe_broadcast)
        for min_length, condition in tiers.items()
    )
    return reduce(DataFrame.union, tier_matches)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``phrase`` with its ``length`` in words and ``item_ids``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize(null_to_empty("text"))
    )
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias(
        "start"
    )
    phrase = F.array_join(F.slice("words", F.col("start"), length), " ").alias("phrase")
    return (
        items.where(length > 0)
        .select("item_id", "words", starts)
        .groupBy(phrase, length.alias("length"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _matches(
    texts: DataFrame,
    windows: DataFrame,
    min_length: int,
    max_length: int,
    side: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find occurrences of windows that are ``min_length`` to ``max_length`` words long.

    A hash match is extended once per distinct k-gram offset and window length, not once per
    window, so a phrase shared by many items and documents does not cause a join explosion.
    """
    kgram_hash, position = _unpack_fingerprint(F.col("fingerprint"))
    prefix = F.slice(F.split("phrase", " "), 1, min_length).alias("words")
    index = winnow(windows.select("length", prefix), min_length)
    index = store(
        index.select(kgram_hash, position.alias("offset"), "length").distinct()
    )

    lookback = F.least(position, F.lit(min_length // 2))
    context = F.slice("words", position - lookback + 1, lookback + max_length).alias(
        "nearby"
    )
    fingerprints = winnow(
        texts.select("key", _tokenize(F.col("text"))), min_length
    ).select(
        "key", kgram_hash, position.alias("place"), lookback.alias("before"), context
    )
    candidate_words = F.slice(
        "nearby", F.col("before") - F.col("offset") + 1, F.col("length")
    )
    candidates = fingerprints.join(side(index), "hash").select(
        "key",
        (F.col("place") - F.col("offset")).alias("start"),
        F.when(
            F.col("offset") <= F.col("before"), F.array_join(candidate_words, " ")
        ).alias("phrase"),
    )
    return candidates.join(side(windows), "phrase").select(
        "key", "start", "length", "item_ids"
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(column: str) -> Column:
    """Merge sorted positions into contiguous spans with exclusive ends."""
    positions = F.col(column)
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    ).alias("spans")
