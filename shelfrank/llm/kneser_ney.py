"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained with Spark.

All n-grams are counted without pruning. The full count table would be many times the size of the
corpus, so only part of the model is materialized:

- An n-gram with a rare token in its context is *local*. It is partitioned by the last such token,
  which co-locates everything needed for its count and its context totals. These are recomputed at
  scoring time, in the same task that receives the matching query n-grams.
- An n-gram whose context is empty or contains only common tokens is *shared*. Shared n-grams are
  sharded by their last token, and their context totals are broadcast. This avoids the skew of
  sending every continuation of a frequent word to one task.

A large corpus is shuffled one part at a time, and each part's files are released before the next.
Contexts and n-grams are identified by 64-bit hashes.

A model memorizes its training data, especially noise and repeated passages. Words are therefore
split into separately counted folds (see ``folds``), and each word is scored by the opposite fold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import find_runs, to_list_array, to_values
from shelfrank.functions.hash_index import HashIndex
from shelfrank.functions.parcels import (
    RECORD_BLOCK_DDL,
    unpack_record_blocks,
    pack_matrix,
    pack_record_blocks,
    per_group,
    iter_record_chunks,
)
from shelfrank.llm.batches import Batches, lengths_to_bounds, hash_pairs, factorize
from shelfrank.llm.corpus import broadcast_model, store
from shelfrank.llm.folds import NUM_FOLDS, opposite
from shelfrank.llm.ngrams import (
    END,
    START,
    FoldGrams,
    Tokenize,
    map_ngrams,
    store_tokens,
    get_token_counts,
)
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import (
    IterationScope,
    materialize_with_cleanup,
    scratch_scope,
)

ORDER = 3
# Discounts for counts 1, 2 and 3+, used when the counts of counts give no usable estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Maximum number of n-grams or contexts in a single broadcast.
MAX_BROADCAST_ENTRIES = 4_000_000
# Target number of tokens per task, for both counting and scoring.
TASK_TOKENS = 500_000
# A corpus above this size is processed fold by fold, and a fold above it in several parts.
MAX_TOKENS_AT_ONCE = 8_000_000
MAX_PARTS = 3
# Up to this vocabulary size, n-grams repeat often enough that storing them all is cheaper.
SMALL_VOCABULARY = 4_096

# Approximate tokens per scoring chunk. Bounds memory, as scoring takes hundreds of bytes per token.
_PORTION_TOKENS = 50_000
_COUNTS, _ASKED = 0, -1
# Sentinel for context tokens that cannot match any shared n-gram.
_RARE = END - 1
_LOGS_DDL = "row bigint, log double"
_SHARD_DDL = f"{RECORD_BLOCK_DDL}, entries bigint, contexts array<array<bigint>>, spectra array<array<bigint>>"


class _PartitionLayout(NamedTuple):
    """Partitioning scheme that assigns n-grams to tasks.

    Attributes:
        common: the common tokens, or None if every token is treated as common.
        rounds: sets of folds that are counted and scored sequentially.
        parts: number of parts per fold, counted sequentially.
        copies: replica count for each shard of a fold. A shard's queries are split among replicas.
    """

    order: int
    common: np.ndarray | None
    rounds: list[list[int]]
    parts: int
    copies: np.ndarray

    @property
    def shards(self) -> int:
        return len(self.copies)

    @property
    def scoring_parts(self) -> int:
        """Number of parts per fold for scoring, which shuffles about 3x as much as counting."""
        return self.parts**2

    @property
    def adders(self) -> int:
        """Number of reducer tasks that sum the scores of a part."""
        return math.ceil(self.shards / self.parts)

    def is_rare(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the rare tokens in each n-gram's context."""
        return ~self._is_common(ngrams[:-1])

    def part_of(
        self, found: FoldGrams, part: int, parts: int
    ) -> tuple[FoldGrams, np.ndarray]:
        """Return a part's n-grams and an is-local mask. Shared n-grams are assigned round-robin."""
        part_by_code = _dealt(found.vocabulary, parts).astype(np.int8)
        part_by_code[self._is_common(found.vocabulary)] = -1
        part_ids = np.full(len(found.places), -1, np.int8)
        for lag in range(1, self.order):
            part_ids += (part_ids < 0) * (
                part_by_code.take(found.codes.take(found.places - lag)) + 1
            )
        in_part = part_ids == part
        in_part[np.flatnonzero(part_ids < 0)[part::parts]] = True
        return found.where(in_part), part_ids.compress(in_part) >= 0

    def buckets(self, ngrams: np.ndarray, parts: int) -> np.ndarray:
        """Assign each n-gram to one of a part's ``shards`` buckets, spreading shared ones evenly."""
        partition_keys = np.arange(ngrams.shape[1])
        for tokens, rare_mask in zip(ngrams, self.is_rare(ngrams), strict=False):
            partition_keys = np.where(rare_mask, tokens, partition_keys)
        return _dealt(partition_keys, parts * self.shards) % self.shards

    def _is_common(self, tokens: np.ndarray) -> np.ndarray:
        if self.common is None:
            return np.ones(tokens.shape, bool)
        # Prefiltering on the low 16 bits rejects nearly all rare tokens far faster than a lookup.
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.common & 0xFFFF] = True
        is_common = prefilter.take(tokens & 0xFFFF)
        indices = np.flatnonzero(is_common)
        is_common.put(
            indices, to_values(pc.is_in(tokens.take(indices), pa.array(self.common)))
        )
        return is_common


class _ModelStats(NamedTuple):
    """Global model statistics needed for scoring.

    Attributes:
        contexts: the output of ``_compute_context_totals`` for the shared n-grams.
        discounts: indexed by fold, n-gram length minus one, and count capped at 3.
        base: the base probability of a token after full backoff, indexed by shape.
    """

    contexts: HashIndex
    discounts: np.ndarray
    base: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney language model over the tokens produced by ``tokenize``.

    Attributes:
        texts: the training texts.
        tokens: the tokenized training texts, as materialized by ``store_tokens``.
        shards: the hashes and counts of the shared n-grams.
    """

    tokenize: Tokenize
    texts: DataFrame
    tokens: DataFrame
    layout: _PartitionLayout
    shards: DataFrame
    totals: _ModelStats

    @classmethod
    def fit(
        cls, texts: DataFrame, tokenize: Tokenize, order: int = ORDER, shapes: int = 1
    ) -> "KneserNey":
        """Fit on all ``key, text`` rows. A token's shape is its value modulo ``shapes``."""
        tokens = store_tokens(texts, tokenize, order)
        return cls._counted(
            tokenize, texts, tokens, *_plan_corpus_layout(tokens, order, shapes)
        )

    @classmethod
    def own_perplexities(
        cls, texts: DataFrame, tokenize: Tokenize, order: int = ORDER, shapes: int = 1
    ) -> DataFrame:
        """Fit and score the same texts, using less disk than ``fit`` followed by ``perplexities``.

        Scoring with a fold needs only its own counts, so they are deleted before counting the next.
        """
        tokens = store_tokens(texts, tokenize, order)
        layout, vocab_sizes = _plan_corpus_layout(tokens, order, shapes)

        def fit_and_score(*rounds: list[int]) -> DataFrame:
            model = cls._counted(
                tokenize, texts, tokens, layout._replace(rounds=[*rounds]), vocab_sizes
            )
            return model._logs(tokens)

        if len(layout.rounds) == 1 or vocab_sizes.sum() <= SMALL_VOCABULARY:
            return _compute_perplexity_by_key(tokens, fit_and_score(*layout.rounds))
        spark = texts.sparkSession
        sums = (
            materialize_with_cleanup(spark, partial(fit_and_score, folds), store)
            for folds in layout.rounds
        )
        return _compute_perplexity_by_key(tokens, reduce(DataFrame.union, sums))

    @classmethod
    def _counted(
        cls,
        tokenize: Tokenize,
        texts: DataFrame,
        tokens: DataFrame,
        layout: _PartitionLayout,
        known: np.ndarray,
    ) -> "KneserNey":
        """Build the model for the folds in ``layout.rounds``."""
        order = layout.order
        shapes = len(known)
        layouts = [layout]
        if known.sum() <= SMALL_VOCABULARY:
            layouts.insert(0, layouts[0]._replace(common=None))
        for layout in layouts:
            shards = _count_shards(tokens, layout)
            contexts = store(_sum_rows_by_key(shards, "contexts"))
            if contexts.count() <= MAX_BROADCAST_ENTRIES:
                break

        discount_table = np.tile((0, *FALLBACK_DISCOUNTS), (NUM_FOLDS * order, 1))
        for level, *counts_of_counts in _sum_rows_by_key(shards, "spectra").collect():
            discount_table[level, 1:] = discounts(counts_of_counts)
        # Split each shape's add-one smoothed share across the vocabulary plus one unknown token.
        base_probs = (known + 1) / (known.sum() + shapes) / (known.sum() + 1)
        table = np.array(
            [to_values(column) for column in contexts.toArrow().sort_by("key").columns]
        )
        totals = _ModelStats(
            HashIndex.of(table.astype(np.int64)),
            discount_table.reshape(NUM_FOLDS, order, -1),
            base_probs,
        )
        return cls(tokenize, texts, tokens, layout, shards, totals)

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Return ``key, perplexity`` per distinct key of ``key, text``, including the end token."""
        query_tokens = self.tokens
        if texts is not self.texts:
            query_tokens = store_tokens(texts, self.tokenize, self.layout.order)
        return _compute_perplexity_by_key(query_tokens, self._logs(query_tokens))

    def _logs(self, query_tokens: DataFrame) -> DataFrame:
        """Return ``row, log``: partial sums of the log probability of each tokenized text."""
        totals = broadcast_model(query_tokens.sparkSession, self.totals)
        rounds = self._broadcast_rounds()
        sums = (
            self._looked_up(query_tokens, totals, rounds)
            if rounds
            else self._shuffled(query_tokens, totals)
        )
        return reduce(DataFrame.union, sums)

    def _broadcast_rounds(self) -> list[list[int]]:
        """Split the folds into the fewest sets that each fit in a broadcast, or return ``[]``."""
        if self.layout.common is not None:
            return []
        entries = np.zeros(NUM_FOLDS, np.int64)
        for group, size in self.shards.select("group", "entries").collect():
            entries[group // self.layout.shards] += size
        for rounds in map(_split_folds, range(1, NUM_FOLDS + 1)):
            if all(entries[folds].sum() <= MAX_BROADCAST_ENTRIES for folds in rounds):
                return rounds
        return []

    def _shards_of(self, folds: list[int]) -> DataFrame:
        fold = F.floor(F.col("group") / self.layout.shards)
        return self.shards.where(fold.isin(folds)).select("group", "kind", "records")

    def _looked_up(
        self, query_tokens: DataFrame, totals: Broadcast, rounds: list[list[int]]
    ) -> Iterator[DataFrame]:
        for folds in rounds:
            counts = unpack_record_blocks(self._shards_of(folds).toArrow(), 2)
            counts = counts.take(np.argsort(counts[0]), axis=1)
            table = broadcast_model(query_tokens.sparkSession, HashIndex.of(counts))
            score = partial(_score_by_lookup, totals, table)
            query_folds = [*map(opposite, folds)]
            yield store(
                map_ngrams(
                    query_tokens, self.layout.order, _LOGS_DDL, (query_folds, score)
                )
            )
            table.destroy()

    def _shuffled(
        self, query_tokens: DataFrame, totals: Broadcast
    ) -> Iterator[DataFrame]:
        """Score by shuffling, accumulating across parts so each text has one row per round."""
        layout = self.layout
        for folds in layout.rounds:
            scope = IterationScope(query_tokens.sparkSession)
            sums = None
            for part in range(layout.scoring_parts):
                log_probs = self._scored_part(query_tokens, totals, folds, part)
                log_probs = log_probs if sums is None else log_probs.union(sums)
                is_last = part + 1 == layout.scoring_parts
                aggregate, ddl = (
                    (_reduce_log_probs, _LOGS_DDL)
                    if is_last
                    else (_combine_log_probs, RECORD_BLOCK_DDL)
                )
                with scope.step():
                    sums = store(per_group(log_probs, layout.adders, aggregate, ddl))
            yield sums

    def _scored_part(
        self, query_tokens: DataFrame, totals: Broadcast, folds: list[int], part: int
    ) -> DataFrame:
        """Return record blocks of row IDs and partial log probabilities for one part of the folds."""
        layout, order = self.layout, self.layout.order
        train_mapper = folds, partial(_partition_local_ngrams, layout, part)
        query_mapper = [*map(opposite, folds)], partial(
            _partition_query_ngrams, layout, part
        )
        if query_tokens is self.tokens:
            blocks = map_ngrams(
                query_tokens, order, RECORD_BLOCK_DDL, train_mapper, query_mapper
            )
        else:
            blocks = map_ngrams(self.tokens, order, RECORD_BLOCK_DDL, train_mapper)
            blocks = blocks.union(
                map_ngrams(query_tokens, order, RECORD_BLOCK_DDL, query_mapper)
            )
        blocks = per_group(
            blocks,
            len(folds) * layout.shards,
            partial(_score_local_ngrams, layout, totals),
        )
        shards = self._shards_of(folds).withColumn(
            "group", F.explode(_get_replica_groups(layout))
        )
        num_replicas = len(folds) * int(layout.copies.sum())
        return per_group(
            blocks.union(shards),
            num_replicas,
            partial(_score_shared_ngrams, layout, totals),
        )


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = (0, *counts_of_counts)
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _split_folds(count: int) -> list[list[int]]:
    return [folds.tolist() for folds in np.array_split(np.arange(NUM_FOLDS), count)]


def _compute_perplexity_by_key(query_tokens: DataFrame, logs: DataFrame) -> DataFrame:
    sums = logs.groupBy("row").agg(F.sum("log").alias("log"))
    perplexity = F.exp(-F.sum("log") / F.sum("tokens")).alias("perplexity")
    return (
        query_tokens.select(F.inline("texts"))
        .join(sums, "row")
        .groupBy("key")
        .agg(perplexity)
    )


def _plan_corpus_layout(
    tokens: DataFrame, order: int, shapes: int
) -> tuple[_PartitionLayout, np.ndarray]:
    """Return the partition layout for a tokenized corpus and its vocabulary size per shape."""
    with scratch_scope(tokens.sparkSession):
        counts = store(get_token_counts(tokens))
        vocab_sizes = np.zeros(shapes, np.int64)
        by_shape = counts.where(F.col("token") != START).groupBy(
            F.pmod("token", F.lit(shapes))
        )
        for shape, size in by_shape.count().collect():
            vocab_sizes[shape] = size
        return _build_layout(counts, order), vocab_sizes


def _build_layout(counts: DataFrame, order: int) -> _PartitionLayout:
    """Build a layout from ``token, count``. A token is common if it fills half a task per fold."""
    (total,) = counts.agg(F.zeroifnull(F.sum("count"))).first()
    rounds = _split_folds(NUM_FOLDS if total > MAX_TOKENS_AT_ONCE else 1)
    parts = min(MAX_PARTS, total // (NUM_FOLDS * MAX_TOKENS_AT_ONCE) + 1)
    num_shards = max(1, math.ceil(total / (NUM_FOLDS * parts * TASK_TOKENS)))
    if len(rounds) > 1:
        num_shards += -num_shards % get_parallelism(counts)
    max_common = int((MAX_BROADCAST_ENTRIES / NUM_FOLDS) ** (1 / max(2, order - 1)))
    frequent = counts.where(2 * F.col("count") > NUM_FOLDS * TASK_TOKENS)
    top_tokens = frequent.orderBy(F.desc("count"), "token").limit(max_common).collect()
    common, frequencies = np.array(top_tokens, np.int64).reshape(-1, 2).T
    loads = np.bincount(_dealt(common, num_shards), frequencies, num_shards) / (
        NUM_FOLDS * parts * TASK_TOKENS
    )
    return _PartitionLayout(order, common, rounds, parts, 1 + loads.astype(np.int64))


def _count_shards(tokens: DataFrame, layout: _PartitionLayout) -> DataFrame:
    def count_part(folds: list[int], part: int) -> DataFrame:
        mapper = folds, partial(_partition_ngram_counts, layout, part)
        blocks = map_ngrams(tokens, layout.order, RECORD_BLOCK_DDL, mapper)
        if layout.common is None:
            return blocks
        return per_group(
            blocks, len(folds) * layout.shards, partial(_count_local_ngrams, layout)
        )

    def count_folds(folds: list[int]) -> DataFrame:
        if layout.common is None or layout.parts == 1:
            blocks = count_part(folds, 0)
        else:
            parts = (store(count_part(folds, part)) for part in range(layout.parts))
            blocks = reduce(DataFrame.union, parts)
        num_tasks = len(folds) * layout.shards
        return per_group(
            blocks, num_tasks, partial(_count_shared_ngrams, layout), _SHARD_DDL
        )

    spark = tokens.sparkSession
    shards = (
        materialize_with_cleanup(spark, partial(count_folds, folds), store)
        for folds in layout.rounds
    )
    return reduce(DataFrame.union, shards)


def _sum_rows_by_key(shards: DataFrame, column: str) -> DataFrame:
    """Explode a column of rows holding a key and four values, and sum the values by ``key``."""
    row = F.col("row")
    grouped = shards.select(F.explode(column).alias("row")).groupBy(row[0].alias("key"))
    return grouped.agg(*(F.sum(row[i]).alias(f"sum_{i}") for i in range(1, 5)))


def _dealt(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        (hash_pairs(values.view(np.uint64), np.uint64(1)) >> 32) * num_buckets >> 32
    ).view(np.int64)


def _hash_ngrams(fold: int, ngrams: np.ndarray) -> np.ndarray:
    seeds = np.full(ngrams.shape[1], fold + 1, np.uint64)
    return reduce(hash_pairs, ngrams.view(np.uint64), seeds).view(np.int64)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of values for each key, in ascending key order."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return order[starts], np.add.reduceat(values[order], starts)


def _aggregate_ngram_counts(
    fold: int, ngram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams, sorted by hash, and their counts summed from the last input row."""
    indices, counts = _sum_by_key(
        _hash_ngrams(fold, ngram_counts[:-1]), ngram_counts[-1]
    )
    return ngram_counts[:-1].take(indices, axis=1), counts


def _compute_continuation_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each distinct n-gram's suffix with a count of 1, or the raw count at a text's start."""
    return np.vstack(
        [ngrams[1:], np.where((ngrams[1:2] == START).any(axis=0), counts, 1)]
    )


def _compute_context_totals(
    fold: int, ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return sorted context hashes, their totals, and how many n-grams have counts 1, 2 and 3+."""
    hashes, context_ids = np.unique(
        _hash_ngrams(fold, ngrams[:-1]), return_inverse=True
    )
    size = len(hashes)
    counts_of_counts = np.bincount(
        (np.minimum(counts, 3) - 1) * size + context_ids, minlength=3 * size
    )
    totals = np.bincount(context_ids, counts).astype(np.int64)
    return np.vstack([hashes, totals, counts_of_counts.reshape(3, size)])


def _compute_counts_of_counts(
    layout: _PartitionLayout, fold: int, length: int, counts: np.ndarray
) -> list[int]:
    """Return a key for the fold and length, then the number of n-grams with counts 1 to 4."""
    return [
        fold * layout.order + length - 1,
        *(np.sum(counts == n) for n in (1, 2, 3, 4)),
    ]


def _interpolate(
    probs: np.ndarray,
    fold: int,
    ngrams: np.ndarray,
    counts: HashIndex,
    contexts: HashIndex,
    totals: _ModelStats,
) -> None:
    """Update ``probs`` (accumulated probability, backoff weight) in place for one n-gram order."""
    level_discounts = totals.discounts[fold, len(ngrams) - 1]
    accumulated, backoff = probs
    hashes = _hash_ngrams(fold, ngrams[:-1])
    context_hits, (total, *counts_of_counts) = contexts.find(hashes)
    hashes = hash_pairs(
        hashes[context_hits].view(np.uint64), ngrams[-1][context_hits].view(np.uint64)
    )
    ngram_hits, (count,) = counts.find(hashes.view(np.int64))
    scale = backoff[context_hits] / total
    accumulated[context_hits[ngram_hits]] += scale[ngram_hits] * (
        count - level_discounts[np.minimum(count, 3)]
    )
    backoff[context_hits] = scale * sum(
        discount * n
        for discount, n in zip(level_discounts[1:], counts_of_counts, strict=True)
    )


def _init_probabilities(ngrams: np.ndarray) -> np.ndarray:
    return np.repeat([[0.0], [1.0]], ngrams.shape[1], axis=1)


def _finalize_log_probs(
    probs: np.ndarray,
    fold: int,
    ngrams: np.ndarray,
    counts: HashIndex,
    totals: _ModelStats,
) -> np.ndarray:
    """Return log probabilities after interpolating the shared n-grams and the base distribution."""
    for start in range(len(ngrams)):
        _interpolate(probs, fold, ngrams[start:], counts, totals.contexts, totals)
    return np.log(probs[0] + probs[1] * totals.base[ngrams[-1] % len(totals.base)])


def _partition_by_shard(
    layout: _PartitionLayout, fold: int, ngram_counts: np.ndarray
) -> pa.RecordBatch:
    groups = fold * layout.shards + _dealt(ngram_counts[-2], layout.shards)
    return pack_record_blocks(groups, ngram_counts, kind=len(ngram_counts) - 1)


def _partition_ngram_counts(
    layout: _PartitionLayout, part: int, found: FoldGrams
) -> pa.RecordBatch:
    if layout.common is not None and layout.parts > 1:
        found, _ = layout.part_of(found, part, layout.parts)
    ngrams = found.grams()
    indices, counts = _sum_by_key(
        _hash_ngrams(found.fold, ngrams), np.ones_like(ngrams[0])
    )
    ngram_counts = np.vstack([ngrams.take(indices, axis=1), counts])
    if layout.common is None:
        return _partition_by_shard(layout, found.fold, ngram_counts)
    return pack_record_blocks(
        found.fold * layout.shards + layout.buckets(ngram_counts[:-1], layout.parts),
        ngram_counts,
    )


def _count_local_ngrams(
    layout: _PartitionLayout, group: int, rows: pa.Table
) -> Batches:
    """Yield a bucket's partial counts for shared n-grams and counts of counts for local ones."""
    fold = group // layout.shards
    ngram_counts = unpack_record_blocks(rows, layout.order + 1)
    counts_of_counts = []
    for length in range(layout.order, 0, -1):
        ngrams, counts = _aggregate_ngram_counts(fold, ngram_counts)
        is_local = layout.is_rare(ngrams).any(axis=0)
        yield _partition_by_shard(
            layout, fold, np.vstack([ngrams, counts]).compress(~is_local, axis=1)
        )
        counts_of_counts.append(
            _compute_counts_of_counts(layout, fold, length, counts[is_local])
        )
        ngram_counts = _compute_continuation_counts(ngrams, counts).compress(
            is_local, axis=1
        )
    shard = fold * layout.shards + group % layout.shards
    yield pack_record_blocks(
        np.full(len(counts_of_counts), shard), np.array(counts_of_counts).T
    )


def _count_shared_ngrams(
    layout: _PartitionLayout, group: int, rows: pa.Table
) -> Batches:
    """Build a shard from record blocks whose kind is the n-gram length (0 for counts of counts)."""
    fold = group // layout.shards
    ngram_counts = np.empty((layout.order + 1, 0), np.int64)
    tables = []
    contexts = []
    counts_of_counts = [unpack_record_blocks(rows, 5).T]
    for length in range(layout.order, 0, -1):
        ngrams, counts = _aggregate_ngram_counts(
            fold,
            np.hstack([ngram_counts, unpack_record_blocks(rows, length + 1, length)]),
        )
        tables.append([_hash_ngrams(fold, ngrams), counts])
        contexts.append(_compute_context_totals(fold, ngrams, counts).T)
        counts_of_counts.append(_compute_counts_of_counts(layout, fold, length, counts))
        ngram_counts = _compute_continuation_counts(ngrams, counts)
    table = np.hstack(tables)
    shard = {
        "group": np.int32([group]),
        "kind": np.int32([_COUNTS]),
        "records": [pack_matrix(table.take(np.argsort(table[0]), axis=1))],
        "entries": [table.shape[1]],
    }
    for name, matrix in (
        ("contexts", np.vstack(contexts)),
        ("spectra", np.vstack(counts_of_counts)),
    ):
        shard[name] = pa.ListArray.from_arrays([0, len(matrix)], to_list_array(matrix))
    yield pa.record_batch(shard)


def _get_replica_offsets(layout: _PartitionLayout) -> np.ndarray:
    """Return the first replica's group ID for each fold and shard, then the total group count."""
    return lengths_to_bounds(np.tile(layout.copies, NUM_FOLDS))


def _get_replica_groups(layout: _PartitionLayout) -> Column:
    """Return the group IDs of all replicas of the shard in the ``group`` column."""
    offsets = F.lit(_get_replica_offsets(layout).astype(np.int32))
    shard = F.col("group")
    return F.sequence(offsets[shard], offsets[shard + 1] - 1)


def _partition_local_ngrams(
    layout: _PartitionLayout, part: int, found: FoldGrams
) -> pa.RecordBatch:
    found, is_local = layout.part_of(found, part, layout.scoring_parts)
    ngrams = found.where(is_local).grams()
    return pack_record_blocks(
        found.fold * layout.shards + layout.buckets(ngrams, layout.scoring_parts),
        ngrams,
    )


def _partition_query_ngrams(
    layout: _PartitionLayout, part: int, found: FoldGrams
) -> pa.RecordBatch:
    found, _ = layout.part_of(found, part, layout.scoring_parts)
    ngrams = found.grams()
    groups = opposite(found.fold) * layout.shards + layout.buckets(
        ngrams, layout.scoring_parts
    )
    return pack_record_blocks(groups, np.vstack([ngrams, found.rows()]), _ASKED)


def _iter_local_levels(
    layout: _PartitionLayout, fold: int, rows: pa.Table
) -> Iterator[tuple[HashIndex, HashIndex]]:
    """Yield count and context indexes for a bucket's local n-grams, highest order first."""
    ngram_counts = np.pad(
        unpack_record_blocks(rows, layout.order), ((0, 1), (0, 0)), constant_values=1
    )
    for _ in range(layout.order - 1):
        ngrams, counts = _aggregate_ngram_counts(fold, ngram_counts)
        ngram_counts = _compute_continuation_counts(ngrams, counts).compress(
            layout.is_rare(ngrams[1:]).any(axis=0), axis=1
        )
        contexts = HashIndex.of(_compute_context_totals(fold, ngrams, counts))
        yield HashIndex.of(np.array([_hash_ngrams(fold, ngrams), counts])), contexts


def _score_local_ngrams(
    layout: _PartitionLayout, totals: Broadcast, group: int, rows: pa.Table
) -> Batches:
    """Count a bucket's local n-grams and route its partially scored queries to their shards."""
    fold = group // layout.shards
    levels = list(_iter_local_levels(layout, fold, rows))
    # Scale the chunk size with the shard count to avoid record blocks of only a few tokens.
    for chunk in iter_record_chunks(
        rows, _ASKED, max(_PORTION_TOKENS, 100 * layout.shards)
    ):
        queries, row_ids = chunk[:-1], chunk[-1]
        probs = _init_probabilities(queries)
        for start, level in enumerate(levels):
            _interpolate(probs, fold, queries[start:], *level, totals.value)
        queries[:-1][
            np.logical_or.accumulate(layout.is_rare(queries)[::-1])[::-1]
        ] = _RARE
        shard_ids = _dealt(queries[-1], layout.shards)
        replica_ids = np.arange(len(shard_ids)) % layout.copies[shard_ids]
        groups = (
            _get_replica_offsets(layout)[fold * layout.shards + shard_ids] + replica_ids
        )
        yield pack_record_blocks(
            groups, np.vstack([queries, row_ids, probs.view(np.int64)]), _ASKED
        )


def _score_shared_ngrams(
    layout: _PartitionLayout, totals: Broadcast, group: int, rows: pa.Table
) -> Batches:
    fold = group // int(layout.copies.sum())
    counts = HashIndex.of(unpack_record_blocks(rows, 2))
    scored_chunks = [np.empty((2, 0), np.int64)]
    for chunk in iter_record_chunks(rows, _ASKED, _PORTION_TOKENS):
        ngrams, (row_ids,), probs = np.split(chunk, [-3, -2])
        log_probs = _finalize_log_probs(
            probs.view(np.float64), fold, ngrams, counts, totals.value
        )
        scored_chunks.append(np.array([row_ids, log_probs.view(np.int64)]))
    records = _sum_log_probs_by_row(np.hstack(scored_chunks))
    yield pack_record_blocks(_dealt(records[0], layout.adders), records)


def _sum_log_probs_by_row(records: np.ndarray) -> np.ndarray:
    """Sum (row ID, log probability) records by row ID. The floats are bit-cast to int64."""
    indices, sums = _sum_by_key(records[0], records[1].view(np.float64))
    return np.array([records[0][indices], sums.view(np.int64)])


def _combine_log_probs(group: int, rows: pa.Table) -> Batches:
    records = _sum_log_probs_by_row(unpack_record_blocks(rows, 2))
    yield pack_record_blocks(np.full(records.shape[1], group), records)


def _reduce_log_probs(_: int, rows: pa.Table) -> Batches:
    row_ids, log_probs = _sum_log_probs_by_row(unpack_record_blocks(rows, 2))
    yield pa.record_batch({"row": row_ids, "log": log_probs.view(np.float64)})


def _score_by_lookup(
    totals: Broadcast, table: Broadcast, found: FoldGrams
) -> pa.RecordBatch:
    ngrams, row_ids = found.grams(), found.rows()
    codes, first_indices = factorize(_hash_ngrams(found.fold, ngrams))
    ngrams = ngrams.take(first_indices, axis=1)
    log_probs = _finalize_log_probs(
        _init_probabilities(ngrams),
        opposite(found.fold),
        ngrams,
        table.value,
        totals.value,
    )
    starts, _ = find_runs(row_ids)
    return pa.record_batch(
        {"row": row_ids[starts], "log": np.add.reduceat(log_probs[codes], starts)}
    )
