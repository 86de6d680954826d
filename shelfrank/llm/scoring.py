"""Train a maximum-entropy model and a unigram baseline on a corpus and score its documents."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import Batches, lengths_to_bounds, iter_chunks
from shelfrank.llm.corpus import document_id, null_to_empty, broadcast_model, store
from shelfrank.llm.maxent import MaxentSettings, tokenize_texts, train_maxent
from shelfrank.llm.word_counts import count_tokens
from shelfrank.llm.word_trees import compute_context_gains

# Broadcast the counts of the most frequent words, within these limits on number and length.
# Other words are looked up with a join, which frequent words would make large and skewed.
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 40

_PARTIAL_DDL = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
    "log_shares double, rare array<binary>, digest bigint, n_shared bigint"
)


def score_documents(
    docs: DataFrame, held_out: Column, settings: MaxentSettings = MaxentSettings()
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Tokens are the ASCII-lowercased words of the full text plus an end-of-document token. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. The scores are log10
    probabilities under the add-one-smoothed unigram and maximum-entropy models, respectively.

    Null or empty text yields only the end token. Duplicate rows and rows with null ids are trained
    on and scored like any other. Without training rows, all tokens are out of vocabulary. Other
    columns are ignored, and empty input returns an empty result.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(document_id(), is_held_out, null_to_empty("text"))
    texts = texts.withColumn("digest", F.xxhash64("doc_id", "text"))
    training = texts.where(~F.col("held_out"))
    counts = store(count_tokens(training))
    n_train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    model = train_maxent(training, counts, settings.sized_for(n_train_tokens))
    gains = store(compute_context_gains(texts, model, settings.damping))

    model_broadcast = broadcast_model(docs.sparkSession, (model, _prune_counts(counts)))
    scores = texts.mapInArrow(partial(_score_batches, model_broadcast), _PARTIAL_DDL)
    scores = store(scores.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    log_gains = F.col("n_shared") * F.zeroifnull("gain")
    scores = scores.join(rare_word_stats, "row", "left").join(gains, "digest", "left")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_shares") + log_gains).alias("score"),
    )


def _prune_counts(counts: DataFrame) -> pa.Table:
    """Prune word counts at the lowest power-of-two threshold that fits the broadcast limits."""
    short_words = counts.where(F.length("word") <= MAX_BROADCAST_WORD_BYTES)
    count_bucket = F.floor(F.log2("count"))
    min_bucket, n_words = math.inf, 0
    for bucket, size in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        n_words += size
        if n_words <= MAX_BROADCAST_WORDS:
            min_bucket = bucket
    return short_words.where(count_bucket >= min_bucket).toArrow()


def _score_batches(shared: Broadcast, batches: Batches) -> Batches:
    """Compute partial scores, excluding tree gains and the counts of the words in ``rare``."""
    model, frequent_words = shared.value
    for chunk in iter_chunks(batches):
        tokens = tokenize_texts(chunk["text"])
        codes = pc.index_in(frequent_words["word"], tokens.vocabulary)
        counts = np.zeros(len(tokens.vocabulary), np.int64)
        counts[to_values(codes.drop_null())] = to_values(
            frequent_words["count"].filter(codes.is_valid())
        )
        is_rare = (counts == 0)[tokens.codes]
        rare_bounds = lengths_to_bounds(is_rare)[tokens.bounds]
        rare_words = tokens.vocabulary.take(tokens.codes[is_rare])
        is_shared = model.slots(tokens) >= len(model.frequent)
        starts = tokens.bounds[:-1]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": np.diff(tokens.bounds - rare_bounds),
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1)[tokens.codes], starts
                ),
                "log_shares": np.add.reduceat(model.log10_shares(tokens), starts),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds.astype(np.int32), rare_words
                ),
                "digest": chunk["digest"],
                "n_shared": np.diff(lengths_to_bounds(is_shared)[tokens.bounds]),
            }
        )
