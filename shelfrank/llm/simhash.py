"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a Hamming radius share a variant within half that radius (rounded up) of
both. Each distinct fingerprint emits those variants, which serve as blocking keys. Fingerprints are
deduplicated first, so a block is no larger than one Hamming ball: 65 fingerprints for radius 2.
Each is linked to the fingerprint nearest the variant, which avoids pairwise comparisons.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.batches import Batches, as_bytes, iter_chunks
from shelfrank.llm.corpus import KEY_DDL, select_keyed_rows, select_keyed_texts, store
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.joins import repartition_for_parallelism

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and each connected
    component is labeled with its minimum document id. Null and blank texts have fingerprint 0 and
    are linked like any other. Duplicate rows are preserved. Rows with null ids are linked too, but
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprints, components, representatives = _find_components(
        docs, shingle_words, radius
    )
    labels = components.join(representatives, "root").selectExpr(
        "fingerprint", "key.doc_id AS component_id"
    )
    return fingerprints.join(labels, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the minimum id in each component, breaking ties by content.

    All columns are preserved. Only rows with a duplicate id and text are ranked, which avoids
    sorting the other texts.
    """
    *_, representatives = _find_components(docs, shingle_words, radius)
    unique_rows, duplicate_rows = (
        select_keyed_rows(docs).join(
            store(representatives.where(condition).select("key")), "key", "left_semi"
        )
        for condition in ("repeats = 1", "repeats > 1")
    )
    by_content = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduped = duplicate_rows.withColumn("copy", F.row_number().over(by_content)).where(
        "copy = 1"
    )
    return unique_rows.select("row.*").union(deduped.select("row.*"))


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return a subset of the ``low, high`` edges within ``radius`` that preserves connectivity.

    The input must have distinct ``fingerprint`` values. Two fingerprints within the radius share a
    variant at most ``radius // 2`` bits from one of them. The fingerprint nearest that variant is
    at least as close, so it is within the radius of both.
    """
    flip_masks = F.explode(F.lit(_build_hamming_masks((radius + 1) // 2))).alias(
        "flips"
    )
    variants = repartition_for_parallelism(fingerprints.select("fingerprint")).select(
        "fingerprint", flip_masks
    )
    variants = variants.select(F.expr("fingerprint ^ flips").alias("variant"), "flips")
    by_distance = Window.partitionBy("variant").orderBy(F.bit_count("flips"), "flips")
    nearest_mask = F.first("flips").over(
        by_distance.rowsBetween(Window.unboundedPreceding, 0)
    )
    endpoints = F.expr("variant ^ flips"), F.expr("variant ^ nearest")
    return (
        variants.withColumn("nearest", nearest_mask)
        .where(F.bit_count(F.expr("flips ^ nearest")).between(1, radius))
        .select(F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high"))
        .distinct()
    )


def _build_hamming_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _find_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group fingerprints into connected components and select a representative for each.

    Returns ``key, fingerprint`` per row, ``fingerprint, root`` per distinct fingerprint, and
    ``root, key, repeats`` per representative, where ``repeats`` counts the rows with that key.
    """
    ddl = f"{KEY_DDL}, fingerprint bigint"
    fingerprints = store(
        select_keyed_texts(docs).mapInArrow(
            partial(_compute_fingerprints, shingle_words), ddl
        )
    )
    key_counts = fingerprints.groupBy("fingerprint", "key").agg(
        F.count("*").alias("repeats")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key", "repeats")
    vertices = store(
        key_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
    )
    roots = find_connected_components(store(link_fingerprints(vertices, radius))).toDF(
        "fingerprint", "root"
    )
    components = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    min_keys = components.groupBy("root").agg(F.min("best").alias("best"))
    representatives = store(min_keys.select("root", "best.key", "best.repeats"))
    return fingerprints, components.select("fingerprint", "root"), representatives


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        fingerprints = [
            compute_simhash(text, shingle_words) for text in as_bytes(chunk["text"])
        ]
        yield pa.record_batch(
            {"key": chunk["key"], "fingerprint": np.array(fingerprints, np.int64)}
        )
