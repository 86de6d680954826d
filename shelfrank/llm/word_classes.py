"""Two token representations of a text: lexical and structural.

``word_tokens`` maps each word to its own token, which exposes words that are rare in the corpus.

``WordClasses`` replaces all but the common words with their word shape: "The cat sat, purring."
becomes ``The``, a short word, a short word with a comma, and a long word with a period. This exposes
the repetitive structure of menus and lists, however varied their vocabulary is.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import get_byte_buffer, hash_words
from shelfrank.llm.corpus import store
from shelfrank.llm.folds import NUM_FOLDS
from shelfrank.llm.word_counts import OTHER_WORDS, count_words_by_fold

COMMON_SHARE = 1e-3
# Common words must also meet a minimum corpus share, which caps them at a million across all
# languages, and a minimum count, so that a language with a single text has none.
CORPUS_SHARE = 1e-6
MIN_COUNT = 20

# A word shape combines the character classes of the first, second and last bytes with a length bucket.
_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()",
)
_LENGTH_STEPS = (2, 5, 9, 20)
SHAPES = (len(_LENGTH_STEPS) + 1) * (len(_KINDS) + 1) ** 3


def word_tokens(words: pa.Array) -> np.ndarray:
    """Return a non-negative hash of each word, such that ``hash % SHAPES`` is the word's shape."""
    hashes = hash_words(words) >> (SHAPES.bit_length() + 1)
    return hashes.view(np.int64) * SHAPES + _compute_word_shapes(words)


@dataclass(frozen=True)
class WordClasses:
    """Maps words to class ids: ``common`` words are numbered from 0, followed by word shapes."""

    common: tuple[bytes, ...] = ()

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        indices = to_values(
            pc.index_in(words, pa.array(self.common, pa.binary())).fill_null(-1)
        )
        return np.where(
            indices >= 0, indices, len(self.common) + _compute_word_shapes(words)
        )


def fit_word_classes(texts: DataFrame, min_share: float = COMMON_SHARE) -> WordClasses:
    """Fit word classes on ``lang, text`` rows.

    A word is common if it makes up at least ``min_share`` of every fold of a language, so duplicates
    of a text cannot make its rare words common (see ``folds``).
    """
    counts = store(count_words_by_fold(texts, min_share))
    fold_totals = counts.groupBy("lang", "fold").agg(F.sum("count").alias("total"))
    corpus_total = counts.agg(F.sum("count")).first()[0] or 0
    common_words = (
        counts.where(
            NUM_FOLDS * F.col("count") >= max(MIN_COUNT, CORPUS_SHARE * corpus_total)
        )
        .where(F.col("word") != F.lit(OTHER_WORDS))
        .join(fold_totals, ["lang", "fold"])
        .where(F.col("count") >= min_share * F.col("total"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("folds"))
        .where(F.col("folds") == NUM_FOLDS)
    )
    return WordClasses(
        tuple(
            sorted({bytes(word) for (word,) in common_words.select("word").collect()})
        )
    )


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    char_class_by_byte = np.full(256, len(_KINDS))
    for char_class, members in enumerate(_KINDS):
        char_class_by_byte[list(members)] = char_class
    data, bounds = get_byte_buffer(words)
    first, last = bounds[:-1], bounds[1:] - 1
    shapes = np.searchsorted(_LENGTH_STEPS, np.diff(bounds), side="right")
    for positions in (first, np.minimum(first + 1, last), last):
        shapes = shapes * (len(_KINDS) + 1) + char_class_by_byte[data[positions]]
    return shapes
