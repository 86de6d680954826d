"""Assign the words of a corpus to cross-validation folds, avoiding leakage from duplicate text.

A fold id has two bits. One comes from a hash of the word's context window, so it is the same in
every occurrence of a passage. The other comes from the text's family: the minimum of those hashes
(a MinHash), which almost all near-duplicates share. The opposite fold differs in both bits, so it
contains neither that word in the same context nor any text from the same family.
"""

from typing import NamedTuple

import numpy as np

from shelfrank.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    hash_words,
    append_end_marker,
)

NUM_FOLDS = 4
PASSAGE_BIT, FAMILY_BIT = 1, 2
# The hashed context is a word's trigram plus the next word. Without that word, a frequent trigram
# would be in only one fold. With a wider context, an edit would move more trigrams between folds.
BEFORE, AFTER = 2, 1


class FoldAssignment(NamedTuple):
    """The fold of each word and the family of each text. Texts with no words share one family."""

    folds: np.ndarray
    families: np.ndarray


def assign_folds(words: TokenizedTexts) -> FoldAssignment:
    lengths = np.diff(words.bounds)
    # Zero padding between texts keeps the rolling sum from crossing text boundaries.
    positions = np.arange(len(words.codes)) + np.repeat(
        BEFORE * np.arange(len(lengths)), lengths
    )
    padded = np.zeros(len(positions) + BEFORE * len(words.bounds), np.int64)
    padded[BEFORE:][positions] = hash_words(words.vocabulary).view(np.int64)[
        words.codes
    ]
    prefix_sums = lengths_to_bounds(padded)
    window_size = BEFORE + 1 + AFTER
    context_hashes = (prefix_sums[window_size:] - prefix_sums[:-window_size])[positions]
    terminated_hashes, bounds = append_end_marker(
        context_hashes, words.bounds, np.iinfo(np.int64).max
    )
    families = np.minimum.reduceat(terminated_hashes, bounds[:-1])
    return FoldAssignment(
        np.repeat(families & FAMILY_BIT, lengths) | context_hashes & PASSAGE_BIT,
        families,
    )


def opposite(folds: np.ndarray) -> np.ndarray:
    return NUM_FOLDS - 1 - folds
