"""Vectorized Simple-8b codec (Anh and Moffat, 2010) for 32-bit ids.

The top four bits of each 64-bit word are a selector that gives the number of ids packed into the
remaining 60 bits. Ids are encoded in independently decodable blocks. Outliers would increase the
bit width of every word containing them, so they are replaced with the block's escape code and
stored separately, uncompressed.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 1024
MAX_ESCAPES_PER_BLOCK = 16

_SELECTOR_SHIFT = np.uint64(60)


class EncodedBlocks(NamedTuple):
    """A sequence of consecutive encoded blocks.

    Attributes:
        words: 64-bit words, each containing a selector and its packed ids.
        escapes: original values of the escaped ids, in order.
        sizes: number of ids, words and escapes in each block.
        escape_codes: sentinel value that marks an escaped id in each block.
    """

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray
    escape_codes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, greedily packing them into words within each block."""
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % IDS_PER_BLOCK)).reshape(
        -1, IDS_PER_BLOCK
    )
    escape_codes = _choose_escape_codes(blocks)
    is_escaped = blocks >= escape_codes[:, None]
    values = np.minimum(blocks, escape_codes[:, None])
    selectors = _choose_selectors(values, len(ids)).ravel()
    block_starts = np.arange(len(blocks)) * IDS_PER_BLOCK
    block_ends = np.minimum(block_starts + IDS_PER_BLOCK, len(ids))
    word_starts = _find_word_starts(selectors, block_starts, block_ends)
    sizes = (
        block_ends - block_starts,
        np.bincount(word_starts // IDS_PER_BLOCK),
        np.count_nonzero(is_escaped, axis=1),
    )
    words = _pack_words(values.ravel(), word_starts, selectors[word_starts])
    return EncodedBlocks(
        words, blocks[is_escaped], np.stack(sizes, axis=1), escape_codes
    )


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode all blocks into ids, unpacking words with the same selector together."""
    selectors = (encoded.words >> _SELECTOR_SHIFT).astype(np.intp)
    counts = SELECTOR_COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    if counts.sum() != encoded.sizes[:, 0].sum():
        raise ValueError("the words do not hold as many ids as their blocks should")
    ids = np.empty(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        words = encoded.words[indices]
        positions = word_starts[indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            ids[slot:][positions] = (words >> slot * width) & ((1 << width) - 1)
    ids[ids == np.repeat(encoded.escape_codes, encoded.sizes[:, 0])] = encoded.escapes
    return ids


def _choose_escape_codes(blocks: np.ndarray) -> np.ndarray:
    """Return each block's narrowest all-ones code that leaves only a few ids to escape."""
    cutoff_index = IDS_PER_BLOCK - 1 - MAX_ESCAPES_PER_BLOCK
    cutoffs = np.partition(blocks, cutoff_index, axis=1)[:, cutoff_index]
    all_ones = np.minimum(
        (1 << SELECTOR_BIT_WIDTHS) - 1, np.iinfo(np.uint32).max
    ).astype(np.uint32)
    return all_ones[np.searchsorted(all_ones[:-1], cutoffs, side="right")]


def _choose_selectors(values: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the selector that packs the most ids into a word starting at each position."""
    capacity_by_bits = np.array(
        [SELECTOR_COUNTS[SELECTOR_BIT_WIDTHS >= bits].max() for bits in range(33)],
        np.uint8,
    )
    capacity = capacity_by_bits[np.frexp(values)[1]]
    capacity.ravel()[num_ids:] = 0
    selectors = np.full(values.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for prev_count, count in pairwise(SELECTOR_COUNTS[::-1].tolist()):
        capacity = np.minimum(
            capacity[:, : prev_count - count], capacity[:, count - prev_count :]
        )
        fits = capacity >= count
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(
    selectors: np.ndarray, positions: np.ndarray, block_ends: np.ndarray
) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)


def _pack_words(
    values: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        packed = words[indices]
        positions = word_starts[indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[slot:][positions].astype(np.uint64) << slot * width
        words[indices] = packed
    return words
