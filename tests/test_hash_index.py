import numpy as np
import pytest

from shelfrank.functions.hash_index import HashIndex

BOUNDARY_VALUES = [-(2**63), -1, 0, 1, 2, 3, 2**63 - 1]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1_000])
def test_index_lookup_matches_dict_lookup(size):
    hashes = np.append(
        BOUNDARY_VALUES, np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2_000)
    )
    lookup = {key: i for i, key in enumerate(sorted(hashes[:size]))}
    matched_indices, (values,) = HashIndex.of(
        np.array([[*lookup], [*lookup.values()]], np.int64)
    ).find(hashes)
    expected = [(i, lookup[key]) for i, key in enumerate(hashes) if key in lookup]
    assert list(zip(matched_indices, values, strict=True)) == expected
