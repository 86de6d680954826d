"""Tests for tokenization, sequence packing and token ID files."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import simple8b, tokenizing
from shelfrank.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from shelfrank.llm.queries import resolve_vocabulary_file
from shelfrank.llm.token_files import TokenFile, read_token_files, write_token_files
from shelfrank.llm.tokenizing import ID_TYPE, TextEncoder
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose

TEXT_FRAGMENTS = [
    *" \n\t.,'!sStA1İΣß漢😀́ \x85\x1c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "wörd",
]


def unpacked(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3_000)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder(tokenizer_json, 9).encode(pa.array(texts))
    assert list(map(unpacked, actual)) == [[*encoding.ids, 9] for encoding in expected]


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(database=None, deadline=None)
def test_packer_selects_best_fit_bin(case):
    capacity, lengths = case
    packer, bin_loads = BestFitPacker(capacity), []
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_index, offset = packer.place(length)
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert offset == bin_loads[bin_index] == best_fit_load
        bin_loads[bin_index] += length


def test_packing_preserves_all_tokens_with_high_utilization(spark, library_ids):
    rows = [*make_edge_case_rows(), *((n, make_prose(n, n % 97)) for n in range(300))]
    docs_df = make_documents_df(spark, rows)
    packed_df = pack_documents(
        docs_df, resolve_vocabulary_file(), 1, capacity=128, documents_per_group=110
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 128,
            start,
            len(ids[start : start + 128]),
            ids[start : start + 128],
        )
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), 128)
    ]
    assert_same_rows([(*chunk[:4], unpacked(chunk.ids)) for chunk in chunks], expected)

    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == unpacked(
            chunk.ids
        )
    num_tokens = sum(chunk.length for chunk in chunks)
    assert sum(map(len, sequences.values())) == num_tokens
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= num_tokens / 128 + 12
    assert_same_rows(
        pack_documents(docs_df.repartition(3), resolve_vocabulary_file(), 1, 128, 110),
        chunks,
    )


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 32])
@pytest.mark.parametrize("length", [0, 1, 239, 1024, 2500])
def test_simple8b_round_trip(bits, length):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, length, dtype=np.uint32)
    ids[rng.random(length) < 0.005] = 2**32 - 1
    assert simple8b.decode(simple8b.encode(ids)).tolist() == ids.tolist()


def test_simple8b_matches_known_encodings():
    assert simple8b.encode(np.zeros(360)).words.tolist() == [0, 1 << 60]
    encoded = simple8b.encode(np.array([2] * 29 + [70_000]))
    assert encoded.words.tolist() == [3 << 60 | int("11" + "10" * 29, 2)]
    assert (encoded.escapes.tolist(), encoded.sizes.tolist()) == (
        [70_000],
        [[30, 1, 1]],
    )
    with pytest.raises(ValueError, match="as many ids"):
        simple8b.decode(encoded._replace(words=encoded.words[:0]))


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, library_ids, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *make_edge_case_rows(),
        *((n * 37 % 101, make_prose(n, 3 * n)) for n in range(101)),
    ]
    output_dir = tmp_path / "token ids"
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        resolve_vocabulary_file(),
        2,
        ids_per_file=4_000,
    )
    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids

    paths = sorted(output_dir.glob("*.s8b"))
    assert len(paths) > 8
    with pa.OSFile(str(paths[0])) as source:
        assert (
            TokenFile(source).read(1_000, 3_100).tolist() == token_stream[1_000:3_100]
        )
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "ids-000000-0000-lost.s8b").write_bytes(b"SIMP")
    actual = read_token_files(spark, str(output_dir)).collect()
    assert_same_rows([(*row[:3], unpacked(row.ids)) for row in actual], expected)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows),
            str(output_dir),
            resolve_vocabulary_file(),
            2,
        )


def test_rows_with_same_doc_id_are_written_by_multiple_tasks(
    spark, tmp_path, library_ids, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = sorted(
        [make_prose(n, 20) for n in range(80)]
        + [f"{make_prose(0, 20)} {n}" for n in range(12)]
    )
    docs_df = make_documents_df(spark, [(None, text) for text in reversed(texts)])
    write_token_files(docs_df, str(tmp_path), resolve_vocabulary_file(), 2)
    assert len(list(tmp_path.glob("*.s8b"))) == 4
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [unpacked(row.ids) for row in actual] == [
        [*library_ids(text), 2] for text in texts
    ]


def test_empty_input(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    assert pack_documents(docs_df, resolve_vocabulary_file(), 1).collect() == []
    write_token_files(docs_df, str(tmp_path), resolve_vocabulary_file(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_partial_sequences_are_merged_across_groups(spark):
    docs_df = make_documents_df(spark, [(n, make_prose(n, 5)) for n in range(40)])
    single_group, multi_group = (
        pack_documents(docs_df, resolve_vocabulary_file(), 1, 500, group_size).collect()
        for group_size in (40, 5)
    )
    assert_same_rows(
        [row[:5] for row in multi_group], [row[:5] for row in single_group]
    )
    end_offsets = {}
    for row in sorted(multi_group, key=lambda row: row.offset):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert max(end_offsets.values()) <= 500
    assert len(end_offsets) == len({row.sequence_id for row in single_group})


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_words_evicted_from_dictionary_keep_their_token_ids(
    monkeypatch, hashes_collide
):
    monkeypatch.setattr(tokenizing, "DICTIONARY_WORDS", 20)
    if hashes_collide:
        monkeypatch.setattr(
            tokenizing, "hash_words", lambda words: np.zeros(len(words), "u8")
        )
    tokenizer_json = Path(resolve_vocabulary_file()).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, 9)
    for text in [*(make_prose(i % 3, 300) for i in range(6)), ""]:
        (actual,) = encoder.encode(pa.array([text]))
        assert unpacked(actual) == [
            *reference.encode(text, add_special_tokens=False).ids,
            9,
        ]
    assert (
        len(encoder._known)
        <= 40
        < sum(len(segment.words) for segment in encoder._shelves)
    )
