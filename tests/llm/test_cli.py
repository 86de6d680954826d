"""Tests for the CLI commands, chained so each reads the previous output. All texts are synthetic."""

import numpy as np
import pytest

from shelfrank.llm import cli
from shelfrank.llm.queries import resolve_vocabulary_file
from shelfrank.llm.token_files import read_token_files
from shelfrank.llm.tokenizing import ID_TYPE
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import make_prose


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def command(spark, tmp_path):
    def run_command(name, source_path, *options):
        target_path = str(tmp_path / name)
        cli.run(
            spark,
            cli.build_parser().parse_args([name, source_path, target_path, *options]),
        )
        return target_path

    return run_command


@pytest.mark.slow
def test_chained_commands_convert_pages_to_clean_documents(spark, table, command):
    texts = [make_prose(n, 120) for n in range(30)]
    texts += [
        "short",
        texts[0],
        f"{make_prose(40, 99)} kim@example.com",
        f"{texts[1]} {make_prose(41, 90)}",
    ]
    rows = [
        (n, "", f"<nav>Home</nav><article><p>{text}</article>")
        for n, text in enumerate(texts)
    ]
    docs_path = command(
        "extract", table("pages", rows, "page_id long, url string, html string")
    )
    docs_path = command(
        "filter-quality", command("remove-repeats", command("drop-copies", docs_path))
    )
    benchmark_path = table("benchmark", [(1, texts[2])], "item_id long, text string")
    docs_path = command(
        "mask", command("decontaminate", docs_path, "--benchmark", benchmark_path)
    )

    expected = [(n, texts[n]) for n in range(30) if n != 2]
    expected += [(32, f"{make_prose(40, 99)} <EMAIL>"), (33, make_prose(41, 90))]
    assert_same_rows(spark.read.parquet(docs_path).select("doc_id", "text"), expected)
    scores_df = spark.read.parquet(
        command("score", docs_path, "--held-out", "doc_id < 2")
    )
    assert_same_rows(
        scores_df.select("doc_id", "held_out"), [(n, n < 2) for n, _ in expected]
    )


def test_pack_and_write_tokens_match_reference_token_ids(
    spark, table, command, library_ids
):
    docs_path = table("docs", [(1, "A few words.")], "doc_id long, text string")
    options = ("--tokenizer", resolve_vocabulary_file(), "--end-id", "7")
    sequences_df = spark.read.parquet(command("pack", docs_path, *options))
    token_files_df = read_token_files(
        spark, command("write-tokens", docs_path, *options)
    )
    for (row,) in (sequences_df.collect(), token_files_df.collect()):
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == [
            *library_ids("A few words."),
            7,
        ]


def test_does_not_overwrite_existing_target(spark, table, command):
    schema = "conv_id long, turn int, role string, text string"
    turns_path = table("turns", [(1, 0, "user", "hi")], schema)
    formatted_path = command("format-chats", turns_path)
    with pytest.raises(SystemExit, match="exists already"):
        command("format-chats", turns_path)
    assert spark.read.parquet(formatted_path).first().text == "<s>user<|text|>hi</s>"
