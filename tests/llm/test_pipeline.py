import numpy as np

import corpus_pipeline
from shelfrank.llm.corpus import store
from shelfrank.llm.tokenizing import ID_TYPE
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    make_uppercase_text,
)


def write_benchmark(spark, data_dir, items):
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    clean_rows = [(n, make_prose(n, 120)) for n in range(40)]
    junk_rows = [(n, make_uppercase_text(n)) for n in range(60, 65)]
    question = make_prose(77, 12)
    # The email address is synthetic.
    pii_text = f"{make_prose(52, 100)} kim@example.com"
    contaminated_text = f"{make_prose(53, 90)} {question}"
    dirty_rows = [
        *junk_rows,
        (51, clean_rows[3][1]),
        (52, pii_text),
        (53, contaminated_text),
    ]
    edge_case_rows = make_edge_case_rows()
    make_documents_df(spark, [*clean_rows, *dirty_rows, *edge_case_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(spark, tmp_path, [(1, question)])

    expected_docs = [
        *clean_rows,
        (52, f"{make_prose(52, 100)} <EMAIL>"),
        *edge_case_rows[4:6],
        *edge_case_rows[7:9],
    ]
    expected = [
        (doc_id, start, token_ids[start : start + 4096])
        for doc_id, token_ids in (
            (doc_id, [*library_ids(text), 1]) for doc_id, text in expected_docs
        )
        for start in range(0, len(token_ids), 4096)
    ]
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in chunks
    ]
    assert_same_rows(actual, expected)


def test_filter_stages_preserve_schema_on_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    docs_df = make_documents_df(spark, []).selectExpr("*", "0L AS n_chars")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = store(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
    assert pack_stage(spark, docs_df, str(tmp_path)).isEmpty()
