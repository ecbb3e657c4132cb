from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablekeeper.llm import pipeline
from tablekeeper.session import materialize
from tests.comparing import assert_same_rows, run_subtests
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import reference_pieces

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        (doc_id, generate_text(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 5)
    ]
    dirty_rows = [
        (20, "12 + 34", "north"),
        (21, clean_rows[0][1].upper(), "north"),
        (22, f"kari {PASSAGE} stoven", "north"),
        (23, f"{PASSAGE}\nlumak", None),
        (24, f"{generate_text(24, 80)} {ITEM}", "north"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected = [row[:2] for row in clean_rows] + [(22, "kari stoven"), (23, "lumak")]
    assert_same_rows(
        [row[:5] for row in corpus_pipeline.run(spark, folder).collect()],
        reference_pieces(expected, 2048),
    )


def test_only_source_and_final_output_remain_on_disk(spark, folder, monkeypatch):
    input_files = []

    def passthrough_stage(spark, docs_df, folder):
        materialized_df = materialize(docs_df)
        input_files.extend([docs_df.inputFiles(), materialized_df.inputFiles()])
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("passing", passthrough_stage)] * 3)
    documents(spark, [(1, "kari")]).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    files_exist = [
        {Path(urlparse(uri).path).exists() for uri in uris}
        for uris in [*input_files, result_df.inputFiles()]
    ]
    assert files_exist == [{True}, *[{False}] * 5, {True}]
    assert_same_rows(result_df.select("doc_id", "text"), [(1, "kari")])


def test_each_stage_handles_edge_case_rows_and_clashing_columns(
    spark, folder, subtests
):
    docs_df = with_clashing_columns(
        documents(spark, [(*row, "north") for row in make_edge_case_rows()])
    )
    doc_ids = [doc_id for doc_id, _ in make_edge_case_rows()]
    expected_ids_by_stage = {
        "language_id": [904, 905, 906, 907, 908, 909, 909, 910, 910, None, None],
        "simhash_near_dedup": [900, 903, 904, 905, 906, 907, 909, 910, 910, None, None],
        "substring_dedup": [
            doc_id for doc_id in doc_ids if doc_id not in (907, 908, 909)
        ],
        "benchmark_decontamination": doc_ids,
        "best_fit_packing": [
            piece[0] for piece in reference_pieces(make_edge_case_rows(), 2048)
        ],
    }

    def check(name, stage):
        result_df = materialize(stage(spark, docs_df, folder))
        rows = result_df.collect()
        assert_same_rows([row.doc_id for row in rows], expected_ids_by_stage[name])
        if name != "best_fit_packing":
            assert result_df.dtypes == docs_df.dtypes
            assert all(
                row[column] == f"own {column}"
                for row in rows
                for column in CLASHING_COLUMNS
            )

    run_subtests(
        subtests, check, {name: (name, stage) for name, stage in corpus_pipeline.STAGES}
    )


def test_n_chars_is_recomputed_after_passage_removal(spark, folder):
    docs_df = documents(spark, [(1, f"é {PASSAGE}"), (2, f"{PASSAGE} ab"), (3, None)])
    deduplicated_df = pipeline.remove_repeated_passages(spark, docs_df, folder)
    assert_same_rows(
        deduplicated_df.select("text", "n_chars"), [("é", 1), ("ab", 2), (None, None)]
    )
    assert (
        pipeline.remove_repeated_passages(
            spark, docs_df.drop("n_chars"), folder
        ).columns
        == docs_df.columns[:-1]
    )


def test_detects_benchmark_leak_partially_removed_by_deduplication(spark, tmp_path):
    words = generate_text("long item", 58).split()
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(words)]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        (doc_id, f"{generate_text(doc_id, 80)} {' '.join(words[:count])}")
        for doc_id, count in ((1, 58), (2, 35))
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    stages = [pipeline.remove_repeated_passages, pipeline.remove_benchmark_leaks]
    assert_same_rows(
        pipeline.run_stages(spark, str(tmp_path), stages).select("doc_id", "text"),
        [(2, generate_text(2, 80))],
    )


def test_corpus_without_language_labels_is_retained_with_a_warning(spark, folder):
    docs_df = documents(spark, [(1, "kari"), (2, "мир"), (3, "12"), (4, None)])
    with pytest.warns(UserWarning, match="no document has a language"):
        filtered_df = pipeline.filter_languages(spark, docs_df, folder)
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (2,)])
