import random
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from tablekeeper.llm import substrings
from tablekeeper.llm.substrings import strip_repeated_passages, deduplicate_passages
from tablekeeper.session import materialize, get_shuffle_partitions
from tests.comparing import assert_same_rows, collect_task_metrics
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(rows, window):
    def get_ngrams(words):
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), [
            (span[0], span[-1] + 1) for span in spans
        ], remaining_words


def assert_matches_reference(result_df, rows, window):
    assert_same_rows(
        [(*row[:4], split_words(row.text)) for row in result_df.collect()],
        reference_substring_dedup(rows, window),
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 10**6), (6, 10**6), (6, 300), (8, 100)]
)
def test_matches_reference_on_random_texts_with_small_vocabulary(
    spark, window, block_bytes
):
    rng = random.Random(window)
    vocabulary = ["a ", "b\n", "A  ", "é\t"]
    rows = [
        (doc_id, "".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    assert_matches_reference(
        strip_repeated_passages(documents(spark, rows), window, block_bytes),
        rows,
        window,
    )


def test_matches_reference_with_edge_cases_and_heavily_duplicated_passage(
    spark, as_if_large
):
    shared_passage_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} <{doc_id} {generate_text('hot', 60)} {doc_id}>",
        )
        for doc_id in range(50)
    ]
    boundary_rows = [
        (100 + i, f"x{i} {generate_text(size, size)} y{i}")
        for i, size in enumerate([134, 134])
    ]
    boundary_rows += [
        (110 + i, f"x{i} {generate_text(f'{size}', size)} y{i}")
        for i, size in enumerate([34, 34, 35, 35])
    ]
    rows = (
        make_edge_case_rows()
        + shared_passage_rows
        + boundary_rows
        + [
            (200, "ha " * 35),
            (201, "ho " * 36),
            (202, generate_text("long", 60_000)[-400:]),
        ]
    )
    assert_matches_reference(
        strip_repeated_passages(
            with_clashing_columns(documents(spark, rows)), block_bytes=8000
        ),
        rows,
        35,
    )


@pytest.mark.parametrize("blocks, tasks", [(20, 8), (320, 20)])
def test_shuffle_partitions_scale_with_corpus_size(spark, monkeypatch, blocks, tasks):
    plans = []

    def capture_plan_and_materialize(spans_df):
        plans.append(spans_df._jdf.queryExecution().executedPlan().toString())
        return materialize(spans_df)

    monkeypatch.setattr(substrings, "materialize", capture_plan_and_materialize)
    rows = [(doc_id, generate_text(doc_id % 250, 60)[:100]) for doc_id in range(blocks)]
    assert_matches_reference(
        strip_repeated_passages(documents(spark, rows), 6, block_bytes=100), rows, 6
    )
    assert re.findall(r"hashpartitioning\(bucket#\w+, (\d+)\)", "".join(plans)) == [
        str(tasks)
    ]
    assert get_shuffle_partitions(spark) == 8


def test_deduplication_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a\tb\n\nx y z  c\n"),
        (2, "d  x y\nz\n"),
        (3, "x y z"),
        (4, " e  f "),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = deduplicate_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df,
        [(1, " a\tb\n\nc\n"), (2, "d"), (4, " e  f "), (5, None), (6, "")],
    )


@pytest.mark.parametrize("block_bytes", [150, 3000])
def test_spans_match_reference_when_fan_out_is_capped(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substrings, "MAX_FAN_OUT", 2)
    rng = random.Random(0)
    vocabulary = ["a ", "b\n", "A  ", "é\t"]
    rows = [
        (doc_id, "".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
        for doc_id in range(90)
    ]
    rows += [
        (100 + i, f"{generate_text(i, 9)} {generate_text('hot', 12)}")
        for i in range(45)
    ] + make_edge_case_rows()[:5]
    assert_matches_reference(
        strip_repeated_passages(documents(spark, rows), 7, block_bytes), rows, 7
    )


@pytest.mark.parametrize("corpus_bytes", [30e9, 60e9, 3e12, 100e12])
def test_shuffle_output_per_block_is_bounded_at_any_corpus_size(corpus_bytes):
    text = " ".join(map(str, range(600_000)))
    block = pa.record_batch({"key": [{"doc_id": 1}], "text": [text], "row": [0]})
    fan_out, relayed = substrings.plan_fan_out(int(corpus_bytes) // len(text))
    (output_batch,) = substrings.deal_windows([block], 35, fan_out, relayed, len(text))
    assert (
        output_batch.num_rows <= substrings.MAX_FAN_OUT
        and output_batch.nbytes < 21 * 600_000
    )


def test_few_documents_without_duplicate_passages_are_shuffled(spark, as_if_large):
    rows = [
        (doc_id, f"{doc_id} {generate_text(doc_id % 1950, 12)}")
        for doc_id in range(2000)
    ]
    deduplicated_df = deduplicate_passages(documents(spark, rows), 12).select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, text if 50 <= doc_id < 1950 else str(doc_id)) for doc_id, text in rows
    ]
    assert (
        collect_task_metrics(
            spark, lambda: assert_same_rows(deduplicated_df, expected)
        )["shuffled"]
        < 300
    )
