import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from xxhash import xxh64_intdigest

from tablekeeper.llm import decontamination
from tablekeeper.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tablekeeper.llm.queries import contaminated_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
ITEMS = [
    (1, generate_text("a", 12)),
    (2, generate_text("b", 70)),
    (3, generate_text("c", 70)),
    (4, "ka ri " * 10),
    (5, generate_text("b", 64)),
]
ITEMS += [(6, "zzz"), (7, "ri ka"), (8, generate_text("b", 4))]


def count_ngrams(words, length):
    return Counter(
        " ".join(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    )


def weight(shingles):
    return sum(len(shingle) * count for shingle, count in shingles.items())


def fingerprint(words):
    bit_counts = sum(
        np.array([xxh64_intdigest(word, 42) >> bit & 1 for bit in range(64)])
        for word in words
    )
    return 2 * bit_counts > len(words)


def reference_window_matches(rows, items, config):
    for doc_id, text in rows:
        for item_id, item in items:
            words = text.upper().split()
            item_words = item.upper().split()
            size = len(item_words)
            item_shingles = count_ngrams(item_words, config.shingle_words)
            matches = []
            for start in range(max(len(words) - size, 0) + 1):
                window_shingles = count_ngrams(
                    words[start : start + size], config.shingle_words
                )
                similarity = weight(window_shingles & item_shingles) / weight(
                    window_shingles | item_shingles
                )
                if similarity >= config.min_similarity:
                    distance = int(
                        (
                            fingerprint(words[start : start + size])
                            != fingerprint(item_words)
                        ).sum()
                    )
                    matches += [(-similarity, start, distance)] * (
                        distance <= config.radius
                    )
            if matches:
                similarity, start, distance = min(matches)
                yield doc_id, item_id, -similarity, distance, start, size


@pytest.mark.parametrize(
    "matching, broadcast_bytes",
    [
        (MatchConfig(), 2**26),
        (MatchConfig(5, min_similarity=0.6, radius=9, blocks=4), 0),
    ],
)
def test_leaks_match_brute_force_window_search(
    spark, monkeypatch, as_if_large, matching, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = generate_text("b", 70).split()
    passages = [text for _, text in ITEMS] + [
        "ka ri " * 30,
        "ka ri " * 4,
        " ".join(reversed(words)),
    ]
    passages += [
        " ".join(words[:i] + ["zzz"] * num_inserted + words[i + 1 :])
        for i in range(0, 70, 9)
        for num_inserted in range(3)
    ]
    passages += [" ".join(words[:prefix_length]) for prefix_length in range(40, 70, 4)]
    rows = list(
        enumerate(
            passages
            + [
                f"{generate_text(text, 20)} {text} {generate_text(text[::-1], 9)}"
                for text in passages
            ]
        )
    )
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, ITEMS, BENCHMARK_SCHEMA), matching
    )
    assert_same_rows(leaks_df, reference_window_matches(rows, ITEMS, matching))


def test_handles_edge_case_documents_and_items(spark):
    item = "Die große Straße, 12 mal am Tag"
    items = [
        (1, item),
        (1, item),
        (None, generate_text("no id", 50)),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    contaminated_rows = [
        (1, f"{generate_text(1, 50_000)} DIE GROSSE\nSTRASSE 12 MAL AM TAG!"),
        (2, item),
        (2, item),
    ]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    flagged_df = flag_contaminated(
        docs_df, with_clashing_columns(table(spark, items, BENCHMARK_SCHEMA))
    )
    expected_flags = [
        (row[0], row in contaminated_rows or row[1] == generate_text("no id", 50))
        for row in make_edge_case_rows() + contaminated_rows
    ]
    assert_same_rows(
        flagged_df,
        [
            (doc_id, has_leak, int(has_leak), float(has_leak))
            for doc_id, has_leak in expected_flags
        ],
    )


def test_detects_short_items_and_items_without_spaces(spark):
    items = list(
        enumerate(
            [
                "Who wrote Stoven Mak?",
                "Lumak ny",
                "Heldra",
                "到底是谁写了这本关于白色大鱼和老船长的书？",
                "ใครเขียนหนังสือ",
            ]
        )
    )
    rows = [
        *items,
        (10, "So WHO wrote stoven mak"),
        (11, "a lumak, ny"),
        (13, "请问到底是谁写了这本关于白色小鱼和老船长的书呢"),
    ]
    rows += [
        (20, "Who wrote it?"),
        (21, "ny lumak"),
        (22, "heldras"),
        (23, "这本书是谁写的"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).select("doc_id", "item_id")
    assert_same_rows(
        leaks_df, [(doc_id, doc_id % 10) for doc_id, _ in rows if doc_id < 20]
    )


def test_detects_items_with_one_word_substituted_inserted_or_deleted(spark, data):
    rng = random.Random(0)
    items = read_sample_rows(data / "sf0.1", "benchmark", "item_id", "text")
    rows = []
    for edit_type, (num_inserted, num_deleted) in enumerate([(1, 1), (1, 0), (0, 1)]):
        for item_id, text in items:
            words = text.split()
            position = rng.randrange(1, len(words) - 1)
            edited = " ".join(
                [
                    *words[:position],
                    *[generate_text(item_id, 1)] * num_inserted,
                    *words[position + num_deleted :],
                ]
            )
            rows.append(
                (
                    3 * item_id + edit_type,
                    f"{generate_text(text, 20)} {edited} {generate_text(edited, 20)}",
                )
            )
    leaks = find_leaks(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert all(row.doc_id // 3 == row.item_id for row in leaks)
    assert all(
        sum(row.doc_id % 3 == edit_type for row in leaks) >= 0.9 * len(items)
        for edit_type in range(3)
    )


def test_item_fragment_is_a_leak_only_if_original_contained_full_item(spark):
    words = generate_text("item", 58).split()
    filler = generate_text("filler", 30)
    item = " ".join(words)
    suffix = " ".join(words[-5:])
    originals = [
        (1, f"{filler} {item}"),
        (2, f"{filler} {item}"),
        (3, f"ka {suffix}"),
        (4, item),
        (None, item),
    ]
    clean_rows = [
        (2, f"{filler} {' '.join(words[-4:])}"),
        (3, suffix),
        (5, suffix),
        (None, suffix),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, f"{filler} {suffix}"),
                (1, f"{filler} {suffix}"),
                (6, item),
                *clean_rows,
            ],
        )
    )
    benchmark_df = table(spark, [(None, item)], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(
        docs_df,
        benchmark_df,
        originals=with_clashing_columns(documents(spark, originals)),
    )
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, [(1, generate_text(1, 30))]),
        table(spark, [], BENCHMARK_SCHEMA),
    )
    assert flagged_df.collect() == [(1, False, 0, 0)]


def test_flags_sample_documents_without_python_udfs_or_cross_joins(
    spark, data, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def read_normalized(table_name, id_column):
        rows = read_sample_rows(data_dir, table_name, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.upper())))
            for row_id, text in rows
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    data_dir = data / "sf0.01"
    flagged_df = contaminated_documents(spark, str(data_dir)).select(
        "doc_id", "contaminated"
    )
    items = [text for _, text in read_normalized("benchmark", "item_id")]
    assert_same_rows(
        flagged_df,
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in read_normalized("documents", "doc_id")
        ],
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
