import random
import re
import string

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tablekeeper.llm.queries import near_duplicates
from tablekeeper.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_links,
)
from tests.comparing import assert_same_rows, collect_task_metrics
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_hamming_pairs(distinct_fingerprints, 3)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_clusters_match_reference_on_sample_documents(spark, data):
    expected = reference_clusters(
        read_sample_rows(data / "sf0.001", "documents", "doc_id", "text")
    )
    result_df = near_duplicates(spark, str(data / "sf0.001"))
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}", cluster_id)
            for doc_id, fingerprint, cluster_id in expected
        ],
    )


def test_clusters_match_reference_with_edge_cases_duplicates_and_chained_edits(
    spark, as_if_large
):
    words = generate_text("chain", 1200).split()
    edit_chain = [
        (100 - step, " ".join(words[3 * step :][:1000])) for step in range(30)
    ]
    rows = (
        make_edge_case_rows()
        + edit_chain
        + [(200 + i, generate_text("copy", 20).upper()) for i in range(30)]
        + [(7, "Two WORDS")]
    )
    rows += [(None, generate_text("copy", 20))]
    expected = [
        (doc_id, to_signed_int64(fingerprint), cluster_id)
        for doc_id, fingerprint, cluster_id in reference_clusters(rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_spanning_links_preserve_connected_components_with_skewed_buckets(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    fingerprints |= {rng.getrandbits(14) << 50 for _ in range(120)}
    df = table(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        pa.schema({"fingerprint": pa.int64()}),
    )
    links = {
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_links(df, distance, tile_rows=32).collect()
    }
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 400)
    other_text = generate_text(2, 400)
    rows = [
        (None, text),
        (5, text.upper()),
        (3, text + "\n"),
        (3, text + "\n"),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(3, text + "\n"), (None, other_text), (8, None)])


def test_deduplication_keeps_one_copy_of_heavily_duplicated_row(spark, as_if_large):
    distinct_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(1, 41)]
    hot_row = (0, generate_text("hot", 60))
    duplicate_rows = [(100 + i, distinct_rows[0][1]) for i in range(40)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [hot_row] * 40 + distinct_rows + duplicate_rows)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [hot_row, *distinct_rows]
    )


def test_deduplication_shuffles_few_rows_when_most_are_unique(spark, as_if_large):
    rows = [(doc_id, generate_text(doc_id % 1900, 12)) for doc_id in range(2000)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert (
        collect_task_metrics(
            spark,
            lambda: assert_same_rows(
                deduplicated_df.select("doc_id", "text"), rows[:1900]
            ),
        )["shuffled"]
        < 300
    )
