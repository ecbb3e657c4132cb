"""All documents in these tests, including the forged ones, are synthetic."""

import pytest
from pyspark.sql.functions import col

from tablekeeper.llm.manifest import compute_root_from_proof
from tablekeeper.llm.releases import update_manifest, diff_manifests, verify_inclusion
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.llm.test_manifest import (
    INTERNAL_COLUMNS,
    make_corpus,
    compute_leaf_hash,
    reference_manifest,
)

MANIFEST_SCHEMA = (
    "doc_id bigint, group string, position bigint, leaf string, subroot string, root string,"
    " proof array<struct<slot: int, siblings: array<string>>>"
)


def entries(rows):
    return [entry for _, entry in reference_manifest(rows)] if rows else []


@pytest.fixture
def stored(spark):
    """Return a factory that builds a manifest DataFrame from rows."""
    return lambda rows: spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(2)


def test_incremental_manifest_update_matches_full_rebuild(spark, stored, as_if_large):
    rows = (
        make_corpus({"north": 9, "south": 4})
        + make_edge_case_rows()
        + [(7, "copy")] * 15
    )
    upserted_rows = [
        (907, "edited", "east"),
        (None, "nameless"),
        (2000, None),
        (2000, None),
    ]
    docs_df = with_clashing_columns(documents(spark, upserted_rows), INTERNAL_COLUMNS)
    deleted_ids_df = spark.sql("SELECT explode(array(909, 907, 31337)) AS doc_id")
    unchanged_rows = [row for row in rows if row[0] not in (907, 909, None)]
    assert_same_rows(
        update_manifest(stored(entries(rows)), docs_df, deleted_ids_df),
        entries(unchanged_rows + upserted_rows),
    )


def test_deleting_all_documents_returns_empty_manifest(spark, stored):
    docs_df = documents(spark, [(1, "a")])
    assert (
        update_manifest(
            stored(entries([(1, "a")])), docs_df.limit(0), docs_df
        ).collect()
        == []
    )


def test_manifest_diff_ignores_position_only_changes(stored):
    old_df = stored(
        entries([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None), (None, "e")])
    )
    new_df = stored(
        entries([(2, "b"), (3, "c", "north"), (4, "d"), (4, "d"), (5, ""), (6, "f")])
    )
    assert_same_rows(
        diff_manifests(old_df, new_df),
        [
            (1, "removed", 1, 0),
            (3, "changed", 1, 1),
            (4, "changed", 0, 1),
            (5, "changed", 1, 1),
        ]
        + [(6, "added", 0, 1), (None, "removed", 1, 0)],
    )
    assert (
        diff_manifests(new_df, new_df).collect()
        == diff_manifests(stored([]), stored([])).collect()
        == []
    )


def test_verification_rejects_forged_documents_despite_matching_manifest(
    spark, stored, as_if_large
):
    rows = make_corpus({"north": 6}) + make_edge_case_rows()
    forged = (907, "forged")
    added = (3000, "added")
    root = entries(rows)[0][5]
    genuine_rows = rows[::2] + [rows[0]] * 12
    manifest_df = stored(entries(rows) + entries([*rows, forged]))
    docs_df = with_clashing_columns(
        documents(spark, [*genuine_rows, forged, added]),
        [*INTERNAL_COLUMNS, "verdict", "proven"],
    )
    verdicts = [(row, "genuine") for row in genuine_rows] + [
        (forged, "unproven"),
        (added, "unlisted"),
    ]
    assert_same_rows(
        verify_inclusion(docs_df, manifest_df, root),
        [(row[0], compute_leaf_hash(row), verdict) for row, verdict in verdicts],
    )
    assert verify_inclusion(docs_df.limit(0), stored([]), root).collect() == []


def test_verification_rejects_hash_embedded_in_text_and_malformed_proofs(spark, stored):
    forged = (2, "forged")
    ((*_, root, proof),) = entries([(1, compute_leaf_hash(forged))])
    embedded_hash_proof = [(1, ["1:1---64:"]), *proof]
    invalid_proofs = [
        embedded_hash_proof,
        None,
        [None],
        [(-1, [])],
        [(2**31 - 1, [root])],
        [(0, [None])],
    ]
    manifest_df = stored(
        [
            (2, None, 0, compute_leaf_hash(forged), root, root, invalid_proof)
            for invalid_proof in invalid_proofs
        ]
    )
    assert (
        manifest_df.limit(1)
        .select(compute_root_from_proof(col("leaf"), col("proof")))
        .first()[0]
        == root
    )
    assert (
        verify_inclusion(documents(spark, [forged]), manifest_df, root).first().verdict
        == "unproven"
    )
