"""Update, diff and verify corpus releases using Merkle manifests.

A manifest stores a digest of every text, so updates and diffs never read unchanged texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    forall,
    size,
    struct,
    when,
    xxhash64,
)

from tablekeeper.llm.manifest import (
    MerkleLayout,
    build_leaf_entries,
    build_manifest_from_entries,
    compute_root_from_proof,
)
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize

_ID_JOIN_KEY = ["id_hash", "id"]


def update_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    deletes: DataFrame | None = None,
    layout: MerkleLayout = MerkleLayout(),
) -> DataFrame:
    """Return the manifest after removing the ids in ``deletes`` and upserting ``docs``.

    The result equals a full rebuild from the new corpus. Existing rows whose ``doc_id`` is in either input are removed
    (null-safe match), and all rows of ``docs`` are inserted, including duplicates. Deleting an unknown id is a no-op.
    Other columns are ignored, and an emptied corpus returns no rows. ``layout`` must match the existing manifest.
    """
    upserts = materialize(build_leaf_entries(docs, layout))
    ids = (
        upserts.select("doc_id")
        if deletes is None
        else upserts.select("doc_id").union(deletes.select("doc_id"))
    )
    changed_keys = materialize(_with_join_key(ids).select(*_ID_JOIN_KEY).distinct())
    unchanged = salted_join(
        _with_join_key(manifest.select(*upserts.columns)),
        changed_keys,
        _ID_JOIN_KEY,
        "left_anti",
    )
    return build_manifest_from_entries(
        unchanged.select(*upserts.columns).union(upserts), layout
    )


def diff_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two manifests, with its ``change``: added, removed or changed.

    ``leaves_lost`` and ``leaves_gained`` count rows present on only one side, so an extra duplicate is a change. Moving
    a document within the tree is not. Null ids are treated as one id, and either side may be empty.
    """
    combined = before.selectExpr("doc_id", "leaf", "false AS later").union(
        after.selectExpr("doc_id", "leaf", "true")
    )
    leaves = combined.groupBy("doc_id", "leaf").agg(
        expr("count_if(NOT later) AS had"), expr("count_if(later) AS has")
    )
    change = (
        when(F.sum("had") == 0, "added")
        .when(F.sum("has") == 0, "removed")
        .otherwise("changed")
    )
    lost = "sum(greatest(had - has, 0)) AS leaves_lost"
    gained = "sum(greatest(has - had, 0)) AS leaves_gained"
    doc_changes = leaves.groupBy("doc_id").agg(
        change.alias("change"), expr(lost), expr(gained)
    )
    return doc_changes.filter("leaves_lost + leaves_gained > 0")


def verify_inclusion(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    layout: MerkleLayout = MerkleLayout(),
) -> DataFrame:
    """Verify each row of ``docs`` against a release's Merkle ``root``, returning ``doc_id``, ``leaf`` and ``verdict``.

    Only the root has to come from a trusted source. The documents and manifest may be any subset of a release, such as
    one shard from a mirror. The ``verdict`` is ``genuine`` if the manifest has a valid inclusion proof for the row's
    digest, ``unproven`` if it lists the digest without a valid proof, and ``unlisted`` for a modified or added row.
    Duplicate rows get the same verdict, other columns are ignored, and empty input returns no rows.
    """
    matches_root = compute_root_from_proof(
        col("leaf"), when(_is_proof_well_formed(layout), col("proof"))
    ).eqNullSafe(root)
    proof_results = materialize(
        manifest.groupBy("leaf").agg(bool_or(matches_root).alias("proven"))
    )
    joined = salted_join(
        materialize(build_leaf_entries(docs, layout)), proof_results, "leaf", "left"
    )
    verdict = (
        when(col("proven"), "genuine")
        .when(~col("proven"), "unproven")
        .otherwise("unlisted")
    )
    return joined.select("doc_id", "leaf", verdict.alias("verdict"))


def _is_proof_well_formed(layout: MerkleLayout) -> Column:
    """Check that every ``proof`` step has well-formed sibling digests, fits the fan-out and has its slot in range."""

    def is_valid_step(step: Column) -> Column:
        siblings = step["siblings"]
        has_valid_digests = forall(
            siblings, lambda sibling: sibling.rlike(r"\A[0-9a-f]{64}\z")
        )
        return (
            has_valid_digests
            & (size(siblings) < layout.fan_out)
            & step["slot"].between(0, size(siblings))
        )

    return forall("proof", is_valid_step)


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a join key: a struct for null-safe equality, and a hash because a salted join needs a scalar first key."""
    return df.withColumns(
        {"id_hash": xxhash64(col("doc_id").cast("string")), "id": struct("doc_id")}
    )
