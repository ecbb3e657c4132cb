"""Build a Merkle manifest of a corpus: a root hash that commits to every document, and an inclusion proof for each.

Each group's documents are the leaves of a tree, and the group roots are the leaves of a top-level tree. A parent's
digest is the SHA-256 of its children's hex digests. Each parent caches the hash state before every child, so replacing
a child only requires resuming that state with the replacement and its right siblings.

No task has to hold a whole tree. Each level is split into tiles (whole subtrees), whose roots form the next tier.
Proofs are then propagated top-down through the tiers, one row per tile. Hash states cannot be serialized, so each tile
computes the states of its own parents and its few ancestors once and reuses them for all its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablekeeper.llm.batches import build_list_array
from tablekeeper.operators.ranking import assign_ids
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize, get_shuffle_partitions

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})
_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_NODE_SCHEMA = "tree bigint, size bigint, position bigint, digest string"
_PROOF_RESULT_SCHEMA = (
    f"subroot string, root string, proof {_PROOF_SCHEMA}, folded_root string"
)


@dataclass(frozen=True)
class MerkleLayout:
    """Merkle tree configuration: the fields hashed into each leaf, the grouping column and the fan-out.

    ``tile_levels`` is the number of levels a task processes at once, and only affects performance.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    group: str = "lang"
    fan_out: int = 2
    tile_levels: int = 12

    def __post_init__(self):
        if self.fan_out < 2 or not 1 < self.tile_nodes <= 2**16:
            raise ValueError(
                "a parent needs two children or more, and a tile from 2 to 65,536 nodes"
            )

    @property
    def tile_nodes(self) -> int:
        """Maximum number of input nodes per tile."""
        return self.fan_out**self.tile_levels


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> DataFrame:
    """Return ``doc_id``, ``group``, in-group ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    Leaves are sorted by id within each group, and groups in byte order, both with nulls first. Every ``fan_out``
    consecutive nodes are hashed into a parent, including a shorter final chunk, until one node remains. A proof has one
    step per level up to the root, holding the node's ``slot`` under its parent and its ``siblings``.

    Texts are hashed in full, and null is distinct from empty. Rows that share an id, including exact duplicates, each
    get a leaf, ordered by digest. Other columns are ignored, and empty input returns no rows.
    """
    return build_manifest_from_entries(build_leaf_entries(docs, layout), layout)


def build_leaf_entries(
    docs: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Project documents to the columns needed to build the tree: ``doc_id``, ``group`` and the ``leaf`` digest."""
    group = col(layout.group).cast("string").alias("group")
    return docs.select("doc_id", group, leaf_digest(layout.fields).alias("leaf"))


def build_manifest_from_entries(
    entries: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Build a manifest from the output of :func:`build_leaf_entries`."""
    return _build_merkle_tree(
        entries.withColumn("presented", lit(None).cast("string")), layout
    ).drop("folded_root")


def audit_copy(
    docs: DataFrame, copy: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Build the manifest of ``docs`` and verify ``copy`` against it. See :func:`audit_against_manifest`."""
    return audit_against_manifest(
        materialize(build_leaf_entries(docs, layout)), copy, layout
    )


def audit_against_manifest(
    manifest: DataFrame, copy: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Return a stored manifest's rows with ``folded_root`` and a ``verified`` flag for whether it equals the root.

    ``folded_root`` is the root recomputed with only this leaf replaced by the digest of the ``copy`` row with the same
    id. If several rows match, an unchanged one is preferred, then the one with the smallest digest. If none match,
    ``folded_root`` is null and ``verified`` is false. Ids are compared null-safely.
    """
    join_keys = ["id_hash", "id"]

    def with_join_keys(entries: DataFrame) -> DataFrame:
        return entries.withColumns(
            {"id_hash": xxhash64("doc_id"), "id": struct("doc_id")}
        )

    copy_leaves = materialize(
        with_join_keys(build_leaf_entries(copy, layout))
        .select(*join_keys, "leaf")
        .distinct()
    )
    entries = with_join_keys(manifest.select("doc_id", "group", "leaf"))
    entries = salted_join(
        entries,
        copy_leaves.withColumn("intact", col("leaf")),
        ["leaf", *join_keys],
        "left",
    )
    entries = salted_join(
        entries,
        copy_leaves.groupBy(*join_keys).agg(F.min("leaf").alias("other")),
        join_keys,
        "left",
    )
    recomputed = _build_merkle_tree(
        entries.select(
            "doc_id", "group", "leaf", coalesce("intact", "other").alias("presented")
        ),
        layout,
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, so a document can be verified without the full manifest."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(
            array_join(array_insert(step["siblings"], step["slot"] + 1, digest), ""),
            256,
        )

    return aggregate(proof, leaf, hash_parent)


class ParentNode:
    """An internal node that stores the ``digest`` of its ``children`` and caches the hash state before each child."""

    def __init__(self, children: Sequence[str]):
        self.children = children
        self._states = []
        state = hashlib.sha256()
        for slot, child in enumerate(children):
            self._states.append((state.copy(), "".join(children[slot + 1 :])))
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Return this node's digest recomputed with ``replacement`` as the child at ``slot``."""
        prefix_state, right_siblings = self._states[slot]
        state = prefix_state.copy()
        state.update((replacement + right_siblings).encode())
        return state.hexdigest()

    def step(self, slot: int) -> dict:
        """Return the proof step for the child at ``slot``."""
        return {
            "slot": slot,
            "siblings": [*self.children[:slot], *self.children[slot + 1 :]],
        }


class MerkleTile:
    """A subtree over consecutive nodes, rooted at ``top``, plus its ancestors up to the tree's ``root``.

    ``size`` is the number of nodes in the whole level. ``top_proof`` is the inclusion proof of ``top``.
    """

    def __init__(
        self,
        digests: list[str],
        size: int,
        layout: MerkleLayout,
        top_proof: Sequence[dict] = (),
    ):
        self._nodes = len(digests)
        self._fan_out = layout.fan_out
        self._levels = []
        self._ancestors = []
        while len(self._levels) < layout.tile_levels and size > layout.fan_out ** len(
            self._levels
        ):
            self._levels.append(
                [ParentNode(children) for children in batched(digests, layout.fan_out)]
            )
            digests = [parent.digest for parent in self._levels[-1]]
        self.top = self.root = digests[0]
        for step in top_proof:
            slot, siblings = step["slot"], step["siblings"]
            ancestor = ParentNode([*siblings[:slot], self.root, *siblings[slot:]])
            self._ancestors.append((ancestor, slot))
            self.root = ancestor.digest

    def fold(self, position: int, digest: str) -> str:
        """Return the tree's root recomputed with ``digest`` replacing the tile's node at ``position``."""
        for level in self._levels:
            position, slot = divmod(position, self._fan_out)
            digest = level[position].fold(slot, digest)
        for ancestor, slot in self._ancestors:
            digest = ancestor.fold(slot, digest)
        return digest

    def proofs(self) -> pa.ListArray:
        """Return the inclusion proof of each input node. Steps shared between proofs are built only once."""
        steps = []
        step_indices = np.empty(
            (self._nodes, len(self._levels) + len(self._ancestors)), np.int64
        )
        for height, level in enumerate(self._levels):
            step_indices[:, height] = (
                len(steps) + np.arange(self._nodes) // self._fan_out**height
            )
            steps += [
                parent.step(slot)
                for parent in level
                for slot in range(len(parent.children))
            ]
        step_indices[:, len(self._levels) :] = len(steps) + np.arange(
            len(self._ancestors)
        )
        steps += [ancestor.step(slot) for ancestor, slot in self._ancestors]
        return build_list_array(
            np.full(self._nodes, step_indices.shape[1]),
            pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.ravel()),
        )


def _build_merkle_tree(entries: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build manifest rows from ``doc_id``, ``group`` and ``leaf``, recomputing the root for each ``presented`` leaf."""
    # The input partition id breaks ties between duplicate rows, so the sort can split them across partitions.
    entries = materialize(entries.withColumn("reader", spark_partition_id()))
    ordered = assign_ids(
        entries, ["group", "doc_id", "leaf", "reader"], "number", start=0
    )
    leaves = ordered.rows.withColumns(
        {"group_hash": xxhash64("group"), "group_key": struct("group")}
    )
    groups = leaves.groupBy("group_hash", "group_key").agg(
        F.min("number").alias("tree"), count("*").alias("size")
    )
    leaves = salted_join(
        leaves, materialize(groups), ["group_hash", "group_key"]
    ).selectExpr(
        "tree",
        "size",
        "number - tree AS position",
        "leaf AS digest",
        "doc_id",
        "group",
        "presented",
    )
    group_tiers, subroots = _build_tiers(leaves, ordered.count, layout)

    ranked = assign_ids(
        subroots.selectExpr("tree AS below", "digest"), ["below"], "position", start=0
    )
    top_tiers, _ = _build_tiers(
        ranked.rows.selectExpr("0L AS tree", f"{ranked.count}L AS size", "*"),
        ranked.count,
        layout,
    )
    root_proof = entries.sparkSession.range(
        min(ranked.count, 1), numPartitions=1
    ).selectExpr(
        "0L AS tree",
        "0L AS position",
        "string(NULL) AS subroot",
        f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
    )
    subroot_proofs = _descend(top_tiers, root_proof, layout).selectExpr(
        "below AS tree", "0L AS position", "digest AS subroot", "proof"
    )
    return _descend(group_tiers, subroot_proofs, layout).selectExpr(
        "doc_id",
        "group",
        "position",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
    )


def _group_by_tile(nodes: DataFrame, nodes_per_tile: int) -> GroupedData:
    """Group nodes by tile. Tiles are small but expensive to hash, so their partitions must not be coalesced by size."""
    nodes = nodes.withColumn("tile", expr(f"position DIV {nodes_per_tile}"))
    return nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "tree", "tile"
    ).groupBy("tree", "tile")


def _build_tiers(
    nodes: DataFrame, max_leaves: int, layout: MerkleLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tiers (bottom-up) and the roots of a forest with at most ``max_leaves`` leaves per tree."""

    def compute_tile_root(tile: pa.Table) -> pa.Table:
        first_row = tile.slice(0, 1).to_pylist()[0]
        digest = MerkleTile(
            tile.sort_by("position")["digest"].to_pylist(), first_row["size"], layout
        ).top
        size = (first_row["size"] - 1) // layout.tile_nodes + 1
        return pa.table(
            {
                "tree": [first_row["tree"]],
                "size": [size],
                "position": [first_row["tile"]],
                "digest": [digest],
            }
        )

    tiers = []
    while not tiers or max_leaves > layout.tile_nodes ** len(tiers):
        tiers.append(nodes)
        node_digests = nodes.select("tree", "size", "position", "digest")
        nodes = materialize(
            _group_by_tile(node_digests, layout.tile_nodes).applyInArrow(
                compute_tile_root, _NODE_SCHEMA
            )
        )
    return tiers, nodes


def _descend(
    tiers: list[DataFrame], proofs: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Propagate each root's ``subroot`` and ``proof`` down the tiers and return the lowest tier with its proofs."""

    def attach_proofs(nodes: pa.Table, tile_root: pa.Table) -> pa.Table:
        (root_row,), nodes = tile_root.to_pylist(), nodes.sort_by(
            "position"
        ).drop_columns("tile")
        num_nodes = nodes.num_rows
        tile = MerkleTile(
            nodes["digest"].to_pylist(),
            nodes["size"][0].as_py(),
            layout,
            root_row["proof"],
        )
        presented_digests = (
            nodes["presented"].to_pylist()
            if "presented" in nodes.column_names
            else [None] * num_nodes
        )
        recomputed_roots = [
            digest and tile.fold(position, digest)
            for position, digest in enumerate(presented_digests)
        ]
        return (
            nodes.append_column(
                "subroot", pa.array([root_row["subroot"]] * num_nodes, pa.string())
            )
            .append_column("root", pa.array([tile.root] * num_nodes))
            .append_column("proof", tile.proofs())
            .append_column("folded_root", pa.array(recomputed_roots, pa.string()))
        )

    for nodes in reversed(tiers):
        tile_roots = _group_by_tile(
            proofs.select("tree", "position", "subroot", "proof"), 1
        )
        schema = StructType([*nodes.schema, *StructType.fromDDL(_PROOF_RESULT_SCHEMA)])
        proofs = (
            _group_by_tile(nodes, layout.tile_nodes)
            .cogroup(tile_roots)
            .applyInArrow(attach_proofs, schema)
        )
    return proofs
