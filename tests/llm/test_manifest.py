import hashlib
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql.functions import col

from tablekeeper.llm import manifest
from tablekeeper.llm.manifest import (
    MerkleLayout,
    ParentNode,
    audit_against_manifest,
    audit_copy,
    build_manifest,
    leaf_digest,
    compute_root_from_proof,
)
from tablekeeper.session import materialize
from tests.comparing import assert_same_rows, run_subtests
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

INTERNAL_COLUMNS = (
    "leaf root proof tree tile position digest presented number reader id".split()
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = [*row, None, None, None][:5]
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fan_out))
        for proof, position in zip(proofs, positions):
            group, slot = sibling_groups[position // fan_out], position % fan_out
            proof.append((slot, group[:slot] + group[slot + 1 :]))
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=2):
    """Yield each document paired with its expected manifest entry."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    ):
        rows_by_lang[[*row, None][2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_merkle_tree(
            [compute_leaf_hash(row) for row in rows_by_lang[lang]], fan_out
        )
        for lang in langs
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for lang, (subroot, proofs), subroot_proof in zip(langs, subtrees, subroot_proofs):
        for position, (row, proof) in enumerate(zip(rows_by_lang[lang], proofs)):
            yield row, (
                row[0],
                lang,
                position,
                compute_leaf_hash(row),
                subroot,
                root,
                proof + subroot_proof,
            )


def folded_by_hand(node_hash, proof):
    for slot, siblings in proof:
        node_hash = digest(*siblings[:slot], node_hash, *siblings[slot:])
    return node_hash


def make_corpus(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (i * 37 % 1009 - 500, generate_text(i, 3), lang, "web", i)
        for i, lang in enumerate(langs)
    ]


def test_manifest_matches_reference_for_any_tile_size(spark, subtests, as_if_large):
    skewed_rows = make_corpus(
        {
            "north": 67,
            "south": 16,
            None: 17,
            "": 1,
            "é": 2,
            "～": 5,
            "😀": 4,
            "Z": 9,
            "z": 3,
        }
    )

    def check(rows, layout):
        expected = [entry for _, entry in reference_manifest(rows, layout.fan_out)]
        assert_same_rows(build_manifest(documents(spark, rows), layout), expected)

    cases = {
        "one tier": (skewed_rows, MerkleLayout()),
        "many tiers": (skewed_rows, MerkleLayout(tile_levels=2)),
        "three children": (skewed_rows, MerkleLayout(fan_out=3, tile_levels=2)),
        "one group": (make_corpus({"north": 5}), MerkleLayout(tile_levels=2)),
        "one document": (make_corpus({"north": 1}), MerkleLayout()),
    }
    run_subtests(subtests, check, cases)


def test_audit_detects_modified_and_missing_documents(spark):
    rows = make_corpus({"north": 21, "south": 6})
    layout = MerkleLayout(tile_levels=3)
    # Deliberately modify two documents and delete a third.
    changes = {
        rows[0]: (rows[0][0], "other", *rows[0][2:]),
        rows[20]: (*rows[20][:2], "south"),
        rows[25]: None,
    }
    copy_df = documents(
        spark,
        [
            *filter(None, (changes.get(row, row) for row in rows)),
            (9999, "never listed"),
        ],
    )
    manifest_df = materialize(build_manifest(documents(spark, rows), layout))
    entries = [
        (entry, changes.get(row, row), row not in changes)
        for row, entry in reference_manifest(rows)
    ]
    expected = [
        (*entry, row and folded_by_hand(compute_leaf_hash(row), entry[-1]), is_intact)
        for entry, row, is_intact in entries
    ]
    assert_same_rows(audit_against_manifest(manifest_df, copy_df, layout), expected)

    mismatched_df = copy_df.join(manifest_df, "doc_id").filter(
        compute_root_from_proof(leaf_digest(), col("proof")) != col("root")
    )
    assert_same_rows(mismatched_df.select("doc_id"), [rows[0][:1], rows[20][:1]])


def test_handles_edge_case_and_heavily_duplicated_rows(spark, as_if_large):
    rows = make_edge_case_rows() + [(7, "again", "north")] * 8
    docs_df = with_clashing_columns(
        documents(spark, rows), CLASHING_COLUMNS + INTERNAL_COLUMNS
    )
    expected = [(*entry, entry[5], True) for _, entry in reference_manifest(rows)]
    assert_same_rows(
        audit_copy(docs_df, docs_df, MerkleLayout(tile_levels=3)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_copy(documents(spark, []), documents(spark, [(1, "ka")])).collect() == []
    )


def test_fold_hashes_only_the_replacement_and_its_right_siblings(monkeypatch):
    hashed_chunks = []

    class Sha256Spy:
        def __init__(self, state=hashlib.sha256()):
            self.state = state.copy()
            self.hexdigest = self.state.hexdigest

        def copy(self):
            return Sha256Spy(self.state)

        def update(self, data):
            hashed_chunks.append(data)
            self.state.update(data)

    expected = digest("abXd")
    monkeypatch.setattr(manifest.hashlib, "sha256", Sha256Spy)
    parent = ParentNode("abcd")
    hashed_chunks.clear()
    assert parent.fold(2, "X") == expected and hashed_chunks == [b"Xd"]


@pytest.mark.parametrize(
    "settings", [{"fan_out": 1}, {"tile_levels": 0}, {"fan_out": 16}]
)
def test_rejects_invalid_layout(settings):
    with pytest.raises(ValueError):
        MerkleLayout(**settings)
