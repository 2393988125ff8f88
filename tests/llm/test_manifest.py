"""Test the manifest against in-memory reference Merkle trees. All documents are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, replace

from tests.building import collect_sorted_rows
from tests.llm.texts import assert_same_multiset, documents, edge_case_rows
from tilltrace.llm.manifest import (
    MerkleTreeConfig,
    audit_edits,
    build_manifest,
    compare_releases,
    verify_copy,
)
from tilltrace.llm.queries import manifest_digests
from tilltrace.sinks.folders import materialize

EXTRA_COLUMNS = ", source string, lang string, n_chars bigint"
# Sizes straddle block boundaries. The last two names would sort in the opposite order in UTF-16.
SOURCE_SIZES = {
    "hot": 250,
    "": 1,
    "a": 2,
    "B": 3,
    "b": 4,
    "c": 9,
    "d": 10,
    "e": 81,
    "\uffee": 82,
    "😀": 1,
}
ROWS = [
    *(
        (1000 * source_index - 7 * n, f"line {n}" + "\né" * (n % 2), source, "en", n)
        for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
        for n in range(size)
    ),
    *((*row, None, None, None) for row in edge_case_rows()),
    *[(5, "a flood\nof copies", "hot", "", 0)] * 30,
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, *metadata = row
    fields = (doc_id, *metadata, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple]]]:
    """Return the root and each leaf's inclusion proof as (left, right) siblings per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf, proof in enumerate(proofs):
            group_index, offset = divmod(leaf // span, arity)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its position, source subtree root, root and inclusion proof."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[2]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree([*map(leaf_of, by_source[source])], arity)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, position, subroot, root, proofs[position] + suffix)
        for source, (subroot, proofs), suffix in zip(
            sources, trees, subroot_proofs, strict=True
        )
        for position, row in enumerate(by_source[source])
    ]


def reference_digests(rows: list[tuple], get_received_text) -> list[tuple]:
    expected = []
    for row, _, subroot, root, proof in reference_manifest(rows):
        node_hash = leaf_of((row[0], get_received_text(row), *row[2:]))
        for left, right in proof:
            node_hash = digest(*left, node_hash, *right)
        proof_digest = digest(*(node for left, right in proof for node in left + right))
        expected.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                proof_digest,
                node_hash,
                node_hash == root,
            )
        )
    return expected


@pytest.mark.parametrize(("arity", "block_nodes"), [(3, 9), (2, 20)])
def test_manifest_built_in_small_blocks_matches_reference(
    cluster_like, arity, block_nodes
):
    config = MerkleTreeConfig(arity=arity, block_nodes=block_nodes)
    actual = build_manifest(
        documents(cluster_like, ROWS, EXTRA_COLUMNS), config
    ).collect()
    assert_same_multiset(
        ((*row[:-1], [*map(tuple, row.proof)]) for row in actual),
        (
            (r[0], r[2], pos, leaf_of(r), *rest)
            for r, pos, *rest in reference_manifest(ROWS, arity)
        ),
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[1:2]], ids=["many", "lone leaf"])
def test_only_modified_texts_fail_proof_verification(spark, rows):
    digests_df = manifest_digests(
        documents(spark, rows, EXTRA_COLUMNS), replace("text", lit("\n"))
    )
    expected = reference_digests(rows, lambda row: row[1] and row[1].replace("\n", ""))
    assert_same_multiset(digests_df.collect(), expected)


def test_verifies_partial_copy_against_trusted_root_only(spark):
    rows = ROWS[:20]
    root = reference_manifest(rows)[0][3]
    manifest_df = build_manifest(documents(spark, rows, EXTRA_COLUMNS))
    tampered_row = (*rows[1][:3], "de", rows[1][4])
    forged_df = manifest_df.union(
        manifest_df.withColumn("leaf", lit(leaf_of(tampered_row)))
    )
    result_df = verify_copy(
        documents(spark, [rows[0], rows[0], tampered_row], EXTRA_COLUMNS),
        forged_df,
        root,
    )
    assert collect_sorted_rows(result_df, "lang", "verified", "leaf") == [
        ("de", False, "theirs"),
        *[("en", True, "theirs")] * 2,
    ]


def reference_changes(old: list[tuple], new: list[tuple]) -> list[tuple]:
    unmatched = (Counter(old) - Counter(new)) + (Counter(new) - Counter(old))
    before, after = (Counter((row[2], row[0]) for row in rows) for rows in (old, new))
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "changed",
    }
    return [
        (*key, change_types[key in before, key in after], before[key], after[key])
        for key in {(row[2], row[0]) for row in unmatched}
    ]


def test_manifest_diff_matches_document_diff(cluster_like):
    edited = (ROWS[1][0], "edited", *ROWS[1][2:])
    moved = (*ROWS[2][:2], "new", *ROWS[2][3:])
    updated_rows = [
        *ROWS[3:],
        edited,
        moved,
        ROWS[-1],
        (None, "no id", None, None, None),
    ]
    releases = [ROWS, [row for row in updated_rows if row[2] != "c"], []]
    manifests = [
        materialize(build_manifest(documents(cluster_like, r, EXTRA_COLUMNS)))
        for r in releases
    ]
    assert {row[2] for row in reference_changes(*releases[:2])} == {
        "added",
        "removed",
        "changed",
    }
    for old, new in ((0, 1), (0, 0), (2, 1), (1, 2), (2, 2)):
        actual = compare_releases(manifests[old], manifests[new]).collect()
        assert_same_multiset(actual, reference_changes(releases[old], releases[new]))


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    docs = documents(spark, [], EXTRA_COLUMNS)
    assert manifest_digests(docs, col("text")).collect() == []
    with pytest.raises(ValueError, match="does not cover"):
        audit_edits(docs, {"rank": lit(1)})
    with pytest.raises(ValueError, match="arity"):
        MerkleTreeConfig(arity=1)
