"""Hash Merkle trees bottom-up and propagate proofs top-down, using time-forward processing.

A node's label is its level and its index in that level, so its parent's label can be computed from
its own and no lookups are needed. Each node pushes its digest onto a priority queue keyed by its
parent's label. When the sweep reaches a label, that node's children are at the head of the queue
(Chiang et al., 1995). The reverse sweep passes each child its parent's proof, extended by one step.

The queue is external. Levels are grouped into *bands*, and the nodes of a band under one subtree
root form a *block*. Messages for later bands are materialized in tables, then shuffled to their
block and sorted by label. A task's heap holds only one block's messages at a time, so the blocks of
even a single huge tree are processed in parallel.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tilltrace.llm.words import to_list_array
from tilltrace.sinks.folders import materialize

# A Merkle proof: the left and right sibling digests at each step from a node up to the root.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"

# A node's label within its block, and the digests of its children.
_Visit = tuple[tuple[int, int], list[str]]


def sweep_up(leaves: DataFrame, arity: int, height: int) -> list[DataFrame]:
    """Hash each tree bottom-up, and return the materialized queue of each band of `height` levels.

    The result runs from the leaves to one root per tree. `leaves` must be materialized and have a
    `tree`, a zero-based `index` within that tree, and a `digest`.
    """

    def compute_block_root(key: tuple, nodes: pa.Table) -> pa.Table:
        block = key[1].as_py()
        _, digest = _hash_block(
            nodes.sort_by("index")["digest"].to_pylist(), block, arity, height
        )
        return pa.table(
            {"tree": nodes["tree"][:1], "index": [block], "digest": [digest]}
        )

    bands = [leaves]
    schema = leaves.select("tree", "index", "digest").schema
    while True:
        nodes = bands[-1].select(*schema.names)
        block_roots = _group_by_block(nodes, arity**height).applyInArrow(
            compute_block_root, schema
        )
        observation = Observation()
        bands.append(
            materialize(block_roots.observe(observation, F.max("index").alias("index")))
        )
        if not observation.get["index"]:
            return bands


def sweep_down(
    bands: list[DataFrame], roots: DataFrame, arity: int, height: int
) -> DataFrame:
    """Return the leaves of `sweep_up`, each with its `proof` and the other columns of its root.

    `roots` has one row per `tree`, whose `proof` holds the steps above that tree's root.
    """
    root_columns = roots.drop("tree", "proof").columns
    inherited_schema = roots.select(*root_columns, "proof").schema

    def attach_proofs(nodes: pa.Table, block_root: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index").drop_columns(["block"])
        block = block_root["block"][0].as_py()
        visits, _ = _hash_block(nodes["digest"].to_pylist(), block, arity, height)
        for name in root_columns:
            nodes = nodes.append_column(
                name, pa.repeat(block_root[name][0], len(nodes))
            )
        return nodes.append_column(
            "proof", _propagate_proofs(visits, block_root["proof"][0].values, arity)
        )

    with_proofs = roots.withColumn("index", lit(0).cast("long"))
    for nodes in reversed(bands[:-1]):
        block_roots = with_proofs.select(
            "tree", col("index").alias("block"), *inherited_schema.names
        )
        cogrouped = _group_by_block(nodes, arity**height).cogroup(
            block_roots.groupBy("tree", "block")
        )
        with_proofs = cogrouped.applyInArrow(
            attach_proofs, StructType([*nodes.schema, *inherited_schema])
        )
    return with_proofs


def _group_by_block(nodes: DataFrame, block_size: int) -> GroupedData:
    return nodes.withColumn("block", expr(f"index div {block_size}")).groupBy(
        "tree", "block"
    )


def _hash_block(
    digests: list[str], block: int, arity: int, height: int
) -> tuple[list[_Visit], str]:
    """Hash a block's internal nodes in label order, and return the visits and its root digest.

    Block 0 stops when one node remains: it is either the only block or full. Any other block is
    never the only one in its tree, so it is hashed through the whole band even with a single node.
    """
    queue = [((1, i // arity), i, digest) for i, digest in enumerate(digests)]
    visits = []
    while len(queue) > 1 or (block > 0 and queue[0][0][0] <= height):
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        visits.append((label, children))
        (level, index), digest = label, sha256("".join(children).encode()).hexdigest()
        heappush(queue, ((level + 1, index // arity), index, digest))
    return visits, queue[0][2]


def _propagate_proofs(
    visits: list[_Visit], root_proof: pa.StructArray, arity: int
) -> pa.Array:
    """Replay the visits in reverse, and return the proofs of the block's bottom-level nodes.

    Labels are negated to get a max-heap. Each message stores its proof as indices into `steps`.
    """
    root_level = visits[-1][0][0] if visits else 0
    queue = [(-root_level, 0, tuple(range(len(root_proof))))]
    steps = root_proof.to_pylist()
    for (level, index), children in reversed(visits):
        parent_proof = heappop(queue)[2]
        for i in range(len(children)):
            heappush(
                queue, (1 - level, -(index * arity + i), (len(steps), *parent_proof))
            )
            steps.append({"before": children[:i], "after": children[i + 1 :]})
    proofs = [heappop(queue)[2] for _ in range(len(queue))][::-1]
    step_indices = np.fromiter(chain.from_iterable(proofs), np.int64)
    return to_list_array(
        pa.array(steps, root_proof.type).take(step_indices),
        np.cumsum([0, *map(len, proofs)]),
    )
