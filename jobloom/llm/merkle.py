"""A Merkle tree over a table: one digest for the whole, and for every row the siblings that prove it belongs.

The tree is built by time-forward processing. Nodes are labelled in the order in which they can be
computed, a digest is a message to its parent's label, and a priority queue hands each node its messages when
its turn comes. A second sweep in reversed order hands every node's proof on to its children. The queue is
in two parts: a task holds a heap for the nodes above ``FANOUT ** LEVELS`` consecutive leaves, and between tasks
Spark's shuffle brings the messages together by label.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.llm.storage import saved
from jobloom.operators.ranking import number_rows

# Consecutive nodes that share a parent.
FANOUT = 16
# Levels of the tree that one task builds at a time.
LEVELS = 3
BLOCK = FANOUT**LEVELS

# A tree is named by its source; size counts its nodes on the level in hand, at is a node's place there.
NODES = "tree string, size long, at long, digest string"
# One step of a proof holds the joined digests of the siblings on both sides, from the leaf upwards.
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(size: int) -> int:
    """Levels from ``size`` nodes up to a single one, as far as one task goes."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def swept_up(digests: list[str], levels: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The messages that each node above ``digests`` gets, in the order of their labels, and the top digest."""
    queue = [((1, at // FANOUT), at, digest) for at, digest in enumerate(digests)]
    received: dict[tuple[int, int], list[str]] = {}
    while queue[0][0][0] <= levels:
        label = level, place = queue[0][0]
        messages = received[label] = []
        while queue and queue[0][0] == label:
            messages.append(heappop(queue)[2])
        heappush(queue, ((level + 1, place // FANOUT), place, joined_digest(messages)))
    return received, queue[0][2]


def swept_down(received: dict[tuple[int, int], list[str]], levels: int, above: list[dict]) -> dict[int, list[dict]]:
    """The proof of every leaf by its place, given the proof of the top node."""
    proofs = {(levels, 0): above}
    for level, place in reversed(received):
        own, messages = proofs.pop((level, place)), received[level, place]
        for i in range(len(messages)):
            step = {"before": "".join(messages[:i]), "after": "".join(messages[i + 1 :])}
            proofs[level - 1, place * FANOUT + i] = [step, *own]
    return {place: proof for (_, place), proof in proofs.items()}


def _raised(nodes: pa.Table) -> pa.Table:
    """The node above one block of nodes."""
    nodes = nodes.sort_by("at")
    size = nodes["size"][0].as_py()
    _, top = swept_up(nodes["digest"].to_pylist(), levels_above(size))
    return pa.table(
        {"tree": nodes["tree"][:1], "size": [-(-size // BLOCK)], "at": [nodes["at"][0].as_py() // BLOCK], "digest": [top]}
    )


def _lowered(nodes: pa.Table, tops: pa.Table) -> pa.Table:
    """One block of nodes with their proofs, from the proof of the node above them, and with that node's other columns."""
    nodes, proofs = nodes.sort_by("at"), {}
    if len(nodes):
        levels = levels_above(nodes["size"][0].as_py())
        received, _ = swept_up(nodes["digest"].to_pylist(), levels)
        proofs = swept_down(received, levels, tops["proof"][0].as_py())
    nodes = nodes.drop_columns(["block"])
    for column in tops.schema:
        if column.name not in ("tree", "block"):
            values = [proofs[i] for i in range(len(nodes))] if column.name == "proof" else tops[column.name].to_pylist()[:1] * len(nodes)
            nodes = nodes.append_column(column, pa.array(values, column.type))
    return nodes


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and, a block of levels at a time, what lies above them until every tree has one node."""
    found = [nodes]
    while nodes.where("size > 1").limit(1).count():
        blocks = nodes.select("tree", "size", "at", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK))
        nodes = saved(blocks.applyInArrow(_raised, NODES), "digests")
        found.append(nodes)
    return found


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with a ``proof`` for each node, given ``tops (tree, proof, …)`` for the trees' top nodes.

    Every node also gets the other columns of its tree's top.
    """
    given = tops.drop("tree").columns
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), *given)
    for i, nodes in reversed(list(enumerate(levels[:-1] or levels))):
        blocks = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block")
        schema = T.StructType([*nodes.schema, *(tops.schema[c] for c in given)])
        proven = blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(_lowered, schema)
        if i:
            above = saved(proven.select("tree", F.col("at").alias("block"), *given), "proofs")
    return proven


def row_digest(*values: Column) -> Column:
    """The digest of a row. Each value's length in bytes stands in front of it, so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame) -> DataFrame:
    """Prove every row of ``rows (source, doc_id, leaf, …)`` part of the whole, where ``leaf`` is the row's digest.

    The leaves of a source, in the order of ``doc_id``, are joined by sixteen and hashed, level by level, up to one
    digest, the ``subroot``. The subroots, in the order of their sources, are joined likewise up to the ``root``.
    Returns all columns with ``subroot``, ``root`` and ``proof``, the siblings from the leaf up to the root.

    Rows without a source form a source of their own, which comes first, as does a null ``doc_id``. Rows that
    repeat a ``doc_id`` are a leaf each, in the order of their digests. The only row of a source is its
    subroot. An empty table has no root and gives no rows. Other columns, whatever their names, are passed on.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    order = [F.col("row.source").asc_nulls_first(), F.col("row.doc_id").asc_nulls_first(), F.col("row.leaf")]
    placed = number_rows(rows.select(row), order, "place")
    sources = placed.groupBy(F.col("row.source").alias("tree")).agg(F.count("*").alias("size"), F.min("place").alias("first"))
    leaves = saved(
        placed.join(sources, F.col("row.source").eqNullSafe(F.col("tree")))
        .select("tree", "size", (F.col("place") - F.col("first")).alias("at"), F.col("row.leaf").alias("digest"), "row"),
        "leaves",
    )
    levels = _levels(leaves)
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    # The subroots form a tree of their own, which has no name.
    ordered = number_rows(subroots, [F.col("tree").asc_nulls_first()], "at")
    every = ordered.agg(F.count("*").alias("size"))
    over = _levels(
        saved(
            ordered.join(F.broadcast(every)).select(
                F.lit(None).cast("string").alias("tree"), "size", "at", F.col("subroot").alias("digest"), F.col("tree").alias("source")
            ),
            "subroots",
        )
    )
    root = over[-1].select(F.col("digest").alias("root"))
    top = rows.sparkSession.createDataFrame([(None, [])], T.StructType([T.StructField("tree", T.StringType()), T.StructField("proof", PROOF)]))
    tops = _with_proofs(over, top).join(F.broadcast(root)).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _with_proofs(levels, saved(tops, "proofs")).select("row.*", "subroot", "root", "proof")


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the true root only if nothing was changed."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
