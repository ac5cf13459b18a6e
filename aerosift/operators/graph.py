"""Connected components and shortest paths.

Both algorithms alternate between two steps: each task solves its own partition's subgraph locally, and a shuffle
propagates the results across partitions. A long path therefore costs at most one iteration per partition it
crosses, rather than one per edge. Adaptive query execution sizes the partitions and splits those skewed by
high-degree nodes. Each iteration is checkpointed until the next, which keeps the query plan from growing and
avoids restarting the search after executor loss.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.operators.selection import keep_first
from aerosift.storage.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component, given undirected edges in two columns.

    Returns ``node`` and ``component`` for every node that is not itself the smallest of its component.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    ).filter("node != parent")
    checkpoints = Workspace(edges.sparkSession)
    for step in cycle([_contract_partitions, _run_star_steps]):
        with Workspace(edges.sparkSession) as work:
            previous, links = links, checkpoints.store(step(links, work).distinct())
        checkpoints.discard(previous)
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")


def _contract_partitions(links: DataFrame, _work: Workspace) -> DataFrame:
    return links.hint("rebalance", "parent").mapInArrow(
        _contract_local_components, links.schema
    )


def _run_star_steps(links: DataFrame, work: Workspace) -> DataFrame:
    """Run small-star then large-star, from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014)."""
    return _large_star(work.store(_small_star(links, work)), work)


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents and every parent is a root."""
    roles = links.selectExpr("stack(2, node, 1, parent, 0) AS (id, as_child)")
    violation_flags = roles.groupBy("id").agg(
        F.expr("sum(as_child) > 0 AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _with_min_parent(links: DataFrame, join_key: str, work: Workspace) -> DataFrame:
    min_parents = links.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return links.join(work.store(min_parents), join_key, "left")


def _large_star(links: DataFrame, work: Workspace) -> DataFrame:
    """Reattach each node to its parent's smallest parent."""
    joined = _with_min_parent(links, "parent", work)
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(links: DataFrame, work: Workspace) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined = _with_min_parent(links, "node", work)
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _index_nodes(
    edges: pa.Table, source_column: str, target_column: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a partition's sorted node ids, and both endpoints of each edge as indices into them."""
    ids = pc.unique(
        pa.chunked_array(edges[source_column].chunks + edges[target_column].chunks)
    ).sort()
    return (
        ids,
        pc.index_in(edges[source_column], ids).to_numpy(),
        pc.index_in(edges[target_column], ids).to_numpy(),
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with one link from each node to the smallest node of its local component."""
    if not (batches := list(batches)):
        return
    ids, nodes, parents = _index_nodes(pa.Table.from_batches(batches), "node", "parent")
    root = np.arange(len(ids))
    while not np.array_equal(left := root[nodes], right := root[parents]):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    non_roots = np.flatnonzero(root != np.arange(len(ids)))
    yield pa.record_batch(
        {"node": ids.take(non_roots), "parent": ids.take(root[non_roots])}
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its shortest-path ``cost`` for every node reachable from a seed.

    ``edges`` has ``source``, ``target``, a non-negative integer ``weight`` and a ``zone`` partition key that edges
    on the same path tend to share; zones affect only the number of iterations. ``seeds`` has ``node`` and ``seed``.
    Ties are broken by the smallest seed.
    """
    edges = materialize(edges)
    labels = seeds.selectExpr("node", "0L AS cost", "seed")
    schema = labels.schema
    checkpoints = Workspace(edges.sparkSession)
    best = None
    while True:
        labelled = edges.join(
            labels.withColumnRenamed("node", "source"), "source", "left"
        )
        updates = (
            labelled.hint("rebalance", "zone")
            .drop("zone")
            .mapInArrow(_relax_edges, schema)
        )
        candidates = labels.withColumn("is_new", F.lit(False)).unionByName(
            updates.withColumn("is_new", F.lit(True))
        )
        previous = best
        best = checkpoints.store(
            keep_first(candidates, ["node"], ["cost", "seed", "is_new"])
        )
        checkpoints.discard(previous)
        labels = best.drop("is_new")
        if best.filter("is_new").isEmpty():
            return labels


def _relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax a partition's edges until no label improves, and yield the improved labels."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    seeds = pc.unique(edges["seed"].drop_null()).sort()
    if not len(seeds):
        return
    ids, sources, targets = _index_nodes(edges, "source", "target")

    # Encode each label as cost * len(seeds) + seed rank, so that one comparison orders by cost and then seed.
    unreached = np.iinfo(np.int64).max
    initial = np.full(len(ids), unreached)
    ranks = pc.index_in(edges["seed"].drop_null(), seeds).to_numpy()
    initial[sources[edges["seed"].is_valid().to_numpy()]] = (
        edges["cost"].drop_null().to_numpy() * len(seeds) + ranks
    )
    scaled_weights = edges["weight"].to_numpy().astype(np.int64) * len(seeds)

    best = initial.copy()
    changed = initial < unreached
    while changed.any():
        active, previous = changed[sources], best.copy()
        np.minimum.at(
            best, targets[active], previous[sources[active]] + scaled_weights[active]
        )
        changed = best < previous

    improved = np.flatnonzero(best < initial)
    costs, ranks = np.divmod(best[improved], len(seeds))
    yield pa.record_batch(
        {"node": ids.take(improved), "cost": costs, "seed": seeds.take(ranks)}
    )
