"""Iterative graph algorithms over (source, target) edge lists.

Intermediate state is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to the current step.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from screentide.functions.expressions import named
from screentide.operators.combining import (
    fits_broadcast,
    join_lookup,
    join_on,
    union_by_name,
)
from screentide.workspace import materialize

EDGES_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 8


def relabel_nodes(
    rows: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    joined = join_lookup(rows, representatives.toDF(column, "_leader"), [column])
    other_columns = [name for name in rows.columns if name != column]
    return joined.selectExpr(*other_columns, f"coalesce(_leader, {column}) AS {column}")


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the node with the lowest hash among itself and its neighbours.

    Returns the representatives as (node, component), and the remaining edges between them. This
    shrinks the graph by a constant factor on average, so even a long chain needs few iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    representatives = materialize(
        edges.selectExpr("explode(array(source, target)) AS node", "source", "target")
        .selectExpr("node", "explode(array(source, target)) AS near")
        .groupBy("node")
        .agg(*named(component=f"min(struct(xxhash64({seed}, near), near)).near"))
    )
    return representatives, materialize(
        relabel_nodes(
            relabel_nodes(edges, "source", representatives), "target", representatives
        )
        .where("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with a `component` label unique to its connected component."""
    mappings = []
    for seed in count():
        representatives, edges = contract_graph(edges, seed)
        mappings.append(representatives)
        if edges.isEmpty():
            break
    labels = mappings[0]
    for representatives in mappings[1:]:
        labels = relabel_nodes(labels, "component", representatives)
    return labels


def _select_transitions(
    rows: DataFrame,
    source: str,
    shards: str,
    target: str,
    target_shards: str,
    chance: str,
) -> DataFrame:
    sender_sql = (
        f"named_struct('node', {source}, 'shard', pmod(xxhash64({target}), {shards}))"
    )
    return rows.select(
        named(
            sender=sender_sql, target=target, target_shards=target_shards, chance=chance
        )
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, hub_shards: int
) -> DataFrame:
    """Build transition probabilities, linking dangling nodes to all nodes via a null hub node.

    The hub only scales the real nodes' scores by a common factor, and avoids summing dangling-node
    scores between iterations. Nodes without incoming edges get a zero-probability self-loop to
    keep them in the result. Each node's outgoing transitions are distributed across its shards.
    """
    sources = nodes.selectExpr("node AS source", "outflow", "shards")
    targets = nodes.selectExpr("node AS target", "shards AS target_shards")
    triplets = join_lookup(join_lookup(edges, sources, ["source"]), targets, ["target"])
    hub_shards_sql = f"{hub_shards}L"
    return union_by_name(
        [
            _select_transitions(
                triplets,
                "source",
                "shards",
                "target",
                "target_shards",
                "weight / outflow",
            ),
            _select_transitions(
                nodes.where("outflow = 0"),
                "node",
                "shards",
                "NULL",
                hub_shards_sql,
                "1D",
            ),
            _select_transitions(
                nodes, "NULL", hub_shards_sql, "node", "shards", f"1 / {node_count}"
            ),
            _select_transitions(
                nodes.where("NOT reached"), "node", "shards", "node", "shards", "0D"
            ),
        ]
    )


@contextmanager
def _cached_transitions(moves: DataFrame) -> Iterator[DataFrame]:
    """Broadcast transitions if small, else partition and cache them so only scores are shuffled."""
    if fits_broadcast(moves):
        yield broadcast(moves)
        return
    num_partitions = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        moves.repartition(num_partitions, "sender")
        .sortWithinPartitions("sender")
        .persist()
    )
    try:
        partitioned.count()
        yield partitioned.hint("merge")
    finally:
        partitioned.unpersist()


def _update_scores(
    scores: DataFrame, moves: DataFrame, damping: float, node_count: int
) -> DataFrame:
    sharded_scores = scores.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    ).selectExpr("struct(node, shard) AS sender", "score")
    teleport_sql = f"if(node IS NULL, 0, double({1 - damping}) / {node_count})"
    return (
        sharded_scores.join(moves, "sender")
        .groupBy(*named(node="target", shards="target_shards"))
        .agg(*named(score=f"{teleport_sql} + double({damping}) * sum(score * chance)"))
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, weighting edges by their `weight` column.

    Converges when an iteration changes the scores by less than `tolerance` in L1 norm.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The walk only settles for a damping from 0 up to, but not including, 1."
        )
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            *named(
                outflow="coalesce(sum(weight), 0)",
                reached="any(weight IS NULL)",
                shards=f"1 + count(weight) DIV {edges_per_shard}",
            )
        )
    )
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions(edges, nodes, node_count, 1 + node_count // edges_per_shard)
    )
    scores = nodes.selectExpr("node", "shards", f"1 / {node_count} AS score")
    with _cached_transitions(transitions) as cached_transitions:
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                previous, scores = scores, _update_scores(
                    scores, cached_transitions, damping, node_count
                )
            previous_scores = previous.selectExpr("node", "score AS before")
            scores = materialize(
                join_on(scores, previous_scores, ["node"], nulls_match=True)
            )
            totals = scores.selectExpr(
                "coalesce(sum(abs(score - before)), 0) AS movement",
                "coalesce(sum(score) FILTER (WHERE node IS NOT NULL), 1) AS score",
            ).first()
            if totals.movement < tolerance:
                real_nodes = scores.where("node IS NOT NULL")
                return real_nodes.selectExpr(
                    "node", f"score / double({totals.score}) AS score"
                )
