"""Distributed algorithms on undirected graphs. Nodes and edges are not collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.operators.joins import join_lookup
from chatlens.session import materialize

LINKS_PER_SHARD = 20_000
_STEPS_PER_CHECKPOINT = 4
_MAX_STEPS = 1_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions between ``source`` and ``target``."""
    swapped = {"source": F.col("target"), "target": F.col("source")}
    return edges.unionByName(edges.withColumns(swapped))


def page_rank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, weighting edges by the number of shared groups.

    ``members`` must be materialized, with one row per ``node`` and ``group``. Node-to-node edges,
    which are quadratic in group size, are never built: scores propagate from nodes to their groups
    and back, and each node's own contribution is subtracted. An iteration is therefore linear in
    the number of memberships. Adjacency lists are built once, and those of high-degree vertices are
    sharded across tasks. They are materialized in sorted order, so only the scores are shuffled.

    Iteration stops when no score's relative change exceeds ``tolerance``. A random walk on an
    undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs about a
    quarter as many steps as plain power iteration (Golub and Varga, 1961).
    """

    def build_vertices(
        df: DataFrame, key: str, parity: int, *aggs: Column
    ) -> DataFrame:
        n_shards = F.ceil(F.col(f"{key}_size") / links_per_shard)
        vertex = F.struct(
            (2 * F.monotonically_increasing_id() + parity).alias("id"),
            n_shards.alias("n_shards"),
        )
        degrees = df.groupBy(key).agg(F.count("*").alias(f"{key}_size"), *aggs)
        return materialize(degrees.withColumn(f"{key}_vertex", vertex))

    members = join_lookup(members, build_vertices(members, "group", 1), ["group"])
    n_peers = F.col("group_size") - 1
    node_aggs = F.sum(n_peers).alias("strength"), F.count_if(n_peers > 0).alias(
        "n_shared"
    )
    nodes = build_vertices(members, "node", 0, *node_aggs)
    members = materialize(join_lookup(members.filter(n_peers > 0), nodes, ["node"]))
    has_hubs = not members.filter(
        F.greatest("node_size", "group_size") > links_per_shard
    ).isEmpty()
    join_keys = ["id", "shard"] if has_hubs else ["id"]
    edge_weight = F.coalesce(F.try_divide(F.lit(1), "strength"), F.lit(0.0))
    to_groups = _build_adjacency_lists(
        members.select("node_vertex", "group_vertex", edge_weight),
        nodes.select("node_vertex", "node_vertex", -edge_weight * F.col("n_shared")),
        join_keys,
    )
    to_nodes = _build_adjacency_lists(
        members.select("group_vertex", "node_vertex", F.lit(1.0)),
        nodes.select("node_vertex", "node_vertex", F.lit(1.0)),
        join_keys,
    )

    # Visits are the expected counts for one random walk per node that stops instead of teleporting.
    initial = F.when(F.col("strength") > 0, 1 / (1 - damping)).otherwise(1.0)
    state = nodes.select(
        "node_vertex.*", initial.alias("visits"), initial.alias("before")
    )
    visits = F.col("visits")
    prev_visits = F.col("before")
    for step, momentum in zip(range(1, _MAX_STEPS + 1), _chebyshev_momenta(damping)):
        propagated = _propagate_scores(
            _propagate_scores(state.withColumn("amount", visits), to_groups, join_keys),
            to_nodes,
            join_keys,
        )
        updated = prev_visits + momentum * (1 + damping * F.col("amount") - prev_visits)
        state = propagated.select(
            "id", "n_shards", updated.alias("visits"), visits.alias("before")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
            if state.filter(F.abs(visits - prev_visits) > tolerance * visits).isEmpty():
                score = visits / state.agg(F.sum("visits")).scalar()
                node_visits = nodes.select("node", "node_vertex.id").join(state, "id")
                return node_visits.select("node", score.alias("score"))
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_STEPS} steps"
    )


def _build_adjacency_lists(
    edges: DataFrame, self_loops: DataFrame, keys: list[str]
) -> DataFrame:
    """Group edges by source ``id`` and ``shard`` into ``moves``, a list of ``(target, share)``."""
    shard = F.pmod(F.xxhash64("target.id"), "source.n_shards")
    adjacency = (
        edges.union(self_loops)
        .toDF("source", "target", "share")
        .select("source.id", shard.alias("shard"), "target", "share")
        .repartition(*keys)
        .groupBy("id", "shard")
        .agg(F.collect_list(F.struct("target", "share")).alias("moves"))
    )
    return materialize(adjacency.sortWithinPartitions(keys), keep_layout=True)


def _chebyshev_momenta(damping: float) -> Iterator[float]:
    """Yield the Chebyshev momentum coefficient for each iteration.

    The values converge quickly, so rounding them lets later iterations reuse generated code.
    """
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - damping**2 * momentum / 4)
        yield math.ceil(momentum * 1000) / 1000


def _propagate_scores(
    state: DataFrame, adjacency: DataFrame, keys: list[str]
) -> DataFrame:
    """Propagate each ``amount`` along the edges. Self-loops also carry a node's state forward."""
    if "shard" in keys:
        state = state.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        )
    state_cols = ["visits", "before"]
    is_self_loop = F.col("source") == F.col("id")
    return (
        adjacency.join(state.hint("merge"), keys)
        .select(
            F.col("id").alias("source"), "amount", *state_cols, F.inline_outer("moves")
        )
        .select("*", "target.*")
        .groupBy("id")
        .agg(
            F.max("n_shards").alias("n_shards"),
            F.sum(F.col("share") * F.col("amount")).alias("amount"),
            *(
                F.max(F.when(is_self_loop, F.col(column))).alias(column)
                for column in state_cols
            ),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` that is an edge's ``source`` or ``target``.

    Uses randomized contraction: each pass relabels every node with the minimum of its neighbourhood
    under a pseudo-random ordering and drops the resulting self-loops. Each new ordering shrinks the
    graph by a constant fraction, so even long chains need only a logarithmic number of passes
    (Bögeholz, Brand and Todor, 2020). Each ordering is used twice, because the second pass fully
    contracts a star of any size.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    edges = materialize(
        edges.select("source", "target").filter(is_not_self_loop).distinct()
    )
    labels = None
    for seed in (iteration // 2 for iteration in count()):
        if labels is not None and edges.isEmpty():
            return labels
        source, target = (
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("order"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in ("source", "target")
        )
        mapping = materialize(
            symmetrize_edges(edges)
            .groupBy(F.col("source").alias("old"))
            .agg(F.min(F.least(source, target))["name"].alias("new"))
        )
        if labels is None:
            labels = mapping.toDF("node", "component")
        else:
            labels = _rename(labels, "component", mapping)
        edges = _rename(_rename(edges, "source", mapping), "target", mapping)
        edges = materialize(edges.filter(is_not_self_loop).distinct())


def _rename(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(df, mapping.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
