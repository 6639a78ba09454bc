"""Graph algorithms over edge DataFrames with ``source`` and ``target`` columns.

Each iteration is checkpointed to the shared scratch directory, so query plans stay short and a lost
executor costs at most one iteration. High-degree nodes only go through aggregations and salted
joins, to avoid skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.dedup import top_n_per_group
from ledger_lake.operators.frames import union_all
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import Scratch, materialize

# Maximum number of edges a task buffers while finding nodes to merge.
MAX_EDGES_IN_MEMORY = 2_000_000

_ITERATIONS_BEFORE_PATH_DOUBLING = 6


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby
    node with the lowest hash, which shrinks any graph by a constant factor. Even a single long
    chain therefore takes a logarithmic number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(_to_undirected(edges))
        leader_mappings: list[DataFrame] = []
        edges_remaining = True
        while edges_remaining:
            leaders = scratch.keep(
                _choose_leaders(edges, len(leader_mappings), edges_in_memory)
            )
            leader_mappings.append(leaders)
            for endpoint in ("source", "target"):
                edges = _map_to_leaders(edges, endpoint, leaders)
            contracted_edges = _to_undirected(
                edges.filter(F.col("source") != F.col("target"))
            )
            edges, edges_remaining = scratch.keep_and_measure(
                contracted_edges, F.count("*")
            )

        labels = leader_mappings.pop()
        while leader_mappings:
            labels = scratch.keep(
                _map_to_leaders(leader_mappings.pop(), "leader", labels)
            )
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
        return materialize(lookup_join(labels, components, "leader").drop("leader"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and its number of distinct ``sources``.

    A node distributes its score in proportion to the positive ``weight`` of its outgoing edges.
    Dangling nodes distribute theirs uniformly across all nodes.
    """
    with Scratch(edges.sparkSession) as scratch:
        links = scratch.keep(
            edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        out_weights = links.groupBy("source").agg(
            F.sum("weight").cast("double").alias("sent")
        )
        probability = (F.col("weight").cast("double") / F.col("sent")).alias("share")
        transitions = scratch.keep(
            lookup_join(links, out_weights, "source").select(
                "source", "target", probability
            )
        )

        endpoints = links.select(
            F.posexplode(F.array("source", "target")).alias("is_target", "node")
        )
        nodes, num_nodes = scratch.keep_and_measure(
            endpoints.groupBy("node").agg(F.sum("is_target").alias("sources")),
            F.count("*"),
        )

        def compute_score(total_inflow: float | None) -> Column:
            """Add a uniform share of the teleport and dangling-node mass to the damped inflow."""
            base_score = (1 - damping * (total_inflow or 0.0)) / max(num_nodes, 1)
            return base_score + damping * F.zeroifnull("inflow")

        inflows, total_inflow = nodes.select("node", F.lit(0.0).alias("inflow")), 0.0
        for _ in range(iterations):
            flows = lookup_join(
                transitions, inflows.withColumnRenamed("node", "source"), "source"
            )
            next_inflows = flows.groupBy(F.col("target").alias("node")).agg(
                F.sum(F.col("share") * compute_score(total_inflow)).alias("inflow")
            )
            inflows, total_inflow = scratch.keep_and_measure(
                next_inflows, F.sum("inflow")
            )
        ranked = nodes.join(inflows, "node", "left")
        return materialize(
            ranked.select("node", compute_score(total_inflow).alias("score"), "sources")
        )


def earliest_arrivals(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute the earliest ``time`` at which each ``node`` is reachable from ``starts``.

    ``starts`` has ``node`` and ``time`` columns. An edge can only be traversed at its own ``time``,
    so paths never go back in time. Each iteration relaxes the edges of nodes whose arrival time
    just improved, until none improves. If convergence is slow, the search prunes edges that cannot
    affect the result and applies path doubling to the rest: it keeps one path into each node and
    doubles its length every iteration. A chain of n edges then takes about log n iterations, unless
    earlier edges lead into it from other long chains that are unreachable.
    """
    with Scratch(edges.sparkSession) as scratch:
        time_cols = [F.col("time").alias(name) for name in ("leaves", "arrives")]
        hops = edges.select("source", "target", *time_cols, F.lit(1.0).alias("length"))
        shortcuts = hops = scratch.keep(
            hops.filter(F.col("source") != F.col("target")).distinct()
        )
        initial_arrivals = starts.groupBy("node").agg(
            F.min("time").alias("time"), F.lit(True).alias("improved")
        )
        reached, num_improved = scratch.keep_and_measure(
            initial_arrivals, F.count_if("improved")
        )
        iterations = 0
        while num_improved:
            candidates = [_get_candidate_arrivals(hops, reached.filter("improved"))]
            if iterations >= _ITERATIONS_BEFORE_PATH_DOUBLING:
                viable_paths = scratch.keep(
                    _useful(hops.union(shortcuts.filter("length > 1")), reached)
                )
                hops, order_by = viable_paths.filter("length = 1"), [
                    "arrives",
                    F.desc("length"),
                    "source",
                ]
                best_paths = top_n_per_group(
                    viable_paths, ["target"], order_by, 1, "place"
                ).drop("place")
                shortcuts = scratch.keep(_double_paths(best_paths))
                candidates.append(_get_candidate_arrivals(shortcuts, reached))
            known_time, candidate_time = F.min("time"), F.min("offer")
            best_arrivals = (
                union_all([reached, *candidates])
                .groupBy("node")
                .agg(
                    F.least(known_time, candidate_time).alias("time"),
                    F.coalesce(candidate_time < known_time, known_time.isNull()).alias(
                        "improved"
                    ),
                )
            )
            reached, num_improved = scratch.keep_and_measure(
                best_arrivals, F.count_if("improved")
            )
            iterations += 1
        return materialize(reached.drop("improved"))


def _get_candidate_arrivals(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the target ``node`` and arrival time of paths whose source is reached by departure."""
    sources = reached.select(F.col("node").alias("source"), "time")
    traversable = lookup_join(
        paths, sources, "source", "left_semi", F.col("time") <= F.col("leaves")
    )
    return traversable.select(
        F.col("target").alias("node"), F.col("arrives").alias("offer")
    )


def _useful(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep paths that would reach their target earlier and whose source may be reached in time."""
    possible_arrivals = reached.select("node", "time").union(
        paths.select("target", "arrives")
    )
    sources = possible_arrivals.groupBy(F.col("node").alias("source")).agg(
        F.min("time").alias("time")
    )
    targets = reached.select(F.col("node").alias("target"), "time")
    paths = lookup_join(
        paths, targets, "target", "left_anti", F.col("time") <= F.col("arrives")
    )
    return lookup_join(
        paths, sources, "source", "left_semi", F.col("time") <= F.col("leaves")
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Prepend to each path the one ending at its source, if that arrives by the departure time."""
    predecessors = paths.select(
        F.col("target").alias("source"), F.struct("*").alias("feeder")
    )
    arrives_in_time = F.col("feeder.arrives") <= F.col("leaves")
    extended_cols = {
        name: F.coalesce(f"feeder.{name}", name) for name in ("source", "leaves")
    }
    extended_cols["length"] = F.col("length") + F.zeroifnull("feeder.length")
    return (
        lookup_join(paths, predecessors, "source", condition=arrives_in_time)
        .withColumns(extended_cols)
        .drop("feeder")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return (
        edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _map_to_leaders(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are unchanged."""
    joined = lookup_join(rows, leaders.toDF(column, "_leader"), column)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _choose_leaders(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-hash node that any task connects it to.

    Each task receives whole neighbourhoods and runs union-find over the edges it has buffered.
    """

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        def concat_endpoints(suffix: str) -> pa.Array:
            sources = chunk[f"source{suffix}"]
            targets = chunk[f"target{suffix}"]
            return pa.concat_arrays(sources.chunks + targets.chunks)

        encoded = concat_endpoints("").dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[codes] = concat_endpoints("_hash").to_numpy()
        hash_order = np.argsort(hashes)
        left, right = np.split(np.argsort(hash_order)[codes], 2)

        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left][roots_differ]
            right = parent[right][roots_differ]

        leader = hash_order[parent]
        return pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "leader": nodes.take(leader),
                "hash": hashes[leader],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_in_memory:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield contract_chunk(pa.Table.from_batches(buffer))

    node_type = dict(edges.dtypes)["source"]
    return (
        edges.union(edges.select("target", "source"))
        .hint("rebalance", "source")
        .withColumns(
            {
                f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in edges.columns
            }
        )
        .mapInArrow(
            contract_partition, f"node {node_type}, leader {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "hash").alias("leader"))
    )
