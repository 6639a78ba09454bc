"""Compute link counts and connected components for candidate duplicates without emitting pairs.

Equivalent rows form a *class*, which is compared only once. An operator assigns classes to *cells*
(blocking keys) and specifies which pairs of cells can contain links. Each cell is split into
*tiles* of bounded size, and one task compares two tiles. It emits only per-class link counts and a
spanning forest, so the output is proportional to the tiles even for a dense component.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.graphs import connected_components
from ledger_lake.operators.lookup import lookup_join

# Takes the members of two tiles and returns a boolean matrix marking the linked pairs.
Comparison = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def seniority(id_col: str, tie_breaker: Column) -> Column:
    """Build the sort key for choosing a group's representative row: by id, nulls last."""
    fields = F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id")
    return F.struct(*fields, tie_breaker.alias("tie_breaker"))


def link_classes(
    workspace: Workspace,
    members: DataFrame,
    tile_fraction: Column,
    compare: Comparison,
    neighbours: DataFrame | None = None,
    is_clique: Column | None = None,
) -> DataFrame:
    """Compare classes within each cell and across each given (``cell``, ``other_cell``) pair.

    ``members`` has a ``cell``, a binary ``class_id``, the class's row count (``copies``), and any
    other columns ``compare`` reads. ``tile_fraction`` is the fraction of a tile a member occupies.
    Each output row has a ``class_id``, a partial count of its ``links`` to rows of other classes,
    and a ``leader`` in the same component. ``is_clique`` marks cells whose classes are all linked
    to each other, so comparison can be skipped.
    """
    needs_comparison = F.lit(True) if is_clique is None else ~is_clique
    tile_counts = members.groupBy("cell").agg(
        F.ceil(F.sum(tile_fraction)).alias("parts")
    )
    oversized_cells = workspace.keep(tile_counts.filter(F.col("parts") > 1))
    tile_idx = F.zeroifnull(F.pmod(F.xxhash64("class_id"), "parts")).alias("part")
    member = F.struct(*members.drop("cell").columns)
    tiles = workspace.keep(
        lookup_join(members, oversized_cells, "cell", spread_by=["class_id"])
        .groupBy("cell", tile_idx)
        .agg(F.collect_list(member).alias("members"))
    )

    cell_pairs = oversized_cells.filter(needs_comparison).select(
        "cell", F.col("cell").alias("other_cell")
    )
    pairs = _tile_pairs(
        cell_pairs if neighbours is None else cell_pairs.union(neighbours),
        oversized_cells,
    )
    other_tiles = tiles.toDF("other_cell", "other_part", "others")
    pairs = pairs.join(tiles, ["cell", "part"]).join(
        other_tiles, ["other_cell", "other_part"]
    )
    comparisons = pairs.unionByName(
        tiles.filter(needs_comparison), allowMissingColumns=True
    )
    schema = "class_id binary, links bigint, leader binary"
    links = comparisons.select("members", "others").mapInArrow(
        partial(_compare_tiles, compare), schema
    )
    if is_clique is not None:
        links = links.union(_link_cliques(members.filter(is_clique), workspace))
    return workspace.keep(links)


def group_rows(
    workspace: Workspace, df: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``first``, the minimum ``seniority`` in its component, to each row.

    A row with a null ``class_id`` has no links. In ``classes``, ``first`` is the seniority of the
    class's first row, and ``inner_links`` is the number of links each row has within the class.
    """
    forest = links.filter(F.col("class_id") != F.col("leader")).select(
        "class_id", "leader"
    )
    components = connected_components(forest.toDF("source", "target"))
    class_stats = (
        classes.select("class_id", "first", F.col("inner_links").alias("links"))
        .unionByName(links.drop("leader"), allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("node", "class_id"), allowMissingColumns=True
        )
    )
    linked_classes = workspace.keep(
        class_stats.groupBy("class_id")
        .agg(
            F.coalesce(F.min("component"), "class_id").alias("component"),
            F.sum("links").alias("n_links"),
            F.min("first").alias("first"),
        )
        .filter(F.col("n_links") > 0)
    )
    representatives = linked_classes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    grouped = lookup_join(
        linked_classes.drop("first"), representatives, "component"
    ).drop("component")
    singleton_defaults = {
        "n_links": F.zeroifnull("n_links"),
        "first": F.coalesce("first", "seniority"),
    }
    return lookup_join(df, grouped, "class_id", spread_by=["seniority"]).withColumns(
        singleton_defaults
    )


def _link_cliques(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return link counts and leaders for classes in fully connected cells."""
    cells = members.groupBy("cell").agg(
        F.sum("copies").alias("all"), F.min("class_id").alias("by")
    )
    linked = lookup_join(
        members.select("class_id", "cell", "copies"), workspace.keep(cells), "cell"
    )
    return linked.select("class_id", F.col("all") - F.col("copies"), "by")


def _tile_pairs(cell_pairs: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Expand cell pairs into unique tile pairs, excluding self-pairs."""
    tile_idx = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("parts") - 1)))
    for prefix in ("", "other_"):
        with_counts = cell_pairs.join(
            oversized_cells.toDF(f"{prefix}cell", "parts"), f"{prefix}cell", "left"
        )
        cell_pairs = with_counts.withColumn(f"{prefix}part", tile_idx).drop("parts")
    is_unique_pair = (F.col("cell") != F.col("other_cell")) | (
        F.col("part") < F.col("other_part")
    )
    return cell_pairs.filter(is_unique_pair)


def _compare_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = []
        for left, right in zip(batch["members"], batch["others"]):
            if right.is_valid:
                members = pa.concat_arrays([left.values, right.values])
                n_left = len(left)
                adjacency = np.zeros((len(members), len(members)), dtype=bool)
                adjacency[:n_left, n_left:] = compare(left.values, right.values)
            elif len(left) > 1:
                members = left.values
                adjacency = np.triu(compare(left.values, left.values), 1)
            else:
                continue
            if adjacency.any():
                summaries.append(_summarise_links(members, adjacency | adjacency.T))
        if summaries:
            yield pa.concat_batches(summaries)


def _summarise_links(members: pa.StructArray, adjacency: np.ndarray) -> pa.RecordBatch:
    """Return each linked member's link count and component root, found by breadth-first search."""
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    leader = np.full(len(members), -1)
    for root in linked_idx:
        frontier = [root] if leader[root] < 0 else []
        while len(frontier):
            leader[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (leader < 0))
    class_ids = members.field("class_id")
    copies = members.field("copies").to_numpy()
    return pa.record_batch(
        {
            "class_id": class_ids.take(linked_idx),
            "links": np.einsum("ij,j->i", adjacency[linked_idx], copies),
            "leader": class_ids.take(leader[linked_idx]),
        }
    )
