"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round, every node merges into the node with the lowest hash among itself and its neighbours.
This shrinks any graph by a constant fraction in expectation, so even a long chain needs only
O(log n) rounds. Each round is materialized in the shared scratch directory, and adjacency lists are
never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node that has a neighbour in a two-column edge list.

    A component's id is one of its nodes. Self-loops and edges with a null endpoint are ignored.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_graph(edges.toDF("a", "b"))
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.where(col("a") != col("b")))
    parents_by_round = []
    while not edges.isEmpty():
        parents_by_round.append(
            materialize(_find_min_neighbours(edges, seed=len(parents_by_round)))
        )
        edges = materialize(_contract_edges(edges, parents_by_round[-1]))

    components = parents_by_round.pop() if parents_by_round else edges
    for parents in reversed(parents_by_round):
        parent_components = components.toDF("parent", "component")
        components = lookup_join(parents, parent_components, ["parent"], "left").select(
            "node", coalesce("component", "parent")
        )
    return components.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(seed), col_name).alias("order"), col(col_name).alias("node")
        )
        for col_name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, parents.toDF("a", "of_a"), ["a"])
    relabelled = lookup_join(relabelled, parents.toDF("b", "of_b"), ["b"], probe=edges)
    endpoints = least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b")
    return relabelled.where(col("of_a") != col("of_b")).select(*endpoints).distinct()
