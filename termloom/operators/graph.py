"""Connected components and shortest paths over edge tables."""

from __future__ import annotations

from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import LookupTable, lookup_join
from termloom.runtime import (
    materialize,
    new_scratch_path,
    scratch_scope,
    store,
    get_tuning_value,
)

# Number of Arrow batches a task holds in memory while contracting its local edges.
_BATCHES_PER_SLAB = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with a representative `component` member.

    Each pass merges every node into its lowest-ranked neighbour under a new random ordering,
    which shrinks any graph by a constant factor (Boegeholz et al., ICDE 2020). The number of
    passes is therefore logarithmic in the graph's size, regardless of its diameter.
    """
    result_path = new_scratch_path(edges.sparkSession, "components")
    with scratch_scope(edges.sparkSession):
        return store(_contract_graph(edges), result_path)


def _contract_graph(edges: DataFrame) -> DataFrame:
    levels = []
    for seed in count():
        edges = materialize(_contract_within_partitions(edges, seed))
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        min_rank = F.least(
            F.min(_hash_rank("neighbour", seed)), _hash_rank("node", seed)
        )
        components = LookupTable.of(
            adjacency.groupBy("node").agg(min_rank["node"].alias("component"))
        )
        levels.append(components.rows)
        for _ in range(2):
            relabelled = components.join(edges.toDF("node", "other"), ["node"])
            edges = relabelled.select(
                F.col("other").alias("a"), F.col("component").alias("b")
            )
        edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        # A checkpoint would retain Spark's size estimate, which is cubed on every pass.
        edges = store(edges.distinct(), new_scratch_path(edges.sparkSession, "edges"))
        if edges.isEmpty():
            return reduce(_compose_components, reversed(levels))


def _hash_rank(node_column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_column, F.lit(seed)).alias("rank"),
        F.col(node_column).alias("node"),
    )


def _compose_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel an earlier pass's components with the merges from later passes."""
    joined = lookup_join(
        earlier, later.toDF("component", "merged"), ["component"], "left"
    )
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map-side combine: replace each local component with a star on its lowest-ranked node."""

    def contract_partition(batches):
        for chunk in batched(batches, _BATCHES_PER_SLAB):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[codes] = np.concatenate(
                [table["rank_a"].to_numpy(), table["rank_b"].to_numpy()]
            )
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[codes], 2)
            root = np.arange(len(ranks))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch({"a": nodes, "b": nodes.take(root)})

    ranked_edges = edges.select(
        "a",
        "b",
        *[
            _hash_rank(endpoint, seed)["rank"].alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ],
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(contract_partition, f"a {node_type}, b {node_type}")


def nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, hops_per_pass: int = 8
) -> DataFrame:
    """Return `node`, its nearest `seed` and `hops` for each node reachable from `seeds` (node).

    Nodes are one hop apart if they share a `via` in `memberships` (node, via). Ties go to the
    smallest seed. The breadth-first search traverses each `via` as a single row, so pairs of its
    members are never generated. Each pass advances several hops in one query plan, then prunes
    the links of visited nodes behind the frontier. Most nodes are reached early, so the first
    passes are short, and later ones grow to `hops_per_pass` on the remaining graph.
    """
    spark = memberships.sparkSession
    result_path = new_scratch_path(spark, "nearest")
    initial_best = F.struct(F.lit(0).alias("hops"), F.col("node").alias("seed")).alias(
        "best"
    )
    frontier = seeds.select("node", initial_best).distinct()
    schema = frontier.schema
    with scratch_scope(spark):
        frontier = store(frontier, f"{result_path}/0")
        links, hot_keys = _build_salted_links(memberships)
        depth = 0
        while True:
            reached, n_hops = frontier, min(max(depth, 2), hops_per_pass)
            for _ in range(n_hops):
                reached_vias = _propagate_best(reached, links, "node", "via", hot_keys)
                reached = _propagate_best(reached_vias, links, "via", "node", hot_keys)
            new_nodes = reached.where(F.col("best.hops") > depth).select("node", "best")
            new_nodes = store(new_nodes, f"{result_path}/{depth + 1}")
            depth += n_hops
            is_frontier = F.col("best.hops") == depth
            visited, frontier = frontier.union(
                new_nodes.where(~is_frontier)
            ), new_nodes.where(is_frontier)
            if frontier.isEmpty():
                break
            links = store(
                links.join(visited, "node", "left_anti"),
                new_scratch_path(spark, "links"),
            )
    result_df = spark.read.schema(schema).parquet(result_path, recursiveFileLookup=True)
    return result_df.select("node", "best.seed", "best.hops")


def _build_salted_links(
    memberships: DataFrame,
) -> tuple[DataFrame, dict[str, LookupTable]]:
    """Return the links through shared vias, and the number of `salts` for each hot node and via.

    Each node also gets a zero-`cost` self-loop via, which preserves its best result between hops.
    """
    spark = memberships.sparkSession
    vias = memberships.groupBy("via").agg(
        (F.min("node") < F.max("node")).alias("is_shared")
    )
    shared_memberships = lookup_join(
        memberships, vias.where("is_shared"), ["via"], "left_semi"
    )
    links = shared_memberships.withColumn("cost", F.explode(F.lit([0, 1]))).selectExpr(
        "node",
        "cost",
        "struct(if(cost = 1, via, null), if(cost = 0, node, null)) AS via",
    )
    links = store(links.distinct(), new_scratch_path(spark, "links"))
    hot_keys = {}
    for endpoint in ("node", "via"):
        n_salts = F.ceil(
            F.count("*") / get_tuning_value(spark, "termloom.rowsPerTask")
        ).alias("salts")
        hot_keys[endpoint] = LookupTable.of(
            links.groupBy(endpoint).agg(n_salts).where("salts > 1")
        )
    return links, hot_keys


def _propagate_best(
    reached: DataFrame,
    links: DataFrame,
    src_column: str,
    dst_column: str,
    hot_keys: dict[str, LookupTable],
) -> DataFrame:
    """Propagate `best` along links from `src_column`, keeping the minimum per `dst_column`."""
    join_keys = [src_column]
    if hot_keys[src_column].n_rows:
        n_salts = F.coalesce("salts", F.lit(1))
        join_keys = [src_column, "salt"]
        reached, links = (
            hot_keys[src_column].join(df, [src_column], "left")
            for df in (reached, links)
        )
        reached = reached.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        links = links.withColumn("salt", F.pmod(F.xxhash64(dst_column), n_salts))
    hops = F.col("best.hops") + (F.col("cost") if dst_column == "via" else 0)
    best = F.min(F.struct(hops.alias("hops"), "best.seed")).alias("best")
    return reached.join(links.hint("merge"), join_keys).groupBy(dst_column).agg(best)
