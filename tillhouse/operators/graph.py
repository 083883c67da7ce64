"""Graph algorithms built on iterative joins. Both take O(log n) iterations for a graph of size n."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    ``edges_df`` has two node columns. Each iteration merges every node into the one with the smallest hash among
    itself and its neighbours, then continues on the contracted graph. On average this removes a constant fraction
    of the nodes, even in a path graph (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    mapping_dfs = [nodes_df.select("node", F.col("node").alias("into"))]
    edges_df = checkpoint(edges_df.toDF("a", "b").filter(F.col("a") != F.col("b")))
    for iteration in count():
        if edges_df.isEmpty():
            break
        representative = F.least(
            *[
                F.struct(
                    F.xxhash64(F.lit(iteration), endpoint),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            ]
        )
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), representative.alias("winner")
        )
        mapping_df = endpoints_df.groupBy("node").agg(
            F.min("winner")["node"].alias("into")
        )
        mapping_dfs.append(mapping_df)
        contracted_df = _relabel(
            _relabel(edges_df, "a", mapping_df), "b", mapping_df
        ).filter(F.col("a") != F.col("b"))
        edges_df = checkpoint(
            contracted_df.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    # Compose the mappings in reverse order, starting with the smallest.
    labels_df = reduce(lambda acc, df: _relabel(df, "into", acc), reversed(mapping_dfs))
    return labels_df.select("node", F.col("into").alias("component"))


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow ``next`` pointers and return each ``node``, its terminal node (``end``) and the number of ``hops``.

    ``end`` and ``hops`` are null if the path enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. Once an iteration resolves no new paths, all unresolved paths must lead into cycles.
    """
    is_terminal = F.col("next").isNull()
    paths_df = checkpoint(
        edges_df.select(
            "node",
            F.coalesce("next", "node"),
            (~is_terminal).cast("bigint"),
            is_terminal,
        ).toDF("node", "at", "hops", "ended")
    )
    previous_count = 0
    resolved_count = paths_df.filter("ended").count()
    while resolved_count > previous_count:
        successors_df = paths_df.toDF("at", "onward_at", "onward_hops", "onward_ended")
        extended_df = paths_df.join(successors_df, "at").select(
            "node", "onward_at", F.col("hops") + F.col("onward_hops"), "onward_ended"
        )
        paths_df = checkpoint(extended_df.toDF(*paths_df.columns))
        previous_count = resolved_count
        resolved_count = paths_df.filter("ended").count()
    is_resolved = F.col("ended")
    return paths_df.select(
        "node",
        F.when(is_resolved, F.col("at")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    targets_df = mapping_df.select(
        F.col("node").alias(column), F.col("into").alias("_target")
    )
    return (
        df.join(targets_df, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
