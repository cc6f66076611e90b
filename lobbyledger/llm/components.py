"""Connected components, computed within each task to prune edges and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.frames import store
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import release


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` with ``right``, updating ``labels`` in place to the minimum reachable index."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum node in the closed neighbourhood of each edge's ``endpoint``."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges_df, min_neighbours_df, endpoint, "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "low").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges_df, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.where((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0


def label_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``node`` reachable via the edges between ``left`` and ``right``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. This takes a polylogarithmic number of iterations even on a path graph, and never increases
    the edge count. Aggregations only compute minima and the joins split hot keys, so components can
    be arbitrarily large.
    """
    endpoints = [
        F.greatest("left", "right").alias("high"),
        F.least("left", "right").alias("low"),
    ]
    edges_df = store(
        links_df.where(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df, previous_edges_df = (
            store(_small_star(_large_star(edges_df)).distinct()),
            edges_df,
        )
        release(previous_edges_df)
    roots_df = edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def assign_component_ids(labelled_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` among the nodes with the same ``root``."""
    component_ids_df = labelled_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labelled_df, component_ids_df, "root")
