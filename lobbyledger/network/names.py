"""Entity resolution for client names using connected components, without an alias list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.text import non_empty, upper_words
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import materialize, materialize_table


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("node") != F.col("other"))
    directions = F.create_map("node", "other", "other", "node")
    return without_self_loops.select(
        F.explode(directions).alias("node", "other")
    ).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` with an edge to a different ``other`` node.

    Each iteration contracts every node into its lowest-hash neighbour (or itself), with a new seed.
    The graph shrinks by a constant factor per iteration, even if it is one long path (Bögeholz,
    Brand and Todor, 2020).
    """
    edges = materialize_table(_symmetrize_edges(input_edges))
    contractions = []
    while not contractions or not edges.isEmpty():
        seed = F.lit(len(contractions))
        priorities = [
            F.struct(F.xxhash64(seed, c), F.col(c).alias("end")) for c in edges.columns
        ]
        mapping = materialize(
            edges.groupBy("node").agg(
                F.min(F.least(*priorities))["end"].alias("component")
            )
        )
        contractions.append(mapping)
        relabelled = edges.join(mapping, "node").join(
            mapping.toDF("other", "far_side"), "other"
        )
        edges = materialize_table(
            _symmetrize_edges(
                relabelled.select("component", "far_side").toDF("node", "other")
            )
        )

    labels = contractions.pop()
    for mapping in reversed(contractions):
        labels = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def client_name_clusters(raw: DataFrame) -> DataFrame:
    """Cluster names that are transitively linked by a shared client ID or normalized spelling.

    Normalization ignores case, spaces and punctuation. Each cluster uses the name that sorts first.
    """
    clients = raw.select(F.col("client.name").alias("node"), "client_id")
    name_ids = materialize(clients.where(non_empty("node")).distinct())
    distinct_names = name_ids.select("node").distinct()
    by_spelling = with_columns_no_pushdown(
        distinct_names, trait=F.array_join(upper_words("node"), "")
    )
    by_client_id = name_ids.select(
        "node", F.concat(F.lit("#"), "client_id").alias("trait")
    )
    match_keys = by_spelling.union(by_client_id).where(non_empty("trait"))
    # Link each name to one representative per match key to avoid generating all pairs.
    roots = match_keys.groupBy("trait").agg(F.min("node").alias("other"))
    components = connected_components(
        skew_join(match_keys, roots, "trait").select("node", "other")
    )

    labelled = distinct_names.join(components, "node", "left")
    names = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = names.groupBy("component").agg(
        F.min("node").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return skew_join(names, clusters, "component").select(
        F.col("node").alias("client_name"), "cluster_name", "cluster_size"
    )
