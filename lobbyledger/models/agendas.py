"""Compare companies by policy agenda, the distribution of their filings over issue codes."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.lists import distinct_values
from lobbyledger.functions.numbers import as_double
from lobbyledger.functions.vectors import sparse_vector
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums, top_per_key
from lobbyledger.session import enable_pickle_by_value
from lobbyledger.staging import materialize

_COMPANIES_PER_TASK = 100_000


def build_agenda_vectors(filings: DataFrame) -> DataFrame:
    """Return each company's sorted issue ``codes``, with L2-normalized counts as ``weights``."""
    counts = (
        filter_labelled(filings)
        .select("company", F.explode(distinct_values("issue_codes")).alias("code"))
        .groupBy("company", "code")
        .count()
    )
    by_company = counts.groupBy("company").agg(
        F.sort_array(F.collect_list(F.struct("code", "count"))).alias("entries"),
        F.sqrt(F.sum(as_double("count") ** 2)).alias("norm"),
    )
    weights = F.transform("entries.count", lambda count: count / F.col("norm"))
    codes = F.col("entries.code")
    return by_company.select("company", codes.alias("codes"), weights.alias("weights"))


def _blocking_sort_key(ordering: Column) -> Column:
    """Concatenate an agenda's codes by descending weight, after applying hash-based jitter."""

    def jitter_weight(code: Column, weight: Column) -> Column:
        jitter = F.exp(F.xxhash64(code, ordering) / 2.0**63)
        return F.struct((-weight * jitter).alias("lightness"), code.alias("code"))

    return F.array_join(
        F.sort_array(F.zip_with("codes", "weights", jitter_weight))["code"], " "
    )


def _find_nearest_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    columns, codes = pd.factorize(np.concatenate(block["codes"].to_numpy()))
    rows = np.repeat(np.arange(len(block)), block["codes"].str.len())
    vectors = np.zeros((len(block), len(codes)))
    vectors[rows, columns] = np.concatenate(block["weights"].to_numpy())
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1.0)
    k = min(k, len(block) - 1)
    nearest = np.argpartition(-similarities, k, axis=1)[:, :k]
    names = block["company"].to_numpy()
    return pd.DataFrame(
        {
            "company": np.repeat(names, k),
            "peer": names[nearest.ravel()],
            "similarity": np.take_along_axis(similarities, nearest, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )


def find_company_peers(
    filings: DataFrame, k: int = 5, orderings: int = 6, block_size: int = 512
) -> DataFrame:
    """Find each company's ``k`` nearest peers by the cosine similarity of their agendas.

    Similarities are exact, but the search is approximate. Companies are sorted by their top issue
    codes to bring similar agendas together, then split into blocks of ``block_size`` to twice that
    size. Each block is searched exhaustively. Several ``orderings`` with different jitter recover
    peers that a single ordering separates. The cost is linear in the number of companies, even if
    many share an agenda.
    """
    if block_size <= k:
        raise ValueError("block_size must exceed k")
    enable_pickle_by_value()
    replicated = (
        build_agenda_vectors(filings)
        .withColumn("ordering", F.explode(F.lit(list(range(orderings)))))
        .withColumn("priorities", _blocking_sort_key(F.col("ordering")))
    )
    order = ["priorities", F.array_max("weights"), "company"]
    ranked = running_sums(replicated, ["ordering"], order, {"place": F.lit(1)})
    n_companies = F.col("place_overall")
    n_blocks = F.greatest(F.floor(n_companies / block_size), F.lit(1))
    candidates = (
        ranked.withColumn(
            "block", F.floor((F.col("place") - 1) * n_blocks / n_companies)
        )
        .select("ordering", "block", "company", "codes", "weights")
        .groupBy("ordering", "block")
        .applyInPandas(
            lambda block: _find_nearest_in_block(block.sort_values("company"), k),
            "company string, peer string, similarity double",
        )
    )
    deduplicated = candidates.groupBy("company", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    top_peers = top_per_key(
        deduplicated, ["company"], [F.desc("similarity"), "peer"], k, "peer_rank"
    )
    return top_peers.select("company", "peer_rank", "peer", "similarity")


def _assign_clusters(companies: DataFrame, k: int, seed: int) -> DataFrame:
    entries = companies.select("company", F.inline(F.arrays_zip("codes", "weights")))
    codes = entries.select("codes").distinct()
    code_indices = materialize(running_sums(codes, [], ["codes"], {"number": F.lit(1)}))
    # Round the weights so that agendas differing only in company size compare equal.
    entry = F.struct(
        (F.col("number") - 1).alias("index"), F.round("weights", 12).alias("value")
    )
    sorted_entries = F.sort_array(F.collect_list(entry)).alias("entries")
    vectors = (
        skew_join(entries, code_indices, "codes").groupBy("company").agg(sorted_entries)
    )
    features = sparse_vector(
        code_indices.count(), F.col("entries.index"), F.col("entries.value")
    )

    # Initial centroids are sampled per partition, so partitioning and row order must be
    # deterministic.
    n_partitions = companies.count() // _COMPANIES_PER_TASK + 1
    points = vectors.repartition(
        n_partitions, F.xxhash64("company")
    ).sortWithinPartitions("company")
    points = materialize(points.withColumn("features", features))
    k = points.select("entries").distinct().limit(k).count()
    if k < 2:
        return companies.withColumn("cluster", F.lit(0))
    model = KMeans(
        k=k, seed=seed, maxIter=40, predictionCol="cluster", solver="row"
    ).fit(points)
    return companies.join(
        model.transform(points).select("company", "cluster"), "company"
    )


def cluster_by_agenda(filings: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Cluster companies by agenda with k-means and return each one's ``distance`` to its centroid.

    All issue codes are used as features. With fewer than ``k`` distinct agendas, each agenda forms
    its own cluster.
    """
    members = materialize(
        _assign_clusters(materialize(build_agenda_vectors(filings)), k, seed)
    )
    entries = members.select(
        "company", "cluster", F.inline(F.arrays_zip("codes", "weights"))
    )
    centroids = (
        entries.groupBy("cluster", "codes")
        .agg(F.sum("weights").alias("summed"))
        .join(members.groupBy("cluster").count(), "cluster")
        .select("cluster", "codes", (F.col("summed") / F.col("count")).alias("mean"))
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("squared_length")
    )
    # Agenda vectors have unit norm, so only their nonzero entries are needed for the distance.
    squared_distance = 1 - 2 * F.col("product") + F.col("squared_length")
    return (
        entries.join(centroids, ["cluster", "codes"])
        .groupBy("company", "cluster")
        .agg(
            F.count("*").cast("int").alias("n_codes"),
            F.sum(F.col("weights") * F.col("mean")).alias("product"),
        )
        .join(squared_norms, "cluster")
        .withColumn("distance", F.sqrt(F.greatest(squared_distance, F.lit(0.0))))
        .select("company", "n_codes", "cluster", "distance")
    )
