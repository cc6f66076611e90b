"""Shortest-path distances between companies connected by shared firms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.ingest import union_batches
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.operators.registrants import get_engagements
from lobbyledger.operators.spend import company_totals
from lobbyledger.staging import materialize


def compute_hop_distances(origins: DataFrame, filings: DataFrame) -> DataFrame:
    """Find the minimum ``hops`` from each origin to each reachable company by breadth-first search.

    ``origins`` has a ``company`` and a unique ``origin`` label. Two companies are one hop apart if
    a firm files for both. Traversing through the firms avoids generating all pairs of clients.
    """
    edges = materialize(get_engagements(filings))
    levels = [materialize(origins.select("origin", "company"))]
    while not levels[-1].isEmpty():
        firms = (
            levels[-1]
            .join(edges, "company")
            .select("origin", "registrant_name")
            .distinct()
        )
        clients = (
            firms.join(edges, "registrant_name").select("origin", "company").distinct()
        )
        # Any neighbour that was already visited must be in one of the last two BFS levels.
        visited = union_batches(*levels[-2:])
        levels.append(
            materialize(clients.join(visited, ["origin", "company"], "left_anti"))
        )
    return union_batches(
        *[level.withColumn("hops", F.lit(n)) for n, level in enumerate(levels)]
    )


def hops_from_sector_leaders(filings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute hop distances from each sector's top spender to reachable companies in any sector."""
    totals = require_sector(company_totals(filings), sectors)
    order_by = [F.desc("total_spend_usd"), "company"]
    leaders = materialize(
        top_per_key(totals, ["sector"], order_by, 1, "place").select(
            "sector", "company"
        )
    )
    hops = compute_hop_distances(leaders.withColumnRenamed("sector", "origin"), filings)
    return hops.join(leaders.toDF("origin", "leader"), "origin").select(
        F.col("origin").alias("sector"), "company", "leader", "hops"
    )
