"""The bipartite graph linking companies to the firms that file for them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import ratio
from lobbyledger.operators.filters import filter_with_company_and_firm
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.registrants import ENGAGEMENT_KEY, get_engagements
from lobbyledger.staging import materialize, materialize_table

COMPANY = "company"
REGISTRANT = "registrant"


@dataclass(frozen=True)
class Network:
    """An undirected graph with numeric node IDs, so iterative algorithms avoid shuffling names.

    Attributes:
        nodes: ``node``, ``node_kind``, ``name`` and ``degree``.
        edges: Each edge in both directions: ``source``, ``target``, ``target_kind``,
            ``target_degree``, and the edge's ``share`` of its source node's total weight.
    """

    nodes: DataFrame
    edges: DataFrame

    def describe(self, values: DataFrame) -> DataFrame:
        """Replace the ``node`` ID in ``values`` with the node's kind, name and degree."""
        return self.nodes.join(values, "node").drop("node")


def join_source_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join each edge to the ``values`` of its source ``node``."""
    return skew_join(edges, values, F.col("source") == F.col("node"))


def _build_network(weighted_pairs: DataFrame) -> Network:
    pairs = materialize(weighted_pairs)
    endpoints = F.create_map(
        F.lit(COMPANY), "company", F.lit(REGISTRANT), "registrant_name"
    )
    nodes = materialize(
        pairs.select(F.explode(endpoints).alias("node_kind", "name"), "weight")
        .groupBy("node_kind", "name")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def select_nodes(kind: str, join_key: str) -> DataFrame:
        attrs = F.struct("node", "node_kind", "degree", "strength").alias(f"{kind}_end")
        return nodes.where(F.col("node_kind") == kind).select(
            F.col("name").alias(join_key), attrs
        )

    company = F.col(f"{COMPANY}_end")
    firm = F.col(f"{REGISTRANT}_end")
    directed_edges = [
        F.struct(
            source["node"].alias("source"),
            target["node"].alias("target"),
            target["node_kind"].alias("target_kind"),
            target["degree"].alias("target_degree"),
            ratio("weight", source["strength"]).alias("share"),
        )
        for source, target in [(company, firm), (firm, company)]
    ]
    edges = (
        pairs.join(select_nodes(COMPANY, "company"), "company")
        .join(select_nodes(REGISTRANT, "registrant_name"), "registrant_name")
        .select(F.inline(F.array(*directed_edges)))
    )
    return Network(nodes.drop("strength"), materialize_table(edges))


def build_engagement_network(filings: DataFrame) -> Network:
    """Build an unweighted graph with one edge per company-firm pair that shares a filing."""
    return _build_network(get_engagements(filings).withColumn("weight", F.lit(1)))


def build_spend_network(filings: DataFrame) -> Network:
    """Build a graph of company-firm pairs with positive spend, weighted by that spend."""
    paid = filter_with_company_and_firm(filings).where(F.col("lobbying_spend") > 0)
    return _build_network(
        paid.groupBy(ENGAGEMENT_KEY).agg(F.sum("lobbying_spend").alias("weight"))
    )
