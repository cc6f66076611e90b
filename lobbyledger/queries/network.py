"""Graph queries on the company-firm network and the client name network."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.network import centrality, coalitions, graph, names, reach
from lobbyledger.queries.shared_sql import SPENT_SQL, UPPER_SQL
from lobbyledger.sources.tables import Tables


def network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each company and firm in the lobbying spend network."""
    return centrality.page_rank(
        graph.build_spend_network(Tables(spark, data_dir).filings)
    )


def network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each company and firm in the engagement network."""
    return centrality.core_numbers(
        graph.build_engagement_network(Tables(spark, data_dir).filings)
    )


def lobbying_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of companies and firms in the engagement network."""
    return coalitions.find_coalitions(
        graph.build_engagement_network(Tables(spark, data_dir).filings)
    )


def shared_firm_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's shortest distance to each sector's top spender in shared-firm hops."""
    tables = Tables(spark, data_dir)
    return reach.hops_from_sector_leaders(tables.filings, tables.sectors)


def client_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client names into connected components by shared client ID or normalized name."""
    return names.client_name_clusters(Tables(spark, data_dir).raw_filings)


SHARED_FIRM_HOPS_SQL = f"""
WITH RECURSIVE {SPENT_SQL},
hires AS (
    SELECT DISTINCT company, registrant_name
    FROM filings WHERE company IS NOT NULL AND registrant_name <> ''
),
leaders AS (
    SELECT sector, company FROM spent WHERE sector IS NOT NULL GROUP BY sector, company
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY sum(usd) DESC, company) = 1
),
reached(sector, company, leader, hops) USING KEY (sector, company) AS (
    SELECT sector, company, company, 0 FROM leaders
    UNION ALL
    SELECT DISTINCT r.sector, b.company, r.leader, r.hops + 1
    FROM reached r JOIN hires a USING (company) JOIN hires b USING (registrant_name)
    WHERE NOT EXISTS (
        FROM recurring.reached k WHERE k.sector = r.sector AND k.company = b.company)
)
SELECT * FROM reached
"""

CLIENT_NAME_CLUSTERS_SQL = rf"""
WITH RECURSIVE named AS (
    SELECT DISTINCT client.name AS name, client_id,
           regexp_replace({UPPER_SQL.format("client.name")}, '[^\pL\p{{Nd}}]', '', 'g') AS spelt
    FROM raw_filings WHERE client.name <> ''
),
links AS (
    SELECT a.name, b.name AS other FROM named a JOIN named b USING (client_id)
    UNION SELECT a.name, b.name FROM named a JOIN named b USING (spelt) WHERE spelt <> ''
),
joined AS (
    SELECT name AS origin, name FROM named
    UNION SELECT origin, other FROM joined JOIN links USING (name)
)
SELECT origin AS client_name, min(name) AS cluster_name, count(*) AS cluster_size
FROM joined GROUP BY origin
"""
