"""Nearest-neighbour matching of companies exposed to a topic to unexposed controls of similar size.

Companies are ranked within each sector by both ascending and descending size, with ties broken by
name. In each direction, the nearest unexposed company is the first after a run of exposed ones.
The work therefore scales with the number of companies plus exposures, avoiding both pairwise
comparisons and sorting a whole sector in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import percent_change, scaled_round, total
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import first_per_key, running_sums
from lobbyledger.operators.spend import annual_spend, period_means
from lobbyledger.operators.terms import ISSUE_CODE, match_topics, filter_by_kind
from lobbyledger.staging import materialize_table

_MATCH_PARTITION_KEYS = ["sector", "direction"]


def _get_eligible_companies(
    filings: DataFrame, sectors: DataFrame, study: Study
) -> DataFrame:
    """Return companies with a sector, positive pre-split spend and filings since the split year."""
    size = total("annual_spend_usd", F.col("year") < study.split_year).alias("size")
    growth = percent_change(study.pre_column, study.post_column).alias("growth_pct")
    return (
        annual_spend(filings, sectors)
        .groupBy("company", "sector")
        .agg(size, *period_means(study))
        .where((F.col("size") > 0) & F.col(study.post_column).isNotNull())
        .select("company", "sector", "size", growth)
    )


def _rank_control_candidates(companies: DataFrame) -> DataFrame:
    """Rank companies by size within each sector, in both directions.

    ``rung`` is the row number, and ``first_rung`` is the lowest row number with the same size.
    """
    exploded = companies.withColumn("direction", F.explode(F.lit([1, -1])))
    sort_key = F.when(F.col("direction") > 0, F.col("size")).otherwise(-F.col("size"))
    ranked = running_sums(
        exploded, _MATCH_PARTITION_KEYS, [sort_key, "company"], {"rung": F.lit(1)}
    )
    min_ranks = ranked.groupBy(*_MATCH_PARTITION_KEYS, "size").agg(
        F.min("rung").alias("first_rung")
    )
    return materialize_table(
        skew_join(ranked, min_ranks, [*_MATCH_PARTITION_KEYS, "size"]).drop(
            "rung_overall"
        )
    )


def _find_nearest_unexposed_ranks(exposed: DataFrame) -> DataFrame:
    """Set ``rung`` to the lowest rank at or after ``first_rung`` not exposed to the topic."""
    keys = ["topic", *_MATCH_PARTITION_KEYS]
    numbered = running_sums(
        exposed.select(*keys, "rung"), keys, ["rung"], {"place": F.lit(1)}
    )
    runs = numbered.select(*keys, "rung", (F.col("rung") - F.col("place")).alias("run"))
    run_ends = runs.groupBy(*keys, "run").agg((F.max("rung") + 1).alias("past_run"))
    next_ranks = skew_join(runs, run_ends, [*keys, "run"]).withColumnRenamed(
        "rung", "first_rung"
    )
    with_next_rank = skew_join(exposed, next_ranks, [*keys, "first_rung"], "left")
    return with_next_rank.withColumn("rung", F.coalesce("past_run", "first_rung"))


def _compute_median_excess(pairs: DataFrame) -> DataFrame:
    """Compute each topic's exact median excess growth from cumulative counts of distinct values."""
    excess = F.col("excess_points")
    cum_count = F.col("reached")
    n_total = F.col("reached_overall")
    counts = (
        pairs.where(excess.isNotNull())
        .groupBy("topic", excess)
        .agg(F.count("*").alias("n"))
    )
    cumulative = running_sums(counts, ["topic"], [excess], {"reached": F.col("n")})
    lower, upper = (
        F.min(F.when(2 * cum_count >= n_total + offset, excess)) for offset in (0, 1)
    )
    return cumulative.groupBy("topic").agg(
        ((lower + upper) / 2).alias("topic_median_points")
    )


def match_controls(
    filings: DataFrame,
    sectors: DataFrame,
    terms: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare each exposed company's growth to its ``control``'s and add the topic's median excess.

    A company is exposed to a topic if it used one of the topic's issue codes before the split year.
    Its control is the unexposed company in its sector with the closest pre-split spend, with ties
    broken by name. Controls are matched with replacement, and are null if the whole sector is
    exposed.
    """
    ranked = _rank_control_candidates(_get_eligible_companies(filings, sectors, study))
    pre_split = filings.where(F.col("filing_year") < study.split_year)
    exposures = match_topics(pre_split, filter_by_kind(terms, ISSUE_CODE)).select(
        "topic", "company"
    )
    exposed = materialize_table(exposures.distinct().join(ranked, "company"))
    renames = {
        "company": "control",
        "size": "control_size",
        "growth_pct": "control_growth_pct",
    }
    controls = ranked.drop("first_rung").withColumnsRenamed(renames)
    candidates = skew_join(
        _find_nearest_unexposed_ranks(exposed),
        controls,
        [*_MATCH_PARTITION_KEYS, "rung"],
        "left",
    )
    distance = F.abs(F.col("size") - F.col("control_size"))
    sort_key = F.struct(F.isnull("control"), distance, "control")
    excess = scaled_round(F.col("growth_pct") - F.col("control_growth_pct"), 1)
    pairs = materialize_table(
        first_per_key(candidates, ["topic", "company"], sort_key)
        .select("topic", "company", "control", "growth_pct", "control_growth_pct")
        .withColumn("excess_points", excess)
    )
    return skew_join(pairs, _compute_median_excess(pairs), "topic", "left")
