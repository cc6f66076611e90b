"""Predict which agencies a company will contact next using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.operators.agencies import explode_agencies
from lobbyledger.operators.filters import filter_dated
from lobbyledger.operators.joins import pair_join, skew_join
from lobbyledger.operators.ranking import running_sums, top_per_key
from lobbyledger.staging import materialize

# Scores are summed in fixed point (billionths) so that they do not depend on summation order.
_SCALE = 1e9


def _compute_agency_similarities(
    contacts: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute cosine similarity between agencies' sets of companies (Deshpande and Karypis, 2004).

    Only agency pairs with at least one company in common are returned.
    """
    pairs = pair_join(
        contacts, contacts.withColumnRenamed("agency", "other"), ["company"]
    )
    cooccurrences = pairs.groupBy("agency", "other").count()
    pair_stats = skew_join(cooccurrences, popularity, "agency")
    pair_stats = skew_join(pair_stats, popularity.toDF("other", "other_reach"), "other")
    cosine = F.col("count") / F.sqrt("reach") / F.sqrt("other_reach")
    return pair_stats.select(
        "agency", "other", (cosine * _SCALE).cast("bigint").alias("weight")
    )


def recommend_agencies(
    filings: DataFrame, directory: DataFrame, train_until: int, k: int = 5
) -> DataFrame:
    """Recommend the top ``k`` agencies in ``directory`` that each company has not yet contacted.

    Agencies are scored by similarity to the company's existing contacts. Training uses only filings
    through the year ``train_until``; ``contacted_later`` indicates whether the company contacted
    the agency afterwards. If there are too few candidates, the list is padded with the most popular
    agencies, with a score of 0.
    """
    contacts = materialize(
        explode_agencies(filter_dated(filings))
        .select(
            "company", "agency", (F.col("year") > train_until).alias("contacted_later")
        )
        .distinct()
        .join(directory, "agency", "left_semi")
    )
    training = contacts.where(~F.col("contacted_later")).select("company", "agency")
    popularity = training.groupBy("agency").agg(F.count("*").alias("reach"))
    candidates = pair_join(
        training,
        materialize(_compute_agency_similarities(training, popularity)),
        ["agency"],
    )

    ranked_agencies = running_sums(
        popularity, [], [F.desc("reach"), "agency"], {"place": F.lit(1)}
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("place")
    fallback_ranks = training.groupBy("company").count().select("company", ranks)
    fallbacks = skew_join(fallback_ranks, ranked_agencies, "place")
    scores = (
        fallbacks.select("company", "agency", F.lit(0).alias("weight"))
        .union(candidates.select("company", "other", "weight"))
        .groupBy("company", "agency")
        .agg((F.sum("weight") / _SCALE).alias("score"))
        .join(training, ["company", "agency"], "left_anti")
    )
    order = [F.desc("score"), F.desc("reach"), "agency"]
    top_agencies = top_per_key(
        skew_join(scores, popularity, "agency"), ["company"], order, k, "agency_rank"
    )
    labelled = top_agencies.join(
        contacts.where("contacted_later"), ["company", "agency"], "left"
    )
    recommendations = labelled.select(
        "company", "agency_rank", "agency", "score", "contacted_later"
    )
    return recommendations.fillna(False)
