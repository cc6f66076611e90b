"""Impute missing labels: company sectors and activity issue codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.lists import distinct_agencies, distinct_values
from lobbyledger.functions.numbers import total
from lobbyledger.functions.text import empty_to_null, lower_words, non_empty
from lobbyledger.operators.entities import attach_sector
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.operators.ingest import coerce_year, delivered_once
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import (
    materialize,
    materialize_table,
    repartition_for_parallelism,
)


def predict_sectors(
    filings: DataFrame, sectors: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Predict each company's sector from its issue codes and agencies using naive Bayes.

    The model is a table of counts, so each company's own counts are subtracted before it is scored.
    This gives exact leave-one-out validation for the cost of a single fit.
    """
    # The zero-weight sentinel feature '' ensures the join pairs every company with every sector.
    is_sentinel = F.col("feature") == ""
    features = F.concat(
        F.lit([""]), distinct_values("issue_codes"), distinct_agencies("agencies")
    )
    company_features = (
        filter_labelled(filings)
        .select("company", F.explode(features).alias("feature"))
        .groupBy("company", "feature")
        .agg(
            F.when(is_sentinel, 0)
            .otherwise(F.ceil(F.log2(F.count("*") + 1)))
            .alias("weight")
        )
    )
    company_features = materialize(
        attach_sector(company_features, sectors).withColumnRenamed("sector", "known")
    )
    counts = materialize(
        company_features.groupBy(F.col("known").alias("sector"), "feature").agg(
            F.sum("weight").alias("sector_weight"),
            F.count_if(is_sentinel).alias("members"),
        )
    )
    n_features = counts.select("feature").distinct().count()
    counts = counts.where(F.col("sector").isNotNull())
    sector_totals = counts.groupBy("sector").agg(
        F.sum("sector_weight").alias("sector_total"), F.sum("members").alias("members")
    )

    is_own_sector = F.col("known").eqNullSafe(F.col("sector")).cast("int")
    weight = F.col("weight")
    log_numerator = weight * F.log1p(
        (F.col("sector_weight") - is_own_sector * weight) / smoothing
    )
    # Sum in fixed point (millionths) so that scores do not depend on summation order.
    log_numerators = (
        company_features.join(counts, "feature")
        .groupBy("company", "sector")
        .agg((F.sum((log_numerator * 1e6).cast("bigint")) / 1e6).alias("support"))
        .join(sector_totals, "sector")
    )
    log_denominator = weight * F.log(
        n_features + (F.col("sector_total") - is_own_sector * weight) / smoothing
    )
    # A sector with no other member has a null prior, which ranks below every score.
    score = F.log(F.col("members") - is_own_sector) + F.col("support") - log_denominator
    return (
        company_features.groupBy("company", "known")
        .agg(F.sum(weight).alias("weight"))
        .join(log_numerators, "company", "left")
        .groupBy("company", F.col("known").alias("known_sector"))
        .agg(F.max(F.struct(score, "sector"))["sector"].alias("predicted_sector"))
    )


def _predict_codes(
    training: DataFrame, texts: DataFrame, smoothing: float = 0.01
) -> DataFrame:
    """Return a ``predicted_code`` per ``text_id`` using naive Bayes on a table of word counts."""
    # The sentinel word '' ensures the join pairs every text with every code.
    word = F.explode(F.array_append("words", "")).alias("word")
    is_word = F.col("word") != ""
    training_words = training.select("given_code", word)
    counts = materialize_table(training_words.groupBy("given_code", "word").count())
    vocab_size = counts.select("word").distinct().count()
    code_totals = counts.groupBy("given_code").agg(
        total("count", ~is_word).alias("n_texts"),
        total("count", is_word).alias("n_words"),
    )
    log_numerator = F.when(is_word, F.log1p(F.col("count") / smoothing)).otherwise(0)
    text_words = repartition_for_parallelism(texts, "text_id").select(
        "text_id", F.size("words").alias("length"), word
    )
    log_numerators = (
        skew_join(text_words, counts, "word")
        .groupBy("text_id", "length", "given_code")
        .agg((F.sum((log_numerator * 1e6).cast("bigint")) / 1e6).alias("support"))
    )
    log_denominator = F.col("length") * F.log(vocab_size + F.col("n_words") / smoothing)
    best = F.max(
        F.struct(F.log("n_texts") + F.col("support") - log_denominator, "given_code")
    )
    by_text = skew_join(log_numerators, code_totals, "given_code").groupBy("text_id")
    return by_text.agg(best["given_code"].alias("predicted_code"))


def predict_issue_codes(raw: DataFrame, train_until: int) -> DataFrame:
    """Predict activity issue codes from their text alone using bag-of-words naive Bayes.

    The model is trained on labelled activities through the year ``train_until``. It scores all
    others: later activities, which serve as a holdout set, and those with no code.
    """
    with_year = coerce_year(raw).where(F.col("filing_year").isNotNull())
    exploded = with_year.select(
        "ingest_seq", "filing_year", F.posexplode("lobbying_activities")
    )
    code = F.upper(empty_to_null("col.general_issue_code"))
    activities = exploded.where(non_empty("col.specific_issues")).select(
        "ingest_seq",
        (F.col("pos") + 1).alias("activity_no"),
        code.alias("given_code"),
        (code.isNotNull() & (F.col("filing_year") <= train_until)).alias(
            "for_training"
        ),
        lower_words("col.specific_issues").alias("words"),
    )
    activities = materialize_table(delivered_once(activities))
    training = activities.where("for_training")
    to_score = activities.where("NOT for_training")
    to_score = to_score.withColumn("text_id", F.xxhash64("words"))
    predictions = _predict_codes(
        training, to_score.select("text_id", "words").distinct()
    )
    scored = skew_join(to_score, predictions, "text_id", "left")
    return scored.select("ingest_seq", "activity_no", "given_code", "predicted_code")
