"""Streaming alerts based on the running totals after each filing.

A per-key stateful function would route all of a large company's filings through one Python task.
Instead, totals are persisted in a table and each batch extends them with distributed running sums.
A stored total is unioned into the batch with a null ``ingest_seq``, so it sorts before all filings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.numbers import or_zero, percent_change, ratio
from lobbyledger.functions.signals import classify_signal
from lobbyledger.operators.filters import filter_dated
from lobbyledger.operators.ingest import union_batches
from lobbyledger.operators.ranking import running_sums
from lobbyledger.operators.terms import match_topics
from lobbyledger.schemas import MONEY_SUM
from lobbyledger.sinks.batches import AppendTable, UpsertTable
from lobbyledger.staging import materialize
from lobbyledger.streaming.runner import (
    LiveTable,
    merge_aggregates,
    for_each_batch_in_order,
)

_YEARLY_SUMS_SCHEMA = f"company string, year int, usd {MONEY_SUM}"
_SIGNAL_CHANGES_SCHEMA = """
    ingest_seq bigint, company string, old_signal string, new_signal string, growth_pct double"""
_TOPIC_SUMS_SCHEMA = f"company string, topic string, year int, n bigint, usd {MONEY_SUM}, alerted boolean"
_ALERTS_SCHEMA = f"""
    company string, topic string, year int, ingest_seq bigint, n_filings bigint,
    spend_usd {MONEY_SUM}"""


def _detect_signal_changes(
    batch_df: DataFrame, yearly_totals: DataFrame, study: Study
) -> DataFrame:
    """Return the filings that change their company's signal, given the prior ``yearly_totals``."""
    first_filings_of_year = (
        batch_df.groupBy("company", "year")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .join(yearly_totals, ["company", "year"], "left_anti")
        .select("ingest_seq", F.lit(1).alias("years"))
    )
    prior_totals = yearly_totals.withColumn("years", F.lit(1))
    combined = union_batches(
        batch_df.join(first_filings_of_year, "ingest_seq", "left"), prior_totals
    )
    is_pre_split = F.col("year") < study.split_year
    increments = {
        f"{period}_{metric}": or_zero(F.when(in_period, F.col(metric)))
        for period, in_period in [("pre", is_pre_split), ("post", ~is_pre_split)]
        for metric in ("usd", "years")
    }
    means = {}
    for period in ("pre", "post"):
        usd, years = f"{period}_usd", f"{period}_years"
        means[f"old_{period}"] = ratio(
            F.col(usd) - increments[usd], F.col(years) - increments[years]
        )
        means[f"new_{period}"] = ratio(usd, years)
    totals = running_sums(combined, ["company"], ["ingest_seq"], increments)
    signals = with_columns_no_pushdown(totals, **means).select(
        "ingest_seq",
        "company",
        classify_signal("old_pre", "old_post", study).alias("old_signal"),
        classify_signal("new_pre", "new_post", study).alias("new_signal"),
        percent_change("new_pre", "new_post").alias("growth_pct"),
    )
    signal_changed = F.col("old_signal") != F.col("new_signal")
    return signals.where(F.col("ingest_seq").isNotNull() & signal_changed)


def track_signal_changes(
    filings: DataFrame, output_dir: str, study: Study = DEFAULT_STUDY
) -> LiveTable:
    """Log every filing that changes its company's urgency signal on arrival."""
    spark = filings.sparkSession
    keys = ["company", "year"]
    totals = UpsertTable(
        spark, f"{output_dir}/totals", StructType.fromDDL(_YEARLY_SUMS_SCHEMA), keys
    )
    change_log = AppendTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_SIGNAL_CHANGES_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_totals = totals.read(before=batch_id, matching=batch_df.select("company"))
        change_log.write(
            _detect_signal_changes(batch_df, prior_totals, study), batch_id
        )
        merge_aggregates(
            totals, batch_df.groupBy(keys).agg(F.sum("usd").alias("usd")), batch_id
        )

    amounts = filter_dated(filings).select(
        "ingest_seq", *keys, or_zero("lobbying_spend").alias("usd")
    )
    writer = for_each_batch_in_order(amounts, "ingest_seq", output_dir, process_batch)
    return LiveTable(spark, [writer], change_log.read)


def topic_alerts(
    filings: DataFrame, terms: DataFrame, output_dir: str, threshold_usd: int = 250_000
) -> LiveTable:
    """Log the filing at which a company's yearly spend on a topic first reaches the threshold.

    A later negative amount does not retract an alert or allow it to fire again.
    """
    spark = filings.sparkSession
    keys = ["company", "topic", "year"]
    totals = UpsertTable(
        spark, f"{output_dir}/totals", StructType.fromDDL(_TOPIC_SUMS_SCHEMA), keys
    )
    alert_log = AppendTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_ALERTS_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = [F.lit(1).alias("n"), or_zero("lobbying_spend").alias("usd")]
        matches = materialize(
            match_topics(batch_df, terms).select(*keys, "ingest_seq", *metrics)
        )
        combined = union_batches(
            matches, totals.read(before=batch_id, matching=matches.select(keys))
        )
        increments = {"n_filings": F.col("n"), "spend_usd": F.col("usd")}
        threshold_seq = F.when(F.col("spend_usd") >= threshold_usd, F.col("ingest_seq"))
        updated_totals = materialize(
            running_sums(combined, keys, ["ingest_seq"], increments, slice_all=False)
            .groupBy(keys)
            .agg(
                F.sum("n").alias("n"),
                F.sum("usd").alias("usd"),
                F.bool_or("alerted").eqNullSafe(True).alias("alerted"),
                *[
                    F.min_by(name, threshold_seq).alias(name)
                    for name in ("ingest_seq", *increments)
                ],
            )
        )
        reached_in_batch = F.col("ingest_seq").isNotNull()
        alert_log.write(
            updated_totals.where(reached_in_batch & ~F.col("alerted")), batch_id
        )
        totals.upsert(
            updated_totals.withColumn("alerted", F.col("alerted") | reached_in_batch),
            batch_id,
        )

    columns = [
        "ingest_seq",
        "company",
        "year",
        "lobbying_spend",
        "issue_codes",
        "specific_issues",
    ]
    writer = for_each_batch_in_order(
        filter_dated(filings).select(columns), "ingest_seq", output_dir, process_batch
    )
    return LiveTable(spark, [writer], alert_log.read)
