"""Materialized aggregates of the filing table, shared by all dashboards and profiles."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study, Topic
from lobbyledger.functions.numbers import millions, total
from lobbyledger.functions.text import non_empty
from lobbyledger.operators import agencies, spend, topics
from lobbyledger.operators.entities import attach_sector
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.staging import materialize_table


def _aggregate_by_company_year(filings: DataFrame, topic: Topic) -> DataFrame:
    """Aggregate by company and year. Numeric-only metrics allow hash aggregation without a sort."""
    flags = {
        "has_text": non_empty("specific_issues"),
        "by_keyword": topics.matches_keywords(topic),
        "by_code": topics.matches_issue_codes(topic),
    }
    return (
        filter_labelled(filings)
        .withColumns(flags)
        .groupBy("company", "filing_year")
        .agg(
            F.count("*").alias("n_filings"),
            total("lobbying_spend").alias("lobbying_spend"),
            F.count_if("by_code").alias("n_by_code"),
            total("lobbying_spend", F.col("by_code")).alias("usd_by_code"),
            F.count("filing_uuid").alias("n_identified"),
            F.min("ingest_seq").alias("first_seq"),
            F.min(F.when(F.col("has_text"), F.col("ingest_seq"))).alias(
                "first_text_seq"
            ),
            F.count_if("by_keyword").alias("n_by_keyword"),
            total("lobbying_spend", F.col("by_keyword")).alias("usd_by_keyword"),
        )
    )


@dataclass(frozen=True)
class Findings:
    """Company-year and company-agency aggregates of ``filings``, and metrics derived from them.

    Only sample texts are read from the underlying filings.
    """

    by_year: DataFrame
    agency_spend: DataFrame
    filings: DataFrame
    sectors: DataFrame
    study: Study

    @property
    def topic(self) -> Topic:
        return self.study.topic

    @cached_property
    def annual(self) -> DataFrame:
        """Annual spend; see `spend.annual_spend`."""
        return spend.annual_spend(self.by_year, self.sectors)

    @cached_property
    def trend(self) -> DataFrame:
        """Topic trend based on issue code matches; see `topics.topic_trend`."""
        topic_cols = {
            f"{self.topic.name}_flag": F.col("n_by_code") > 0,
            "lobbying_spend": F.col("usd_by_code"),
        }
        return topics.topic_trend(
            self.by_year.withColumns(topic_cols), self.sectors, self.topic
        )

    @cached_property
    def intensity(self) -> DataFrame:
        """Lobbying intensity; see `spend.lobbying_intensity`."""
        return spend.lobbying_intensity(self.by_year, F.sum("n_identified"))

    @cached_property
    def exposure(self) -> DataFrame:
        """Topic exposure based on keyword matches; see `topics.topic_exposure`."""
        return topics.topic_exposure(
            topics.flag_keywords(self.filings, self.topic), self.topic
        )

    @cached_property
    def first_texts(self) -> DataFrame:
        """The ``ingest_seq`` of each company's first issue text."""
        return self.by_year.groupBy("company").agg(
            F.min("first_text_seq").alias("ingest_seq")
        )

    @cached_property
    def companies(self) -> DataFrame:
        """Per-company `spend.total_and_period_aggregates`, filings, keyword exposure and sector."""
        renames = {"filing_year": "year", "lobbying_spend": "annual_spend_usd"}
        annual = self.by_year.withColumnsRenamed(renames)
        totals = annual.groupBy("company").agg(
            *spend.total_and_period_aggregates(self.study),
            F.sum("n_filings").alias("n_filings"),
            F.sum("n_by_keyword").alias(f"{self.topic.name}_filings"),
            millions(F.sum("usd_by_keyword"), 2).alias(f"{self.topic.name}_spend_m"),
        )
        return attach_sector(totals, self.sectors)


def summarize(
    filings: DataFrame,
    sectors: DataFrame,
    study: Study = DEFAULT_STUDY,
    for_profiles: bool = True,
) -> Findings:
    """Materialize the aggregates of ``filings`` using two scans that share no wide columns.

    Pass ``for_profiles=False`` when only dashboards are needed. The summary then skips the issue
    text, agency aggregates stay lazy for their single consumer, and ``companies`` and
    ``first_texts`` are unavailable.
    """
    by_year = _aggregate_by_company_year(filings, study.topic)
    by_agency = agencies.agency_spend(agencies.explode_agencies(filings))
    if for_profiles:
        combined = materialize_table(
            by_year.unionByName(by_agency, allowMissingColumns=True)
        )
        by_year = combined.where(F.isnull("agency")).select(by_year.columns)
        by_agency = combined.where(~F.isnull("agency")).select(by_agency.columns)
    else:
        text_derived_cols = "first_text_seq", "n_by_keyword", "usd_by_keyword"
        by_year = materialize_table(by_year.drop(*text_derived_cols))
    return Findings(by_year, by_agency, filings, sectors, study)
