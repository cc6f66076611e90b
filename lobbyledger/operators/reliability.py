"""Data quality metrics for reported spend: amendments, late reports and likely data entry errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import or_zero, ratio, total
from lobbyledger.functions.quarters import due_date, is_quarter
from lobbyledger.functions.text import non_empty
from lobbyledger.operators.entities import resolve_entities
from lobbyledger.operators.filters import filter_with_company_and_firm, filter_years
from lobbyledger.operators.ingest import (
    coerce_year,
    dedup_non_null_uuids,
    parse_filings,
)
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums
from lobbyledger.operators.registrants import ENGAGEMENT_KEY

AMENDMENT = "amendment"
REPORT_TYPES = ["report", "termination"]
REPORT_KEY = ["client_id", "year", "filing_period"]


def report_versions(parsed: DataFrame) -> DataFrame:
    """Filter to quarterly reports and their amendments; `REPORT_KEY` identifies the report."""
    return parsed.where(
        F.col("filing_type").isin(AMENDMENT, *REPORT_TYPES)
        & F.col("client_id").isNotNull()
        & F.col("filing_year").isNotNull()
        & is_quarter("filing_period")
    ).withColumnRenamed("filing_year", "year")


def version_order() -> Column:
    """Return the sort key that orders versions oldest to latest, with null ``posted_at`` first."""
    return F.struct("posted_at", "ingest_seq")


def _get_matched_versions(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate by UUID (keep first) and return the `report_versions` that match a company."""
    header_cols = [
        "client_id",
        "filing_year",
        "filing_period",
        "filing_type",
        "posted_at",
    ]
    filings = parse_filings(raw).select(
        "ingest_seq", "filing_uuid", *header_cols, "client.name", "lobbying_spend"
    )
    return resolve_entities(
        report_versions(dedup_non_null_uuids(filings)), aliases, "name"
    ).drop("name")


def build_version_history(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each report's posted versions, valid from ``posted_at`` until ``replaced_at``.

    ``version_no`` starts at 1 for each report. The current version has a null ``replaced_at``.
    """
    posted = _get_matched_versions(raw, aliases).where(F.col("posted_at").isNotNull())
    numbered = running_sums(
        posted, REPORT_KEY, [version_order()], {"version_no": F.lit(1)}
    )
    next_versions = numbered.select(
        *REPORT_KEY,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("posted_at").alias("replaced_at"),
    )
    history = numbered.join(next_versions, [*REPORT_KEY, "version_no"], "left")
    return history.drop("version_no_overall")


def point_in_time_spend(history: DataFrame) -> DataFrame:
    """Compute annual spend as of each month end with a change, from `build_version_history`."""
    usd = F.col("lobbying_spend")
    additions = history.select(
        "company", "year", F.last_day("posted_at").alias("as_of"), usd
    )
    reversals = history.select(
        "company", "year", F.last_day("replaced_at"), -usd
    ).dropna()
    by_month = additions.union(reversals).groupBy("company", "year", "as_of")
    changes = by_month.agg(F.sum(usd).alias("change_usd"))
    running_total = F.sum("change_usd").over(
        Window.partitionBy("company", "year").orderBy("as_of")
    )
    return changes.where(F.col("change_usd") != 0).select(
        "company", "year", "as_of", running_total.alias("known_usd"), "change_usd"
    )


def amendment_adjusted_spend(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compare annual spend across all report versions with spend from current versions only."""
    versions = _get_matched_versions(raw, aliases)
    reported = versions.groupBy("company", "year").agg(
        F.count("*").alias("n_filings"), F.sum("lobbying_spend").alias("reported_usd")
    )
    # A report's versions can name different companies, so pick the latest before grouping by company.
    current = (
        versions.groupBy(REPORT_KEY)
        .agg(
            F.max_by(F.struct("company", "lobbying_spend"), version_order()).alias(
                "version"
            )
        )
        .groupBy("version.company", "year")
        .agg(
            F.count("*").alias("n_current"),
            F.sum("version.lobbying_spend").alias("usd"),
        )
    )
    return reported.join(current, ["company", "year"], "left").select(
        "company",
        "year",
        "n_filings",
        (F.col("n_filings") - or_zero("n_current")).alias("n_superseded"),
        "reported_usd",
        or_zero("usd").alias("current_usd"),
        (F.col("reported_usd") - or_zero("usd")).alias("overstated_usd"),
    )


def late_filers(raw: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count each registrant's late quarterly reports, with the maximum and mean days late."""
    header_cols = ["filing_year", "filing_period", "filing_type", "posted_at"]
    name = F.col("registrant.name").alias("registrant_name")
    filings = dedup_non_null_uuids(
        coerce_year(raw).select("ingest_seq", "filing_uuid", *header_cols, name)
    )
    reports = filter_years(filings, study.years).where(
        F.col("filing_type").isin(REPORT_TYPES)
        & non_empty("registrant_name")
        & F.col("posted_at").isNotNull()
        & is_quarter("filing_period")
    )
    days_late = F.date_diff(
        F.col("posted_at").cast("date"), due_date("filing_year", "filing_period")
    )
    is_late = F.col("days") > 0
    return (
        reports.withColumn("days", days_late)
        .groupBy("registrant_name")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(is_late).alias("n_late"),
            F.greatest(F.max("days"), F.lit(0)).alias("max_days_late"),
            ratio(total("days", is_late), F.count_if(is_late)).alias("mean_days_late"),
        )
    )


def find_spend_outliers(
    filings: DataFrame, factor: int = 8, min_filings: int = 6
) -> DataFrame:
    """Find filings at least ``factor`` times above or below the median for their company and firm.

    The exact median is computed from cumulative counts of the distinct amounts, because Spark's
    built-in ``median`` buffers all of a group's amounts in a single task.
    """
    usd = F.col("lobbying_spend")
    paid = (
        filter_with_company_and_firm(filings)
        .where(usd > 0)
        .select("ingest_seq", *ENGAGEMENT_KEY, usd)
    )
    cumulative_counts = running_sums(
        paid.groupBy(*ENGAGEMENT_KEY, usd).count(),
        ENGAGEMENT_KEY,
        [usd],
        sums={"reached": F.col("count")},
    )
    twice_cum_count = F.col("reached") * 2
    group_size = F.col("reached_overall")
    middle_sum = F.min(F.when(twice_cum_count >= group_size, usd)) + F.min(
        F.when(twice_cum_count > group_size, usd)
    )
    median = F.col("median_spend")
    groups_with_outliers = (
        cumulative_counts.where(group_size >= min_filings)
        .groupBy(ENGAGEMENT_KEY)
        .agg(
            (middle_sum / 2).alias("median_spend"),
            F.min(usd).alias("low"),
            F.max(usd).alias("high"),
        )
        .where((F.col("high") >= median * factor) | (F.col("low") * factor <= median))
    )
    direction = F.when(usd >= median * factor, "high").when(
        usd * factor <= median, "low"
    )
    classified = skew_join(paid, groups_with_outliers, ENGAGEMENT_KEY).select(
        *paid.columns,
        median,
        ratio(usd, median).alias("ratio"),
        direction.alias("direction"),
    )
    return classified.where(F.col("direction").isNotNull())
