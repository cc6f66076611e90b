"""Company spend totals, rankings and growth metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import (
    millions,
    or_zero,
    percent_change,
    ratio,
    scaled_round,
    total,
)
from lobbyledger.functions.quarters import QUARTERS, quarter_from_index, year_from_index
from lobbyledger.functions.signals import UNKNOWN, classify_signal, mark_emerging
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import (
    filter_dated,
    filter_years,
    filter_labelled,
    filter_quarterly,
)
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums, top_per_key
from lobbyledger.staging import materialize


def annual_spend(filings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sum spend by company and year, omitting years with no filings and companies with no sector."""
    totals = (
        filter_dated(filings)
        .groupBy("company", "year")
        .agg(total("lobbying_spend").alias("usd"))
    )
    return require_sector(totals, sectors).select(
        "company",
        "year",
        "sector",
        F.col("usd").alias("annual_spend_usd"),
        millions("usd", 2).alias("annual_spend_m"),
    )


def period_means(study: Study = DEFAULT_STUDY) -> list[Column]:
    """Return aggregates for mean annual spend before the split year and from that year onward."""

    def mean_spend(in_period: Column) -> Column:
        return ratio(total("annual_spend_usd", in_period), F.count_if(in_period))

    is_pre = F.col("year") < study.split_year
    return [
        mean_spend(is_pre).alias(study.pre_column),
        mean_spend(~is_pre).alias(study.post_column),
    ]


def period_averages(annual: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute each company's mean annual spend per period, counting only years with filings."""
    return annual.groupBy("company").agg(*period_means(study))


def with_growth(averages: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``growth_pct``, ``signal`` and ``brief_signal`` to the period averages."""
    pre, post = study.pre_column, study.post_column
    signal = classify_signal(pre, post, study)
    return averages.withColumns(
        {
            "growth_pct": percent_change(pre, post),
            "signal": signal,
            "brief_signal": mark_emerging(signal, pre, post),
        }
    )


def total_and_period_aggregates(study: Study = DEFAULT_STUDY) -> list[Column]:
    """Return aggregates for ``total_spend_m`` (excluding null years) and the `period_means`."""
    dated_spend = F.when(F.col("year").isNotNull(), F.col("annual_spend_usd"))
    return [
        millions(F.sum(dated_spend), 1).alias("total_spend_m"),
        *period_means(study),
    ]


def with_growth_or_defaults(
    companies: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Apply `with_growth`, defaulting to 0 and ``UNKNOWN`` where sector or total spend is null."""
    is_unknown = F.isnull("sector") | F.isnull("total_spend_m")
    defaults = {
        "total_spend_m": 0.0,
        "growth_pct": 0.0,
        "signal": UNKNOWN,
        "brief_signal": UNKNOWN,
    }
    return with_growth(companies, study).withColumns(
        {
            name: F.when(is_unknown, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def growth_rates(annual: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute growth from the pre to the post period. A partial year counts as a full year."""
    return with_growth(period_averages(annual, study), study)


def signal_sensitivity(annual: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute each company's growth and signal under three scenarios for the partial last year.

    Using that year ``as_filed`` biases the post-period mean downward. It can also be ``annualized``
    or excluded (``closed_years``). A signal is ``robust`` if all three scenarios agree.
    """
    usd = F.col("annual_spend_usd")
    year = F.col("year")
    closed_year_usd = F.when(year != study.last_year, usd)
    # Scaling every year keeps the sums exact, and does not change growth.
    scenarios = {
        "as_filed": usd,
        "annualized": F.coalesce(
            closed_year_usd * study.quarters_covered, usd * len(QUARTERS)
        ),
        "closed_years": closed_year_usd,
    }
    agg_exprs, signals = [], []
    for name, amount in scenarios.items():
        pre, post = (
            ratio(F.sum(F.when(in_period, amount)), F.count(F.when(in_period, amount)))
            for in_period in (year < study.split_year, year >= study.split_year)
        )
        signals.append(classify_signal(pre, post, study))
        agg_exprs.append(percent_change(pre, post).alias(f"{name}_pct"))
        agg_exprs.append(signals[-1].alias(f"{name}_signal"))
    is_robust = F.least(*signals) == F.greatest(*signals)
    return annual.groupBy("company").agg(*agg_exprs, is_robust.alias("robust"))


def yoy_growth(annual: DataFrame) -> DataFrame:
    """Compute year-over-year growth without annualizing; null if the previous year is missing."""
    window = Window.partitionBy("company").orderBy("year")
    is_consecutive = F.lag("year").over(window) + 1 == F.col("year")
    previous = F.when(is_consecutive, F.lag("annual_spend_usd").over(window))
    lagged = annual.select(
        "company", "year", "annual_spend_usd", previous.alias("previous_usd")
    )
    return lagged.withColumn(
        "yoy_pct", percent_change("previous_usd", "annual_spend_usd")
    )


def annualize_partial_year(
    filings: DataFrame,
    sectors: DataFrame,
    study: Study = DEFAULT_STUDY,
    round_inputs: bool = True,
) -> DataFrame:
    """Compute the partial year's annual run rate and growth over the same quarters a year earlier.

    With ``round_inputs``, the run rate is derived from the rounded ``reported_m`` in the output.
    """
    is_partial_year = F.col("filing_year") == study.last_year
    is_covered_quarter = F.col("filing_period").isin(QUARTERS[: study.quarters_covered])

    def sum_spend_if(condition: Column) -> Column:
        return F.sum(F.when(condition, or_zero("lobbying_spend")))

    totals = (
        filter_years(filings, [study.last_year - 1, study.last_year])
        .groupBy("company")
        .agg(
            sum_spend_if(is_partial_year).alias("reported_usd"),
            sum_spend_if(is_partial_year & is_covered_quarter).alias("covered_usd"),
            sum_spend_if(~is_partial_year & is_covered_quarter).alias(
                "previous_covered_usd"
            ),
        )
        .where(F.col("reported_usd").isNotNull())
    )
    reported_m = millions("reported_usd", 1)
    base_m = reported_m if round_inputs else ratio("reported_usd", F.lit(1e6))
    return require_sector(totals, sectors).select(
        "company",
        reported_m.alias("reported_m"),
        (base_m * len(QUARTERS) / study.quarters_covered).alias("run_rate_m"),
        "covered_usd",
        "previous_covered_usd",
        percent_change("previous_covered_usd", "covered_usd").alias(
            "like_for_like_pct"
        ),
    )


def spend_pivot(annual: DataFrame, years: list[int]) -> DataFrame:
    """Pivot company spend into year columns (e.g. ``y2021``) for a heat map. Gaps are null, not 0."""

    def build_year_column(year: int) -> Column:
        spend_m = F.max(F.when(F.col("year") == year, F.col("annual_spend_m")))
        return scaled_round(spend_m, 1).alias(f"y{year}")

    return (
        annual.where(F.col("year").isin(years))
        .groupBy("company")
        .agg(*map(build_year_column, years))
    )


def company_totals(df: DataFrame, amount_col: str = "lobbying_spend") -> DataFrame:
    """Sum ``amount_col`` per company across all years."""
    totals = (
        filter_labelled(df)
        .groupBy("company")
        .agg(total(amount_col).alias("total_spend_usd"))
    )
    return totals.withColumn("total_spend_m", millions("total_spend_usd", 1))


def spend_concentration(totals: DataFrame) -> DataFrame:
    """Rank companies by total spend and add the cumulative share of overall spend."""
    ranked = running_sums(
        totals,
        keys=[],
        order=[F.desc("total_spend_usd"), "company"],
        sums={"spend_rank": F.lit(1), "running_usd": F.col("total_spend_usd")},
    )
    share = ratio("running_usd", "running_usd_overall")
    return ranked.select(*totals.columns, "spend_rank", share.alias("cumulative_share"))


def lobbying_intensity(
    filings: DataFrame, count_expr: Column | None = None
) -> DataFrame:
    """Compute each company's spend per filing in USD thousands, counting only non-null UUIDs.

    For pre-aggregated input, pass the aggregate that counts those filings as ``count_expr``.
    """
    n_filings = F.count("filing_uuid") if count_expr is None else count_expr
    agg_exprs = n_filings.alias("total_filings"), total("lobbying_spend").alias(
        "total_spend"
    )
    totals = filter_labelled(filings).groupBy("company").agg(*agg_exprs)
    spend_per_filing = scaled_round(ratio("total_spend", "total_filings"), 1, unit=1e3)
    return totals.withColumn("spend_per_filing_k", spend_per_filing)


def sector_leaders(annual: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` spenders per sector and year, with sector share and previous-year rank.

    Ranking a whole sector would sort it in a single task. Each leader's previous rank is instead
    computed by counting the companies ahead of it, so each company joins to at most ``k`` leaders.
    """
    annual = materialize(annual.select("sector", "year", "company", "annual_spend_usd"))
    group_key = ["sector", "year"]
    leaders = top_per_key(
        annual, group_key, [F.desc("annual_spend_usd"), "company"], k, "spend_rank"
    )
    sector_totals = annual.groupBy(group_key).agg(
        F.sum("annual_spend_usd").alias("sector_usd")
    )

    sort_key = F.struct((-F.col("annual_spend_usd")).alias("behind"), "company")
    with_sort_key = annual.select(*group_key, "company", sort_key.alias("standing"))
    previous_year_keys = leaders.withColumn("year", F.try_subtract("year", F.lit(1)))
    leaders_previous_year = with_sort_key.join(
        previous_year_keys, [*group_key, "company"], "left_semi"
    )
    previous_ranks = (
        skew_join(
            with_sort_key.select(*group_key, F.col("standing").alias("rival")),
            leaders_previous_year,
            group_key,
        )
        .groupBy("sector", (F.col("year").cast("bigint") + 1).alias("year"), "company")
        .agg(F.count_if(F.col("rival") <= F.col("standing")).alias("previous_rank"))
    )
    return (
        leaders.join(sector_totals, group_key)
        .join(previous_ranks, [*group_key, "company"], "left")
        .select(
            *group_key,
            F.col("spend_rank").cast("bigint"),
            "company",
            "annual_spend_usd",
            ratio("annual_spend_usd", "sector_usd").alias("sector_share"),
            "previous_rank",
        )
    )


def quarterly_trailing_spend(
    filings: DataFrame, study: Study = DEFAULT_STUDY, surge_pct: int = 30
) -> DataFrame:
    """Build a gap-filled quarterly series per company, with trailing four-quarter spend.

    A ``surge`` is trailing spend more than ``surge_pct`` percent above that of a year earlier.
    """
    totals = (
        filter_quarterly(filings, study)
        .groupBy("company", "quarter_index")
        .agg(total("lobbying_spend").alias("usd"))
    )
    index = F.col("quarter_index")
    window = Window.partitionBy("company").orderBy(index)
    # Explode each reported quarter to zero-fill any missing quarters before the next one.
    filled = (
        totals.withColumn("until", F.coalesce(F.lead(index).over(window) - 1, index))
        .select(
            "company",
            "usd",
            F.posexplode(F.sequence(index, "until")).alias("gap", "quarter"),
        )
        .select(
            "company",
            F.col("quarter").alias("quarter_index"),
            or_zero(F.when(F.col("gap") == 0, F.col("usd"))).alias("spend_usd"),
        )
    )

    def sum_trailing_year(quarters_ago: int) -> Column:
        frame = window.rowsBetween(-quarters_ago - 3, -quarters_ago)
        return F.when(F.count("*").over(frame) == 4, F.sum("spend_usd").over(frame))

    trailing = filled.select(
        "company",
        year_from_index(index).alias("year"),
        quarter_from_index(index).alias("quarter"),
        "spend_usd",
        sum_trailing_year(0).alias("trailing_usd"),
        sum_trailing_year(4).alias("previous_trailing_usd"),
    )
    current = F.col("trailing_usd")
    previous = F.col("previous_trailing_usd")
    is_surge = (previous > 0) & (current * 100 > previous * (100 + surge_pct))
    return trailing.withColumn("surge", F.coalesce(is_surge, F.lit(False)))


def inflection_year(annual: DataFrame) -> DataFrame:
    """Find the split year that maximizes each company's mean spend growth, earliest on ties."""
    window = Window.partitionBy("company").orderBy("year")

    def mean_spend(start: int, end: int) -> Column:
        frame = window.rowsBetween(start, end)
        return ratio(F.sum("annual_spend_usd").over(frame), F.count("*").over(frame))

    splits = annual.select(
        "company",
        F.col("year").alias("split_year"),
        mean_spend(Window.unboundedPreceding, -1).alias("pre_avg"),
        mean_spend(Window.currentRow, Window.unboundedFollowing).alias("post_avg"),
    )
    candidates = splits.where(F.col("pre_avg") > 0).withColumn(
        "growth_pct", percent_change("pre_avg", "post_avg")
    )
    order = [F.desc("growth_pct"), "split_year"]
    return top_per_key(candidates, ["company"], order, 1, "place").drop("place")
