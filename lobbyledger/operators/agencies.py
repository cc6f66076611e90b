"""Analysis of the government agencies that companies contact.

Filings do not break down spend by agency. Unless a result is described as split, each agency is
attributed the filing's full amount, so sums across agencies exceed actual spend.
"""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.lists import distinct_agencies, is_agency_name
from lobbyledger.functions.numbers import or_zero, portion, ratio, total
from lobbyledger.functions.text import strip
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import filter_dated, filter_labelled
from lobbyledger.operators.ranking import top_per_key

UNLISTED = "unlisted"

# A directory of up to this many agencies is inlined in the query plan. A larger one is joined.
MAX_INLINE_AGENCIES = 1000


def explode_agencies(filings: DataFrame) -> DataFrame:
    """Return one row per agency listing, with its 1-based ``position`` and the filing ``spend``."""
    listings = filings.select("*", F.posexplode("agencies").alias("position", "agency"))
    cleaned = {
        "position": F.col("position") + 1,
        "agency": strip("agency"),
        "spend": or_zero("lobbying_spend"),
    }
    return (
        listings.withColumns(cleaned)
        .where(is_agency_name(F.col("agency")))
        .drop("agencies")
    )


def agency_contacts(filings: DataFrame) -> DataFrame:
    """Return one row per filing and distinct ``agency``."""
    return filings.withColumn("agency", F.explode(distinct_agencies("agencies"))).drop(
        "agencies"
    )


def agency_spend(listings: DataFrame) -> DataFrame:
    """Aggregate spend by company and agency from the output of `explode_agencies`."""
    return (
        filter_labelled(listings)
        .groupBy("company", "agency")
        .agg(F.sum("spend").alias("spend"), F.count("*").alias("n_listings"))
    )


def rank_agencies(spend_by_agency: DataFrame) -> DataFrame:
    """Rank each company's agencies by descending spend, breaking ties by name."""
    spend_window = Window.partitionBy("company").orderBy(F.desc("spend"), "agency")
    return spend_by_agency.withColumn("agency_rank", F.row_number().over(spend_window))


def top_agencies(spend_by_agency: DataFrame, k: int = 3) -> DataFrame:
    """Return each company's top ``k`` agencies as a comma-separated string, highest spend first."""
    top_k = rank_agencies(spend_by_agency).where(F.col("agency_rank") <= k)
    ranked = F.sort_array(F.collect_list(F.struct("agency_rank", "agency")))
    return top_k.groupBy("company").agg(
        F.array_join(ranked["agency"], ", ").alias("top_agencies")
    )


def agency_top_companies(filings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by spend per agency and year, with the agency's totals."""
    keys = ["agency", "year"]
    company_spend = (
        agency_contacts(filter_dated(filings))
        .groupBy(*keys, "company")
        .agg(total("lobbying_spend").alias("spend_usd"))
    )
    agency_totals = company_spend.groupBy(keys).agg(
        F.sum("spend_usd").alias("agency_usd"), F.count("*").alias("n_companies")
    )
    top_k = top_per_key(
        company_spend, keys, [F.desc("spend_usd"), "company"], k, "company_rank"
    )
    return top_k.select(*keys, "company_rank", "company", "spend_usd").join(
        agency_totals, keys
    )


def _contacts_by_focus(
    filings: DataFrame, directory: DataFrame, max_inline: int
) -> DataFrame:
    """Explode ``names`` to one row per ``agency`` and look up its ``focus``.

    ``is_first`` flags one row per filing and focus.
    """
    entries = directory.select("agency", "focus").limit(max_inline + 1).collect()
    if len(entries) > max_inline:
        contacts = filings.withColumn("agency", F.explode("names"))
        contacts = contacts.join(directory, "agency", "left").fillna(
            {"focus": UNLISTED}
        )
        focus_window = Window.partitionBy("ingest_seq", "focus").orderBy("agency")
        return contacts.withColumn("is_first", F.row_number().over(focus_window) == 1)

    focus_map = F.from_json(F.lit(json.dumps(dict(entries))), "map<string, string>")
    foci = F.transform(
        "names", lambda name: F.coalesce(focus_map[name], F.lit(UNLISTED))
    )
    focus = F.get("foci", "place")
    return (
        filings.withColumn("foci", foci)
        .select("*", F.posexplode("names").alias("place", "agency"))
        .withColumn("focus", focus)
        .withColumn("is_first", F.array_position("foci", focus) == F.col("place") + 1)
    )


def agency_focus_mix(
    filings: DataFrame, directory: DataFrame, max_inline: int = MAX_INLINE_AGENCIES
) -> DataFrame:
    """Aggregate company spend by agency focus, splitting each filing evenly across its agencies."""
    paid = filter_labelled(filings).where(F.col("lobbying_spend") > 0)
    paid = with_columns_no_pushdown(paid, names=distinct_agencies("agencies"))
    paid = paid.withColumn("portion", portion("lobbying_spend", F.size("names")))
    focus_totals = (
        _contacts_by_focus(paid, directory, max_inline)
        .groupBy("company", "focus")
        .agg(
            F.count_distinct("agency").alias("n_agencies"),
            F.count_if("is_first").alias("n_filings"),
            F.sum("portion").alias("split_usd"),
        )
    )
    company_usd = F.sum("split_usd").over(Window.partitionBy("company"))
    return focus_totals.withColumn("focus_share", ratio("split_usd", company_usd))


def agency_shift(
    filings: DataFrame, sectors: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the companies gained, lost and retained per sector and agency across the split year."""
    is_pre_split = F.col("year") < study.split_year
    contacts = (
        agency_contacts(filter_dated(filings))
        .groupBy("company", "agency")
        .agg(
            F.bool_or(is_pre_split).alias("before"),
            F.bool_or(~is_pre_split).alias("after"),
            total("lobbying_spend", is_pre_split).alias("pre_usd"),
            total("lobbying_spend", ~is_pre_split).alias("post_usd"),
        )
    )
    contacted_before = F.col("before")
    contacted_after = F.col("after")
    return (
        require_sector(contacts, sectors)
        .groupBy("sector", "agency")
        .agg(
            F.count_if(~contacted_before).alias("companies_gained"),
            F.count_if(~contacted_after).alias("companies_lost"),
            F.count_if(contacted_before & contacted_after).alias("companies_kept"),
            F.sum("pre_usd").alias("pre_usd"),
            F.sum("post_usd").alias("post_usd"),
        )
    )
