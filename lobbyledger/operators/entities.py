"""Entity resolution: map client names in filings to companies, and companies to sectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName, with_columns_no_pushdown
from lobbyledger.functions.text import non_empty, upper_words
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import repartition_for_parallelism

# Stop words and legal suffixes that do not help identify a company.
LEGAL_STOP_WORDS = ["THE", "INC", "CORP", "CORPORATION", "CO", "COMPANY", "LLC", "LTD"]

_BLOCKING_KEY_COLUMNS = ["distance", "before_gap", "after_gap"]


def deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    """Keep each alias's first entry, flagged ``ambiguous`` if it maps to multiple companies."""
    return aliases.groupBy("alias").agg(
        F.min("alias_rank").alias("alias_rank"),
        F.min_by("company", "alias_rank").alias("company"),
        (F.min("company") != F.max("company")).alias("ambiguous"),
    )


def resolve_entities(
    df: DataFrame,
    aliases: DataFrame,
    name_col: str = "client.name",
    keep_unlisted: bool = False,
) -> DataFrame:
    """Add the ``company`` whose alias exactly matches ``name_col``."""
    alias_lookup = deduplicate_aliases(aliases).select("alias", "company")
    how = "left" if keep_unlisted else "inner"
    return skew_join(df, alias_lookup, F.col(name_col) == F.col("alias"), how).drop(
        "alias"
    )


def attach_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each company's ``sector``, or null if it has none."""
    joined = df.join(sectors.select("company", "sector"), "company", "left")
    return joined.select(*df.columns, "sector")


def require_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each company's ``sector`` and drop companies without one."""
    return attach_sector(df, sectors).where(F.col("sector").isNotNull())


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase and strip punctuation, spaces and stop words: ``The Acme Co.`` becomes ``ACME``."""
    return F.array_join(
        F.filter(upper_words(name), lambda word: ~word.isin(LEGAL_STOP_WORDS)), ""
    )


def _with_blocking_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each normalized name into exact (``distance`` 0) and wildcard (1) blocking keys.

    A wildcard replaces a character or sits between two; its key is the hashed prefix and suffix.
    Two normalized names share a key if and only if their edit distance is at most one. Unlike
    prefix blocking, this never produces candidate pairs with a larger edit distance.
    """
    normalized = with_columns_no_pushdown(
        repartition_for_parallelism(df, name_col), core=normalize_name(name_col)
    ).where(non_empty("core"))
    position = F.col("place")
    prefix = F.substring("core", 1, F.shiftright(position, 1))
    suffix = F.substr("core", F.shiftright(position + 1, 1) + 1)
    positions = F.explode(F.sequence(F.lit(-1), F.length("core") * 2))
    key = [(position >= 0).cast("int"), F.xxhash64(prefix), F.xxhash64(suffix)]
    return normalized.withColumn("place", positions).withColumns(
        dict(zip(_BLOCKING_KEY_COLUMNS, key))
    )


def suggest_aliases(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Suggest an alias for each unmatched client name, within one edit after normalization.

    Exact matches take precedence over fuzzy ones, and ties go to the lowest ``alias_rank``.
    """
    names = raw.select(F.col("client.name").alias("client_name")).distinct()
    # An anti join would be pushed below the aggregate and shuffle every filing by client.
    resolved = resolve_entities(names, aliases, "client_name", keep_unlisted=True)
    unmatched = resolved.where(F.col("company").isNull())
    # Only the lowest rank per blocking key can be selected, so pre-aggregate to avoid join fan-out.
    min_ranks = (
        _with_blocking_keys(aliases, "alias")
        .groupBy(_BLOCKING_KEY_COLUMNS)
        .agg(F.min("alias_rank").alias("alias_rank"))
    )
    # Prevent a broadcast: Spark's size estimate ignores that a name explodes into dozens of keys.
    best_matches = (
        skew_join(
            _with_blocking_keys(unmatched, "client_name"),
            min_ranks.hint("merge"),
            _BLOCKING_KEY_COLUMNS,
        )
        .groupBy("client_name")
        .agg(F.min(F.struct("distance", "alias_rank")).alias("best"))
    )
    suggestions = best_matches.select("client_name", "best.*").join(
        aliases, "alias_rank"
    )
    return suggestions.select("client_name", "alias", "company", "distance")
