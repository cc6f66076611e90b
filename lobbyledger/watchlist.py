"""A default watchlist of ten large filers, used when no alias or sector table is provided."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lobbyledger import schemas

Watchlist = Mapping[str, tuple[str | None, Sequence[str]]]

# Each company's sector and the client names under which it files, in order of precedence.
LARGE_FILERS: Watchlist = {
    "Google": (
        "Tech/AI",
        ["GOOGLE", "GOOGLE INC", "PUBLIC POLICY PARTNERS (GOOGLE INC)"],
    ),
    "Microsoft": ("Tech/AI", ["MICROSOFT", "MICROSOFT CORP", "MICROSOFT CORPORATION"]),
    "NVIDIA": ("Tech/AI", ["NVIDIA", "NVIDIA CORPORATION"]),
    "Apple": (
        "Tech/AI",
        ["APPLE INC", "APPLE, INC", "APPLE COMPUTERS INC", "APPLE COMPUTER INC"],
    ),
    "Qualcomm": ("Tech/AI", ["QUALCOMM", "QUALCOMM INC", "QUALCOMM INCORPORATED"]),
    "JPMorgan Chase": (
        "Finance",
        [
            "JPMORGAN CHASE & CO",
            "JPMORGAN CHASE CO",
            "JP MORGAN CHASE",
            "JP MORGAN CHASE & CO",
            "JP MORGAN & CO",
            "JP MORGAN",
        ],
    ),
    "Goldman Sachs": (
        "Finance",
        [
            "GOLDMAN SACHS",
            "GOLDMAN SACHS & CO",
            "GOLDMAN SACHS & CO LLC",
            "GOLDMAN SACHS GROUP INC",
        ],
    ),
    "GE Aerospace": (
        "Defense/Aerospace",
        [
            "GENERAL ELECTRIC CO",
            "GENERAL ELECTRIC COMPANY",
            "GENERAL ELECTRIC CORP",
            "GENERAL ELECTRIC (GE)",
            "GENERAL ELECTRIC CO (GE)",
            "GENERAL ELECTRIC COMPANY (INCLUDING SUBSIDIARIES)",
            "NEW NAME: GE AVIATION (FORMERLY KNOWN AS GENERAL ELECTRIC CO )",
        ],
    ),
    "Boeing": (
        "Defense/Aerospace",
        [
            "BOEING",
            "BOEING CO",
            "BOEING CORP",
            "BOEING CORPORATION",
            "BOEING COMPANY",
            "BOEING COMPANY THE",
            "BOEING AIRCRAFT CO",
        ],
    ),
    "Lockheed Martin": (
        "Defense/Aerospace",
        ["LOCKHEED MARTIN", "LOCKHEED MARTIN CORP", "LOCKHEED MARTIN CORPORATION"],
    ),
}


def build_alias_table(
    spark: SparkSession, watchlist: Watchlist = LARGE_FILERS
) -> DataFrame:
    """Build a ``company_aliases`` table from the watchlist."""
    alias_pairs = [
        (company, name) for company, (_, names) in watchlist.items() for name in names
    ]
    rows = [(rank, *pair) for rank, pair in enumerate(alias_pairs, start=1)]
    return spark.createDataFrame(rows, schemas.COMPANY_ALIASES_SCHEMA)


def build_sector_table(
    spark: SparkSession, watchlist: Watchlist = LARGE_FILERS
) -> DataFrame:
    """Build a ``company_sectors`` table from the watchlist."""
    rows = [(company, sector) for company, (sector, _) in watchlist.items()]
    return spark.createDataFrame(rows, schemas.COMPANY_SECTORS_SCHEMA)
