"""Analysis configuration: year range, split year, growth thresholds and topic."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Topic:
    """A policy topic, matched by keywords in the issue text or by issue codes.

    The name is used in result column names and output directories, e.g. ``india_filings``.
    """

    name: str
    keywords: tuple[str, ...] = ()
    issue_codes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                "A topic's name may hold only letters, digits and underscores"
            )


# Keywords and issue codes that identify lobbying on the US-India trade corridor.
INDIA_CORRIDOR = Topic(
    name="india",
    keywords=(
        "india",
        "indian",
        "icet",
        "quad",
        "dtti",
        "us-india",
        "u.s.-india",
        "major defense partner",
        "initiative on critical",
        "hal ",
        "bangalore",
        "mumbai",
        "new delhi",
        "rupee",
        "indo-pacific",
    ),
    issue_codes=("DEF", "TRD", "TEC", "AER", "FOR", "INT", "COM"),
)


@dataclass(frozen=True)
class Study:
    """The parameters shared by the analyses.

    Attributes:
        first_year: First filing year to collect.
        last_year: Last filing year to collect; it may be incomplete.
        quarters_covered: Number of quarters reported in the last year.
        split_year: First year of the later period in before-and-after comparisons.
        high_growth_pct: Growth above this threshold is ``HIGH URGENCY``.
        elevated_growth_pct: Growth above this threshold is ``ELEVATED``.
        topic: The topic tracked by the topic dashboards and the profiles.
    """

    first_year: int = 2020
    last_year: int = 2025
    quarters_covered: int = 2
    split_year: int = 2022
    high_growth_pct: float = 30.0
    elevated_growth_pct: float = 10.0
    topic: Topic = INDIA_CORRIDOR

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not be after last_year")
        if not 1 <= self.quarters_covered <= 4:
            raise ValueError("quarters_covered must be from 1 to 4")

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def pre_column(self) -> str:
        return f"pre_{self.split_year}_avg"

    @property
    def post_column(self) -> str:
        return f"post_{self.split_year}_avg"


DEFAULT_STUDY = Study()
