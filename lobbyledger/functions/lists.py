"""Helpers for a filing's array columns: activities, issue codes and agencies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName, as_column
from lobbyledger.functions.json import decode_object
from lobbyledger.functions.text import non_empty, null_to_empty, strip

LIST_SEPARATOR = "|"
TEXT_SEPARATOR = " | "

# Fast path for the common entity format. A regex match is far cheaper than invoking a JSON parser.
_PLAIN_ENTITY = r'\A\{"id": ?(?:0|[1-9][0-9]*+), ?"name": ?"([^"\\\x00-\x1f]*+)"\}\z'


def or_empty_list(values: ColumnOrName) -> Column:
    return F.coalesce(values, F.array())


def length(values: ColumnOrName) -> Column:
    """Return the array size, treating a null array as empty."""
    return F.coalesce(F.array_size(values), F.lit(0))


def distinct_values(values: ColumnOrName) -> Column:
    """Return the distinct non-empty strings in an array; never null."""
    return F.array_distinct(
        F.filter(or_empty_list(values), lambda value: non_empty(value))
    )


def issue_code_set(activities: ColumnOrName) -> Column:
    """Return the sorted, distinct issue codes of a filing's activities."""
    return F.sort_array(distinct_values(as_column(activities)["general_issue_code"]))


def issue_text(activities: ColumnOrName, max_chars: int | None = None) -> Column:
    """Concatenate activity texts in order, keeping duplicates, and truncate to ``max_chars``."""
    texts = F.array_remove(as_column(activities)["specific_issues"], "")
    joined = null_to_empty(F.array_join(texts, TEXT_SEPARATOR))
    return joined if max_chars is None else F.substring(joined, 1, max_chars)


def entity_name(entity: Column) -> Column:
    """Extract a government entity's name from either plain text or a JSON object."""
    return (
        F.when(~entity.startswith("{"), entity)
        .when(entity.rlike(_PLAIN_ENTITY), F.regexp_extract(entity, _PLAIN_ENTITY, 1))
        .otherwise(decode_object(entity, "struct<name: string>")["name"])
    )


def agency_set(activities: ColumnOrName, max_agencies: int | None = None) -> Column:
    """Return the sorted, distinct agency names in the activities, limited to ``max_agencies``."""
    entities = F.flatten(F.array_compact(as_column(activities)["government_entities"]))
    names = F.sort_array(
        distinct_values(F.transform(F.array_distinct(entities), entity_name))
    )
    return names if max_agencies is None else F.slice(names, 1, max_agencies)


def is_agency_name(stripped: Column) -> Column:
    """Return false for empty strings and the ``nan`` that spreadsheet tools leave in empty cells."""
    return ~stripped.isin("", "nan")


def distinct_agencies(agencies: ColumnOrName) -> Column:
    """Return the distinct, stripped agency names of a flattened filing; never null."""
    stripped = F.transform(or_empty_list(agencies), lambda name: strip(name))
    return F.array_distinct(F.filter(stripped, is_agency_name))


def join_list(values: ColumnOrName) -> Column:
    """Join an array into a pipe-delimited string, skipping null elements."""
    return F.array_join(values, LIST_SEPARATOR)


def split_list(text: ColumnOrName) -> Column:
    return F.split(text, f"\\{LIST_SEPARATOR}")
