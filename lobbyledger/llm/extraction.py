"""Layout-preserving text extraction from HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.llm.frames import text_or_empty
from lobbyledger.llm.html_layout import Layout, render_page
from lobbyledger.session import enable_pickle_by_value


def extract_text(pages: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Replace the ``html`` column with all of its visible ``text``, without a shuffle.

    Missing end tags and table elements are inferred as in a browser. Scripts, styles, the head and
    templates are excluded, as is content hidden by a closed ``<details>``, the ``hidden``
    attribute, an inline style or the page's style sheets. CSS rules cascade by importance,
    specificity and source order. ``@media`` rules apply if they match the screen in ``layout``;
    rules with pseudo-class or sibling selectors are ignored. There is no boilerplate removal, so
    menus and footers are kept.

    Block elements get their own lines, with a blank line around paragraphs, headings, lists and
    tables. List items get a bullet or number and a hanging indent. Table cells are padded into
    columns. Whitespace is preserved in preformatted text and collapsed elsewhere.

    A null or empty page yields an empty string. All rows, including duplicates, are kept with their
    other columns, except that an existing ``text`` is overwritten. Empty input returns no rows.
    Each task holds one page's DOM tree in memory at a time, regardless of its size or depth.
    """
    enable_pickle_by_value()

    @F.arrow_udf("string")
    def render(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render_page(html.as_py(), layout) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", render(text_or_empty("html"))).drop("html")
