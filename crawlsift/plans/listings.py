"""Parse the listing pages of all layouts in a single pass, using the XPaths for each page's site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.dates import SLASH_DATE, format_date, parse_date
from crawlsift.functions.text import first_of, extract_matches
from crawlsift.operators.extract import explode_rows
from crawlsift.operators.fields import Field, Values, read_fields
from crawlsift.operators.filters import by_layout
from crawlsift.operators.pages import current_pages
from crawlsift.operators.sites import with_site
from crawlsift.plans.classifieds import Classifieds, stated_row_count

CELLS = ("href", "date_text")

PAIRED_LAYOUTS = (layouts.PAGED_BOARD, layouts.DATED_BOARD)
PAIRED_FIELDS = {
    "paged_links": Values(layouts.PAGED_LINKS),
    "paged_dates": Values(layouts.PAGED_DATES),
    "dated_links": Values(layouts.DATED_LINKS),
    "dated_dates": Values(layouts.DATED_DATES),
}


def row_fields(*layout_names: str) -> dict[str, Field]:
    """Return the fields required by :func:`layout_rows` for the given layouts (default: all)."""
    return {
        f"{layout}_rows": layouts.LISTING_ROWS[layout]
        for layout in layout_names or layouts.LISTING_ROWS
    }


def layout_conditions() -> dict[Field, Column]:
    """Map each row field to a predicate for its ``layout``. :func:`layout_rows` ignores the field on other pages."""
    return {
        field: F.col("layout") == layout
        for layout, field in layouts.LISTING_ROWS.items()
    }


def layout_rows(*layout_names: str) -> Column:
    """Return an array with the ``href`` and ``date_text`` of each listing row, based on the page's ``layout``."""

    def build_row_structs(layout: str) -> Column:
        layout_cells = layouts.LISTING_ROWS[layout].cells
        null_str = F.lit(None).cast("string")
        return F.transform(
            f"{layout}_rows",
            lambda row: F.struct(
                *(
                    (first_of(row[c]) if c in layout_cells else null_str).alias(c)
                    for c in CELLS
                )
            ),
        )

    return by_layout(
        {
            layout: build_row_structs(layout)
            for layout in layout_names or layouts.LISTING_ROWS
        }
    )


def paired_lists() -> dict[str, Column]:
    """Build the ``href`` and ``date_text`` arrays from ``PAIRED_FIELDS``. The page's board job zips them by position."""
    paged_layout, dated_layout = PAIRED_LAYOUTS
    return {
        "href": by_layout(
            {paged_layout: F.col("paged_links"), dated_layout: F.col("dated_links")}
        ),
        "date_text": by_layout(
            {
                paged_layout: extract_matches("paged_dates", SLASH_DATE),
                dated_layout: F.col("dated_dates"),
            }
        ),
    }


def listing_rows(fetches_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Extract all rows from the current listing pages, with ``within_limit`` flagging those that the job reads."""
    job = Classifieds()
    # Skip the search box, since it does not affect the row limit.
    conditions = layout_conditions() | {job.search_box: F.lit(False)}
    parsed_df = read_fields(
        with_site(fetches_df, sites_df, "layout"),
        {**row_fields(), **job.search_fields},
        conditions,
    )
    pages_df = job.read_pagers(
        current_pages(parsed_df.drop("site_id", "url", "fetched_at"))
    )
    limit = by_layout(
        {
            layouts.CLASSIFIEDS: stated_row_count(),
            layouts.INLINE_BOARD: F.lit(layouts.INLINE_BLOCK_LIMIT),
        }
    )
    listings_df = pages_df.select(
        "page_id", layout_rows().alias("rows"), limit.alias("row_limit")
    )
    within_limit = F.coalesce(F.col("pos") <= F.col("row_limit"), F.lit(True))
    return (
        explode_rows(listings_df, "rows")
        .withColumn("within_limit", within_limit)
        .drop("row_limit")
    )


def with_row_dates(df: DataFrame) -> DataFrame:
    """Parse each row's ``date_text`` using the date style of its ``layout``.

    Adds the date ``token``, its ``posted_year``, ``posted_month`` and ``posted_day``, and the ``formatted`` date.
    """
    styles = layouts.DATE_STYLES.items()
    tokens_df = df.withColumn(
        "token",
        by_layout({layout: style.token("date_text") for layout, style in styles}),
    )
    parsed_date = by_layout(
        {layout: parse_date("token", style.pattern) for layout, style in styles}
    )
    date_columns = {
        "posted_year": by_layout(
            {layout: F.year("_day") for layout, style in styles if style.has_year}
        ),
        "posted_month": F.month("_day"),
        "posted_day": F.dayofmonth("_day"),
        "formatted": by_layout(
            {layout: format_date("_day", style.report) for layout, style in styles}
        ),
    }
    return (
        tokens_df.withColumn("_day", parsed_date).withColumns(date_columns).drop("_day")
    )
