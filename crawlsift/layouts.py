"""XPaths, URL templates, date styles and page sizes for the six supported site layouts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.dates import LABELLED_TOKEN, SLASH_DATE, DateStyle
from crawlsift.functions.text import ColumnOrName
from crawlsift.operators.fields import Markup, Rows, Values
from crawlsift.operators.filters import by_layout

CLASSIFIEDS = "classifieds"
PAGED_BOARD = "paged_board"
DATED_BOARD = "dated_board"
UNDATED_BOARD = "undated_board"
INLINE_BOARD = "inline_board"
DIRECTORY = "directory"

BOARDS = (PAGED_BOARD, DATED_BOARD, UNDATED_BOARD, INLINE_BOARD)

# Classifieds: a city index, paginated searches, postings and reply forms.
CITY_LINKS = '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href'
SEARCH_BOX = '//*[@id="query"]/@value'
SEARCH_TOTAL = '//*[@id="toc_rows"]/div[1]/div/span[2]/span[3]/span/text()'
SEARCH_RANGE = '//*[@id="toc_rows"]/div[1]/div/span[2]/span[1]/text()'
POSTED_TIME = '//*[@id="pagecontainer"]/section/section[2]/div[2]/p[3]/time/text()'
POSTED_TIME_FALLBACK = (
    '//*[@id="pagecontainer"]/section/section[2]/div[2]/p[2]/time/text()'
)
FORM_VALUES = "//div/ul//input/@value"
SEARCH_URL = "{place}/search/ggg?zoomToPosting=&catAbb=ggg&query={keyword}&minAsk=&maxAsk=&sort=rel&excats="
LATER_PAGE_URL = "http://{host}/search/sss?s={offset}&catAbb=sss&query={box}&sort=rel"
RESULTS_PER_PAGE = 100

# Job boards: result pages that list links and dates, or blocks that contain full postings.
PAGED_PAGER = '//*[@id="main-content"]/div[3]/div/text()'
PAGED_LINKS = '//*[@id="main-content"]/div/div/div/h4/a/@href'
PAGED_DATES = '//*[@id="main-content"]/div[2]/div/div/div/footer/span/text()'
DATED_LINKS = '//*[@id="resultswrapper"]/section/div/div/div/div/a/@href'
DATED_DATES = '//*[@id="resultswrapper"]/section/div/div/div/div/span/text()'
UNDATED_LINKS = '//*[@class="results_title"]/a/@href'
INLINE_DATES = '//*[@id="mainContent"]/div/span/text()'
INLINE_TEXTS = '//*[@id="mainContent"]/div/div/text()'
INLINE_BLOCKS = Rows(
    '//*[@id="mainContent"]/div', {"date_text": "span/text()", "texts": "div/text()"}
)
INLINE_BLOCK_LIMIT = 30

# Directories: an index that links to one detail page per office.
DETAIL_URL = "/jur_detail.aspx?id"
RECORD_FIELDS = {
    "description": Values('//span[@id="lblDescription"]/text()'),
    "jurisdictiontype": Markup('//span[@id="lblJurisdictionType"]'),
    "agency": Values('//span[@id="lblUmbrellaAgency"]/text()'),
    "contactinfo": Values('//span[@id="lblContact"]/p/text()'),
    "links": Values('//span[@id="lblContacts"]/p/a/@href'),
}

# URL substrings that identify a board posting, a classified posting and a classifieds reply form.
POSTING_URL = "/job/"
CLASSIFIED_POSTING_URL = "/tlg/"
REPLY_URL = "/reply/"
# URL substrings that identify a search, a result page or an inline board.
LISTING_URLS = ("search", "/jobs.htm")

# How long a fetcher should wait after a download before requesting from the same host, by layout.
DOWNLOAD_DELAYS_MS = {
    CLASSIFIEDS: 1500,
    PAGED_BOARD: 500,
    DATED_BOARD: 500,
    UNDATED_BOARD: 500,
    INLINE_BOARD: 0,
    DIRECTORY: 0,
}

# The rows of a listing page, with each row's link and date where the layout has them.
LISTING_ROWS = {
    CLASSIFIEDS: Rows(
        '//*[@id="toc_rows"]/div[2]/p',
        {"href": "span[2]/a/@href", "date_text": "span[2]/span/text()"},
    ),
    PAGED_BOARD: Rows(
        '//*[@id="main-content"]/div[2]/div/div',
        {"href": "h4/a/@href", "date_text": "div/footer/span/text()"},
    ),
    DATED_BOARD: Rows(
        '//*[@id="resultswrapper"]/section/div/div/div/div',
        {"href": "a/@href", "date_text": "span/text()"},
    ),
    UNDATED_BOARD: Rows('//*[@class="results_title"]', {"href": "a/@href"}),
    INLINE_BOARD: Rows(INLINE_BLOCKS.path, {"date_text": "span/text()"}),
}

DATE_STYLES = {
    CLASSIFIEDS: DateStyle("MMM d", padded="MMM dd", report="MMM dd"),
    PAGED_BOARD: DateStyle(
        "M/d/yyyy", padded="MM/dd/yyyy", report="MM.dd.yyyy", token_regex=SLASH_DATE
    ),
    DATED_BOARD: DateStyle(
        "d-MMM-yyyy",
        padded="dd-MMM-yyyy",
        report="dd-MMM-yyyy",
        token_regex=LABELLED_TOKEN,
        token_group=1,
    ),
    INLINE_BOARD: DateStyle(
        "M/d/yyyy", padded="MM/dd/yyyy", report="MM/dd/yyyy", token_regex=SLASH_DATE
    ),
}


def keyword_space() -> Column:
    """Return the space encoding that the row's ``layout`` uses in search URLs."""
    return F.when(F.col("layout") == PAGED_BOARD, "%20").otherwise("+")


def row_date(date_text: ColumnOrName) -> Column:
    """Parse a listing row's date text using the date style of its ``layout``. Return null if it cannot be parsed."""
    return by_layout(
        {layout: style.date(date_text) for layout, style in DATE_STYLES.items()}
    )
