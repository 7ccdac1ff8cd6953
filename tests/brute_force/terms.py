"""Naive reference implementations for parsing URLs, email addresses, numbers and dates."""

import html as entities
import re
from datetime import date

from tests.brute_force.dom import select

WHITESPACE = " \t\r\n\f\xa0"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
SLASH_DATE_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}"
EMAIL_PATTERNS = {
    "alpha": r"\w+@[a-zA-Z_]+?\.[a-zA-Z]{2,6}",
    "alnum": r"\w+@[a-zA-Z0-9_]+?\.[a-zA-Z]{2,6}",
    "full": r"[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
}
ROW_XPATHS = {
    "classifieds": (
        '//*[@id="toc_rows"]/div[2]/p',
        "span[2]/a/@href",
        "span[2]/span/text()",
    ),
    "paged_board": (
        '//*[@id="main-content"]/div[2]/div/div',
        "h4/a/@href",
        "div/footer/span/text()",
    ),
    "dated_board": (
        '//*[@id="resultswrapper"]/section/div/div/div/div',
        "a/@href",
        "span/text()",
    ),
    "undated_board": ('//*[@class="results_title"]', "a/@href", None),
    "inline_board": ('//*[@id="mainContent"]/div', None, "span/text()"),
}


def first(values):
    return next(iter(values), None)


def find_all(pattern, texts):
    return [match for text in texts for match in re.findall(pattern, text, re.ASCII)]


def extract_text_addresses(text, pattern_name):
    return find_all(
        EMAIL_PATTERNS[pattern_name],
        [word for word in re.split(r"[^\w.%+@-]", text, flags=re.ASCII) if "@" in word],
    )


def addresses(html, pattern_name="alpha"):
    return extract_text_addresses(entities.unescape(html), pattern_name)


def number(text):
    return (
        int(text.strip(WHITESPACE))
        if text and re.fullmatch("[0-9]{1,9}", text.strip(WHITESPACE))
        else None
    )


def url_key(url):
    base_url, separator, query = url.split("#")[0].partition("?")
    return base_url + separator + "&".join(sorted(query.split("&")))


def host(url):
    match = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", url)
    return (
        (re.sub(r":[0-9]*\Z", "", match[1].split("@")[-1]).lower() or None)
        if match
        else None
    )


def split_uri(uri):
    return re.fullmatch(
        r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", uri, re.DOTALL
    ).groups("")


def remove_dot_segments(path):
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output.rpartition("/")[0]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = output + segment
    return output


def resolve(base, link):
    """Resolve a link against a base URL, following the steps in RFC 3986 section 5.2."""
    base_scheme, base_authority, base_path, base_query, _ = split_uri(base)
    scheme, authority, path, query, fragment = split_uri(link.strip(WHITESPACE))
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        path = (
            "/" + path
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1] + path
        )
    return base_scheme + base_authority + remove_dot_segments(path) + query + fragment


def reply_url(base, href):
    link_host = host(resolve(base, href))
    return link_host and f"http://{link_host}/reply/{href.split('/')[-1].split('.')[0]}"


def make_date(year, month, day):
    try:
        return date(
            int(year),
            int(month) if month.isdigit() else MONTHS.index(month.lower()) + 1,
            int(day),
        )
    except ValueError:
        return None


def token(layout, text):
    if text is None:
        return None
    if layout == "classifieds":
        return re.sub(f"[{WHITESPACE}]+", " ", text.strip(WHITESPACE))
    patterns = {
        "paged_board": SLASH_DATE_PATTERN,
        "inline_board": SLASH_DATE_PATTERN,
        "dated_board": r"\w+:\D([A-Za-z0-9-]+)",
    }
    return first(find_all(patterns[layout], [text])) if layout in patterns else None


def parse_row_date(layout, text):
    """Parse a row's date. Classifieds dates have no year, so they use year 4, a leap year that no run targets."""
    date_token = token(layout, text) or ""
    if layout == "classifieds":
        match = re.fullmatch("([A-Za-z]{3}) ([0-9]{1,2})", date_token)
        return match and make_date(4, match[1], match[2])
    if layout == "dated_board":
        match = re.fullmatch("([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", date_token)
        return match and make_date(match[3], match[2], match[1])
    match = re.fullmatch("(.*)/(.*)/(.*)", date_token)
    return match and make_date(match[3], match[1], match[2])


def same_month_day(parsed_date, target_date):
    return parsed_date is not None and (parsed_date.month, parsed_date.day) == (
        target_date.month,
        target_date.day,
    )


def rows(layout, html):
    """Return the (href, date text) pair for each listing row."""
    if layout not in ROW_XPATHS:
        return []
    row_xpath, *field_xpaths = ROW_XPATHS[layout]
    return [
        tuple(xpath and first(select(row, xpath)) for xpath in field_xpaths)
        for row in select(html, row_xpath)
    ]


def extract_link_date_pairs(layout, html):
    if layout == "paged_board":
        dates = find_all(
            SLASH_DATE_PATTERN,
            select(
                html, '//*[@id="main-content"]/div[2]/div/div/div/footer/span/text()'
            ),
        )
        return list(
            zip(select(html, '//*[@id="main-content"]/div/div/div/h4/a/@href'), dates)
        )
    if layout == "dated_board":
        return list(
            zip(
                *(
                    select(html, f"{ROW_XPATHS[layout][0]}/{xpath}")
                    for xpath in ROW_XPATHS[layout][1:]
                )
            )
        )
    return []


def extract_last_page_number(html):
    return number(
        first(
            find_all(r"\w+", select(html, '//*[@id="main-content"]/div[3]/div/text()'))[
                ::-1
            ]
        )
    )


def total(html):
    return number(
        first(
            select(html, '//*[@id="toc_rows"]/div[1]/div/span[2]/span[3]/span/text()')
        )
    )


def extract_range_length(html):
    matches = find_all(
        r"\d+", select(html, '//*[@id="toc_rows"]/div[1]/div/span[2]/span[1]/text()')
    )
    bounds = [number(text) for text in matches[:2]]
    return (
        max(bounds[1] - bounds[0] + 1, 0)
        if len(bounds) == 2 and None not in bounds
        else 0
    )


def later_page_url(page, offset):
    query = first(select(page.html, '//*[@id="query"]/@value'))
    if query is None or host(page.url) is None:
        return None
    return f"http://{host(page.url)}/search/sss?s={offset}&catAbb=sss&query={query.replace(' ', '+')}&sort=rel"


def search_url(city, keyword):
    query = keyword.replace(" ", "+")
    return f"{city}/search/ggg?zoomToPosting=&catAbb=ggg&query={query}&minAsk=&maxAsk=&sort=rel&excats="


def city_links(html):
    return select(html, '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href')


def extract_posted_text(html):
    for paragraph_pos in (3, 2):
        time_texts = select(
            html,
            f'//*[@id="pagecontainer"]/section/section[2]/div[2]/p[{paragraph_pos}]/time/text()',
        )
        if matches := find_all(r"\d{4}-\d{1,2}-\d{1,2}", time_texts):
            return matches[0]
    return None


def extract_posted_date(html):
    return extract_posted_text(html) and make_date(
        *extract_posted_text(html).split("-")
    )


def form_values(html):
    return select(html, "//div/ul//input/@value")


def extract_record(html):
    return (
        select(html, '//span[@id="lblDescription"]/text()'),
        [
            element.canonical()
            for element in select(html, '//span[@id="lblJurisdictionType"]')
        ],
        select(html, '//span[@id="lblUmbrellaAgency"]/text()'),
        select(html, '//span[@id="lblContact"]/p/text()'),
        select(html, '//span[@id="lblContacts"]/p/a/@href'),
    )


def extract_block_addresses(html, day):
    for block in select(html, '//*[@id="mainContent"]/div')[:30]:
        if (
            parse_row_date(
                "inline_board",
                first(find_all(SLASH_DATE_PATTERN, select(block, "span/text()"))),
            )
            == day
        ):
            for text in select(block, "div/text()"):
                yield from extract_text_addresses(text, "alnum")
