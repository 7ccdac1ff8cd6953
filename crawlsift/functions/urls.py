"""Column expressions that build, resolve and compare URLs.

They operate on raw strings and never fail. ``parse_url`` is avoided because it rejects the spaces and
invalid characters that stored URLs often contain.
"""

from itertools import count
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.text import (
    ColumnOrName,
    as_column,
    built_once,
    evaluate_once,
    trim_space,
)

# The components of a URI reference, from RFC 3986 appendix B.
_SCHEME = r"(?:[^:/?#]++:)"
_AUTHORITY = r"(?://[^/?#]*+)"
_URL_PARTS = rf"(?s)\A({_SCHEME}?{_AUTHORITY}?)([^?#]*)(.*)"

# Maps a link's prefix to the part of the base URL that the link inherits. The first match applies.
_BASE_PART_BY_PREFIX = {
    "//": f"{_SCHEME}?",
    "/": f"{_SCHEME}?{_AUTHORITY}?",
    _SCHEME: "",
    r"\?": "[^?#]*",
    r"#|\z": "[^#]*",
    "": f"{_SCHEME}?{_AUTHORITY}?(?:[^?#]*/)?",
}
# Both patterns match against "<base>#<link>". The base's fragment is never inherited, so "#" is a safe separator.
_BASE = (
    r"\A("
    + "|".join(
        f"(?=[^#]*+#(?:{prefix})){part}"
        for prefix, part in _BASE_PART_BY_PREFIX.items()
    )
    + ")[^#]*+#"
)
_BASE_LACKING_SLASH = rf"\A{_SCHEME}?{_AUTHORITY}(?!/)(?=[^#]*+#(?!{_SCHEME})[^/?#])"

_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)*+([^/?#:]*+[^/?#]*?)(?::\d*+)?(?![^/?#])"


def encode_keyword(keyword: ColumnOrName, space: str | Column = "+") -> Column:
    """Replace each space in a search phrase with ``space``. Nothing else is escaped."""
    return F.replace(keyword, F.lit(" "), F.lit(space))


def format_url(
    template: str, *values: ColumnOrName, **named_values: ColumnOrName
) -> Column:
    """Fill the ``{}``, ``{0}`` or ``{name}`` placeholders of a template. Return null if any value is null."""
    parts, positions = [], count()
    for text, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if placeholder is not None:
            value = (
                named_values[placeholder]
                if placeholder.isidentifier()
                else values[int(placeholder or next(positions))]
            )
            parts.append(as_column(value).cast("string"))
    return F.concat(*parts)


@built_once
def url_key(url: ColumnOrName) -> Column:
    """Normalize a URL into a page key by dropping the fragment and sorting the query parameters."""
    without_fragment = F.substring_index(url, "#", 1)
    without_query = F.substring_index(without_fragment, "?", 1)
    query = F.substr(without_fragment, F.length(without_query) + 2)
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.when(
        query.contains("&"), F.concat_ws("?", without_query, sorted_query)
    ).otherwise(without_fragment)


@built_once
def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


@built_once
def host_in_domains(host: ColumnOrName, domains: ColumnOrName) -> Column:
    """Check whether a host equals, or is a subdomain of, any of ``domains``. Never returns null."""
    dot = F.lit(".")
    has_match = F.exists(
        domains,
        lambda domain: F.concat(dot, host).endswith(F.concat(dot, F.lower(domain))),
    )
    return F.coalesce(has_match, F.lit(False))


@built_once
def absolute_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Trim a link and resolve it against the base URL per RFC 3986 section 5.2. Nothing is escaped."""
    link = trim_space(href)
    base_and_link = F.regexp_replace(
        F.concat(F.substring_index(base, "#", 1), F.lit("#"), link),
        _BASE_LACKING_SLASH,
        "$0/",
    )

    def normalize_path(url: Column) -> Column:
        has_path_with_dots = url.rlike(r"\.(?![^/?#])") & link.rlike(r"\A[^?#]")
        return F.when(has_path_with_dots, _remove_dot_segments(url)).otherwise(url)

    return evaluate_once(F.regexp_replace(base_and_link, _BASE, "$1"), normalize_path)


@built_once
def reply_url(page_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Build a classified posting's reply form URL: ``/tlg/7.html`` maps to ``/reply/7`` on the posting's host."""
    posting_id = F.substring_index(F.substring_index(href, "/", -1), ".", 1)
    return format_url(
        "http://{}/reply/{}", url_host(absolute_url(page_url, href)), posting_id
    )


def _remove_dot_segments(url: Column) -> Column:
    path = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS, 2), r"\A(?:\.\.?(?:/|\z))++", ""
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*|[^/]+"), 0
    )
    normalized_path = F.aggregate(
        segments,
        F.lit(""),
        lambda acc, segment: (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_extract(acc, r"(?s)\A(.*)/", 1))
            .otherwise(F.concat(acc, segment))
        ),
    )
    return F.concat(
        F.regexp_extract(url, _URL_PARTS, 1),
        normalized_path,
        F.regexp_extract(url, _URL_PARTS, 3),
    )
