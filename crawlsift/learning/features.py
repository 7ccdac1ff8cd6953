"""Extract token features from raw page markup, entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName

_HIDDEN_CONTENT_PATTERN = (
    r"!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
)
_NON_TEXT_PATTERN = rf"(?is)<(?:{_HIDDEN_CONTENT_PATTERN}|[^>]*+)"
# Each match also consumes the text before the tag, which is much faster than retrying at every character.
_NEXT_TAG_PATTERN = rf"""(?is)[^<]*+(?:<(?:{_HIDDEN_CONTENT_PATTERN}|([a-z]\w*+)(?:[^<>]*?\s(?:id|class)(=)["']?([a-z][\w-]*+))?)?)?"""


def extract_visible_words(html: ColumnOrName) -> Column:
    """Return the distinct words in a page's visible text, lowercased."""
    text = F.lower(F.regexp_replace(html, _NON_TEXT_PATTERN, " "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0))


def extract_tag_features(html: ColumnOrName, with_neighbours: bool = False) -> Column:
    """Return a page's sorted, distinct start tags, each with its id or class, such as ``div=results``.

    The result is independent of text, links, numbers in ids and how often a row repeats. ``with_neighbours`` adds
    bigrams of consecutive tags.
    """
    raw_tags = F.lower(F.regexp_replace(html, _NEXT_TAG_PATTERN, " $1$2$3"))
    tags = F.regexp_replace(raw_tags, r"( ) ++|\d(?<=[a-z_-]{2}\d)\d*+", "$1")
    features = F.array_distinct(F.regexp_extract_all(tags, F.lit(r"\S++"), 0))
    if with_neighbours:
        features = F.array_union(
            features, F.regexp_extract_all(tags, F.lit(r" (?=(\S++ \S++))"), 1)
        )
    return F.sort_array(features)
