"""Column expressions that extract email addresses from text and raw HTML without leaving the JVM."""

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName, as_column, built_once

# Reference patterns for email addresses. Existing ledgers were populated using ``alpha`` and ``alnum``, which truncate
# dotted local parts and long domains; ``full`` preserves them.
ADDRESS_PATTERNS = {
    "alpha": r"\w+@[a-zA-Z_]+?\.[a-zA-Z]{2,6}",
    "alnum": r"\w+@[a-zA-Z0-9_]+?\.[a-zA-Z]{2,6}",
    "full": r"[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
}

# Equivalent regexes that run in linear time and constant stack space. The patterns above retry at every offset of a
# long token, such as an inline image, and ``full`` recurses once per dot in the domain.
ADDRESS_REGEXES = {
    "alpha": r"(?:\G|(?<!\w))\w++@[a-zA-Z_]++\.[a-zA-Z]{2,6}",
    "alnum": r"(?:\G|(?<!\w))\w++@[a-zA-Z0-9_]++\.[a-zA-Z]{2,6}",
    "full": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-](?:(?!\.\.)[A-Za-z0-9.-])*\.[A-Za-z]{2,}",
}

# Named entities that decode to characters allowed in an address, such as ``&commat;``.
_ADDRESS_ENTITIES = {
    name: text
    for name, text in html5.items()
    if re.fullmatch(r"[\w.%+@-]+", text, re.ASCII)
}
# Legacy entities need no semicolon and would otherwise merge with the next word: ``&nbspann@example.com``.
_LEGACY_ENTITY_NAMES = [name for name in html5 if not name.endswith(";")]
_CHAR_REFERENCE = rf"&(?:#\d++;?|#[xX]\p{{XDigit}}++;?|{'|'.join(_ADDRESS_ENTITIES)}|(?![A-Za-z0-9]++;)(?:{'|'.join(_LEGACY_ENTITY_NAMES)}))"


@built_once
def searchable_markup(html: ColumnOrName) -> Column:
    """Partially decode raw HTML so that ASCII words and addresses match those in the fully decoded text.

    Only character references that can join or split such a word are decoded, and non-ASCII ones become a space. Most
    pages contain none and are returned unchanged.
    """
    html = as_column(html)
    tokens = F.regexp_extract_all(html, F.lit(f"[^&]++|{_CHAR_REFERENCE}|&"), 0)
    return F.when(
        html.rlike(_CHAR_REFERENCE),
        F.array_join(F.transform(tokens, _decode_char_reference), ""),
    ).otherwise(html)


def _decode_char_reference(piece: Column) -> Column:
    code_point = F.coalesce(
        F.regexp_extract(piece, r"\A&#0*(\d{1,7});?\z", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(piece, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
        ).try_cast("int"),
    )
    # References to control characters and noncharacters (matched here in hex) decode to an empty string.
    is_invalid = F.hex(code_point).rlike(
        r"\A(?:[1-8BEF]|1.|7F|FD[DE].|(?:.?|10)FFF[EF])\z"
    )
    decoded = F.when(~piece.rlike(r"\A&."), piece)
    for name, text in _ADDRESS_ENTITIES.items():
        decoded = decoded.when(piece == f"&{name}", text)
    return (
        decoded.when(is_invalid, "")
        .when(code_point < 128, F.char(code_point))
        .otherwise(" ")
    )


def extract_email_candidates(text: ColumnOrName) -> Column:
    """Reduce the text to the words adjacent to an ``@``.

    Addresses cannot contain spaces, so the result has the same addresses in the same order. Finding ``@`` is a
    plain byte search, which is much faster than running an address regex over the rest of the page.
    """
    segments = F.transform(
        F.split(text, "@"),
        lambda segment: F.when(
            segment.contains(" "),
            F.concat_ws(
                " ",
                F.substring_index(segment, " ", 1),
                F.substring_index(segment, " ", -1),
            ),
        ).otherwise(segment),
    )
    return F.array_join(segments, "@")


@built_once
def find_addresses(text: ColumnOrName, pattern: str = "alpha") -> Column:
    """Return all matches of the named address pattern in order, including duplicates."""
    return F.regexp_extract_all(
        extract_email_candidates(text), F.lit(ADDRESS_REGEXES[pattern]), 0
    )


def is_address(text: ColumnOrName, pattern: str = "full") -> Column:
    """Return whether the entire text is a single email address."""
    return as_column(text).rlike(rf"\A{ADDRESS_REGEXES[pattern]}\z")
