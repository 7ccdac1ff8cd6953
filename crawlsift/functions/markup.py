"""Per-page Python helpers that convert HTML to well-formed XML and list its nodes.

Spark has no lenient HTML parser, and its ``xpath`` functions fail on the first ``<br>``. This module only handles
parsing and does not evaluate XPath. It imports only the standard library, so it can be pickled by value for workers.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from hashlib import sha256
from html import escape, unescape
from html.entities import html5
from itertools import groupby

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_ELEMENTS = (
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul"
).split()

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_ELEMENTS, ({"p"}, {"button", "td", "th", *BLOCK_ELEMENTS})),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# Attribute holding an element's byte offset and length. Repaired names are lowercase, so this name cannot collide.
SPAN = "SPAN"
# Java's XML parser rejects longer names and elements with more attributes.
JAVA_NAME_LENGTH, JAVA_ATTRIBUTES = 900, 9_000
# A parsed page uses many times its raw size in memory, so a worker parses only this much markup at a time.
CHUNK_BYTES = 256 * 1024

# Characters that are illegal in XML: control characters other than tab, LF and CR, and two noncharacters.
CONTROL_CHARACTER = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(32) if chr(code) not in "\t\n\r")
    + "]"
)
NON_CHARACTERS = (chr(0xFFFE), chr(0xFFFF))
ILLEGAL_CHARACTER = f"[{CONTROL_CHARACTER[1:-1]}{''.join(NON_CHARACTERS)}]"

# Every branch also accepts the end of input, so truncated pages are tokenized in linear time.
TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""([^<]*+)
        (?: </([A-Za-z][^\s/>]*+)[^>]*+>?
          | <(?=[STst])((?i:script|style|title|textarea))(?=[\s/>])({TAG_BODY_PATTERN})(?<!/)>
            ([^<]*+(?:<(?!/(?i:\3)[\s/>])[^<]*+)*+)
          | <([A-Za-z][^\s/>]*+)(|{TAG_BODY_PATTERN})>
          | <[A-Za-z].*
          | <!(--.*?)(?:(?<=--)!?>|\Z)
          | <[/!?][^>]*+>?
          | (<|\Z))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/\Z)""", re.ASCII
)
_CHAR_REFERENCE = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)", re.ASCII)
_ATTRIBUTE_NAME = re.compile(r"(?!xmlns\Z)[a-z_][a-z0-9_.-]*")
_INVALID_NAME_CHAR = re.compile(r"[^a-z0-9_.-]")
_ILLEGAL_CHARACTER_RE = re.compile(ILLEGAL_CHARACTER)
_NEEDS_ESCAPING = re.compile(f"[&>\r{ILLEGAL_CHARACTER[1:-1]}]")
_PLAIN_VALUE_PATTERN = rf'[^"&<>\x00-\x1f{"".join(NON_CHARACTERS)}]*+'
_PLAIN_VALUE = re.compile(_PLAIN_VALUE_PATTERN)
_PLAIN_ATTRIBUTE = re.compile(f' (?!xmlns=)[a-z]++="{_PLAIN_VALUE_PATTERN}"')
_ATTRIBUTE_ESCAPES = str.maketrans({'"': "&quot;", "\n": "&#10;", "\t": "&#9;"})
_SERIALIZED_ATTRIBUTE = re.compile(r' ([^ =]++)="([^"]*+)"')
_QUOTED_OR_NAME = re.compile(r""""[^"]*+"|'[^']*+'|([a-z0-9_.-]++)""")


class _StartTagCache(dict):
    """Bounded cache mapping a raw start tag to its normalized name and XML. Most tags recur on every page."""

    def __missing__(self, raw_tag: tuple[str, str]) -> tuple[str, str]:
        name = _normalize_element_name(raw_tag[0])
        tag_body = raw_tag[1]
        # Fast path: cache misses are mostly links, and most of those are already valid XML.
        if _PLAIN_ATTRIBUTE.fullmatch(tag_body) and name not in VOID_ELEMENTS:
            tag = name, f"<{name}{tag_body}>"
        else:
            attributes, is_self_closing = _attributes(tag_body)
            tag = name, _format_start_tag(
                name, attributes, is_self_closing or name in VOID_ELEMENTS
            )
        if len(self) > 10_000:
            self.clear()
        if len(raw_tag[0]) + len(raw_tag[1]) < 200:
            self[raw_tag] = tag
        return tag


_START_TAG_CACHE = _StartTagCache()


def iter_chunk_slices(sizes: list[int | None]) -> Iterator[slice]:
    """Split a batch of pages by size, yielding slices that exceed ``CHUNK_BYTES`` by at most their last page."""
    start = total_bytes = 0
    for end, size in enumerate(sizes, 1):
        total_bytes += size or 0
        if total_bytes >= CHUNK_BYTES or end == len(sizes):
            yield slice(start, end)
            start, total_bytes = end, 0


def repair(html: str) -> list[str]:
    """Parse any text as HTML into the tag, text and comment tokens of a well-formed document with an ``html`` root."""
    pieces, root_attributes = [""], {}
    stack: list[tuple[str, int]] = []
    depths: dict[str, list[int]] = defaultdict(list)

    def find_innermost_depth(names: Iterable[str]) -> int:
        max_depth = -1
        for name in names:
            if (open_depths := depths.get(name)) and open_depths[-1] > max_depth:
                max_depth = open_depths[-1]
        return max_depth

    def close_elements_from(depth: int) -> None:
        while len(stack) > depth:
            name, content_start = stack.pop()
            depths[name].pop()
            pieces.append(
                f"</{name}>"
                if len(pieces) > content_start
                else f"{pieces.pop()[:-1]} />"
            )

    for (
        text,
        end_tag,
        raw_start_tag,
        raw_tag_body,
        raw_text,
        start_tag,
        tag_body,
        comment,
        literal_lt,
    ) in _TOKEN.findall(html):
        if text and (
            not _NEEDS_ESCAPING.search(text)
            or (text := _escape_text(_unescape_html(text)))
        ):
            pieces.append(text)
        if end_tag:
            if stack and stack[-1][0] == end_tag and len(pieces) > stack[-1][1]:
                stack.pop()
                depths[end_tag].pop()
                pieces.append(f"</{end_tag}>")
            elif open_depths := depths.get(end_tag) or depths.get(
                _normalize_element_name(end_tag)
            ):
                close_elements_from(open_depths[-1])
        elif start_tag or raw_start_tag:
            name, tag = _START_TAG_CACHE[
                start_tag or raw_start_tag, tag_body or raw_tag_body
            ]
            if name == "html":
                root_attributes = _attributes(tag_body)[0] | root_attributes
                continue
            if name in IMPLIED_END_TAGS:
                tags_to_close, scope_boundaries = IMPLIED_END_TAGS[name]
                if (
                    depth := find_innermost_depth(tags_to_close)
                ) >= 0 and depth >= find_innermost_depth(scope_boundaries):
                    close_elements_from(depth)
            pieces.append(tag)
            if tag[-2] != "/":
                depths[name].append(len(stack))
                stack.append((name, len(pieces)))
            if raw_text and (
                text := _escape_text(
                    raw_text
                    if name in ("script", "style")
                    else _unescape_html(raw_text)
                )
            ):
                pieces.append(text)
        elif comment:
            pieces.append(
                "<!--"
                + re.sub(
                    r"-(?=-|\Z)",
                    "- ",
                    _strip_illegal_chars(comment[2:].removesuffix("--")),
                )
                + "-->"
            )
        elif literal_lt:
            pieces.append("&lt;")

    close_elements_from(0)
    pieces[0] = _format_start_tag("html", root_attributes, False)
    return [*pieces, "</html>"]


def _format_start_tag(name: str, attributes: dict[str, str], is_empty: bool) -> str:
    serialized_attributes = "".join(
        [f' {key}="{_escape_attribute(value)}"' for key, value in attributes.items()]
    )
    return f"<{name}{serialized_attributes}{' /' * is_empty}>"


def _escape_attribute(value: str) -> str:
    return (
        value
        if _PLAIN_VALUE.fullmatch(value)
        else _escape_text(value).translate(_ATTRIBUTE_ESCAPES)
    )


def _escape_text(text: str) -> str:
    return escape(_strip_illegal_chars(text), False).replace("\r", "&#13;")


def _strip_illegal_chars(text: str) -> str:
    return _ILLEGAL_CHARACTER_RE.sub("", text)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference has thousands of digits. Truncate it to eight, which is still out of range.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _normalize_element_name(raw_name: str) -> str:
    name = raw_name.lower()
    return (
        name if name.isascii() and name.isalnum() else _INVALID_NAME_CHAR.sub("_", name)
    )


def _attributes(tag_body: str) -> tuple[dict[str, str], bool]:
    """Return the first value of each attribute with a valid XML name, and whether the tag is self-closing."""
    attributes, slash = {}, ""
    for name, double_quoted, single_quoted, unquoted, slash in _ATTRIBUTE.findall(
        tag_body
    ):
        name = name.lower()
        value = double_quoted or single_quoted or unquoted
        if name not in attributes and _ATTRIBUTE_NAME.fullmatch(name):
            attributes[name] = (
                _CHAR_REFERENCE.sub(_decode_attribute_reference, value)
                if "&" in value
                else value
            )
    return attributes, bool(slash)


def _decode_attribute_reference(reference: re.Match) -> str:
    """Decode a numeric reference or an exact entity name, leaving ``?a=1&copy=2&region=3`` intact."""
    return (
        _unescape_html(reference[0])
        if reference[1][0] == "#"
        else html5.get(reference[1], reference[0])
    )


def with_spans(pieces: list[str]) -> list[str]:
    """Add a ``SPAN`` attribute to every element with its 1-based byte offset in the document and its byte length."""
    annotated, stack, end = list(pieces), [], 1
    for index, piece in enumerate(pieces):
        start, end = end, end + len(piece.encode())
        if piece[0] == "<" and piece[1] not in "/!":
            stack.append((index, start))
        if piece.startswith("</") or piece.endswith("/>"):
            index, start = stack.pop()
            insert_at = -2 if pieces[index].endswith("/>") else -1
            annotated[index] = (
                f'{pieces[index][:insert_at]} {SPAN}="{start} {end - start}"{pieces[index][insert_at:]}'
            )
    return annotated


def for_java(pieces: list[str], referenced_names: Container[str]) -> list[str]:
    """Rewrite tokens to fit the limits of Java's XML parser, padding them to preserve span offsets.

    Overlong names are shortened. An element with too many attributes keeps only those that XPaths reference by name.
    """

    def enforce_limits(tag: str) -> str:
        if tag.count('"') > 2 * JAVA_ATTRIBUTES:
            tag = _SERIALIZED_ATTRIBUTE.sub(
                lambda match: (
                    match[0]
                    if match[1] in referenced_names
                    else _mask_with_spaces(match[0])
                ),
                tag,
            )
        return shorten_long_names(tag)

    if max(map(len, pieces)) <= JAVA_NAME_LENGTH:
        return pieces
    return [
        (
            enforce_limits(piece)
            if len(piece) > JAVA_NAME_LENGTH and re.match("<[^!]", piece)
            else piece
        )
        for piece in pieces
    ]


def shorten_long_names(tag_or_path: str) -> str:
    """Replace names over Java's length limit with a prefix and unique hash, so XPaths and documents still match."""

    def shorten(match: re.Match) -> str:
        if len(match[1] or "") <= JAVA_NAME_LENGTH:
            return match[0]
        return f"{match[0][:100]}{sha256(match[0].encode()).hexdigest()}".ljust(
            len(match[0])
        )

    return _QUOTED_OR_NAME.sub(shorten, tag_or_path)


def _mask_with_spaces(text: str) -> str:
    return " " * len(text.encode())


def list_nodes(pieces: list[str]) -> list[dict]:
    """Return all elements and non-blank text nodes in document order.

    ``parent`` and ``last`` (the last descendant) are indices into the returned list.
    """
    nodes, stack = [], [(-1, {})]

    def add_node(**fields: object) -> None:
        nodes.append(
            dict(fields, parent=stack[-1][0], last=len(nodes), depth=len(stack))
        )

    for is_markup, group in groupby(pieces, lambda piece: piece[0] == "<"):
        if not is_markup and (text := unescape("".join(group))).strip():
            add_node(text=text)
        for piece in group if is_markup else ():
            if piece[1] not in "/!":
                tag = piece[1:-1].partition(" ")[0]
                sibling_counts = stack[-1][1]
                sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
                attributes = [
                    (name, unescape(value))
                    for name, value in _SERIALIZED_ATTRIBUTE.findall(piece)
                ]
                add_node(tag=tag, position=sibling_counts[tag], attributes=attributes)
                stack.append((len(nodes) - 1, {}))
            if piece.startswith("</") or piece.endswith("/>"):
                nodes[stack.pop()[0]]["last"] = len(nodes) - 1
    return nodes
