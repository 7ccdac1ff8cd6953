"""An independent lenient HTML parser built on the standard library's tokenizer, and a naive XPath subset evaluator."""

import re
from functools import cache
from html import unescape
from html.parser import HTMLParser
from itertools import count
from xml.dom import minidom

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
PARAGRAPH_CLOSING_TAGS = {
    "p",
    "div",
    "ul",
    "ol",
    "section",
    "article",
    "footer",
    "nav",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
}
ILLEGAL_XML_CHARS = re.compile(
    "[^\t\n\r\x20-\U0000d7ff\U0000e000-\U0000fffd\U00010000-\U0010ffff]"
)


class Node:
    def __init__(self, order, tag=None, attributes=None, text=None):
        self.order = order
        self.tag = tag
        self.attributes = attributes or {}
        self.text = text
        self.children = []

    def self_and_below(self):
        yield self
        for child in self.children:
            yield from child.self_and_below()

    def inner_text(self):
        return "".join(node.text or "" for node in self.self_and_below())

    def canonical(self):
        """Return the element as a (tag, attributes, content) tuple that is independent of its serialization."""
        content = []
        for child in self.children:
            if child.tag:
                content.append(child.canonical())
            elif child.text:
                content.append(
                    content.pop() + child.text
                    if content and isinstance(content[-1], str)
                    else child.text
                )
        return self.tag, tuple(sorted(self.attributes.items())), tuple(content)


class DomParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.order = count()
        self.top = Node(next(self.order), "#document")
        self.stack = [self.top]
        self.stack.append(self.add(tag="html"))

    def add(self, **node_kwargs):
        self.stack[-1].children.append(Node(next(self.order), **node_kwargs))
        return self.stack[-1].children[-1]

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if tag in ("tr", "td"):
            self.handle_endtag(tag)
        if tag == "li" and [
            node.tag for node in self.stack if node.tag in ("li", "ul", "ol")
        ][-1:] == ["li"]:
            self.handle_endtag("li")
        node = self.add(
            tag=tag,
            attributes={
                name: ILLEGAL_XML_CHARS.sub("", value or "")
                for name, value in reversed(attrs)
            },
        )
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if tag in [node.tag for node in self.stack[2:]]:
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        data = ILLEGAL_XML_CHARS.sub("", data)
        siblings = self.stack[-1].children
        if siblings and siblings[-1].text:
            siblings[-1].text += data
        elif data:
            self.add(text=data)

    def handle_comment(self, data):
        self.add()


@cache
def read(html):
    # Older versions of the tokenizer differ from browsers in two ways: they decode "&copy=1" in an attribute, and
    # they mishandle a page that is truncated inside a tag, a comment or a script.
    parser = DomParser()
    parser.feed(
        re.sub(
            r'(?:href|value)="[^"]*"',
            lambda match: re.sub(r"&(?!#|\w+;)", "&amp;", match[0]),
            html,
        )
    )
    if parser.stack[-1].tag in ("script", "style"):
        parser.handle_data(parser.rawdata)
    elif parser.stack[-1].tag == "title" or not re.match(
        "<[A-Za-z/!?]", parser.rawdata
    ):
        parser.handle_data(unescape(parser.rawdata))
    return parser.top


def parse_xml(xml):
    """Parse well-formed XML into a Node tree."""
    order = count()

    def convert(node):
        attributes = dict(node.attributes.items()) if node.attributes else {}
        text = node.data if node.nodeType == node.TEXT_NODE else None
        converted = Node(next(order), getattr(node, "tagName", None), attributes, text)
        converted.children = [convert(child) for child in node.childNodes]
        return converted

    return convert(minidom.parseString(xml))


def select(context, xpath):
    """Return the elements, text or attribute values matching an XPath in an HTML string or under a node."""
    nodes = [read(context) if isinstance(context, str) else context]
    for axis, name, predicate in re.findall(r"(/*)([^/\[]+)(?:\[(.*?)])?", xpath):
        if axis == "//":
            nodes = sort_in_document_order(
                descendant for node in nodes for descendant in node.self_and_below()
            )
        if name == "text()":
            return [
                child.text
                for child in sort_in_document_order(
                    child for node in nodes for child in node.children
                )
                if child.text
            ]
        if name.startswith("@"):
            return [
                node.attributes[name[1:]]
                for node in nodes
                if name[1:] in node.attributes
            ]
        nodes = sort_in_document_order(
            child for node in nodes for child in children(node, name, predicate)
        )
    return nodes


def children(node, name, predicate):
    matches = [
        child for child in node.children if child.tag and name in ("*", child.tag)
    ]
    if predicate.isdigit():
        return matches[int(predicate) - 1 : int(predicate)]
    if predicate:
        attribute, value = predicate[1:].split("=")
        return [
            child
            for child in matches
            if child.attributes.get(attribute) == value.strip("\"'")
        ]
    return matches


def sort_in_document_order(nodes):
    return sorted(set(nodes), key=lambda node: node.order)
