"""Field definitions and single-pass field extraction from HTML pages.

A field is a small, hashable spec that is validated on construction, before any page is read.
:func:`read_fields` adds one column per field:

* Email addresses are extracted from the raw markup.
* Most paths can only match a page that contains their id, class or element name, so Spark prefilters on that.
* A page that passes any prefilter is repaired once, regardless of the number of fields. Only this step runs in Python.
* Spark's ``xpath`` function then evaluates the paths whose prefilter passed. Any XPath 1.0 expression is supported.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import markup, selections
from crawlsift.functions.addresses import (
    ADDRESS_PATTERNS,
    find_addresses,
    searchable_markup,
)
from crawlsift.functions.selections import LEADING_CELL, join_xpath
from crawlsift.functions.text import ColumnOrName, as_column, built_once, array_or_empty

# Pickle the helper module with the UDF so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_NAME = r"[A-Za-z_][\w.-]*+"
_QUOTED = r""""[^"]*"|'[^']*'"""
# Leading steps that test only names, positions and attributes. They are valid XPath and determine the prefilter.
_SIMPLE_STEPS = re.compile(
    rf"(?:(?:\A|//?)(?:\*|{_NAME})(?:\[(?:\d+|@{_NAME}(?:=(?:{_QUOTED}))?)])*+(?![^/[]))*"
)
_SIMPLE_PATH = re.compile(
    rf"(?=[^@]){_SIMPLE_STEPS.pattern}(?://?(?:text\(\)|@{_NAME}))?"
)
# Leading steps without positional predicates, followed by a descendant search.
_ANY_POSITION = rf"(?:\*|{_NAME})(?:\[@{_NAME}(?:=(?:{_QUOTED}))?])*+"
_SEARCH_ROOTS = re.compile(rf"\A//({_ANY_POSITION}(?:/{_ANY_POSITION})*+)(?=//)")
# A fixed number of child steps below elements matched by attribute value. Group 1 captures a prefix of that value.
_FIXED_DEPTH = re.compile(
    rf"""//(?:\*|{_NAME})\[@{_NAME}="([A-Za-z0-9_.-]+)[^"]*"](?:/(?:\*|{_NAME})(?:\[\d+])?)*"""
)
_REPAIRED_COLUMNS = ("xml", "for_java", "spanned")
_PARSE_INPUT_COLUMNS = ("_mask", "_body", "_needs_spans")


class Field:
    """Base class for a value to extract from each page."""


@dataclass(frozen=True)
class Addresses(Field):
    """Distinct email addresses in the markup, including attributes and comments, in order of appearance."""

    pattern: str = "alpha"

    def __post_init__(self):
        if self.pattern not in ADDRESS_PATTERNS:
            raise ValueError(
                f"pattern must be one of {sorted(ADDRESS_PATTERNS)}, not {self.pattern!r}"
            )


@dataclass(frozen=True)
class RepairedPage:
    """A page as well-formed ``xml``, as Java-compatible XML, and as the latter annotated with element spans."""

    xml: Column
    for_java: Column
    spanned: Column


class TreeField(Field):
    """A field extracted from the repaired page."""

    def read(self, page: RepairedPage) -> Column:
        raise NotImplementedError

    def needs_spans(self, text: Column) -> Column:
        """Return a cheap predicate for pages that need span annotations. It has no false negatives."""
        return F.lit(False)

    def may_match(self, text: Column) -> Column:
        """Return a cheap prefilter for pages the field may match. It has no false negatives."""
        return text.isNotNull()


@dataclass(frozen=True)
class Document(TreeField):
    """The whole page as well-formed XML."""

    def read(self, page: RepairedPage) -> Column:
        return page.xml


@dataclass(frozen=True)
class PathField(TreeField):
    """A field that produces an array with one item per node selected by an XPath."""

    path: str

    def may_match(self, text: Column) -> Column:
        def build_prefilter(branch: str) -> Column:
            steps = _SIMPLE_STEPS.match(branch)[0]
            if attribute_values := re.findall(
                r"""\[@[\w-]+=["']([A-Za-z0-9_.-]+)""", steps
            ):
                return text.contains(attribute_values[0])
            names = [
                step.partition("[")[0] for step in split_outside_quotes(steps, "/")
            ]
            names = [name for name in names if name.isalnum() and name != "html"]
            return text.rlike(f"<(?i){names[-1]}") if names else text.isNotNull()

        return reduce(
            operator.or_, map(build_prefilter, split_outside_quotes(self.path, "|"))
        )


@dataclass(frozen=True)
class Values(PathField):
    """The attribute values or text nodes that a path selects, in document order."""

    def __post_init__(self):
        _validate_path(self.path, selects_values=True)

    def read(self, page: RepairedPage) -> Column:
        return selections.extract_values(
            page.for_java, _SEARCH_ROOTS.sub(_outermost_xpath, self.path)
        )


@dataclass(frozen=True)
class ElementField(PathField):
    """A field whose path selects elements."""

    def __post_init__(self):
        _validate_path(self.path, selects_values=False)

    def needs_spans(self, text: Column) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class ElementText(ElementField):
    """The text of each selected element: its text nodes outside ``skipped`` elements, joined by spaces."""

    skipped: tuple[str, ...] = ("title", "script", "style", "nav", "footer")

    def read(self, page: RepairedPage) -> Column:
        text_xpath = "descendant::text()" + "".join(
            f"[not(ancestor::{name})]" for name in self.skipped
        )
        elements = selections.extract_rows(
            page.for_java, page.spanned, self.path, {"texts": text_xpath}
        )
        return F.transform(elements, lambda element: F.array_join(element.texts, " "))


@dataclass(frozen=True)
class Markup(ElementField):
    """The ``markup``, ``inner_text`` and ``child_count`` of each selected element."""

    def read(self, page: RepairedPage) -> Column:
        return selections.extract_markup(page.xml, page.spanned, self.path)


@dataclass(frozen=True)
class Rows(ElementField):
    """One struct per selected element, with an array for each relative path in ``cells``."""

    cells: Mapping[str, str] = field(hash=False)

    def __post_init__(self):
        super().__post_init__()
        if not self.cells:
            raise ValueError("rows need at least one cell")
        for path in self.whole_paths.values():
            _validate_path(path, selects_values=True)

    @property
    def whole_paths(self) -> dict[str, str]:
        """The absolute XPath of each cell."""
        for path in self.cells.values():
            if (
                re.match(
                    r"/|\.\.|(?:following|preceding|ancestor|parent)[\w-]*::", path
                )
                or "|" in path
            ):
                raise ValueError(
                    f"{path!r} is not a single path within its row; read such cells as Entries"
                )
        return {name: join_xpath(self.path, path) for name, path in self.cells.items()}

    def needs_spans(self, text: Column) -> Column:
        # Spans disambiguate nested rows, and rows at a fixed depth below a single element cannot nest.
        anchor_match = _FIXED_DEPTH.fullmatch(self.path)
        return (
            F.substring_index(text, anchor_match[1], 2) != text
            if anchor_match
            else F.lit(True)
        )

    def read(self, page: RepairedPage) -> Column:
        return selections.extract_rows(
            page.for_java, page.spanned, self.path, self.cells
        )


@dataclass(frozen=True)
class Entries(Rows):
    """Rows that need no container element. Each entry extends from one selected element to the next.

    ``cells`` are absolute paths. Each value is assigned to the entry that contains it, so a missing value does not
    misalign later entries. Values are trimmed and blanks are dropped. If an entry's start element may itself be
    missing, set ``single`` to a cell whose element occurs at most once per entry: a second occurrence then starts a
    new entry. ``LEADING_CELL`` selects whichever cell appears first on the page.
    """

    single: str | None = None

    def __post_init__(self):
        super().__post_init__()
        if self.single not in (None, LEADING_CELL, *self.cells):
            raise ValueError(
                f"{self.single!r} is none of the cells {sorted(self.cells)}"
            )

    @property
    def whole_paths(self) -> dict[str, str]:
        return dict(self.cells)

    def may_match(self, text: Column) -> Column:
        start_paths = [self.path, *self.cells.values()] if self.single else [self.path]
        return PathField(" | ".join(start_paths)).may_match(text)

    def needs_spans(self, text: Column) -> Column:
        return F.lit(True)

    def read(self, page: RepairedPage) -> Column:
        return selections.extract_entries(
            page.spanned, self.path, self.cells, self.single
        )


def read_fields(
    pages: DataFrame,
    fields: Mapping[str, Field | str],
    only_on: Mapping[Field, Column] | None = None,
    before_parsing: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a column for each field, extracted from ``html``. A string is shorthand for :class:`Values` of that path.

    Arrays are empty, never null, when nothing matches. Malformed pages never fail the job. A field in ``only_on`` is
    extracted only for rows that satisfy its condition, and is empty for the rest.

    ``before_parsing`` may filter or repartition the rows but must preserve all columns. At that point only rows that
    may match a field still carry markup. When it is given, the result has no ``html`` column.
    """
    fields = {
        name: Values(spec) if isinstance(spec, str) else spec
        for name, spec in fields.items()
    }
    tree_fields = list(
        dict.fromkeys(spec for spec in fields.values() if isinstance(spec, TreeField))
    )
    only_on = only_on or {}
    addresses = {
        name: array_or_empty(
            F.array_distinct(find_addresses(_text_if(only_on.get(spec)), spec.pattern))
        )
        for name, spec in fields.items()
        if isinstance(spec, Addresses)
    }
    df = pages.withColumn("_text", searchable_markup("html")).withColumns(addresses)
    df = (_with_body(df, tree_fields, only_on) if tree_fields else df).drop("_text")
    if before_parsing:
        df = before_parsing(df.drop("html"))
    passthrough_columns = [
        name for name in df.columns if name not in (*fields, *_PARSE_INPUT_COLUMNS)
    ]
    if tree_fields:
        df = _with_repaired(df, tree_fields)

    def build_column(name: str) -> Column:
        return (
            F.col(name)
            if name in addresses
            else _reading(fields[name], tree_fields.index(fields[name])).alias(name)
        )

    return df.select(*passthrough_columns, *map(build_column, fields))


def _reading(wanted: TreeField, index: int) -> Column:
    xml, for_java, spanned = (F.col(f"_repaired.{name}") for name in _REPAIRED_COLUMNS)
    extracted = F.when(
        F.col("_mask")[index],
        wanted.read(RepairedPage(xml, F.coalesce(for_java, xml), spanned)),
    )
    return array_or_empty(extracted) if isinstance(wanted, PathField) else extracted


def _text_if(condition: Column | None) -> ColumnOrName:
    """Return the text to search, or null for rows that fail the condition.

    An ``AND`` would not short-circuit for those rows: a search shared by two fields is evaluated before either.
    """
    return "_text" if condition is None else F.when(condition, F.col("_text"))


@built_once
def _may_match(wanted: TreeField, text: ColumnOrName) -> Column:
    return F.coalesce(wanted.may_match(as_column(text)), F.lit(False))


def _with_body(
    pages: DataFrame, fields: Sequence[TreeField], only_on: Mapping[Field, Column]
) -> DataFrame:
    """Add a ``_mask`` of per-field prefilter results and, if any passes, the ``_body`` to repair."""
    # Repair strips illegal characters. Strip them here too, or one inside a word could cause a false negative.
    text = F.col("_text")
    has_illegal = reduce(
        operator.or_,
        map(text.contains, markup.NON_CHARACTERS),
        text.rlike(markup.CONTROL_CHARACTER),
    )
    sanitized = F.when(
        has_illegal, F.regexp_replace(text, markup.ILLEGAL_CHARACTER, "")
    ).otherwise(text)
    mask = F.array(*(_may_match(spec, _text_if(only_on.get(spec))) for spec in fields))
    masked = pages.withColumn("_text", sanitized).withColumn("_mask", mask)
    span_flags = (
        F.col("_mask")[index] & spec.needs_spans(F.col("_text"))
        for index, spec in enumerate(fields)
    )
    body = F.when(F.array_contains("_mask", True), F.make_valid_utf8("html"))
    return masked.withColumns(
        {"_body": body, "_needs_spans": reduce(operator.or_, span_flags, F.lit(False))}
    )


def _with_repaired(pages: DataFrame, fields: Sequence[TreeField]) -> DataFrame:
    """Add a ``_repaired`` struct with the XML representations of ``_body`` that the fields need."""
    referenced_names = frozenset(re.findall(_NAME, repr(fields)))
    schema = pa.struct(dict.fromkeys(_REPAIRED_COLUMNS, pa.string()))

    def repair_page(html: str, needs_spans: bool) -> tuple[str, str | None, str | None]:
        tokens = markup.repair(html)
        java_tokens = markup.for_java(tokens, referenced_names)
        spanned = "".join(markup.with_spans(java_tokens)) if needs_spans else None
        return (
            "".join(tokens),
            None if java_tokens == tokens else "".join(java_tokens),
            spanned,
        )

    def repair_html(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, span_flags in batches:
            for chunk in markup.iter_chunk_slices(pc.binary_length(bodies).to_pylist()):
                pairs = zip(bodies[chunk].to_pylist(), span_flags[chunk].to_pylist())
                yield pa.array(
                    [
                        None if html is None else repair_page(html, flag)
                        for html, flag in pairs
                    ],
                    schema,
                )

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and repair every page twice.
    repair = F.arrow_udf(
        repair_html, ", ".join(f"{name} string" for name in _REPAIRED_COLUMNS)
    ).asNondeterministic()
    return pages.withColumn("_repaired", repair("_body", "_needs_spans"))


def split_outside_quotes(path: str, separator: str) -> list[str]:
    """Split a path into branches (``|``) or steps (``/``), ignoring separators inside quotes."""
    offsets = [
        m.start()
        for m in re.finditer(rf"{_QUOTED}|{re.escape(separator)}", path)
        if m[0] == separator
    ]
    return [
        path[start + 1 : end].strip()
        for start, end in pairwise([-1, *offsets, len(path)])
    ]


def _outermost_xpath(roots: re.Match) -> str:
    """Restrict search roots to the outermost matches. Java scans each subtree, which is quadratic if they nest."""
    root_test = reduce(
        lambda parent, step: f"{step}[parent::{parent}]",
        split_outside_quotes(roots[1], "/"),
    )
    return f"{roots[0]}[not(parent::{root_test})][not(ancestor::{root_test})]"


@cache
def _validate_path(path: str, selects_values: bool) -> None:
    if _branches_select_values(path) != {selects_values}:
        requirement = (
            "end in text() or @name; read elements as Markup"
            if selects_values
            else "select elements"
        )
        raise ValueError(f"{path!r} must {requirement}")
    if not all(map(_SIMPLE_PATH.fullmatch, split_outside_quotes(path, "|"))):
        try:
            SparkSession.active().sql("SELECT xpath('<html/>', ?)", args=[path]).first()
        except (Py4JJavaError, PySparkException) as error:
            raise ValueError(
                f"{path!r} is not an XPath 1.0 expression that selects nodes"
            ) from error


def _branches_select_values(path: str) -> set[bool]:
    """Return whether each branch of a path selects an attribute, text or comment rather than an element, as a set."""
    path = re.sub(
        r"(?:text|comment)\(\s*\)|attribute::", "@", re.sub(_QUOTED, "", path)
    )
    if inner := re.search(r"\[[^][]*]", path) or re.search(r"\([^()]*\)", path):
        placeholder = (
            ""
            if inner[0][0] == "["
            else "@" if all(_branches_select_values(inner[0][1:-1])) else "*"
        )
        return _branches_select_values(
            path[: inner.start()] + placeholder + path[inner.end() :]
        )
    return {"@" in branch.rpartition("/")[2] for branch in path.split("|")}
