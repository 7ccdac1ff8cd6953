"""Column expressions that parse counts from a result page's pagination controls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.text import (
    ColumnOrName,
    built_once,
    first_of,
    extract_matches,
    to_number,
)


@built_once
def pager_count(texts: ColumnOrName, kind: str) -> Column:
    """Parse a count from a pager's text nodes according to ``kind``.

    ``total``: the first text node, if numeric. ``last``: the last word, if numeric, so ``Page 1 of 3`` gives 3.
    ``range``: the size of the inclusive range between the first two numbers, so ``101 - 200`` gives 100; a missing
    or reversed range gives 0.
    """
    if kind == "total":
        return to_number(first_of(texts))
    if kind == "last":
        return to_number(F.try_element_at(extract_matches(texts, r"\w+"), F.lit(-1)))
    if kind == "range":
        numbers = extract_matches(texts, r"\d+")
        return F.greatest(
            to_number(F.get(numbers, 1)) - to_number(first_of(numbers)) + 1, F.lit(0)
        )
    raise ValueError(f"kind must be 'total', 'last' or 'range', not {kind!r}")
