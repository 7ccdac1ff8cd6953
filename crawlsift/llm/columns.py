"""Column expressions shared by the operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without letting the optimizer duplicate it in downstream filters."""
    return F.inline(F.array(struct))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def cumulative_sum(
    numbers: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix sum of an array in log2(n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums,
            lambda value, index: add(
                value, F.coalesce(F.get(sums, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return bind_once(numbers, scan)


def deterministic_uniform(*keys: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the keys, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
