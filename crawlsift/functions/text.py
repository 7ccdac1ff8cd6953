"""Column expressions for strings and for the string arrays returned by XPath queries."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Space, tab, carriage return, line feed, form feed and no-break space.
WHITE_SPACE = " \t\r\n\f\xa0"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize expressions built from column names per session, since each expression node costs a JVM call."""
    cached_build = lru_cache(lambda session, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if any(isinstance(argument, Column) for argument in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkSession.active(), *args, **kwargs)

    return wrapper


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    return F.regexp_replace(trim_space(text), f"[{WHITE_SPACE}]+", " ")


def strip_trailing_cr(line: ColumnOrName) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def to_number(text: ColumnOrName) -> Column:
    """Trim and parse one to nine digits as an integer. Return null for anything else, such as ``1,200``."""
    return F.regexp_extract(trim_space(text), r"\A\d{1,9}\z", 0).try_cast("int")


def extract_matches(texts: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all regex matches in an array of strings, in order. Each string is searched separately."""
    return F.flatten(
        F.transform(
            texts, lambda text: F.regexp_extract_all(text, F.lit(pattern), group)
        )
    )


def first_of(values: ColumnOrName) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return F.get(values, 0)


def array_or_empty(values: ColumnOrName) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda computed: func(computed)), 0)


def trim_and_drop_blanks(values: ColumnOrName) -> Column:
    """Trim each string in an array and drop the blank ones."""
    return F.array_remove(F.transform(values, lambda value: trim_space(value)), "")
