"""Column expressions for parsing and formatting listing dates."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName, as_column, collapse_whitespace

# Date formats used in listings and postings: 2/28/2024 and 2024-02-28.
SLASH_DATE = r"\d{1,2}/\d{1,2}/\d{4}"
ISO_DATE = r"\d{4}-\d{1,2}-\d{1,2}"
# Matches a label, a colon, one non-digit and a token: "Posted: 28-Feb-2024". Matching only the label's last character
# finds the same tokens as matching the full label and keeps the regex linear-time on very long words.
LABELLED_TOKEN = r"\w:\D([A-Za-z0-9-]+)"

# Dates without a year default to a leap year so that February 29 can be parsed.
PLACEHOLDER_YEAR = 2000

_DATE_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
}


def labelled_value(text: ColumnOrName) -> Column:
    """Extract the token after the first label, or null if absent: ``Posted: 05-Feb-2024`` gives ``05-Feb-2024``."""
    return F.nullif(F.regexp_extract(text, LABELLED_TOKEN, 1), F.lit(""))


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date using a pattern of ``yyyy``, ``MMM``, ``M`` and ``d``. Return null if malformed or invalid."""
    date_regex = "".join(
        _DATE_TOKEN_PATTERNS.get(part) or re.escape(part)
        for part in re.findall("y+|M+|d+|.", pattern)
    )
    date_str = F.regexp_substr(text, F.lit(rf"\A{date_regex}\z"))
    if "y" in pattern:
        return F.try_to_date(date_str, pattern)
    return F.try_to_date(
        F.concat(F.lit(f"{PLACEHOLDER_YEAR} "), date_str), f"yyyy {pattern}"
    )


def format_date(day: ColumnOrName, pattern: str) -> Column:
    """Format a date with the given pattern, using English month names."""
    return F.date_format(day, pattern)


def target_date(as_of: date | Column | None = None, days_back: int = 0) -> Column:
    """Return a run's target date: ``days_back`` days before ``as_of``, which defaults to today."""
    return F.date_sub(F.current_date() if as_of is None else F.lit(as_of), days_back)


def month_day(day: ColumnOrName) -> Column:
    """Encode the month and day as a comparable integer, e.g. 228 for February 28."""
    return F.month(day) * 100 + F.dayofmonth(day)


def get_anniversary_dates(
    day: ColumnOrName, start_date: Column, end_date: Column
) -> Column:
    """Return the dates from ``start_date`` to ``end_date``, inclusive, with the same month and day as ``day``."""
    years = F.sequence(F.year(start_date), F.year(end_date))
    candidates = F.transform(
        years, lambda year: F.add_months(day, (year - F.year(day)) * 12)
    )
    return F.filter(
        candidates,
        lambda d: d.between(start_date, end_date)
        & (F.dayofmonth(d) == F.dayofmonth(day)),
    )


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch, regardless of the session time zone."""
    seconds = (as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(19, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def to_time_bucket(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(
        to_epoch_micros(timestamp).cast("decimal(19)")
        / (bucket_width // timedelta(microseconds=1))
    ).cast("bigint")


@dataclass(frozen=True)
class DateStyle:
    """Date formats for one listing type.

    ``pattern`` parses the date token, ``padded`` is the format for text comparisons, and ``report`` is the format used
    in reports. The token is a capture group of the first ``token_regex`` match, or the whole text if no regex is set.
    """

    pattern: str
    padded: str
    report: str
    token_regex: str | None = None
    token_group: int = 0

    @property
    def has_year(self) -> bool:
        return "y" in self.pattern

    def token(self, text: ColumnOrName) -> Column:
        """Extract the date token from a row's date text."""
        if self.token_regex is None:
            return collapse_whitespace(text)
        return F.nullif(
            F.regexp_extract(text, self.token_regex, self.token_group), F.lit("")
        )

    def date(self, text: ColumnOrName) -> Column:
        """Parse a row's date text, returning null on failure."""
        return parse_date(self.token(text), self.pattern)

    def falls_on(
        self, text: ColumnOrName, target: Column, compare: str = "date"
    ) -> Column:
        """Return whether the date text matches the target date, compared by ``date``, ``month_day`` or ``text``."""
        if compare == "date":
            return self.date(text) == target if self.has_year else F.lit(False)
        if compare == "month_day":
            return month_day(self.date(text)) == month_day(target)
        if compare == "text":
            return self.token(text) == format_date(target, self.padded)
        raise ValueError(
            f"compare must be 'date', 'month_day' or 'text', not {compare!r}"
        )
