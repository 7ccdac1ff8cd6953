"""Column expressions for URLs, dates, pagination and email addresses, using only built-in Spark functions."""

from crawlsift.functions.addresses import find_addresses, is_address, searchable_markup
from crawlsift.functions.dates import (
    DateStyle,
    format_date,
    labelled_value,
    parse_date,
    target_date,
)
from crawlsift.functions.pagers import pager_count
from crawlsift.functions.urls import (
    absolute_url,
    encode_keyword,
    format_url,
    host_in_domains,
    reply_url,
    url_host,
    url_key,
)

__all__ = [
    "DateStyle",
    "absolute_url",
    "encode_keyword",
    "find_addresses",
    "format_date",
    "format_url",
    "host_in_domains",
    "is_address",
    "labelled_value",
    "pager_count",
    "parse_date",
    "reply_url",
    "searchable_markup",
    "target_date",
    "url_host",
    "url_key",
]
