"""Extract contacts and records from stored web pages with Spark. Nothing is fetched from the network."""

from crawlsift.operators.fields import (
    Addresses,
    Entries,
    Markup,
    Rows,
    Values,
    read_fields,
)
from crawlsift.plans.boards import DatedBoard, InlineBoard, PagedBoard, UndatedBoard
from crawlsift.plans.classifieds import Classifieds
from crawlsift.plans.crawl import Crawl, Days
from crawlsift.plans.directory import Directory
from crawlsift.plans.fetching import plan_fetches
from crawlsift.plans.runs import (
    record_contacts,
    replay_contacts,
    run_day,
    run_resumably,
)
from crawlsift.plans.stages import Stage, links_at, matches_at, run_stages
from crawlsift.session import build_session
from crawlsift.sources.buckets import LedgerLayout
from crawlsift.sources.ledger import Ledger
from crawlsift.sources.tables import CrawlInputs, Tables

__all__ = [
    "Addresses",
    "Classifieds",
    "Crawl",
    "CrawlInputs",
    "DatedBoard",
    "Days",
    "Directory",
    "Entries",
    "InlineBoard",
    "Ledger",
    "LedgerLayout",
    "Markup",
    "PagedBoard",
    "Rows",
    "Stage",
    "Tables",
    "UndatedBoard",
    "Values",
    "build_session",
    "links_at",
    "matches_at",
    "plan_fetches",
    "read_fields",
    "record_contacts",
    "replay_contacts",
    "run_day",
    "run_resumably",
    "run_stages",
]
