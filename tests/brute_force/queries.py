"""Brute-force reference implementations. Each produces the expected rows for the corresponding query."""

import re
from collections import Counter, defaultdict
from copy import copy
from datetime import date, timedelta
from itertools import groupby

from tests.brute_force import terms
from tests.brute_force.dom import select
from tests.brute_force.terms import first, resolve, url_key
from tests.brute_force.world import CrawlModel, table

DAY = date(2024, 2, 28)
BACKFILL_DATES = [date(2024, 2, 17) + timedelta(days) for days in range(14)]
DATED_LAYOUTS = ("classifieds", "paged_board", "dated_board", "inline_board")
CONTACT_LAYOUTS = (*DATED_LAYOUTS, "undated_board")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def classifieds(model):
    return model.added(["classifieds"], DAY)


def paged_board(model):
    return model.added(["paged_board"], DAY)


def dated_board(model):
    return model.added(["dated_board"], DAY)


def undated_board(model):
    return model.added(["undated_board"], DAY)


def inline_board(model):
    return model.added(["inline_board"], DAY)


def directory(model):
    for site_id in model.sites_of("directory"):
        yield from (
            (site_id, page.url, *terms.extract_record(page.html))
            for page in model.offices(site_id)
        )


def daily_run(model):
    for site_id, site in model.sites.items():
        start_page_count = len(model.start_pages(site_id))
        if site.layout == "directory":
            yield site_id, site.layout, "done", start_page_count, len(
                model.offices(site_id)
            ), len(model.offices(site_id))
        elif site.layout in CONTACT_LAYOUTS:
            contacts = {(site_id, value) for value in model.found(site_id, DAY)}
            yield site_id, site.layout, "done", start_page_count, len(contacts), len(
                contacts - model.ledger
            )
        else:
            yield site_id, site.layout, "rejected", 0, 0, 0


def resume_run(model):
    ledger_counts = Counter(
        (line.site_id, line.value.removesuffix("\r"))
        for line in table(model.folder, "ledger_lines")
    )
    yield from ((*line, count, False) for line, count in ledger_counts.items())
    yield from (
        (site_id, value, 1, True)
        for site_id, value, _ in model.added(CONTACT_LAYOUTS, DAY)
    )


def plan_next_fetches(model, day=DAY, **delays):
    delays = {"classifieds": 1500, "inline_board": 0, "directory": 0} | delays
    site_by_key = {}
    for site_id in sorted(model.sites_of(*CONTACT_LAYOUTS, "directory")):
        allowed_urls = [
            url
            for url in model.links_tried(site_id, day)
            if model.allowed(site_id, url)
        ]
        for url in [*allowed_urls, *(url for _, url in model.start_urls(site_id))]:
            site_by_key.setdefault(url_key(url), site_id)
    attempts = Counter(url_key(fetch.url) for fetch in model.fetches)
    pending_by_host = group_by_key(
        (terms.host(key), key)
        for key in site_by_key
        if terms.host(key) and key not in model.current
    )
    for host, keys in pending_by_host.items():
        cumulative_delay = 0
        for queue_pos, key in enumerate(
            sorted(keys, key=lambda key: (attempts[key], key)), 1
        ):
            yield key, site_by_key[key], host, attempts[
                key
            ], queue_pos, cumulative_delay
            cumulative_delay += delays.get(model.layout(site_by_key[key]), 500)


def publish_contact_lists(model):
    existing = [
        (line.site_id, line.value.removesuffix("\r"))
        for line in sorted(table(model.folder, "ledger_lines"))
    ]
    for site_id, values in group_by_key(
        line for line in existing if not re.search("[\r\n]", line[1])
    ).items():
        yield from (
            (site_id, value, line_number) for line_number, value in enumerate(values, 1)
        )
    yield from (
        (*row[:2], None)
        for row in model.added(CONTACT_LAYOUTS, DAY)
        if not re.search("[\r\n]", row[1])
    )


def site_paths_run(model):
    """Emulate per-site XPath overrides by reverting the pages to their original markup."""

    def revert_markup(html, supports_both_versions):
        id_prefix_pattern = r"""(?i)(\sid *= *["']?+)"""
        if not supports_both_versions:
            html = re.sub(
                "results(_|&lowbar;)title",
                "unread",
                re.sub(f"{id_prefix_pattern}(?!v2-|query)", r"\1unread-", html),
            )
        return re.sub(f"{id_prefix_pattern}v2-(?!query)", r"\1", html).replace(
            "result-head", "results_title"
        )

    for site_id in model.sites_of(*CONTACT_LAYOUTS):
        site_model, supports_both_versions = copy(model), site_id in (1, 2, 10, 29, 33)
        if supports_both_versions or site_id in (8, 16, 43):
            site_model.current = {
                key: p._replace(html=revert_markup(p.html, supports_both_versions))
                for key, p in model.current.items()
            }
        baseline = model.found(site_id, DAY)
        for value, url in site_model.found(site_id, DAY).items():
            if (site_id, value) not in model.ledger:
                yield site_id, value, url, value not in baseline


def search_postings(model):
    def extract_content_text(node):
        content = [
            child
            for child in node.children
            if child.tag not in ("title", "script", "style", "nav", "footer")
        ]
        return (
            [node.text]
            if node.text
            else [text for child in content for text in extract_content_text(child)]
        )

    def tokenize(text):
        return [
            "".join(chars).lower()
            for is_word, chars in groupby(text, lambda c: c.isalpha() or c.isdecimal())
            if is_word
        ]

    for page in model.current.values():
        postings = (
            [(0, select(page.html, "/html")[0])]
            if "/job/" in page.url or "/tlg/" in page.url
            else []
        )
        if model.layout(page.site_id) == "inline_board":
            postings += enumerate(select(page.html, '//*[@id="mainContent"]/div'), 1)
        for pos, node in postings:
            text = " ".join(extract_content_text(node))
            emails = {
                email
                for email in terms.extract_text_addresses(text, "full")
                if not model.blocked(page.site_id, email)
            }
            tokens = tokenize(text)
            for keyword in model.keywords:
                phrase = tokenize(keyword)
                if mentions := phrase and sum(
                    tokens[i : i + len(phrase)] == phrase for i in range(len(tokens))
                ):
                    yield page.page_id, pos, keyword, page.site_id, mentions, sorted(
                        emails
                    )


def simulate_daily_appends(layouts, get_model):
    seen = set()
    for day in BACKFILL_DATES:
        for site_id, value, url in get_model(day).added(layouts, day):
            if (site_id, value) not in seen:
                seen.add((site_id, value))
                yield site_id, value, day, url


def backfill_days(model):
    return simulate_daily_appends(DATED_LAYOUTS, lambda day: model)


def replay_daily_runs(model):
    return simulate_daily_appends(
        CONTACT_LAYOUTS, lambda day: CrawlModel(model.folder, until=day)
    )


def run_stages(model):
    for site_id in model.sites_of("undated_board"):

        def follow_links(page, xpath):
            return model.follow(site_id, page.url, *select(page.html, xpath))

        start_pages = model.start_pages(site_id)
        postings = {
            posting
            for page in start_pages
            for posting in follow_links(page, '//*[@class="results_title"]/a/@href')
        }
        companies = Counter(
            target
            for page in postings
            for target in set(follow_links(page, '//a[@class="company"]/@href'))
        )
        for company, count in companies.items():
            profile = select(company.html, '//*[@id="profile"]//text()')
            for email in set(terms.find_all(terms.EMAIL_PATTERNS["full"], profile)):
                yield site_id, company.url, email, count


def upsert_records(model):
    exports = sorted(
        model.rows("office_records"), key=lambda row: (row.exported_at, row.record_id)
    )
    old = {(row.site_id, url_key(row.url)): row[2:8] for row in exports}
    new = {
        (site_id, url_key(record[0])): record for site_id, *record in directory(model)
    }
    for key in old.keys() | new.keys():
        if key in old and key in new:
            yield *key, "replaced", *new[key], sum(
                list(old[key][i] or ()) != new[key][i] for i in (1, 3, 4, 5)
            )
        else:
            yield *key, "kept" if key in old else "inserted", *(
                old.get(key) or new[key]
            ), None


def process_records(model):
    for row in model.rows("office_records"):
        description, agency, contactinfo, links = (
            [
                text.strip(terms.WHITESPACE)
                for text in texts or ()
                if text and text.strip(terms.WHITESPACE)
            ]
            for texts in (row.description, row.agency, row.contactinfo, row.links)
        )
        links = list(dict.fromkeys(resolve(row.url, link) for link in links))
        yield row.record_id, row.url, description, agency, contactinfo, links, bool(
            agency and (contactinfo or links)
        )


def normalize_html(model):
    for source in ("crawl_pages", "pages"):
        for page in model.rows(source):
            if page.html is None:
                yield source, page.page_id, None, None, None
            else:
                title = first(select(page.html, "//title/text()"))
                links = set(select(page.html, "//a/@href"))
                yield source, page.page_id, select(page.html, "/html")[0].canonical()[
                    2
                ], title, len(links)


def enumerate_field_values(model, extractors):
    for page in model.current.values():
        for field, extract in extractors.items():
            yield from (
                (page.page_id, field, pos, value)
                for pos, value in enumerate(extract(page.html), 1)
            )


def select_values(model):
    return enumerate_field_values(
        model,
        {
            "city": terms.city_links,
            "query": lambda html: select(html, '//*[@id="query"]/@value'),
            "result": lambda html: select(html, '//*[@class="results_title"]/a/@href'),
            "pager": lambda html: select(
                html, '//*[@id="main-content"]/div[3]/div/text()'
            ),
            "form": terms.form_values,
        },
    )


def select_markup(model):
    extractors = {
        "type": lambda html: select(html, '//span[@id="lblJurisdictionType"]'),
        "contact": lambda html: select(html, '//span[@id="lblContact"]/p'),
    }
    for *key, element in enumerate_field_values(model, extractors):
        yield *key, element.canonical(), element.inner_text(), len(select(element, "*"))


def select_matches(model):
    def make_extractor(pattern, xpath):
        return lambda html: terms.find_all(pattern, select(html, xpath))

    return enumerate_field_values(
        model,
        {
            "range": make_extractor(
                r"\d+", '//*[@id="toc_rows"]/div[1]/div/span[2]/span[1]/text()'
            ),
            "date": make_extractor(
                terms.SLASH_DATE_PATTERN,
                '//*[@id="main-content"]/div[2]/div/div/div/footer/span/text()',
            ),
            "labelled": make_extractor(
                r"\w+:\D([A-Za-z0-9-]+)",
                f"{terms.ROW_XPATHS['dated_board'][0]}/span/text()",
            ),
            "address": make_extractor(
                terms.EMAIL_PATTERNS["alnum"], '//*[@id="mainContent"]/div/div/text()'
            ),
        },
    )


def select_fallback(model):
    return [
        (page.page_id, text)
        for page in model.current.values()
        if (text := terms.extract_posted_text(page.html))
    ]


def extract_rows(model):
    for page in model.current.values():
        layout = model.layout(page.site_id)
        total = terms.total(page.html) or 0
        row_limits = {
            "inline_board": 30,
            "classifieds": (
                total if total <= 100 else terms.extract_range_length(page.html)
            ),
        }
        for pos, row in enumerate(terms.rows(layout, page.html), 1):
            yield page.page_id, pos, *row, pos <= row_limits.get(layout, pos)


def extract_records(model):
    xpaths = (
        "//title/text()",
        "//article/h1/text()",
        "//nav/ul/li/a/@href",
        '//div[@class="ad"]/text()',
    )
    for page in model.rows("pages"):
        yield page.page_id, page.url, *(
            select(page.html or "", xpath) for xpath in xpaths
        )


def extract_links(model):
    for page in model.current.values():
        links = [
            url_key(resolve(page.url, href)) for href in select(page.html, "//a/@href")
        ]
        for link in set(links):
            if re.match("https?://", link) and re.search(
                r"/jur_detail\.aspx\?id|/job/[0-9]|/tlg/[0-9]+\.html", link
            ):
                yield page.page_id, link, links.index(link) + 1, model.allowed(
                    page.site_id, link
                )


def extract_emails(model):
    for pattern_name in terms.EMAIL_PATTERNS:
        emails = {
            ("crawl_pages", page.page_id): terms.addresses(page.html, pattern_name)
            for page in model.usable
        }
        for document in model.rows("documents"):
            emails["documents", document.doc_id] = terms.extract_text_addresses(
                document.text or "", pattern_name
            )
        yield from (
            (*key, pattern_name, pos, email)
            for key in emails
            for pos, email in enumerate(emails[key], 1)
        )


def first_match(model):
    for page in model.current.values():
        matches = (
            first(terms.form_values(page.html)),
            model.contact_of(page),
            terms.extract_posted_text(page.html),
        )
        if matches != (None, None, None):
            yield page.page_id, *matches


def require_match(model):
    counts = {
        page: len(set(terms.addresses(page.html))) for page in model.current.values()
    }
    return [(page.page_id, page.url, count) for page, count in counts.items() if count]


def pager_count(model):
    pager = '//*[@id="toc_rows"]/div[1]/div/span[2]'
    xpaths = (
        f"{pager}/span[3]/span/text()",
        f"{pager}/span[1]/text()",
        '//*[@id="main-content"]/div[3]/div/text()',
    )
    for page in model.current.values():
        if any(select(page.html, xpath) for xpath in xpaths):
            yield page.page_id, terms.total(page.html), terms.extract_range_length(
                page.html
            ), terms.extract_last_page_number(page.html)


def zip_columns(model):
    for page in model.current.values():
        for pos, pair in enumerate(
            terms.extract_link_date_pairs(model.layout(page.site_id), page.html), 1
        ):
            yield page.page_id, pos, *pair


def expand_searches(model):
    for site_id in model.sites_of("classifieds"):
        for city in {
            city
            for page in model.start_pages(site_id)
            for city in terms.city_links(page.html)
        }:
            for keyword in model.keywords:
                url = terms.search_url(city, keyword)
                yield site_id, city, keyword, url, model.allowed(site_id, url), url_key(
                    url
                ) in model.current


def get_classifieds_pages(model, url_substring):
    pages = [
        page
        for page in model.current.values()
        if model.layout(page.site_id) == "classifieds"
    ]
    return [page for page in pages if url_substring in page.url]


def route_by_count(model):
    for page in get_classifieds_pages(model, "/search/"):
        total = terms.total(page.html)
        route = "empty" if total is None else "inline" if total <= 100 else "paged"
        yield page.page_id, total, route, terms.extract_range_length(page.html), len(
            terms.rows("classifieds", page.html)
        )


def paginate_numbered(model):
    for site_id in model.sites_of("paged_board"):
        for start_url, page_number, url, _ in model.result_urls(site_id):
            yield site_id, start_url, page_number, url, url_key(url) in model.current


def paginate_offset(model):
    for page in get_classifieds_pages(model, "/search/ggg"):
        total = terms.total(page.html) or 0
        for offset in range(0, total if total > 100 else 0, 100):
            url = terms.later_page_url(page, offset) if offset else page.url
            yield page.page_id, offset, url, url is not None and url_key(
                url
            ) in model.current


def merge_requests(model):
    for site_id in model.sites_of("classifieds"):
        requests = model.classified_requests(site_id, DAY)
        branches_by_key = group_by_key(
            (url_key(url), branch)
            for branch, url in requests
            if model.allowed(site_id, url)
        )
        for key, branches in branches_by_key.items():
            page = model.current.get(key)
            yield site_id, key, *(
                branch in branches for branch in ("inline", "paged", "recovery")
            ), page and page.page_id


def get_classifieds_listing_rows(model):
    rows = model.rows("listing_rows")
    return [
        row
        for row in rows
        if model.layout(row.site_id) == "classifieds" and row.href is not None
    ]


def route_by_date(model):
    for row in get_classifieds_listing_rows(model):
        row_date = terms.parse_row_date("classifieds", row.date_text)
        if terms.same_month_day(row_date, DAY):
            yield row.listing_id, row.pos, "match", terms.reply_url(row.url, row.href)
        elif row_date:
            yield row.listing_id, row.pos, "other_day", None
        elif row.date_text is not None:
            yield row.listing_id, row.pos, "unparsed", resolve(row.url, row.href)


def recover_dates(model):
    for row in get_classifieds_listing_rows(model):
        if (
            row.date_text is not None
            and terms.parse_row_date("classifieds", row.date_text) is None
        ):
            page = first(model.follow(row.site_id, row.url, row.href))
            posted_date = page and terms.extract_posted_date(page.html)
            outcome = (
                "match"
                if terms.same_month_day(posted_date, DAY)
                else "other_day" if posted_date else "no_date"
            )
            yield row.listing_id, row.pos, page and page.page_id, posted_date, (
                outcome if page else "no_page"
            )


def absolute_url(model):
    linked_rows = [row for row in model.rows("listing_rows") if row.href is not None]
    return [
        (row.listing_id, row.pos, resolve(row.url, row.href)) for row in linked_rows
    ]


def reply_url(model):
    return [
        (row.listing_id, row.pos, terms.reply_url(row.url, row.href))
        for row in get_classifieds_listing_rows(model)
    ]


def contact_changes(model):
    for history in group_by_key(
        (url_key(page.url), page) for page in model.usable
    ).values():
        for before, after in zip(history, history[1:]):
            old_emails, new_emails = (
                set(terms.addresses(page.html, "full")) for page in (before, after)
            )
            for email in old_emails ^ new_emails:
                yield after.page_id, email, before.page_id, (
                    "added" if email in new_emails else "removed"
                )


def block_list_candidates(model):
    for site_id, pages in group_by_key(
        (page.site_id, page) for page in model.current.values()
    ).items():
        for email, count in Counter(
            email for page in pages for email in set(terms.addresses(page.html))
        ).items():
            if count >= 2 and 2 * count >= len(pages):
                yield site_id, email, count, count / len(pages), model.blocked(
                    site_id, email
                )


def repair_truncated_ledger(model):
    for site_id in model.sites_of(
        "paged_board", "dated_board", "undated_board", "inline_board"
    ):
        pages = [page for page in model.usable if page.site_id == site_id]
        fetch_counts = Counter(
            email for page in pages for email in set(terms.addresses(page.html, "full"))
        )
        pattern_name = "alnum" if model.layout(site_id) == "inline_board" else "alpha"
        truncated_by_email = {
            email: first(terms.extract_text_addresses(email, pattern_name))
            for email in fetch_counts
        }
        for email, truncated in truncated_by_email.items():
            if truncated != email and (site_id, truncated) in model.ledger:
                yield site_id, email, truncated, fetch_counts[email], list(
                    truncated_by_email.values()
                ).count(truncated) > 1


def contact_groups(model):
    clusters = {hit.email: {hit.email} for hit in model.candidates()}
    for emails in group_by_key(
        ((hit.site_id, hit.url, hit.found_at), hit.email) for hit in model.candidates()
    ).values():
        largest, *others = sorted(
            (clusters[email] for email in emails), key=len, reverse=True
        )
        for email in [
            email for cluster in others if cluster is not largest for email in cluster
        ]:
            largest.add(email)
            clusters[email] = largest
    return [(email, min(cluster), len(cluster)) for email, cluster in clusters.items()]


def posting_catalog(model):
    rows_by_posting = group_by_key(
        ((page.site_id, url_key(resolve(page.url, href))), (page.page_id, date_text))
        for page in sorted(model.current.values())
        for href, date_text in terms.rows(model.layout(page.site_id), page.html)
        if href is not None and model.allowed(page.site_id, resolve(page.url, href))
    )
    for (site_id, key), rows in rows_by_posting.items():
        page = model.current.get(key)
        html = page.html if page else ""
        email = first(
            email
            for email in terms.addresses(html, "full")
            if not model.blocked(site_id, email)
        )
        title = first(select(html, "//title/text()"))
        yield site_id, key, len(dict(rows)), rows[-1][
            1
        ], page and page.page_id, title, email


def posting_lifetimes(model):
    linked_rows = [row for row in model.rows("listing_rows") if row.href is not None]
    for key, rows in group_by_key(
        ((row.site_id, url_key(resolve(row.url, row.href))), row) for row in linked_rows
    ).items():
        timestamps = [row.seen_at for row in rows]
        listing_ids = {row.listing_id for row in rows}
        days = {timestamp.date() for timestamp in timestamps}
        row_dates = {
            terms.parse_row_date(model.layout(row.site_id), row.date_text)
            for row in rows
        } - {None}
        yield *key, min(timestamps), max(timestamps), len(listing_ids), len(days), min(
            row.pos for row in rows
        ), len(row_dates)


def pairing_audit(model):
    for page in model.current.values():
        layout = model.layout(page.site_id)
        if layout in ("paged_board", "dated_board"):
            by_position = dict(terms.extract_link_date_pairs(layout, page.html))
            by_row = dict(terms.rows(layout, page.html))
            for href in (by_position.keys() | by_row.keys()) - {None}:
                paired_date = terms.parse_row_date(layout, by_position.get(href))
                row_date = terms.parse_row_date(layout, by_row.get(href))
                if paired_date != row_date:
                    effect = (
                        "lost"
                        if row_date == DAY
                        else "gained" if paired_date == DAY else "none"
                    )
                    yield page.page_id, href, paired_date, row_date, effect


def keyword_yield(model):
    searches = defaultdict(set)
    postings = defaultdict(set)
    contacts = defaultdict(set)
    for site_id in model.sites_of("dated_board", "undated_board"):
        for keyword, url in model.start_urls(site_id):
            if keyword is not None and (page := model.current.get(url_key(url))):
                searches[keyword].add((site_id, page.page_id))
                hrefs = [
                    href for href, _ in terms.rows(model.layout(site_id), page.html)
                ]
                for posting in model.follow(site_id, page.url, *hrefs):
                    postings[keyword].add((site_id, posting.page_id))
                    contacts[keyword].update(
                        (site_id, email) for email in terms.addresses(posting.html)[:1]
                    )
    for keyword in model.keywords:
        exclusive_contacts = contacts[keyword].difference(
            *(contacts[other] for other in model.keywords if other != keyword)
        )
        yield keyword, len(searches[keyword]), len(postings[keyword]), len(
            contacts[keyword]
        ), len(exclusive_contacts)


def crawl_funnel(model):
    for site_id in model.sites_of("paged_board"):
        urls_by_hop = {
            "search": [url for _, url in model.start_urls(site_id)],
            "results": [url for *_, url in model.result_urls(site_id)],
            "posting": model.posting_urls(site_id, DAY),
        }
        for hop, urls in urls_by_hop.items():
            requested = {url_key(url) for url in urls}
            onsite = {
                key
                for key in requested
                if hop == "search" or model.allowed(site_id, key)
            }
            fetched = onsite & model.current.keys()
            attempted = onsite & model.last_fetch.keys()
            yield site_id, hop, len(requested), len(requested - onsite), len(
                fetched
            ), len(attempted - fetched), len(onsite - attempted)


def selector_health(model):
    def has_no_matches(layout, html):
        if layout == "directory":
            return not any(
                "jur_detail.aspx?id" in href for href in select(html, "//a/@href")
            )
        return not (
            terms.city_links(html)
            if layout == "classifieds"
            else terms.rows(layout, html)
        )

    for site_id in model.sites_of(*CONTACT_LAYOUTS, "directory"):
        start_keys, prior_flags = {
            url_key(url) for _, url in model.start_urls(site_id)
        }, []
        pages = [
            page
            for page in model.usable
            if page.site_id == site_id and url_key(page.url) in start_keys
        ]
        by_day = group_by_key(
            (page.fetched_at.date(), has_no_matches(model.layout(site_id), page.html))
            for page in pages
        )
        for day, empty_flags in sorted(by_day.items()):
            prior_empty_rate = (
                sum(prior_flags) / len(prior_flags) if prior_flags else None
            )
            yield site_id, day, len(empty_flags), sum(empty_flags), sum(
                empty_flags
            ) / len(empty_flags), prior_empty_rate
            prior_flags += empty_flags


def crawl_depth(model):
    for site_id in model.sites.keys() | {
        row.site_id for row in model.rows("start_urls")
    }:
        frontier = model.start_pages(site_id)
        visited = {page.page_id: (0, None) for page in frontier}
        while frontier:
            parents, frontier = sorted(frontier), []
            for parent in parents:
                for page in model.follow(
                    site_id, parent.url, *select(parent.html, "//a/@href")
                ):
                    if page.page_id not in visited:
                        visited[page.page_id] = (
                            visited[parent.page_id][0] + 1,
                            parent.page_id,
                        )
                        frontier.append(page)
        yield from (
            (site_id, page_id, *depth_and_parent)
            for page_id, depth_and_parent in visited.items()
        )


def link_rank(model):
    edges = {
        page.page_id: {
            target.page_id
            for target in model.follow(
                page.site_id, page.url, *select(page.html, "//a/@href")
            )
        }
        - {page.page_id}
        for page in model.current.values()
    }
    scores = dict.fromkeys(edges, 1.0)
    for _ in range(20 if edges else 0):
        contributions = dict.fromkeys(
            edges, sum(scores[node] for node in edges if not edges[node]) / len(edges)
        )
        for node, targets in edges.items():
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    in_degrees = Counter(target for targets in edges.values() for target in targets)
    return [(node, scores[node], in_degrees[node], len(edges[node])) for node in edges]


def resolve_redirects(model):
    def is_redirect(key):
        return key in model.last_fetch and model.last_fetch[key].http_status in (
            301,
            302,
            303,
            307,
            308,
        )

    for start_key in filter(is_redirect, model.last_fetch):
        key, visited = start_key, set()
        while is_redirect(key) and key not in visited:
            visited.add(key)
            fetch = model.last_fetch[key]
            key = (
                None
                if fetch.redirect_to is None
                else url_key(resolve(fetch.url, fetch.redirect_to))
            )
        if key in visited or key not in model.last_fetch:
            yield start_key, "loop" if key in visited else "broken", None, None, None
        else:
            yield start_key, "ended", len(visited), model.last_fetch[
                key
            ].page_id, model.last_fetch[key].http_status


def stream_directory_upsert(model):
    detail_pages = [
        page for page in model.usable if "/jur_detail.aspx?id" in url_key(page.url)
    ]
    latest = {
        (page.site_id, url_key(page.url)): page
        for page in detail_pages
        if model.layout(page.site_id) == "directory"
    }
    return [
        (*key, page.page_id, *terms.extract_record(page.html))
        for key, page in latest.items()
    ]


# The four functions below return every acceptable row. The query keeps one per deduplication key (the leading columns).


def stream_new_values(model):
    hits = [
        hit
        for hit in model.candidates()
        if (hit.site_id, hit.email) not in model.ledger
    ]
    return {(hit.site_id, hit.email, hit.url) for hit in hits}


def stream_page_contacts(model):
    url_substrings = {
        "classifieds": "/reply/",
        "paged_board": "/job/",
        "dated_board": "/job/",
        "undated_board": "/job/",
    }
    pages = [
        page for page in model.usable if model.layout(page.site_id) in url_substrings
    ]
    pages = [
        page for page in pages if url_substrings[model.layout(page.site_id)] in page.url
    ]
    candidates = {
        (page.site_id, value, page.page_id)
        for page in pages
        for value in model.page_values(page.site_id, page)
    }
    return {row for row in candidates if row[:2] not in model.ledger}


def stream_inline_board(model):
    pages = [
        page for page in model.usable if model.layout(page.site_id) == "inline_board"
    ]
    values_by_page = {
        page: terms.extract_block_addresses(page.html, page.fetched_at.date())
        for page in pages
    }
    candidates = {
        (page.site_id, value, page.page_id)
        for page in pages
        for value in values_by_page[page]
    }
    return {row for row in candidates if row[:2] not in model.ledger}


def stream_request_queue(model):
    requests = model.rows("crawl_requests")
    allowed_requests = [
        row
        for row in requests
        if row.parent_url is None or model.allowed(row.site_id, row.url)
    ]
    return {
        (row.site_id, url_key(row.url), row.stage, row.request_id)
        for row in allowed_requests
    }
