"""An in-memory model that loads the tables in a data directory and simulates crawls one page at a time."""

from collections import namedtuple
from datetime import date
from functools import cache

import pyarrow.parquet as pq

from tests.brute_force import terms
from tests.brute_force.dom import select
from tests.brute_force.terms import first, resolve, url_key


@cache
def table(folder, name):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    row_type = namedtuple(name, arrow_table.column_names)
    return [
        row_type(
            *(
                tuple(value) if isinstance(value, list) else value
                for value in record.values()
            )
        )
        for record in arrow_table.to_pylist()
    ]


class CrawlModel:
    def __init__(self, folder, until=date.max):
        self.folder = folder
        self.sites = {site.site_id: site for site in self.rows("crawl_sites")}
        self.keywords = sorted({row.keyword for row in self.rows("keywords")})
        self.ledger = {
            (line.site_id, line.value.removesuffix("\r"))
            for line in self.rows("ledger_lines")
        }
        self.fetches = sorted(
            fetch
            for fetch in self.rows("crawl_pages")
            if fetch.fetched_at.date() <= until
        )
        self.usable = [
            page
            for page in self.fetches
            if page.http_status in range(200, 300) and page.html is not None
        ]
        self.last_fetch = {url_key(fetch.url): fetch for fetch in self.fetches}
        self.current = {url_key(page.url): page for page in self.usable}

    def rows(self, name):
        return list(dict.fromkeys(table(self.folder, name)))

    def layout(self, site_id):
        return self.sites[site_id].layout if site_id in self.sites else None

    def sites_of(self, *layouts):
        return [site_id for site_id in self.sites if self.layout(site_id) in layouts]

    def blocked(self, site_id, value):
        return site_id in self.sites and value in (
            self.sites[site_id].blocked_values or ()
        )

    def allowed(self, site_id, url):
        host = terms.host(url)
        allowed_domains = (
            self.sites[site_id].allowed_domains if site_id in self.sites else []
        )
        domains = [name.lower() for name in allowed_domains if name]
        return host is not None and any(
            host == name or host.endswith("." + name) for name in domains
        )

    def open_allowed(self, site_id, urls):
        keys = [url_key(url) for url in urls if self.allowed(site_id, url)]
        return [self.current[key] for key in keys if key in self.current]

    def follow(self, site_id, base, *links):
        return self.open_allowed(
            site_id, [resolve(base, link) for link in links if link is not None]
        )

    def start_urls(self, site_id):
        """Yield (keyword, start URL) pairs. The keyword is None for templates without a placeholder."""
        encoded_space = "%20" if self.layout(site_id) == "paged_board" else "+"
        for row in table(self.folder, "start_urls"):
            if row.site_id == site_id and "{}" in row.url_template:
                yield from (
                    (
                        keyword,
                        row.url_template.replace(
                            "{}", keyword.replace(" ", encoded_space)
                        ),
                    )
                    for keyword in self.keywords
                )
            elif row.site_id == site_id:
                yield None, row.url_template

    def start_pages(self, site_id):
        return {
            self.current[url_key(url)]
            for _, url in self.start_urls(site_id)
            if url_key(url) in self.current
        }

    def candidates(self):
        return [
            hit
            for hit in self.rows("contact_hits")
            if hit.email and not self.blocked(hit.site_id, hit.email)
        ]

    def classified_rows(self, site_id):
        """Yield (branch, page, href, date text) for each selected classifieds row."""
        for index_page in self.start_pages(site_id):
            urls = [
                terms.search_url(city, keyword)
                for city in terms.city_links(index_page.html)
                for keyword in self.keywords
            ]
            for search_page in self.follow(site_id, index_page.url, *urls):
                total = terms.total(search_page.html)
                if total is None:
                    continue
                pagination_urls = [
                    terms.later_page_url(search_page, offset)
                    for offset in range(100, total, 100)
                ]
                for page in [
                    search_page,
                    *self.follow(site_id, search_page.url, *pagination_urls),
                ]:
                    branch, limit = (
                        ("inline", total)
                        if total <= 100
                        else ("paged", terms.extract_range_length(page.html))
                    )
                    for href, date_text in terms.rows("classifieds", page.html)[:limit]:
                        if href is not None and date_text is not None:
                            yield branch, page, href, date_text

    def classified_requests(self, site_id, day):
        for branch, page, href, date_text in self.classified_rows(site_id):
            row_date = terms.parse_row_date("classifieds", date_text)
            if terms.same_month_day(row_date, day) and terms.reply_url(page.url, href):
                yield branch, resolve(page.url, terms.reply_url(page.url, href))
            for posting in (
                self.follow(site_id, page.url, href) if row_date is None else ()
            ):
                if terms.same_month_day(terms.extract_posted_date(posting.html), day):
                    yield "recovery", resolve(page.url, href)

    def result_urls(self, site_id):
        """Yield (start URL, page number, page URL, resolved URL) for each results page of a paged board."""
        for url in {url for _, url in self.start_urls(site_id)}:
            page = self.current.get(url_key(url))
            for page_number in range(
                1, ((page and terms.extract_last_page_number(page.html)) or 0) + 1
            ):
                yield url, page_number, f"{url}&page={page_number}", resolve(
                    page.url, f"{url}&page={page_number}"
                )

    def posting_urls(self, site_id, day):
        layout = self.layout(site_id)
        pages = self.start_pages(site_id)
        if layout == "paged_board":
            pages = self.follow(
                site_id, "", *(resolved for *_, resolved in self.result_urls(site_id))
            )
        for page in pages:
            dates_by_href = dict(terms.extract_link_date_pairs(layout, page.html))
            hrefs = [
                href
                for href, date_text in dates_by_href.items()
                if terms.parse_row_date(layout, date_text) == day
            ]
            if layout == "undated_board":
                hrefs = select(page.html, '//*[@class="results_title"]/a/@href')
            yield from (resolve(page.url, href) for href in hrefs)

    def links_tried(self, site_id, day):
        """Yield every resolved link that a site's job tries to follow, including those outside its allowed domains."""
        layout = self.layout(site_id)
        for start_page in self.start_pages(site_id) if layout == "directory" else ():
            links = (
                resolve(start_page.url, href)
                for href in select(start_page.html, "//a/@href")
            )
            yield from (link for link in links if "/jur_detail.aspx?id" in link)
        for start_page in self.start_pages(site_id) if layout == "classifieds" else ():
            urls = [
                terms.search_url(city, keyword)
                for city in terms.city_links(start_page.html)
                for keyword in self.keywords
            ]
            yield from (resolve(start_page.url, url) for url in urls)
            for search_page in self.follow(site_id, start_page.url, *urls):
                offsets = range(100, terms.total(search_page.html) or 0, 100)
                pagination_urls = (
                    terms.later_page_url(search_page, offset) for offset in offsets
                )
                yield from (
                    resolve(search_page.url, url) for url in pagination_urls if url
                )
        for _, page, href, date_text in (
            self.classified_rows(site_id) if layout == "classifieds" else ()
        ):
            if (row_date := terms.parse_row_date(layout, date_text)) is None:
                yield resolve(page.url, href)
            elif terms.same_month_day(row_date, day) and terms.reply_url(
                page.url, href
            ):
                yield resolve(page.url, terms.reply_url(page.url, href))
        if layout == "paged_board":
            yield from (resolved for *_, resolved in self.result_urls(site_id))
        if layout in ("paged_board", "dated_board", "undated_board"):
            yield from self.posting_urls(site_id, day)

    def page_values(self, site_id, page):
        """Return the contact values that the final hop of a link-following job extracts from a page."""
        if self.layout(site_id) == "classifieds":
            return terms.form_values(page.html)[:1]
        if self.layout(site_id) == "paged_board":
            return [
                value
                for value in terms.addresses(page.html)
                if not self.blocked(site_id, value)
            ]
        return terms.addresses(page.html)[:1]

    def found(self, site_id, day):
        """Map each value that a site's job extracts for the given day to its lexicographically smallest source URL."""
        layout = self.layout(site_id)
        if layout == "inline_board":
            values_by_page = {
                page: terms.extract_block_addresses(page.html, day)
                for page in self.start_pages(site_id)
            }
        else:
            requests = (url for _, url in self.classified_requests(site_id, day))
            urls = (
                requests if layout == "classifieds" else self.posting_urls(site_id, day)
            )
            values_by_page = {
                page: self.page_values(site_id, page)
                for page in self.open_allowed(site_id, urls)
            }
        return dict(
            sorted(
                (
                    (value, page.url)
                    for page, values in values_by_page.items()
                    for value in values
                ),
                reverse=True,
            )
        )

    def added(self, layouts, day):
        contacts_by_site = {
            site_id: self.found(site_id, day) for site_id in self.sites_of(*layouts)
        }
        candidates = [
            (site_id, value, url)
            for site_id in contacts_by_site
            for value, url in contacts_by_site[site_id].items()
        ]
        return [row for row in candidates if row[:2] not in self.ledger]

    def offices(self, site_id):
        index_pages = self.start_pages(site_id)
        links = [
            resolve(page.url, href)
            for page in index_pages
            for href in select(page.html, "//a/@href")
        ]
        return set(
            self.open_allowed(
                site_id, [link for link in links if "/jur_detail.aspx?id" in link]
            )
        )

    def contact_of(self, page):
        return first(terms.addresses(page.html))
