"""Synthetic test pages and tables. All sites, people and addresses are fictional, and malformed data is intentional."""

import random
from datetime import datetime, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crawlsift.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2024, 2, 28, 12)
SEARCH_PATH_TEMPLATE = (
    "/search/ggg?zoomToPosting=&catAbb=ggg&query={}&minAsk=&maxAsk=&sort=rel&excats="
)


def write_table(path, table_name, rows):
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write every table as Parquet and return the data directory. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_fetch_row(
    page_id, url, html, site_id=1, status=200, redirect_to=None, at=NOON
):
    return page_id, site_id, url, html, status, redirect_to, at


def wrap_in_tag(tag, content):
    return "" if content is None else f"<{tag}>{content}</{tag.split()[0]}>"


def link(href, attributes=""):
    return "" if href is None else f'<a {attributes}href="{href}">more</a>'


def city_index(city_urls):
    items = "".join(f"<li>{link(url)}" for url in city_urls)
    return f'<div id="pagecontainer"><section><div><div><ul>{items}</ul></div></div></section></div>'


def search_page(rows, total, result_range=None, query=None):
    pager = f"<span>{result_range or ''}</span><span>of</span><span>{wrap_in_tag('span', total)}</span>"
    items = "".join(
        f"<p><span/><span>{wrap_in_tag('span', text)}{link(href)}</span>"
        for href, text in rows
    )
    form = "" if query is None else f'<input id="query" value="{query}">'
    return f'{form}<div id="toc_rows"><div><div><span/><span>{pager}</span></div></div><div>{items}</div></div>'


def reply_form(*values):
    return (
        "<div><ul>"
        + "".join(f'<li><label><input value="{value}"></label>' for value in values)
        + "</ul></div>"
    )


def classified_posting(reply_value, first_time=None, second_time=None):
    times = f"<div><p>id</p><p>{wrap_in_tag('time', first_time)}</p><p>{wrap_in_tag('time', second_time)}</p></div>"
    return f'<div id="pagecontainer"><section><section/><section>{reply_form(reply_value)}{times}</section></section></div>'


def paged_results(rows, pager=None, featured_href=None):
    items = "".join(
        f"<div><h4>{link(href)}</h4><div><footer>{wrap_in_tag('span', text)}</footer></div></div>"
        for href, text in rows
    )
    featured_html = f"<div><div><h4>{link(featured_href)}</h4></div></div>"
    return f'<div id="main-content"><div>{featured_html}</div><div><div>{items}</div></div><div>{wrap_in_tag("div", pager)}</div></div>'


def dated_results(rows):
    items = "".join(
        f"<div>{link(href)}{wrap_in_tag('span', text)}</div>" for href, text in rows
    )
    return f'<div id="resultswrapper"><section><div><div><div>{items}</div></div></div></section></div>'


def undated_results(hrefs):
    advert = f'<h3 class="results_title ad">{link("/job/0")}</h3>'
    return advert + "".join(
        f'<h3 class="results_title">{link(href)}</h3>' for href in hrefs
    )


def inline_blocks(blocks):
    items = "".join(
        f"<div>{wrap_in_tag('span', date_text)}<div>{text}</div></div>"
        for date_text, text in blocks
    )
    return f'<div id="mainContent">{items}</div>'


def office(
    description="Permits",
    agency="Film Office",
    contact="Desk 1<br>555-0100",
    href="/permits",
):
    return (
        wrap_in_tag('span id="lblDescription"', description)
        + '<span id="lblJurisdictionType" lang=en><b>Parks &amp; Shores</b></span> tail'
        + wrap_in_tag('span id="lblUmbrellaAgency"', agency)
        + wrap_in_tag('span id="lblContact"', wrap_in_tag("p", contact))
        + wrap_in_tag('span id="lblContacts"', wrap_in_tag("p", link(href)))
    )


class EdgeCaseCrawl:
    """A small randomized crawl covering every layout, with data quality issues in nearly every page and row."""

    KEYWORDS = ["film editor", "Décor  crew", "a&b=c", "x#y", "film+editor", "{}"]
    SITES = [
        (1, "ads", "classifieds", ["ADS.test", None], ["kim@one.test"]),
        (
            2,
            "paged",
            "paged_board",
            ["paged.test", "shared.test"],
            ["press@paged.test", None],
        ),
        (3, "dated", "dated_board", ["dated.test", "shared.test"], ["kim@one.test"]),
        (
            4,
            "undated",
            "undated_board",
            ["undated.test", "shared.test", "www.shared.test"],
            None,
        ),
        (5, "inline", "inline_board", [], []),
        (6, "offices", "directory", ["offices.test"], None),
        (7, "forum", "forum", ["paged.test"], None),
        (8, "mirror", "undated_board", ["test"], None),
        (9, "idle", "paged_board", ["idle.test"], None),
    ]
    DATES = {
        1: "Feb 28| FEB\xa0 28\n|Feb 29|Feb 27|feb 5|Feb 30|28 févr.|Feb 028|February 28| ".split(
            "|"
        ),
        2: "Posted 2/28/2024|02/28/2024|2/29/2024, until 3/1/2024|2/30/2024|2/28/2023|112/2/20245|new".split(
            "|"
        ),
        3: "Posted: 28-Feb-2024|On:\xa028-FEB-2024|Posted: 1-Mar-2024|Posted:28-Feb-2024|At: 028-Feb-2024".split(
            "|"
        ),
    }

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = count(-40, 3)
        self.tables = {name: [] for name in SCHEMAS}
        self.tables["crawl_sites"] += self.SITES
        self.tables["keywords"] += [(keyword,) for keyword in self.KEYWORDS * 2]
        for populate in (
            self.classifieds,
            self.boards,
            self.directory,
            self.redirects,
            self.logs,
            self.other_texts,
        ):
            populate()
        self.keyword_mentions()

    def pick(self, *choices):
        return self.random.choice(choices)

    def moment(self):
        return datetime(2024, 2, 15) + timedelta(
            days=self.random.randrange(18), minutes=self.pick(0, 10, 30, 61, 1439)
        )

    def address(self):
        local_part = self.pick(
            "kim",
            "Kim",
            "jo.ann",
            "a+b",
            "press",
            "é1",
            "ann",
            *[f"u{self.random.randrange(300)}"] * 7,
        )
        return (
            local_part
            + "@"
            + self.pick(
                "one.test",
                "s9.test",
                "my-co.test",
                "x.example.org",
                "paged.test",
                "two.test",
            )
        )

    def written_address(self):
        at = self.pick("@", "@", "&#64;", "&#x0040", "&commat;", "&amp;#64;")
        return self.pick(
            "", "", "&nbsp", "&#8;", "x\x08", "&#97;"
        ) + self.address().replace("@", at)

    def href(self, host, path):
        variants = [
            path,
            path,
            f" ..{path}#apply\n",
            f"//{host}{path}",
            f"http://{host}/a/..{path}",
            path[1:],
            None,
        ]
        return self.pick(
            *variants,
            f"http://www.shared.test{path}",
            f"http://{host}.elsewhere.example{path}",
        )

    def rows(self, site_id, host, path_template, num_rows=6):
        dates = [*self.DATES[site_id][:2] * 2, *self.DATES[site_id], None]
        return [
            (
                self.href(host, path_template.format(self.random.randrange(12))),
                self.pick(*dates),
            )
            for _ in range(num_rows)
        ]

    def damage(self, body):
        page = f'<!DOCTYPE html><HTML><title>A &lt; B\r\n</title><script>w("<a href=/x></p>")</script>{body}</html>'
        return self.pick(
            *[page] * 14,
            body,
            page[: self.random.randrange(len(page))],
            page.replace("<div", "</font><!-- <a href='/job/1'> --><DIV").replace(
                "<a ", "<A "
            ),
            page.replace('id="m', 'id="&#109;')
            .replace('id="t', 'ID = "\x08t')
            .replace("_title", "&lowbar;title"),
            page.replace('id="', 'id="new-'),
        )

    def store(self, site_id, url, make_body):
        """Simulate up to three fetches of a URL, including equivalent URL variants and occasional failures."""
        base_url, separator, query = url.partition("?")
        for _ in range(self.pick(0, *[1, 1, 2, 2, 3] * 3)):
            url_variant = self.pick(
                url,
                url,
                url + "#top",
                base_url + separator + "&".join(reversed(query.split("&"))),
            )
            html = self.pick(*[self.damage(make_body())] * 40, None, "")
            status = self.pick(*[200] * 30, 299, 403, 500, None)
            fetch_site_id = self.pick(*[site_id] * 12, 3, 99)
            self.add(
                "crawl_pages",
                make_fetch_row(
                    next(self.ids),
                    url_variant,
                    html,
                    fetch_site_id,
                    status,
                    at=self.moment(),
                ),
            )

    def add(self, table_name, row):
        self.tables[table_name] += [row] * self.pick(1, 1, 1, 1, 2)

    def classifieds(self):
        hosts = [
            "north.ads.test",
            "south.ads.test",
            "east.ads.test:80",
            "www.shared.test",
        ]
        city_urls = [f"http://{host}" for host in hosts] + [
            "//south.ads.test",
            "",
            "mailto:x",
        ]
        for start_url in (
            "http://north.ads.test/sites",
            "http://index.example/sites",
            "http://south.ads.test/all",
        ):
            self.add("start_urls", (1, start_url))
            self.store(1, start_url, lambda: city_index(city_urls))

        def make_search_page(host, search_term):
            total = self.pick(
                "4", " 6 ", "100", "101", "250", "301", "350", "0", "1,200", None
            )
            result_range = self.pick(
                "1 - 100", "101 - 103", "1 - 100", "9 - 2", "7", None, "1 - 12345678901"
            )
            return search_page(
                self.rows(1, host, "/tlg/{}.html"),
                total,
                result_range,
                self.pick(search_term, search_term, search_term, None),
            )

        def pick_time_text():
            return self.pick(
                "2024-02-28 9:15am",
                "2023-2-28",
                "2024-02-29",
                "2024-02-30",
                "noon",
                None,
            )

        for host in hosts:
            for keyword in self.KEYWORDS:
                query = keyword.replace(" ", "+")
                pagination_paths = [
                    f"/search/sss?s={offset}&catAbb=sss&query={query}&sort=rel"
                    for offset in (100, 150, 300)
                ]
                for path in (SEARCH_PATH_TEMPLATE.format(query), *pagination_paths):
                    self.store(
                        1,
                        f"http://{host}{path}",
                        lambda: make_search_page(host, keyword),
                    )
            for posting_id in range(12):
                value = self.pick(
                    self.written_address(),
                    self.address(),
                    "",
                    "two\nlines",
                    "call us\r",
                )
                self.store(
                    1,
                    f"http://{host}/reply/{posting_id}",
                    lambda: reply_form(value, "other"),
                )
                self.store(
                    1,
                    f"http://{host}/tlg/{posting_id}.html",
                    lambda: classified_posting(
                        value, pick_time_text(), pick_time_text()
                    ),
                )

    def boards(self):
        def make_paged_results():
            pager = self.pick(
                "Page 1 of 3",
                "Page 1 of 2",
                "3",
                "1 of 40",
                "Page 1 of 0",
                "Page 1 of 3 Next",
                None,
            )
            return paged_results(
                self.rows(2, "paged.test", "/job/{}"),
                pager,
                self.pick(None, None, "/job/2"),
            )

        def make_dated_results():
            return dated_results(self.rows(3, "dated.test", "/job/{}"))

        def make_undated_results():
            return undated_results(
                href for href, _ in self.rows(3, "undated.test", "/job/{}")
            )

        def make_inline_blocks():
            texts = [
                f"{self.written_address()}<br>{self.address()}<a>{self.address()}</a>"
                for _ in range(33)
            ]
            return inline_blocks(
                (self.pick(*self.DATES[2], None, "soon<br>2/28/2024"), text)
                for text in texts
            )

        def make_posting():
            company_link = link(
                self.pick(*["../company/1", "/company/2#about"] * 2, "", None),
                'class="company" ',
            )
            related_link = link(str(self.random.randrange(12)))
            return f"<p>{self.written_address()}<!-- {self.address()} -->{company_link}{related_link} press@paged.test"

        templates = [
            (2, "http://paged.test/search?q={}", make_paged_results),
            (2, "http://paged.test/all", make_paged_results),
            (2, "http://paged.test/./search?page=2&q={}", make_paged_results),
            (2, "http://offsite.example/search?q={}", make_paged_results),
            (3, "http://dated.test/search?what={}&again={}", make_dated_results),
            (3, "dated.test/latest", make_dated_results),
            (4, "http://undated.test/search/?q={}", make_undated_results),
            (8, "http://undated.test/search/?q={}", make_undated_results),
            (7, "http://paged.test/forum", make_paged_results),
            (99, "http://undated.test/stray", make_undated_results),
            *(
                (5, f"http://inline.test/jobs{i}.htm", make_inline_blocks)
                for i in range(8)
            ),
        ]
        for site_id, template, make_body in templates:
            self.add("start_urls", (site_id, template))
            encoded_space = "%20" if site_id == 2 else "+"
            for url in sorted(
                {
                    template.replace("{}", keyword.replace(" ", encoded_space))
                    for keyword in self.KEYWORDS
                }
            ):
                self.store(site_id, url, make_body)
                for page_number in ("1", "2", "03", "4") if site_id == 2 else ():
                    self.store(
                        site_id,
                        f"{url.replace('/./', '/')}&page={page_number}",
                        make_body,
                    )
        self.add(
            "crawl_pages",
            make_fetch_row(
                next(self.ids), "http://inline.test/today.htm", make_inline_blocks(), 5
            ),
        )

        for site_id, host in (
            (2, "paged.test"),
            (3, "dated.test"),
            (4, "undated.test"),
            (2, "www.shared.test"),
        ):
            for posting_id in range(12):
                self.store(site_id, f"http://{host}/job/{posting_id}", make_posting)
            for company_id in (1, 2):
                profile = f'<div id="profile">{self.address()}<p><b>{self.address()}</b> a@b<i>.test</i></div>z@z.test'
                self.store(
                    site_id, f"http://{host}/company/{company_id}", lambda: profile
                )

    def keyword_mentions(self):
        text = "FILM-<b>editor</b>, film editors, decor crew, DÉCOR crew, a b c a.b.c x<!---->y"
        text += " z@a.test press@paged.test"
        boilerplate = "<nav>film editor nav@one.test</nav><style>x y</style>"
        self.add(
            "crawl_pages",
            make_fetch_row(
                next(self.ids), "http://paged.test/job/77", boilerplate + text, 2
            ),
        )
        blocks = inline_blocks([(None, boilerplate), ("x", f"y {text}")])
        self.add(
            "crawl_pages",
            make_fetch_row(next(self.ids), "http://inline.test/job/all", blocks, 5),
        )

    def directory(self):
        def pick_texts():
            padded = ["\xa0Film Office\n", None, " "]
            return self.pick(
                None, [], ["Permits"], ["Permits"], padded, ["/a", "../a", "é\t"]
            )

        def make_index_page():
            hrefs = [
                self.href("offices.test", f"/jur_detail.aspx?id={office_id}&b=1")
                for office_id in range(10)
            ]
            return "".join(
                map(
                    link,
                    [
                        *hrefs,
                        "?id=3&b=1",
                        "/JUR_DETAIL.aspx?id=1",
                        "/jur_detail.aspx?b=1&id=11",
                    ],
                )
            )

        for start_url in (
            "http://offices.test/list",
            "http://offices.test/a/list",
            "http://offices.test/jur_detail.aspx",
        ):
            self.add("start_urls", (6, start_url))
            self.store(6, start_url, make_index_page)
        for office_id in range(12):
            for url in (
                f"http://offices.test/jur_detail.aspx?id={office_id}{suffix}"
                for suffix in ("&b=1", "")
            ):
                self.store(
                    6,
                    url,
                    lambda: office(
                        self.pick("Permits", " ", None), self.pick("Film Office", None)
                    ),
                )
                for _ in range(self.random.randrange(5)):
                    jurisdiction_type = self.pick(
                        None, [], ['<span id="lblJurisdictionType">City</span>']
                    )
                    fields = self.pick(
                        [
                            pick_texts(),
                            jurisdiction_type,
                            pick_texts(),
                            pick_texts(),
                            pick_texts(),
                        ],
                        [None] * 5,
                        [[]] * 5,
                    )
                    exported_at = self.pick(
                        NOON, NOON, self.moment() + timedelta(microseconds=123456)
                    )
                    self.add(
                        "office_records",
                        (
                            next(self.ids),
                            6,
                            self.pick(url, url + "#x"),
                            *fields,
                            exported_at,
                        ),
                    )

    def redirects(self):
        for i in range(40):
            alternate_target = self.pick(
                None, "/gone", "/job/1#x", str(self.random.randrange(40)), ""
            )
            target = self.pick(*[str(i + 1)] * 3, alternate_target)
            status = self.pick(301, 302, 303, 307, 308, 308, 304)
            self.add(
                "crawl_pages",
                make_fetch_row(
                    next(self.ids), f"http://paged.test/go/{i}", None, 2, status, target
                ),
            )

    def logs(self):
        edge_case_urls = [
            "mailto:a@ads.test",
            "http://u:p@A.ADS.test:80/x",
            "http://notads.test/?ads.test",
            "",
            "x?b&&a#?",
        ]
        for page_id, site_id, url, _, _, _, fetched_at in self.random.sample(
            self.tables["crawl_pages"], 150
        ):
            for _ in range(self.pick(1, 2)):
                requested_at = fetched_at - timedelta(
                    seconds=self.pick(0, 5.000001, 600, 600.000001, -1)
                )
                request_url, parent_url = self.pick(
                    url, url, url + "#z", *edge_case_urls
                ), self.pick(None, url, "http://a.test/")
                self.add(
                    "crawl_requests",
                    (
                        next(self.ids),
                        site_id,
                        request_url,
                        self.pick("a", "b", None),
                        parent_url,
                        requested_at,
                    ),
                )
            self.add("posting_labels", (page_id, self.pick(0, 1, 1, None, 7)))

        for _ in range(40):
            listing_id = next(self.ids)
            site_id = self.pick(1, 1, 2, 3, 4, 5, 99)
            seen_at = self.moment()
            url = self.pick(
                "http://north.ads.test/search/ggg?q",
                "http://North.ads.test:80",
                "ads.test/search",
            )
            date_style = {1: 1, 3: 3}.get(site_id, 2)
            for pos, (href, text) in enumerate(
                self.rows(date_style, "north.ads.test", "/tlg/{}.html"),
                self.pick(1, 28),
            ):
                self.add(
                    "listing_rows", (listing_id, site_id, url, pos, href, text, seen_at)
                )
            for pos in range(1, self.pick(2, 3, 7)):
                value = self.pick(
                    *[self.address()] * 6,
                    None,
                    "",
                    " kim@one.test",
                    "a\nb",
                    "kim@one.test\r",
                    "🎬",
                    "ｚ",
                )
                self.add(
                    "contact_hits", (next(self.ids), site_id, value, url, pos, seen_at)
                )

        for _ in range(120):
            value = self.pick(
                *[self.address()] * 5, "", "call us\r", "a\rb"
            ) + self.pick("", "", "", "\r", " ")
            self.tables["ledger_lines"].append(
                (next(self.ids), self.pick(1, 2, 3, 5, 8, 99), value)
            )
        for site_id, truncated_address in product(
            (2, 5), ("ann@one.test", "b@two.test", "ann@s9.test", "kim@x.exampl")
        ):
            self.tables["ledger_lines"].append(
                (next(self.ids), site_id, truncated_address)
            )

    def other_texts(self):
        boilerplate = '<nav><ul><li><a href=/a>A<li><a href="/b?x&copy=1">B</a></ul></nav><div class="ad">1<br>2</div>'
        for row_id in range(12):
            html = self.pick(
                self.damage(boilerplate + "<article><h1>x<!-- y -->z</h1>"),
                self.damage(boilerplate),
                None,
                "",
            )
            self.tables["pages"].append(
                (row_id, self.pick("http://a.test/", None), html)
            )
            text = self.pick(
                None,
                f"{self.written_address()}{self.address()} {'x' * 2000} @ a@@b.cc {self.address()}.",
            )
            self.tables["documents"].append((row_id, text))
