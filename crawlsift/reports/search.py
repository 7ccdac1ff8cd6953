"""Search the stored postings themselves for keywords, without the sites' search pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.addresses import find_addresses
from crawlsift.operators.extract import extract_from
from crawlsift.operators.fields import ElementText
from crawlsift.operators.pages import current_pages, usable_fetches
from crawlsift.operators.sites import is_blocked, with_site
from crawlsift.operators.skew import skew_join, join_small_table
from crawlsift.scratch import materialize

POSTING_KEY = ["page_id", "pos"]


def search_postings(
    fetches: DataFrame, sites: DataFrame, keywords: DataFrame
) -> DataFrame:
    """One row per posting and ``keyword`` that occurs in it, with its ``mentions`` and the posting's ``emails``.

    A keyword occurs wherever its words, runs of letters and digits in any case, follow each other in the text. The
    list may be of any length: texts are cut into phrases of as many words as keywords have, and those are joined to it.
    """
    spelled = {
        "phrase": F.array_join(_tokenize("keyword"), " "),
        "n": F.size(_tokenize("keyword")),
    }
    wanted = materialize(
        keywords.select("keyword").distinct().withColumns(spelled).filter("n > 0")
    )
    lengths = wanted.agg(F.collect_set("n")).first()[0] or [1]

    postings = materialize(extract_posting_texts(fetches, sites))
    # Taking the words out of a generator computes them once, not once per phrase.
    phrases = (
        postings.select(
            *POSTING_KEY, F.explode(F.array(_tokenize("text"))).alias("words")
        )
        .withColumn("n", F.explode(F.lit(lengths)))
        .filter(F.size("words") >= F.col("n"))
        .select(
            *POSTING_KEY, F.explode(_ngrams(F.col("words"), F.col("n"))).alias("phrase")
        )
    )
    found = join_small_table(phrases, wanted, ["phrase"], "inner").groupBy(
        *POSTING_KEY, "keyword"
    )
    mentioned = skew_join(
        found.agg(F.count("*").cast("int").alias("mentions")),
        postings.drop("text"),
        POSTING_KEY,
    )
    return mentioned.select(*POSTING_KEY, "keyword", "site_id", "mentions", "emails")


def extract_posting_texts(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """The ``text`` and unblocked ``emails`` of each current posting page (``pos`` 0) and each inline board's blocks.

    Titles, scripts, styles, menus and footers are not part of the text.
    """
    is_page = F.col("url").contains(layouts.POSTING_URL) | F.col("url").contains(
        layouts.CLASSIFIED_POSTING_URL
    )
    is_board = F.col("layout") == layouts.INLINE_BOARD
    current = with_site(current_pages(usable_fetches(fetches)), sites, "layout").filter(
        is_page | is_board
    )
    current = materialize(current.select("page_id", "site_id", "url", "layout"))

    def texts(kind: Column, path: str, first_pos: int) -> DataFrame:
        of_kind = with_site(fetches, sites, "layout").filter(kind)
        read = extract_from(current.filter(kind), of_kind, {"texts": ElementText(path)})
        numbered = read.select(
            "page_id", "site_id", F.posexplode("texts").alias("pos", "text")
        )
        return numbered.withColumn("pos", F.col("pos") + first_pos)

    postings = texts(is_page, "/html", 0).union(
        texts(is_board, layouts.INLINE_BLOCKS.path, 1)
    )
    emails = F.filter(
        F.array_distinct(find_addresses("text", "full")),
        lambda email: ~is_blocked(email),
    )
    return with_site(postings, sites, "blocked_values").select(
        *postings.columns, F.sort_array(emails).alias("emails")
    )


def _tokenize(text: str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0),
        lambda word: F.lower(word),
    )


def _ngrams(words: Column, length: Column) -> Column:
    def starting_at(start: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(start, start + length - 1), lambda at: words[at]),
            " ",
        )

    return F.transform(F.sequence(F.lit(0), F.size(words) - length), starting_at)
