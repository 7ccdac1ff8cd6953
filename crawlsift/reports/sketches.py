"""Approximate reports from sketches that can be stored, merged and queried without rescanning the source data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.operators.pages import is_usable
from crawlsift.operators.skew import explode_choices

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_SIZE = 14
# 2^13 retained hashes: about 64 KB per sketch, and a standard error of the overlap below 0.006.
THETA_LG_SIZE = 13
# Four values per 64-bit word, setting six bits each: about 0.4% false positives at two bytes per value.
BLOOM_VALUES_PER_WORD = 4
BLOOM_BITS_PER_VALUE = 6


def build_daily_contact_sketches(hits: DataFrame) -> DataFrame:
    """Return the exact ``hits`` count and a HyperLogLog ``sketch`` of email addresses per site and day."""
    distinct_hits = (
        _drop_empty_emails(hits)
        .select("hit_id", "site_id", "email", F.to_date("found_at").alias("found_day"))
        .distinct()
    )
    sketch = F.hll_sketch_agg("email", HLL_LG_SIZE).alias("sketch")
    return distinct_hits.groupBy("site_id", "found_day").agg(
        F.count("*").alias("hits"), sketch
    )


def estimate_distinct_contacts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per site and day, per site, per day and overall. Null keys mark totals."""
    contacts = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contacts")
    return (
        sketches.cube("site_id", "found_day")
        .agg(F.sum("hits").alias("hits"), contacts)
        .filter("hits > 0")
    )


def find_frequent_contacts(hits: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return every address with more than ``1 / inverse_support`` of all hits, and none below half that threshold.

    Each task builds a fixed-size frequent-items sketch, which avoids grouping by address. The sketch is sized to
    keep the count error below a quarter of the threshold.
    """
    distinct_hits = _drop_empty_emails(hits).select("hit_id", "email").distinct()
    top_k = F.call_function(
        "approx_top_k",
        F.col("email"),
        F.lit(2 * inverse_support),
        F.lit(20 * inverse_support),
    )
    summary = distinct_hits.agg(top_k.alias("top"), F.count("*").alias("total_hits"))
    email_counts = summary.select(F.inline("top").alias("email", "hits"), "total_hits")
    return email_counts.filter(
        F.col("hits") * inverse_support > 0.75 * F.col("total_hits")
    )


def build_site_contact_sketches(hits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the values in each site's hits and ledger."""
    contacts = hits.select("site_id", "email").union(ledger.select("site_id", "value"))
    return (
        _drop_empty_emails(contacts)
        .groupBy("site_id")
        .agg(F.theta_sketch_agg("email", THETA_LG_SIZE).alias("sketch"))
    )


def estimate_site_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity (``overlap``) of each site pair. Cost depends only on the number of sites."""
    left = sketches.toDF("site_a", "a")
    right = sketches.toDF("site_b", "b")
    pairs = explode_choices(left.select("site_a"), right, "site_b").filter(
        "site_a < site_b"
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    # Size the union to hold both inputs, so it uses the same sample as the intersection and the errors largely cancel.
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG_SIZE + 2))
    return (
        pairs.join(left, "site_a")
        .join(right, "site_b")
        .select("site_a", "site_b", (intersection_size / union_size).alias("overlap"))
    )


def estimate_page_size_percentiles(
    fetches: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Return approximate page size percentiles (``chars``) per site, with exact ``fetches`` and ``max_chars``."""
    sizes = (
        fetches.filter(is_usable())
        .select("page_id", "site_id", F.length("html").alias("chars"))
        .distinct()
    )
    summary = sizes.groupBy("site_id").agg(
        F.percentile_approx(
            "chars", [percentile / 100 for percentile in percentiles]
        ).alias("chars"),
        F.count("*").alias("fetches"),
        F.max("chars").alias("max_chars"),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "chars")
    ).alias("percentile", "chars")
    return summary.select("site_id", exploded_percentiles, "fetches", "max_chars")


def build_ledger_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over all ledgers, as a table of indexed 64-bit words.

    All bits for a value are in one word, so probing is an equi-join and the filter need not fit on a single machine.
    """
    distinct_count = ledger.agg(
        F.approx_count_distinct(F.xxhash64("site_id", "value"), 0.02)
    ).first()[0]
    num_words = F.lit(distinct_count // BLOOM_VALUES_PER_WORD + 1).cast("bigint")
    bloom_filter = ledger.groupBy(
        _bloom_word_index("value", num_words).alias("word")
    ).agg(F.bit_or(_bloom_bitmask("value")).alias("bits"))
    return bloom_filter.withColumn("words", num_words)


def probe_bloom_filter(hits: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each site's distinct addresses with a ``maybe_known`` flag. False means the address is definitely new."""
    size_row = bloom_filter.select("words").first()
    probes = _drop_empty_emails(hits).select("site_id", "email").distinct()
    probes = probes.withColumn(
        "word", _bloom_word_index("email", F.lit(size_row.words if size_row else 1))
    )
    unset_bits = _bloom_bitmask("email").bitwiseAND(F.bitwise_not(F.zeroifnull("bits")))
    return probes.join(bloom_filter, "word", "left").select(
        "site_id", "email", (unset_bits == 0).alias("maybe_known")
    )


def _bloom_word_index(value_column: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64("site_id", value_column), num_words)


def _bloom_bitmask(value_column: str) -> Column:
    digest = F.xxhash64(value_column, "site_id")
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_VALUE)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _drop_empty_emails(df: DataFrame) -> DataFrame:
    return df.filter(F.col("email") != "")
