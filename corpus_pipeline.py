"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last return a subset of
the input rows with the schema unchanged, including any extra columns. Texts are never truncated, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlsift.llm.decontamination import drop_contaminated
from crawlsift.llm.frames import read_documents, read_table, stored
from crawlsift.llm.mixing import sample_mixture
from crawlsift.llm.near_duplicates import drop_near_duplicates
from crawlsift.llm.quality import calibrate, drop_low_quality
from crawlsift.llm.queries import SHARDS
from crawlsift.llm.sharding import shuffle_into_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply quality rules calibrated on ``labels``. Null and empty texts are dropped; duplicates are treated alike."""
    return drop_low_quality(docs, calibrate(docs, read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% overlap of five-word shingles).

    Documents with no words and rows with a null id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with ``benchmark`` or contain a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics.

    Null is treated as its own category. Duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a random ``shard`` and ``slot``, overwriting any existing columns with those names."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
