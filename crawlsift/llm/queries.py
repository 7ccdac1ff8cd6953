"""Queries that run each operator on the full tables in a data directory and return compact per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.alignment import TokenizerPair, align_texts, count_links
from crawlsift.llm.columns import make_struct, text_or_empty
from crawlsift.llm.decontamination import find_contamination
from crawlsift.llm.divergence import audit_sources
from crawlsift.llm.frames import read_documents, read_table
from crawlsift.llm.licenses import scan_licenses
from crawlsift.llm.minhash import MinHashConfig
from crawlsift.llm.mixing import annotate_mixture
from crawlsift.llm.near_duplicates import find_near_duplicates
from crawlsift.llm.packing import split_into_pieces, assign_to_sequences
from crawlsift.llm.quality import calibrate, evaluate_quality
from crawlsift.llm.secret_scan import KINDS, scan_secrets
from crawlsift.llm.sharding import shuffle_into_shards
from crawlsift.llm.suffix_tree import fit_and_score
from crawlsift.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    tokenizer_file,
)
from crawlsift.llm.toxicity import score_toxicity, estimate_toxic_prior, train_toxicity

SHARDS = 40
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _is_held_out(n_buckets: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_buckets)
        .eqNullSafe(0)
        .alias("held_out")
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on 90% of the documents and score each text's likelihood under the tree and its root alone."""
    tree, scores = fit_and_score(read_documents(spark, data_dir), ~_is_held_out(10))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        _is_held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle into shards of equal row counts."""
    return shuffle_into_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each text as kind:start:end, with counts by kind and a digest of the pattern-based findings.

    Each span covers the full match, so an assignment extends from its keyword to the end of its value.
    """

    def to_full_match(span: Column) -> Column:
        order = F.array_position(F.lit(list(KINDS)), span.kind)
        return make_struct(
            start=span.match_start, order=order, end=span.end, kind=span.kind
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    scanned = scan_secrets(read_documents(spark, data_dir))
    return scanned.withColumn(
        "spans", F.sort_array(F.transform("spans", to_full_match))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality result, using cutoffs calibrated per language on manual labels."""
    docs = read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, calibrate(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, balancing sources, languages and topics."""
    mixture = annotate_mixture(read_documents(spark, data_dir))
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model trained on the positive labels in an 80% training split."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    model = train_toxicity(
        docs.filter(~_is_held_out(5)),
        labels.filter("toxic = 1"),
        estimate_toxic_prior(labels),
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(5), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the licence matching its full text, and all licences it contains."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "canonical_sha256",
        "text_license",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word distributions of each source pair in a language and list each one's ten most distinctive words."""
    return audit_sources(read_documents(spark, data_dir))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir),
        JsonTokenizer(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)),
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score the alignment links by corpus frequency."""
    docs = read_documents(spark, data_dir)
    tokenizers = TokenizerPair(
        JsonTokenizer(
            tokenizer_file(BYTE_VOCABULARY, tokenizer_dir), plain_specials=True
        ),
        SentencePieceTokenizer(tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)),
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return align_texts(docs, tokenizers, count_links(docs, tokenizers), keep=digest)
