import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from crawlsift.llm.queries import shard_manifest
from crawlsift.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_sample_rows,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    expected = {
        shard: list(range(len(rows[shard::num_shards])))
        for shard in range(min(num_shards, len(rows)))
    }
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == expected


def assert_chi_square_fit(statistic, degrees_of_freedom):
    assert abs(statistic - degrees_of_freedom) < 5 * math.sqrt(2 * degrees_of_freedom)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_samples, *params):
        sample_col = hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )
        return np.array(
            [row[0] for row in spark.range(num_samples).select(sample_col).collect()]
        )

    observed = Counter(draw_samples(20_000, 12, 9, 8).tolist())
    expected = {
        k: 20_000 * math.comb(9, k) * math.comb(8, 12 - k) / math.comb(17, 12)
        for k in range(4, 10)
    }
    assert observed.keys() == expected.keys()
    assert_chi_square_fit(
        sum((observed[k] - mean) ** 2 / mean for k, mean in expected.items()), 5
    )

    large_population_samples = draw_samples(60, 10**7, 3 * 10**10, 10**10)
    assert_chi_square_fit(
        (((large_population_samples - 7.5e6) ** 2) / (10**7 * 0.75 * 0.25)).sum(), 60
    )


def test_communication_matrix_has_exact_marginals_and_independent_cells(spark):
    block_sizes = np.array([50 + block % 90 for block in range(300)])
    blocks_df = spark.createDataFrame(
        list(enumerate(block_sizes.tolist())), "block long, n_rows long"
    )
    matrix = np.zeros((300, 7), int)
    for cell in communication_matrix(blocks_df, 7).collect():
        matrix[cell.block, cell.shard] = cell.n_rows
    assert (matrix.sum(axis=1) == block_sizes).all() and np.ptp(matrix.sum(axis=0)) <= 1
    expected = np.outer(block_sizes, matrix.sum(axis=0)) / block_sizes.sum()
    assert_chi_square_fit(((matrix - expected) ** 2 / expected).sum(), 299 * 6)


def test_written_shards_are_uncorrelated_with_input_order(spark, tmp_path):
    write_shards(
        spark.range(6001, numPartitions=5), f"{tmp_path}/shards", shards=4, seed=3
    )
    rows = spark.read.parquet(f"{tmp_path}/shards").orderBy("id").collect()
    assert [row.id for row in rows] == list(range(6001))
    assert_balanced_and_contiguous(rows, 4)
    cell_counts = Counter((row.id // 601, row.shard, row.slot // 301) for row in rows)
    assert_chi_square_fit(
        sum((count - 30) ** 2 / 30 for count in cell_counts.values()), 9 * 19
    )
    assert (
        abs(
            sum(row.shard == next_row.shard for row, next_row in zip(rows, rows[1:]))
            - 1500
        )
        < 170
    )


def test_preserves_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "long " * 200_000), *[(7, "same")] * 3]
    shuffled_df = shuffle_into_shards(
        create_documents_df(spark, rows).withColumns(
            {"Shard": F.lit("x"), "key": F.lit(1)}
        ),
        16,
    )
    assert shuffled_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "key",
        "shard",
        "slot",
    ]
    shuffled_rows = shuffled_df.collect()
    assert Counter(row[:2] for row in shuffled_rows) == Counter(rows)
    assert_balanced_and_contiguous(shuffled_rows, 16)


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 3).collect() == []


def test_sample_manifest_matches_source_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    manifest = collect_by_id(shard_manifest(spark, sample_dir))
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in manifest.items()} == expected
    assert_balanced_and_contiguous(list(manifest.values()), 40)
