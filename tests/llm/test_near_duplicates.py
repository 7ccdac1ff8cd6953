import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.llm import frames, minhash, near_duplicates
from crawlsift.llm.arrays import hash_words
from crawlsift.llm.components import connected_components
from crawlsift.llm.minhash import MinHashConfig
from crawlsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from crawlsift.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
)


def get_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_groups(texts, shingle_size):
    shingles = {key: get_shingles(text, shingle_size) for key, text in texts.items()}

    def meets_jaccard_threshold(left, right):
        passes_size_filter = left and 100 * min(len(left), len(right)) >= 80 * max(
            len(left), len(right)
        )
        return passes_size_filter and 100 * len(left & right) >= 80 * len(left | right)

    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return {
        key: (key, len(shingles[key]), root, key == root) for key, root in roots.items()
    }


def make_near_duplicate(text, num_edits, rng):
    """Create a near-duplicate of a text by replacing randomly chosen words."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", min_size=1, max_size=20), unique=True))
def test_word_hashes_are_distinct_and_position_independent(words):
    hashes = hash_words(
        pa.array(["padding", *words, *words], pa.string()).slice(1)
    ).tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb \n", max_size=24), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, shingle_size):
    _, sizes = minhash.build_shingle_sets(pa.array(texts), shingle_size)
    assert sizes.tolist() == [len(get_shingles(text, shingle_size)) for text in texts]


def test_signature_agreement_matches_independent_hash_functions():
    texts = [generate_text(seed, 100, vocabulary=10**7).split() for seed in range(400)]
    batches = [
        pa.array([" ".join(words[offset : offset + 90]) for words in texts])
        for offset in (0, 10)
    ]
    left, right = (
        minhash.compute_sketches(batch, MinHashConfig(shingle_words=1))
        for batch in batches
    )
    agreements = minhash.agreement(left["signature"], right["signature"]).to_numpy()
    assert agreements.mean() == pytest.approx(0.8 * 252, rel=0.01)
    assert agreements.var() == pytest.approx(0.8 * 0.2 * 252, rel=0.3)
    band_matches = (
        left["bands"].flatten().to_numpy() == right["bands"].flatten().to_numpy()
    )
    assert band_matches.mean() == pytest.approx(0.8**6, rel=0.06)


def test_intersection_sizes_are_exact_and_spanning_edges_preserve_components():
    rng = random.Random(1)
    left, right = (
        [rng.sample(range(2000), rng.randrange(200)) for _ in range(40)]
        for _ in range(2)
    )
    sizes = minhash.compute_intersection_sizes(pa.array(left), pa.array(right))
    assert sizes.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]
    assert minhash.compute_intersection_sizes(
        pa.array(left), pa.array(right)[:0]
    ).shape == (40, 0)

    labels = np.array(rng.sample(range(80), 80))
    spanning_edges = list(
        zip(*minhash.find_spanning_edges(sizes > 18, labels[:40], labels[40:]))
    )
    edges = [
        (labels[row], labels[40 + column])
        for row, column in zip(*np.nonzero(sizes > 18))
    ]
    assert find_component_roots(labels, spanning_edges) == find_component_roots(
        labels, edges
    ) and len(spanning_edges) < len(edges)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        f"{long_text} tail",
        *[generate_text("copied", 30)] * 50,
    ]
    # Clusters near the similarity threshold, a chain with dissimilar ends, boilerplate, and a pair at exactly 0.8.
    texts += [
        make_near_duplicate(generate_text("loose", 100), rng.randrange(4, 12), rng)
        for _ in range(120)
    ]
    texts += [
        make_near_duplicate(generate_text("loose", 100), 1, rng) for _ in range(60)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(5, 80))}" for seed in range(60)
    ]
    texts += ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    rng.shuffle(texts)
    docs = create_documents_df(spark, enumerate(texts)).withColumns(
        {"node": F.lit("x"), "kept": F.lit("x")}
    )
    actual = collect_by_id(
        find_near_duplicates(docs, MinHashConfig(shingle_words=2), block_weight=40_000)
    )
    assert {key: tuple(row) for key, row in actual.items()} == brute_force_groups(
        dict(enumerate(texts)), 2
    )


@pytest.fixture
def compared(monkeypatch):
    """Count the shingle ``sets`` sent to exact comparison and the ``pairs`` of sets compared."""
    totals = Counter()
    original_compare_blocks = near_duplicates._compare_blocks

    def spy_compare_blocks(assignments_df, *args):
        counts = Counter((row.block, row.host) for row in assignments_df.collect())
        totals.update(
            sets=counts.total(),
            pairs=sum(n * counts[b, a] for (a, b), n in counts.items() if a <= b),
        )
        return original_compare_blocks(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare_blocks", spy_compare_blocks)
    return totals


def test_comparisons_scale_linearly_for_chain_of_overlapping_chunks(spark, compared):
    words = generate_text("chain", 80_000, vocabulary=10**7).split()
    costs = []
    for num_docs in (1000, 4000):
        compared.clear()
        docs = create_documents_df(
            spark,
            [(i, " ".join(words[15 * i : 15 * i + 100])) for i in range(num_docs)],
        )
        assert (
            find_near_duplicates(
                docs, MinHashConfig(shingle_words=2), block_weight=50_000
            )
            .filter("kept")
            .count()
            == num_docs
        )
        costs.append(compared.copy())
    assert (
        4000 < costs[1]["sets"] < 4.4 * costs[0]["sets"] and costs[1]["sets"] < 5 * 4000
    )
    assert costs[1]["pairs"] < 4.4 * costs[0]["pairs"]


def test_templated_pages_are_compared_only_when_they_share_rare_shingles(
    spark, compared
):
    # Synthetic, mostly templated pages. Each body overlaps two others, but no pair reaches the similarity threshold.
    template = generate_text("template", 100)
    words = generate_text("body", 20_000, vocabulary=10**7).split()
    texts = {
        i: f"{template} {' '.join(words[20 * i : 20 * i + 40])}" for i in range(600)
    }
    actual = collect_by_id(
        find_near_duplicates(
            create_documents_df(spark, texts.items()),
            MinHashConfig(shingle_words=2),
            block_weight=20_000,
        )
    )
    assert {key: tuple(row) for key, row in actual.items()} == brute_force_groups(
        texts, 2
    )
    assert compared["sets"] < 3 * len(texts)


@pytest.mark.parametrize("percent", [50, 80])
def test_all_similar_pairs_share_a_rare_shingle_bucket(spark, percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(i % 5, 14 + i % 5), rng.randrange(1, 15)))
        for i in range(200)
    ]
    rows = [
        (node, node, len(shingles), list(shingles))
        for node, shingles in enumerate(sets)
    ]
    df = frames.stored(
        spark.createDataFrame(
            rows, "node long, root long, size long, shingles array<long>"
        )
    )
    buckets = [set() for _ in sets]
    for row in near_duplicates._bucket_by_rare_shingles(
        df.drop("shingles"), df.drop("root"), percent
    ).collect():
        buckets[row.node].add(row.bucket)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [(1, text), (None, text), (None, text), (4, None), (5, ""), (6, "other")]
    docs = create_documents_df(
        spark,
        [
            *expected,
            (1, text),
            (2, text),
            (3, f"{text} more"),
            (4, None),
            (7, "a"),
            (7, "b"),
        ],
    )
    deduplicated = drop_near_duplicates(
        docs.withColumn("text_hash", F.lit("x"))
    ).collect()
    assert Counter(row[:2] for row in deduplicated if row.doc_id != 7) == Counter(
        expected
    )
    assert len(deduplicated) == len(expected) + 1 and {
        row.text_hash for row in deduplicated
    } == {"x"}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = collect_by_id(near_duplicate_groups(spark, sample_dir))
    assert {key: tuple(row) for key, row in actual.items()} == brute_force_groups(
        texts, 2
    )


def test_default_deduplication_of_sample_data_matches_brute_force(spark, sample_dir):
    groups = brute_force_groups(
        {
            row["doc_id"]: row["text"]
            for row in read_sample_rows(sample_dir, "documents")
        },
        5,
    )
    deduplicated = collect_by_id(
        drop_near_duplicates(frames.read_documents(spark, sample_dir))
    )
    assert (
        deduplicated.keys()
        == {key for key, _, _, is_kept in groups.values() if is_kept}
        != groups.keys()
    )


@pytest.mark.parametrize("one_task_bytes", [frames.ONE_TASK_BYTES, -1])
def test_connected_components_of_chains_and_stars_single_task_and_distributed(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(frames, "ONE_TASK_BYTES", one_task_bytes)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (99, 50),
        (7, 7),
        (200, 200),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
