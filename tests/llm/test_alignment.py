"""Test token alignment against a byte-by-byte reference implementation."""

import base64
import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.llm import alignment, queries
from crawlsift.llm.alignment import (
    TokenizerPair,
    align_texts,
    count_links,
    parse_group_ids,
)
from crawlsift.llm.diagonals import Links, align_ends
from crawlsift.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from crawlsift.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    tokenizer_file,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


@pytest.fixture
def pair():
    tokenizer_a = JsonTokenizer(tokenizer_file(BYTE_VOCABULARY), plain_specials=True)
    return TokenizerPair(
        tokenizer_a, SentencePieceTokenizer(tokenizer_file(PIECE_VOCABULARY))
    )


@cache
def libraries():
    bpe = tokenizers.Tokenizer.from_file(str(tokenizer_file(BYTE_VOCABULARY)))
    bpe.encode_special_tokens = True
    ranks = map(
        bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    spm = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_VOCABULARY))
    )
    pieces = [spm.id_to_piece(token_id) for token_id in range(len(spm))]
    vocab_b = [
        (
            bytes([int(p[1:-1], 16)])
            if p.startswith("<0x")
            else p.replace("▁", " ").encode()
        )
        for p in pieces
    ]
    return (
        bpe,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        spm,
        vocab_b,
    )


def reference_alignment(text):
    """Return the alignment groups and links for a text, both as token IDs."""
    bpe, vocab_a, spm, vocab_b = libraries()
    encodings = [
        (bpe.encode(f" {text}", add_special_tokens=False).ids, vocab_a),
        (spm.encode(text or ""), vocab_b),
    ]
    if not text or any(
        b"".join(vocab[n] for n in ids) != f" {text}".encode()
        for ids, vocab in encodings
    ):
        return [], []
    byte_to_token = [
        [pos for pos, token_id in enumerate(ids) for _ in vocab[token_id]]
        for ids, vocab in encodings
    ]
    (ids_a, _), (ids_b, _) = encodings
    links = sorted(set(zip(*byte_to_token)))
    groups = []
    for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links]):
        groups += [([], [])] * (i > prev_i and j > prev_j)
        groups[-1][0].extend(ids_a[prev_i + 1 : i + 1])
        groups[-1][1].extend(ids_b[prev_j + 1 : j + 1])
    return groups, [(ids_a[i], ids_b[j]) for i, j in links]


def reference_rows(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, groups, links in aligned:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_stats = sum(counts[link] == max_counts[link[0]] for link in links), sum(
            counts[link] for link in links
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield doc_id, *token_counts, len(groups), len(
            links
        ), *link_stats, serialized_groups


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(["a", "b", "ab", "ab", "ab", "ab lane"]), max_size=90))
def test_align_ends_finds_all_overlaps(boundaries):
    boundaries = ["lane", *boundaries, "ab"]
    ends_a, ends_b = (
        [
            pos
            for pos, label in enumerate(boundaries)
            if pos and side in label.split()[0]
        ]
        for side in "ab"
    )
    lane_offsets = [pos for pos, label in enumerate(boundaries) if "lane" in label]
    starts = Links(
        *(np.searchsorted(ends, lane_offsets, "right") for ends in (ends_a, ends_b))
    )
    closing_links, inner_links = align_ends(np.array(ends_a), np.array(ends_b), starts)

    spans_a, spans_b = (
        list(enumerate(zip([0, *ends], ends))) for ends in (ends_a, ends_b)
    )
    overlaps = [
        (i, j) for i, a in spans_a for j, b in spans_b if a[0] < b[1] and b[0] < a[1]
    ]
    assert list(zip(*closing_links)) == [
        (i, j) for i, j in overlaps if ends_a[i] == ends_b[j]
    ]
    assert sorted([*zip(*closing_links), *zip(*inner_links)]) == overlaps


def test_group_with_unchanged_index_offset_is_not_skipped():
    ends_a, ends_b = (
        np.array(list(accumulate([2] * 70 + lengths + [2] * 70)))
        for lengths in ([1, 3], [3, 1])
    )
    closing_links, inner_links = align_ends(
        ends_a, ends_b, Links(np.array([0]), np.array([0]))
    )
    assert len(closing_links.a) == 141 and list(zip(*inner_links)) == [
        (70, 70),
        (71, 70),
    ]


@pytest.mark.parametrize("common_pairs", [10**6, 300, 0])
def test_edge_cases_match_reference_for_any_broadcast_limit(
    spark, pair, monkeypatch, common_pairs
):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    monkeypatch.setattr(alignment, "PENDING_PAIRS", common_pairs)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", common_pairs + 1)
    blob = base64.b64encode(random.Random(0).randbytes(3000)).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ is lost",
        "<|endoftext|> <s> <0x41>",
        "  two  spaces ",
        " ",
        blob,
        generate_text(1, 9000, 400),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "another text"),
        *[(40, "the same row")] * 3,
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("groups", "pair", "n_a")}
    )
    aligned_df = align_texts(docs, pair, count_links(docs, pair))
    assert Counter(map(tuple, aligned_df.collect())) == Counter(reference_rows(rows))


def test_sample_data_matches_reference(spark, sample_dir):
    rows = reference_rows(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ]
    )
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in rows
    ]
    assert sorted(
        map(tuple, queries.tokenizer_alignments(spark, sample_dir).collect())
    ) == sorted(expected)


def test_groups_parse_to_token_ids_and_unseen_pairs_count_as_zero(spark, pair):
    empty_counts_df = count_links(create_documents_df(spark, []), pair)
    assert (
        empty_counts_df.isEmpty()
        and align_texts(create_documents_df(spark, []), pair, empty_counts_df).isEmpty()
    )
    docs = create_documents_df(spark, [(1, "Unbelievably naïve 語"), (2, None)])
    first, second = sorted(
        align_texts(
            docs, pair, empty_counts_df, parse_group_ids().alias("ids")
        ).collect()
    )
    assert (
        list(map(tuple, first.ids)) == reference_alignment("Unbelievably naïve 語")[0]
        and second.ids == []
    )
    assert first.n_links > first.n_best == first.count_sum == 0
