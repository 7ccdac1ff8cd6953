"""Word-by-word encoding must produce the same token IDs as encoding the full text with the reference library."""

import json
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsift.llm import tokenizing
from crawlsift.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from crawlsift.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    split_words,
    tokenizer_file,
)
from tests.llm.corpora import generate_text

SPACES = [*"   \n\t\r", *map(chr, (0x1C, 0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000))]
FRAGMENTS = [*SPACES, *"▁'.<7é語😀", "the", "'s", "'ll", "<|endoftext|>", "<s>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)


@cache
def readers(name, plain_specials):
    """Return the tokenizer under test and the reference library's encode function."""
    path = tokenizer_file(name)
    if name == PIECE_VOCABULARY:
        return (
            SentencePieceTokenizer(path),
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode,
        )
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = plain_specials
    return (
        JsonTokenizer(path, plain_specials),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def encode_by_word(tokenizer, texts):
    words = split_words(pa.array(texts, pa.string()), tokenizer)
    ids, offsets = words.token_ids(tokenizer.encode_words(words.distinct))
    return [
        ids[offsets[start] : offsets[end]].tolist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@pytest.mark.parametrize(
    "kind",
    [(BYTE_VOCABULARY, False), (BYTE_VOCABULARY, True), ("word_bpe_49k.json", False)],
)
@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS)
def test_word_encoding_matches_full_text_encoding(kind, texts):
    tokenizer, reference_encode = readers(*kind)
    assert encode_by_word(tokenizer, texts) == list(map(reference_encode, texts))


@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS)
def test_leading_space_matches_sentencepiece_dummy_prefix(texts):
    tokenizer, reference_encode = readers(PIECE_VOCABULARY, True)
    assert encode_by_word(tokenizer, [text and f" {text}" for text in texts]) == list(
        map(reference_encode, texts)
    )


def test_cache_is_bounded_and_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 50)
    tokenizer, reference_encode = readers(BYTE_VOCABULARY, False)
    for seed in range(5):
        text = f"{generate_text(seed, 40)} {'x' * 100}"
        assert encode_by_word(tokenizer, [text]) == [reference_encode(text)]
        cached_words = tokenizer.memo["word"].to_pylist()
        assert (
            0 < len(cached_words) <= 50
            and max(map(len, cached_words)) <= tokenizing.MEMO_WORD_BYTES
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, PIECE_VOCABULARY])
def test_batch_encoding_matches_reference_for_common_characters(name):
    tokenizer, reference_encode = readers(name, True)
    code_points = [
        *range(0x21, 0x600),
        *range(0x2000, 0x2030),
        *range(0x4DF0, 0x4E80),
        *range(0x9F80, 0x9FB0),
    ]
    text = "".join(
        f" {chr(code)}a{chr(code)}7.{chr(code)}'s\n\n{chr(code)}\n'll"
        for code in code_points
    )
    assert encode_by_word(tokenizer, [tokenizer.prefix + text]) == [
        reference_encode(text)
    ]


def test_respects_merge_order_that_differs_from_token_id_order(tmp_path):
    config = json.loads(tokenizer_file(BYTE_VOCABULARY).read_bytes())
    config["model"]["merges"][:40] = config["model"]["merges"][39::-1]
    (path := tmp_path / "reordered.json").write_text(json.dumps(config))
    text = "Then the other heat is there in an internet"
    expected = tokenizers.Tokenizer.from_file(str(path)).encode(text).ids
    assert (
        encode_by_word(JsonTokenizer(path), [text])
        == [expected]
        != [readers(BYTE_VOCABULARY, False)[1](text)]
    )
