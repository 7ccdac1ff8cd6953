"""Run pretrained tokenizers inside Spark tasks, using a word-level cache to reduce encoding cost.

These tokenizers never produce a token that spans the single space between two words, so texts can be split there. Most
words repeat, so each is encoded once and cached. Cache misses that match ``ORDINARY_WORD`` are concatenated and encoded
in bulk. The token ids are identical to those from encoding the whole text. If a tokenizer's configuration does not
guarantee this, texts are encoded without splitting.
"""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.llm.arrays import (
    get_bytes_and_offsets,
    split_buffer,
    sizes_to_offsets,
    lookup_indices,
)

TOKEN_ID = np.dtype("<u4")
# Per-worker cache limits: entry count and word length. On overflow, words outside the current batch are evicted.
MEMO_WORDS, MEMO_WORD_BYTES = 600_000, 48
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Do not split at a space if the next byte could start Unicode whitespace or a special token.
_MAY_FOLLOW_SPLIT = ~np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAY_PRECEDE_SPLIT = ~np.isin(np.arange(256), [ord(" "), SPACE_MARK.encode()[-1]])
# An ordinary word is a space followed by characters whose class is stable across Unicode versions: ASCII except "<",
# Latin, Greek, Cyrillic, punctuation, and the original CJK unified ideographs. It may span line or paragraph breaks.
_COMMON_CHARS_PATTERN = r"[!-;=-~\x{A1}-\x{4FF}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]+"
ORDINARY_WORD = rf"^ {_COMMON_CHARS_PATTERN}(\n\n?{_COMMON_CHARS_PATTERN})*$"
ORDINARY_WORD_BYTES = 256
# Pre-tokenization pattern that a byte-level tokenizer applies to ordinary words before BPE merges.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"
WORDS_PER_LINE = 64


def encodable_text(prefix: str) -> Column:
    """Prepend ``prefix`` to the ``text`` column and replace invalid UTF-8. Null or empty text yields an empty string."""
    return (
        F.when(F.col("text") != "", F.concat(F.lit(prefix), F.make_valid_utf8("text")))
        .otherwise("")
        .alias("text")
    )


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Words(NamedTuple):
    """Dictionary-encoded words: ``distinct`` values, ``codes`` in text order, and each text's ``bounds`` in the codes."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def token_ids(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand the ``encoded`` distinct words into flat token ids for all words, plus per-word offsets."""
        return _unpack_token_ids(encoded.take(self.codes))


class Tokenizer(ABC):
    """Base tokenizer that reads its file once on the driver. Broadcast it so each worker's cache persists across tasks."""

    # Prefix the library adds to every text. Inputs must already include it, so the first word needs no special handling.
    prefix = ""

    def __init__(self, path: str | Path):
        self.model = Path(path).read_bytes()
        self.memo = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.large_binary()))
        )

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text without adding special tokens."""

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def stops_at_spaces(self) -> bool:
        """Whether a word, including its leading space, is tokenized independently of the surrounding words."""

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(
            pc.binary_length(self.spellings).to_numpy().astype(np.int32).take(ids),
            dtype=np.int32,
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache, returning each word's ids as the bytes of a ``TOKEN_ID`` array."""
        # The cache is much larger than the input, so build the hash table on the input and probe it with the cache.
        word_indices = lookup_indices(self.memo["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_ordinary = self._are_ordinary(words.take(misses))
        cache = self.memo
        for indices, encode in (
            (misses[is_ordinary], self._encode_joined),
            (misses[~is_ordinary], self._encode_singly),
        ):
            cache_indices[indices], new_words = len(cache) + np.arange(
                len(indices)
            ), words.take(indices)
            cache = pa.concat_batches(
                [cache, pa.record_batch({"word": new_words, "ids": encode(new_words)})]
            )
        retained = cache.take(cache_indices) if len(cache) > MEMO_WORDS else cache
        self.memo = retained.filter(
            pc.less_equal(pc.binary_length(retained["word"]), MEMO_WORD_BYTES)
        )
        return cache["ids"].take(cache_indices)

    def spells(self, encoded: pa.Array, words: pa.Array) -> np.ndarray:
        """Return whether each encoded word decodes back to exactly its original bytes."""
        ids, word_offsets = _unpack_token_ids(encoded)
        data, token_offsets = get_bytes_and_offsets(self.spellings.take(ids))
        return pc.equal(
            split_buffer(data, token_offsets[word_offsets]), words
        ).to_numpy(zero_copy_only=False)

    def _are_ordinary(self, words: pa.Array) -> np.ndarray:
        matches_pattern = np.array(
            pc.match_substring_regex(words.view(pa.large_string()), ORDINARY_WORD)
        )
        return (
            matches_pattern
            & (pc.binary_length(words).to_numpy() <= ORDINARY_WORD_BYTES)
            & self.stops_at_spaces
        )

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        encoded = self.encode(words.view(pa.large_string()).to_pylist())
        return split_buffer(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID),
            sizes_to_offsets(list(map(len, encoded))),
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk and split the ids by byte offset. Fall back to per-word encoding if offsets misalign."""
        data, word_offsets = get_bytes_and_offsets(words)
        lines = split_buffer(
            data, np.append(word_offsets[:-1:WORDS_PER_LINE], word_offsets[-1])
        ).view(pa.large_string())
        ids = self._encode_ordinary(lines.to_pylist())
        token_offsets = np.append(0, self.token_ends(ids))
        split_indices = np.searchsorted(token_offsets, word_offsets, "right") - 1
        is_aligned = (
            token_offsets[-1] == word_offsets[-1]
            and (token_offsets[split_indices] == word_offsets).all()
        )
        return (
            split_buffer(ids, split_indices)
            if is_aligned
            else self._encode_singly(words)
        )

    def _encode_ordinary(self, lines: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(self.encode(lines)), TOKEN_ID)


class JsonTokenizer(Tokenizer):
    """Tokenizer backed by a ``tokenizers`` JSON file. ``plain_specials`` encodes special token strings as plain text."""

    def __init__(self, path: str | Path, plain_specials: bool = False):
        super().__init__(path)
        self.plain_specials = plain_specials

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable the library's parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_ordinary(self, lines: list[str]) -> np.ndarray:
        if self._by_rank is None:
            return super()._encode_ordinary(lines)
        return self._by_rank.encode_to_numpy("".join(lines))

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding | None:
        """An equivalent, faster ``tiktoken`` encoding, or None if the model is incompatible.

        ``tiktoken`` merges any adjacent pair that forms a token, lowest id first. This matches the BPE merge list if
        ids increase in merge order and every token's own characters merge back into that token.
        """
        model = json.loads(self.model)["model"]
        vocabulary = self._library.get_vocab(with_added_tokens=False)
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            return None
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        byte_tokens = [token for token in vocabulary if len(token) == 1]
        is_in_merge_order = all(
            vocabulary[earlier] < vocabulary[later]
            for earlier, later in pairwise(merged_tokens)
        )
        is_reachable = all(
            len(tokens) == 1
            for tokens in map(self._library.model.tokenize, merged_tokens)
        )
        if not (len(byte_tokens) == 256 and is_in_merge_order and is_reachable):
            return None
        id_to_bytes = self.spellings.to_pylist()
        ranks = {
            id_to_bytes[token_id]: token_id
            for token_id in map(vocabulary.get, byte_tokens + merged_tokens)
        }
        return tiktoken.Encoding(
            "ordinary words",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def spellings(self) -> pa.Array:
        # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        tokens = (
            self._library.id_to_token(token_id) or ""
            for token_id in range(self._library.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(codepoint_to_byte).encode("latin-1", "ignore")
                for token in tokens
            ],
            pa.large_binary(),
        )

    @cached_property
    def stops_at_spaces(self) -> bool:
        config = json.loads(self.model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
                config["normalizer"],
            )
            == ("ByteLevel", True, None)
            and all(
                token["content"].startswith("<") for token in config["added_tokens"]
            )
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in config["added_tokens"]
            )
        )


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer backed by a SentencePiece model."""

    prefix = " "

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return (
            self._library.encode(
                [text.removeprefix(self.prefix) for text in texts], num_threads=1
            )
            if texts
            else []
        )

    @cached_property
    def spellings(self) -> pa.Array:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            is_byte = self._library.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )

        return pa.array(
            map(get_token_bytes, range(len(self._library))), pa.large_binary()
        )

    @cached_property
    def stops_at_spaces(self) -> bool:
        id_to_bytes, [probe_ids] = self.spellings.to_pylist(), self.encode([" a  b "])
        preserves_spaces = (
            b"".join(id_to_bytes[token_id] for token_id in probe_ids) == b" a  b "
        )
        return preserves_spaces and not any(
            b" " in token_bytes.lstrip(b" ") for token_bytes in id_to_bytes
        )


def split_words(texts: pa.Array, *encoders: Tokenizer) -> Words:
    """Split texts before spaces that are guaranteed token boundaries for all ``encoders``. Empty texts yield no words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if all(encoder.stops_at_spaces for encoder in encoders):
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        is_boundary[spaces] = (
            _MAY_PRECEDE_SPLIT[data[spaces - 1]] & _MAY_FOLLOW_SPLIT[data[spaces + 1]]
        )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = split_buffer(data, word_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _unpack_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(encoded)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
