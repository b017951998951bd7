"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path
from string import ascii_letters

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sparkmon.llm.tasks import cache_per_worker

ID_BYTES = 4
_MEMO_BYTES, _BYTES_PER_ENTRY = 88 << 20, 130
_WORD_BATCH_SIZE = 512
_WHITESPACE_PROBE = " a  b\tc\n\nd\x0be\x0cf.\r\ng "
_SEPARATOR = b" ^ "
_PUNCTUATION = ".,"


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs to the table storage format: little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes UTF-8 text without adding special tokens. Invalid bytes are replaced with U+FFFD.

    If the tokenizer splits on whitespace and discards it, a word's token IDs do not depend on context.
    In that case each word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = "".join(self._split(_WHITESPACE_PROBE)) == "".join(
            _WHITESPACE_PROBE.split()
        )
        normalizer = self._tokenizer.normalizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._folds = (
            normalizer is not None
            and self._split(normalizer.normalize_str("Ab., cD."))
            == ["ab", ".,", "cd", "."]
            and all(
                token.content.strip(ascii_letters + _PUNCTUATION)
                for token in added_tokens
            )
        )
        self._separator_ids = self._ids(_SEPARATOR)
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def _split(self, text: str) -> list[str]:
        splitter = self._tokenizer.pre_tokenizer
        return (
            [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode the words in one call and split on a separator ID, or one by one if the separator is ambiguous."""
        ids = self._ids(_SEPARATOR.join([*words, b""]))
        if len(self._separator_ids) != 1 or ids.count(*self._separator_ids) != len(
            words
        ):
            return [serialize_token_ids(self._ids(word)) for word in words]
        serialized = serialize_token_ids(ids)
        encoded = []
        start = 0
        for _ in words:
            end = ids.index(self._separator_ids[0], start)
            encoded.append(serialized[start * ID_BYTES : end * ID_BYTES])
            start = end + 1
        return encoded

    def _forget_newest(self) -> None:
        """Shrink the cache to 75% of its limit by evicting the newest words, which tend to be the rarest."""
        while self._memo_bytes > _MEMO_BYTES * 3 // 4:
            word, ids = self._memo.popitem()
            self._memo_bytes -= _BYTES_PER_ENTRY + len(word) + len(ids)

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token IDs from the cache, encoding and caching any misses."""
        if self._memo_bytes > _MEMO_BYTES:
            self._forget_newest()
        results = list(map(self._memo.get, words))
        for miss_indexes in batched(
            (index for index, ids in enumerate(results) if ids is None),
            _WORD_BATCH_SIZE,
        ):
            new_words = [words[index] for index in miss_indexes]
            encoded = self._encode_words(new_words)
            for index, word, ids in zip(miss_indexes, new_words, encoded):
                results[index] = self._memo[word] = ids
            self._memo_bytes += (
                len(new_words) * _BYTES_PER_ENTRY
                + sum(map(len, new_words))
                + sum(map(len, encoded))
            )
        return results

    def encode(self, text: bytes) -> bytes:
        return (
            b"".join(self._remembered(text.split()))
            if self._by_word
            else serialize_token_ids(self._ids(text))
        )

    def _ids_of(self, words: pa.Array, fold: bool) -> pa.Array:
        """Return each word's token IDs. ``fold`` looks up "Word." as "word" and ".", for tokenizers that do the same."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        if not fold:
            return pa.array(
                self._remembered(distinct_words.view(pa.binary()).to_pylist()),
                pa.binary(),
            ).take(dict_encoded.indices)
        stems = pc.ascii_rtrim(distinct_words, _PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(stems)
        stem_ids = self._ids_of(
            pc.if_else(is_alpha, pc.ascii_lower(stems), distinct_words), fold=False
        )
        suffix_ids = self._ids_of(
            pc.if_else(is_alpha, pc.ascii_ltrim(distinct_words, ascii_letters), ""),
            fold=False,
        )
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"").take(
            dict_encoded.indices
        )

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Encode each value of a binary array like :meth:`encode`, looking up each distinct word only once."""
        if not self._by_word:
            return list(map(self.encode, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        ids = pa.ListArray.from_arrays(
            words.offsets, self._ids_of(words.values, self._folds)
        )
        return pc.binary_join(ids, b"").to_pylist()


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Encoder]:
    """Read a local vocabulary file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``, and send it to the tasks."""
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return cache_per_worker(spark, partial(Encoder, path.read_text(encoding="utf-8")))
