"""Compute token ids and token counts using a byte-level BPE vocabulary in tiktoken's file format."""

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import tiktoken
from pyspark.sql import Column, SparkSession

from hoopworth.llm.documents import decode_utf8, make_arrow_udf, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# With SPLIT_PATTERN, a space followed by a non-whitespace character always starts a new pre-token.
_WORD_START_PATTERN = re.compile(r" (?=\S)")
_WORD_CACHE_SIZE = 2**18


class Tokenizer:
    """A BPE tokenizer whose vocabulary is read on the driver and broadcast, so executors do not need the file.

    ``path`` defaults to the standard vocabulary in the ``TOKENIZER_DIR`` directory. Null texts have
    no tokens, and special tokens are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        self._ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def ids(self, text_col: str) -> Column:
        """Return the token ids of a text column."""

        def make_encoder() -> Callable[[bytes], list[int]]:
            encode = self._encoder()
            return lambda content: encode(decode_utf8(content))

        return make_arrow_udf(make_encoder, "array<int>")(to_utf8_bytes(text_col))

    def count(self, text_col: str) -> Column:
        """Return the token count of a text column; per-word caching makes this much faster than :meth:`ids`."""

        def make_counter() -> Callable[[bytes], int]:
            encode = self._encoder()
            count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(
                lambda word: len(encode(f" {word}"))
            )

            def count_tokens(content: bytes) -> int:
                first, *rest = _WORD_START_PATTERN.split(decode_utf8(content))
                return len(encode(first)) + sum(map(count_word_tokens, rest))

            return count_tokens

        return make_arrow_udf(make_counter, "bigint")(to_utf8_bytes(text_col))

    def _encoder(self) -> Callable[[str], list[int]]:
        ranks = self._ranks.value
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
