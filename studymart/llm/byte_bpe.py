"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from studymart.llm.arrays import sizes_to_offsets
from studymart.llm.batches import (
    Kernel,
    to_list_array,
    apply_text_kernel,
    with_struct_fields,
)

Ranks = Mapping[bytes, int]

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Every task gets a copy of the ranks. The largest public vocabularies take about 4 MB.
MAX_RANK_FILE_BYTES = 64 * 2**20
CHUNK_CHARACTERS = 16_384

# Pre-tokenization pattern for these vocabularies; tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters that end a pre-token regardless of wider context: the last one before whitespace,
# a letter or digit before punctuation, and a letter before a digit (as in hex dumps).
_BEFORE_SAFE_CUT = re.compile(
    r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~。，、])|[A-Za-z](?=[0-9])"
)


def load_ranks(name: str = DEFAULT_RANK_FILE, folder: str | None = None) -> Ranks:
    """Load a rank file from `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the rank file, or set TOKENIZER_DIR")
    path = Path(folder, name)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def safe_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split text at the first safe token boundary after every `chunk_size` characters."""
    start = 0
    while boundary := _BEFORE_SAFE_CUT.search(text, start + chunk_size - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class Codec:
    """Per-task BPE encoder and decoder. Special tokens are treated as ordinary text."""

    def __init__(self, ranks: Ranks, chunk_characters: int = CHUNK_CHARACTERS):
        self._ranks = ranks
        self._chunk_characters = chunk_characters
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode text in chunks, producing the same token ids as encoding it whole."""
        chunks = safe_chunks(text, self._chunk_characters)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode token ids to raw bytes, or return None if any id is out of vocabulary."""
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_characters:
            return self._splitting.encode_ordinary(chunk)
        # A very long run with no safe boundary overflows the stack in tiktoken's regex engine.
        matches = regex.findall(SPLIT_PATTERN, chunk)
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        return [
            token for match in matches for token in self._unsplit.encode_ordinary(match)
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(docs: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Tokenize each full text into `token_ids`, replacing any existing column with that name.

    Null and empty texts yield empty arrays. Long texts are chunked without changing the result.
    Rows are encoded independently, including duplicates. Empty input produces empty output.
    """

    def make_kernel() -> Kernel:
        codec = Codec(ranks)
        return lambda texts: [
            _id_lists([codec.encode(doc) for doc in texts.to_pylist()])
        ]

    return with_struct_fields(
        docs, apply_text_kernel(make_kernel, "token_ids array<int>", text_col)
    )


def round_trip(text: Column | str, ranks: Ranks) -> Column:
    """Encode text and decode the resulting ids, using one copy of the vocabulary per task.

    Returns a struct of `token_ids`, the same ids `packed` as little-endian unsigned 32-bit
    integers (the format training jobs read), and the `decoded` bytes.
    """

    def make_kernel() -> Kernel:
        codec = Codec(ranks)

        def encode_and_decode(texts: pa.Array) -> tuple:
            encoded = [codec.encode(doc) for doc in texts.to_pylist()]
            packed = [ids.astype("<u4").tobytes() for ids in encoded]
            return (
                _id_lists(encoded),
                packed,
                [codec.decode(ids.tolist()) for ids in encoded],
            )

        return encode_and_decode

    return apply_text_kernel(
        make_kernel, "token_ids array<int>, packed binary, decoded binary", text
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to raw bytes.

    The result is binary because a token sequence may start or end mid-character. An empty array
    yields empty bytes. A null array, or one containing a null or unknown id, yields null.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for batch in batches:
            texts = [
                (
                    codec.decode(ids.values.to_numpy().tolist())
                    if ids.is_valid and not ids.values.null_count
                    else None
                )
                for ids in batch
            ]
            yield pa.array(texts, pa.binary())

    return arrow_udf(decode_batches, "binary")(token_ids)


def _id_lists(encoded: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        sizes_to_offsets([len(ids) for ids in encoded]), np.concatenate(encoded)
    )
