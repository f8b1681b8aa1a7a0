"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.columns import (
    make_batch_udf,
    make_elementwise_udf,
    sanitize_text,
    with_struct_fields,
)

# Pre-tokenization pattern for GPT-2 family vocabularies. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a match ends regardless of context, so splitting there never changes the tokens.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[ \n])|(?<=[\p{L}\p{N}])(?=\p{P})")
CHUNK_CHARS = 16_384
# Pre-tokenize longer chunks in Python: tiktoken's regex stack overflows on long whitespace runs.
MATCHER_CHARS = 262_144


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary. Only the driver reads the rank file.

    Long texts are encoded in chunks of about `chunk_chars`, which does not affect the token ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, chunk_chars: int = CHUNK_CHARS
    ):
        ranks = read_ranks(rank_file)
        self._chunk_chars = chunk_chars
        # Broadcast the encoders so they are built once per Python worker instead of once per task.
        self._splitting, self._unsplitting = (
            spark.sparkContext.broadcast(
                tiktoken.Encoding(
                    "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
            )
            for pattern in (SPLIT_PATTERN, "(?s).+")
        )

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `token_ids` for each row's full text. Null or empty text produces an empty array.

        There are no special tokens: `<|endoftext|>` is encoded as ordinary text.
        """
        encode_udf = make_elementwise_udf(self._encode_text, "array<int>")
        return documents.withColumn("token_ids", encode_udf(sanitize_text(text_col)))

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Add `decoded`, the raw bytes for each row's token ids. A null array produces empty bytes.

        A sequence truncated mid-character produces invalid UTF-8. Unknown ids raise an error.
        """
        return df.withColumn(
            "decoded", make_batch_udf(self._decode_lists, "binary")(token_ids_col)
        )

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single UDF, using one Python worker per task instead of two."""

        def encode_and_decode(text: str) -> tuple[np.ndarray, bytes]:
            ids = self._encode_text(text)
            return ids, self._splitting.value.decode_bytes(ids.tolist())

        round_trip_udf = make_elementwise_udf(
            encode_and_decode, "token_ids array<int>, decoded binary"
        )
        return with_struct_fields(documents, round_trip_udf(sanitize_text(text_col)))

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        # Convert via NumPy to avoid creating an Arrow scalar for every token id.
        ids = (
            row.values.to_numpy().tolist() if row.is_valid else [] for row in id_lists
        )
        return pa.array(map(self._splitting.value.decode_bytes, ids), pa.binary())

    def _encode_text(self, text: str) -> np.ndarray:
        chunks = split_at_safe_boundaries(text, self._chunk_chars)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= MATCHER_CHARS:
            return self._splitting.value.encode_ordinary(chunk)
        encode = self._unsplitting.value.encode_ordinary
        return [
            rank
            for match in regex.finditer(SPLIT_PATTERN, chunk)
            for rank in encode(match[0])
        ]


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
