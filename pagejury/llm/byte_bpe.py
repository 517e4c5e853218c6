"""Byte-level BPE encoding and decoding using a published merge rank table."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.llm.arrays import chunk_by_size
from pagejury.llm.frames import utf8_bytes, with_struct_fields
from pagejury.llm.merge_tree import BpeMerger

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 1 << 20
PIECE_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. ``ranks`` maps tokens to ids; lower ids are merged first."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load one base64 token and its rank per line. Executors need no access to the file."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize ``text_col``, adding ``token_ids`` and ``n_tokens`` columns.

        Each row is encoded without truncation or special tokens. Null or empty text yields no
        tokens, and invalid UTF-8 is replaced with U+FFFD. Ties merge the leftmost pair first.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _Encoder(self).encode_all(batches)

        ids = F.arrow_udf(encode_batches, "array<int>")(utf8_bytes(text_col))
        return docs.withColumn("token_ids", ids).withColumn("n_tokens", _token_count())

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a binary ``decoded`` column; null if the list is null or has a null or unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Decoder(self).decode, batches)

        return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(ids_col))

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single Python UDF."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(self)
            for ids in _Encoder(self).encode_all(batches):
                decoded = decoder.decode(ids)
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

        result = F.arrow_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
            utf8_bytes(text_col)
        )
        return with_struct_fields(docs, result).withColumn("n_tokens", _token_count())


class _Encoder:
    """Per-task encoder that caches encoded pieces to avoid repeating BPE merges."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._split = regex.compile(tokenizer.pattern).findall
        self._merger = BpeMerger(tokenizer.ranks)
        # A piece in the vocabulary maps directly to its id, even if merges would not produce it.
        self._tokens = {
            token.decode(errors="surrogateescape"): np.int32(rank).tobytes()
            for token, rank in tokenizer.ranks.items()
        }
        self._known = dict(self._tokens)

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for batch in batches:
            for texts in chunk_by_size(
                (text.as_py() for text in batch), len, BLOCK_BYTES
            ):
                yield self._encode(texts)

    def _encode(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._known) > len(self._tokens) + PIECE_CACHE_SIZE:
            self._known = dict(self._tokens)
        pieces = [
            self._split(text.decode(errors="replace"), concurrent=False)
            for text in texts
        ]
        cache_misses = set().union(*pieces).difference(self._known)
        for piece, ids in self._merger.merge_all(map(str.encode, cache_misses)):
            self._known[piece.decode()] = ids
        packed = [
            b"".join(map(self._known.__getitem__, doc_pieces)) for doc_pieces in pieces
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        )


class _Decoder:
    def __init__(self, tokenizer: ByteBpe) -> None:
        id_to_token = {rank: token for token, rank in tokenizer.ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def _token_count() -> Column:
    return F.size("token_ids").cast("bigint")
