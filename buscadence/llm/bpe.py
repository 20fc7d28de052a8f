"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import pre_tokenizers

from buscadence.llm.arrays import chunk_slices, offsets
from buscadence.llm.documents import unique_column_name, utf8_bytes

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
_PRETOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern for ASCII text, where the standard library's re module is faster.
_ASCII_PRETOKEN_PATTERN = re.compile(
    r"""'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+""",
    re.ASCII,
)
_CACHED_PIECES = 600_000
_LONGEST_CACHED_PIECE = 40
_TEXT_BYTES_AT_ONCE = 1 << 20
_DOCUMENTS_DECODED_AT_ONCE = 256
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, (left, right, merged) id triples by merge rank, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE ``tokenizer.json``, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            tokens=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            byte_ids=[token_to_id[char] for char in alphabet],
            special_ids=special_ids,
        )

    def spellings(self) -> pa.Array:
        """Return the token bytes indexed by id, with a trailing empty entry used for unknown ids."""
        return pa.array([*self.tokens, b""], pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without a shuffle.

    Special tokens are not inserted, but any that appear in the text map to their ids. Null or empty text
    produces no tokens, and malformed UTF-8 is replaced with U+FFFD. Rows are encoded independently.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(Vocabulary(**broadcast_vocab.value), batches)

    return docs.withColumn("token_ids", encode_udf(utf8_bytes()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column by concatenating their tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and malformed UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded, vocabulary)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = Vocabulary(**broadcast_vocab.value).spellings()
        for id_lists in batches:
            for start in range(0, len(id_lists), _DOCUMENTS_DECODED_AT_ONCE):
                yield _decode_token_ids(
                    token_bytes, id_lists.slice(start, _DOCUMENTS_DECODED_AT_ONCE)
                )

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    struct_col = unique_column_name(docs, "both")
    fields = ["token_ids", "decoded"]

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        token_bytes = local_vocab.spellings()
        for id_lists in _encode_batches(local_vocab, batches):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode_token_ids(token_bytes, id_lists)], fields
            )

    output_cols = {name: col(struct_col)[name] for name in fields}
    return (
        docs.withColumn(struct_col, round_trip_udf(utf8_bytes()))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(vocabulary))


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = _Encoder(vocabulary.merges, vocabulary.byte_ids, vocabulary.special_ids)
    for texts in batches:
        for chunk in chunk_slices(texts, _TEXT_BYTES_AT_ONCE):
            packed = [
                encoder.packed_ids(text.decode(errors="replace"))
                for text in texts[chunk].to_pylist()
            ]
            bounds = offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
            yield pa.ListArray.from_arrays(
                bounds, np.frombuffer(b"".join(packed), np.int32)
            )


class _Encoder(dict):
    """A BPE encoder with a bounded cache that maps pre-tokens to token ids packed as 32-bit integers."""

    def __init__(
        self,
        merges: list[tuple[int, int, int]],
        byte_ids: list[int],
        special_ids: dict[str, int],
    ) -> None:
        super().__init__()
        self.merges = merges
        self.byte_ids = byte_ids
        self.special_ids = special_ids
        # Merge ranks indexed by left, then right symbol. The trailing empty dict handles _TOMBSTONE (index -1).
        self.ranks: list[dict[int, int]] = [
            {} for _ in range(max(*byte_ids, *map(max, merges)) + 2)
        ]
        for rank, (left, right, _) in enumerate(merges):
            self.ranks[left][right] = rank
        special_pattern = "|".join(
            map(regex.escape, sorted(special_ids, key=len, reverse=True))
        )
        self.specials = regex.compile(f"({special_pattern or '(?!)'})")

    def packed_ids(self, text: str) -> bytes:
        parts = self.specials.split(text)
        parts[::2] = [
            b"".join(map(self.__getitem__, _pretokenize(segment)))
            for segment in parts[::2]
        ]
        parts[1::2] = [
            array("i", [self.special_ids[special]]).tobytes() for special in parts[1::2]
        ]
        return b"".join(parts)

    def __missing__(self, pretoken: str) -> bytes:
        packed = array("i", self._merge(pretoken.encode())).tobytes()
        if len(pretoken) <= _LONGEST_CACHED_PIECE:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[pretoken] = packed
        return packed

    def _merge(self, pretoken: bytes) -> list[int]:
        """Apply merges, lowest rank first and then leftmost, to a doubly linked list of symbols.

        Each heap entry is a single integer, ``rank * size + pos``. Neighboring entries invalidated by a
        merge are deleted lazily: they stay in the heap and are skipped when popped.
        """
        merges = self.merges
        ranks = self.ranks
        size = len(pretoken)
        # The trailing sentinel is the neighbor of both ends, at index -1 and at index size.
        symbols = [*map(self.byte_ids.__getitem__, pretoken), _TOMBSTONE]
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry % size
            left, right, merged = merges[entry // size]
            if symbols[pos] != left or symbols[next_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[next_pos] = merged, _TOMBSTONE
            prev_pos = prev_links[pos]
            next_pos = next_links[next_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _pretokenize(text: str) -> list[str]:
    if text.isascii():
        return _ASCII_PRETOKEN_PATTERN.findall(text)
    if text.replace("\n", " ").isprintable() or "Cn" not in map(
        unicodedata.category, set(text)
    ):
        return _PRETOKEN_PATTERN.findall(text)
    # Regex engines disagree on whether new Unicode characters are letters, so use the reference pre-tokenizer.
    spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _decode_token_ids(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy()).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), b"")
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible characters map to themselves, the rest to U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
