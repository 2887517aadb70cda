"""Byte-level BPE tokenizer built from a rank file and backed by SentencePiece.

A rank file defines the vocabulary of byte strings and their merge priority. SentencePiece merges
characters by score, so each byte maps to one character and each token to a piece whose score is
its negative rank. The model is serialized directly, without training. Texts are split into
pre-tokens by a regex, each pre-token is encoded independently, and decoding maps the characters of
the pieces back to bytes. There are no special tokens: such strings are encoded as ordinary text.

Null text is treated as empty and encodes to an empty list; a null list decodes to empty bytes.
Long texts are not truncated. Rows are processed independently, so duplicate rows get identical
results and empty input produces empty output.
"""

from __future__ import annotations

import os
import struct
from array import array
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playledger.llm.arrays import to_list_array, to_struct_array, sizes_to_bounds
from playledger.llm.documents import InputRows, text_or_empty
from playledger.llm.texts import map_chunks

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenizer for the default vocabulary: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to characters starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Per-task token id cache limits: approximate entry count and maximum pre-token length.
_REMEMBERED, _REMEMBERED_LENGTH = 200_000, 32


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read the tokens of a rank file in rank order. Ranks must be contiguous and start at 0.

    The file is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    fields = file.read_bytes().split()
    tokens = {
        int(rank): b64decode(token) for token, rank in zip(fields[::2], fields[1::2])
    }
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {file} have gaps")
    return [tokens[rank] for rank in range(len(tokens))]


class BytePairCodec:
    """Encodes text columns to token ids and decodes them, given ``tokens`` in rank order."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("every single byte must be a token")
        self._coder = _ExecutorCodec(build_sentencepiece_model(tokens), pattern)

    def encode(self, text: Column | str) -> Column:
        return map_chunks(self._coder.encode, "array<int>", text=text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if any id is null or out of vocabulary."""
        decode_udf = F.arrow_udf(self._coder.decode, "binary")
        return decode_udf(
            (F.col(ids) if isinstance(ids, str) else ids).cast("array<bigint>")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        result_schema = "ids array<int>, decoded binary"
        return map_chunks(
            self._coder.round_trip, result_schema, text=text_or_empty(text)
        )


def tokenize(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag to every row.

    Encoding is lossless unless the pattern skips text. Columns with these names are overwritten.
    """
    input_rows = InputRows(docs)
    text = text_or_empty(input_rows.column(text_column))
    return input_rows.result(
        input_rows.renamed.withColumn("coded", codec.round_trip(text)),
        token_ids="coded.ids",
        n_tokens=F.size("coded.ids").cast("bigint"),
        lossless=F.col("coded.decoded") == text.cast("binary"),
    )


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialized ``ModelProto`` with ranks as token ids and the unknown piece last."""
    # Field numbers and enum values from the SentencePiece protobuf schema.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    vocab = [
        {piece: _token_to_piece(token), score: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    vocab.append({piece: "<unk>", piece_type: unknown})
    whitespace_options = add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces
    normalizer = {name: "identity"} | dict.fromkeys(whitespace_options, False)
    specs = _encode_proto_field(trainer_spec, {model_type: bpe}) + _encode_proto_field(
        normalizer_spec, normalizer
    )
    return b"".join(_encode_proto_field(pieces, entry) for entry in vocab) + specs


def _encode_proto_field(number: int, value: int | float | str | dict) -> bytes:
    """Encode one field in protobuf wire format; a dict is encoded as a nested message."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = (
        value.encode()
        if isinstance(value, str)
        else b"".join(map(_encode_proto_field, *zip(*value.items())))
    )
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


class _ExecutorCodec:
    """Executor-side codec implementation. The model is shipped to tasks in serialized form."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._model = model
        self._pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}

    def encode(self, chunk: pa.StructArray) -> pa.Array:
        """Encode a chunk, using Arrow dictionary encoding to look up each pre-token only once."""
        texts = chunk.field("text").to_pylist()
        # Without concurrent=False, regex releases the GIL for every match.
        pre_tokens = [self._pattern.findall(text, concurrent=False) for text in texts]
        dict_array = (
            pa.array(pre_tokens, pa.list_(pa.string())).flatten().dictionary_encode()
        )
        ids = self._ids_of(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = ids.take(dict_array.indices)
        bounds = sizes_to_bounds(ids.value_lengths().to_numpy())[
            sizes_to_bounds(list(map(len, pre_tokens)))
        ]
        return to_list_array(ids.flatten(), bounds)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_invalid))
        bounds = sizes_to_bounds(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(to_list_array(tokens, bounds), b"")

    def round_trip(self, chunk: pa.StructArray) -> pa.Array:
        ids = self.encode(chunk)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _ids_of(self, pre_tokens: list[str]) -> pa.ListArray:
        """Return the token ids of distinct pre-tokens, using the cache where possible."""
        cache = self._known
        if len(cache) >= _REMEMBERED:
            cache.clear()
        cache_misses = [pre_token for pre_token in pre_tokens if pre_token not in cache]
        cache.update(zip(cache_misses, self._packed_ids(cache_misses)))
        packed = [cache[pre_token] for pre_token in pre_tokens]
        for pre_token in cache_misses:
            if len(pre_token) > _REMEMBERED_LENGTH:
                del cache[pre_token]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return to_list_array(
            ids, sizes_to_bounds(list(map(len, packed))) // ids.itemsize
        )

    def _packed_ids(self, pre_tokens: list[str]) -> Iterator[bytes]:
        """Encode pre-tokens independently in one batch; those in the vocabulary are never split."""
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encoded = self._processor.encode(pieces, num_threads=1)
        unk_id = self._processor.unk_id()
        for piece_id, ids in zip(self._processor.piece_to_id(pieces), encoded):
            yield array("i", ids if piece_id == unk_id else [piece_id]).tobytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size() - 1))
        )
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        )
