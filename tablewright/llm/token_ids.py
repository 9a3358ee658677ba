"""Compute the same token ids as the ``tokenizers`` library at a fraction of the cost.

The compiled pre-tokenizer splits the texts, and the library encodes each distinct pre-token once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tablewright.llm.pieces import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    byte_alphabet,
    read_tokenizer,
)
from tablewright.llm.tasks import (
    binary_array,
    make_arrow_udf,
    flat_bytes,
    get_or_build_cached,
)
from tablewright.llm.words import SPACE, space_terminated_bytes


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> tuple[Column, np.dtype]:
    """Return a column expression for the token ids of ``text`` as packed bytes, and their dtype."""
    definition = read_tokenizer(tokenizer_path)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> pa.Array:
        return get_or_build_cached(Encoder, broadcast_definition.value).encode(
            texts.fill_null("")
        )

    return make_arrow_udf(spark, encode, "binary")(text), _id_type(
        Tokenizer.from_str(definition)
    )


class Encoder:
    """Encodes texts as token ids, packed as uint16 or uint32 depending on the vocabulary size."""

    def __init__(self, definition: str) -> None:
        self._splitter = PreTokenizer(definition)
        tokenizer = self._splitter.library
        self._id_type = _id_type(tokenizer)
        self._alphabet = np.array(byte_alphabet())
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(self._alphabet[SPACE])
        suffix = tokenizer.model.end_of_word_suffix
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_piece = np.array([token.endswith(suffix) for token in tokens])

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded_blocks = []
        for encoded_pre_tokens, offsets in self._splitter.per_piece(
            texts, self._encode_pieces
        ):
            data, pre_token_offsets = flat_bytes(encoded_pre_tokens)
            encoded_blocks.append(binary_array(data, pre_token_offsets[offsets]))
        return pa.concat_arrays(encoded_blocks)

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = space_terminated_bytes(pre_tokens)
        byte_level_text = self._alphabet[data].tobytes().decode("utf-32-le")
        (encoding,) = self._merger.encode_batch_fast(
            [byte_level_text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._id_type)
        encoded = binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        )
        if SPECIAL_TOKEN_MARKER not in data:
            return encoded
        patched = encoded.to_pylist()
        for row in np.flatnonzero(data[offsets[:-1]] == SPECIAL_TOKEN_MARKER):
            special_id = self._splitter.special_ids[pre_tokens[row].as_py()]
            patched[row] = np.array(special_id, self._id_type).tobytes()
        return pa.array(patched, pa.binary())


def _id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")
