"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from snapflow.llm.memory import apply_low_memory_settings
from snapflow.llm.text import to_valid_utf8

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 3 << 20
_WORDS_PER_CALL = 256
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

Encoder = Callable[[pa.LargeStringArray], pa.LargeListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    Only documents over `max_length` are split, and only their first piece may be shorter. Null or
    empty text yields just `eos_id`. Each row is treated as a document, regardless of its id.
    Special token strings in the text are encoded as plain text. The tokenizer file only needs to
    exist on the submitting machine.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_json.value)
        for batch in batches:
            encoded = encode(batch["text"].cast(pa.large_string()))
            yield _pieces(batch["doc_id"], encoded, max_length, eos_id)
            pa.default_memory_pool().release_unused()

    apply_low_memory_settings(docs.sparkSession)
    texts = docs.select(
        docs["doc_id"].cast("bigint"), to_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes texts as token ids from a `tokenizers` JSON definition.

    A plain byte-level BPE tokenizer never merges across a word's leading space. For such
    tokenizers, encodings are cached per word, which produces the same ids much faster.
    """
    token_bytes = _bytes_per_token(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.LargeStringArray) -> Iterator[list[int]]:
        for text in texts:
            yield tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ].ids

    if token_bytes is None:
        return lambda texts: pa.array(encode_texts(texts), _TOKEN_ID_LIST_TYPE)

    def encode_words(words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words in batches, then split the ids by word using the tokens' byte lengths."""
        offsets = _offsets(words)
        is_batch_start = ~_word_start_mask(words)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                encode_texts(_with_offsets(words, offsets[is_batch_start]))
            ),
            np.uint32,
        )
        token_offsets = np.searchsorted(
            token_bytes[ids].cumsum(), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], _TOKEN_ID_LIST_TYPE
    )

    def encode_with_cache(texts: pa.LargeStringArray) -> pa.LargeListArray:
        nonlocal cached_words, cached_ids
        is_boundary = _word_start_mask(texts)
        is_boundary[_offsets(texts)] = True
        boundaries = np.flatnonzero(is_boundary)
        # Dictionary indices follow first appearance, so cached words keep their indices.
        words = pa.concat_arrays(
            [cached_words, _with_offsets(texts, boundaries)]
        ).dictionary_encode()
        new_words = pa.concat_arrays([words.dictionary[len(cached_words) :]])
        cached_ids = pa.concat_arrays([cached_ids, encode_words(new_words)])
        encoded = cached_ids.take(words.indices[len(cached_words) :])
        cache_size = np.searchsorted(_offsets(words.dictionary)[1:], _MAX_CACHE_BYTES)
        cached_words, cached_ids = (
            words.dictionary[:cache_size],
            cached_ids[:cache_size],
        )
        word_offsets = np.searchsorted(boundaries, _offsets(texts))
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(word_offsets), encoded.values
        )

    return encode_with_cache


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and model.get("type") == "BPE"
        and all(token["special"] for token in config["added_tokens"])
        and _BYTE_LEVEL.items() <= pre_tokenizer.items()
    )
    if not is_plain_byte_level:
        return None
    return np.bincount([*model["vocab"].values()], [*map(len, model["vocab"])]).astype(
        np.int32
    )


def _offsets(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def _with_offsets(
    texts: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Return a string array that shares the data buffer of `texts` but uses new offsets."""
    buffers = [None, pa.py_buffer(offsets), texts.buffers()[2]]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _word_start_mask(texts: pa.LargeStringArray) -> np.ndarray:
    """Flag each byte offset, up to the end of `texts`, where a space precedes non-whitespace."""
    start, end = _offsets(texts)[[0, -1]]
    content = np.frombuffer(texts.buffers()[2], np.uint8)[start:end]
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    mask = np.zeros(end + 1, bool)
    mask[start + spaces[~_MAY_BE_SPACE[content[spaces + 1]]]] = True
    return mask


def _pieces(
    doc_ids: pa.Array, encoded: pa.LargeListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    num_full_pieces, remainder = np.divmod(np.diff(offsets), max_length)
    doc_index = np.repeat(np.arange(len(doc_ids)), num_full_pieces + 1)
    piece_index = np.arange(len(doc_index)) - np.searchsorted(doc_index, doc_index)
    first_length = remainder[doc_index] + 1
    length = np.where(piece_index == 0, first_length, max_length)
    byte_offsets = np.append(0, length.cumsum()) * _TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * max_length - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_index), buffers
            ).cast(pa.binary()),
        }
    )
