"""Encode texts as token ids using a `tokenizers` definition file."""

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clinmart.llm.arrays import WHITESPACE, from_bytes, byte_isin, to_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Per-worker memory budget for caching the token ids of chunks.
CACHE_BYTES = 20 << 20
_CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})
_CACHE_BATCHES = 100
_CHUNKS_PER_CALL = 256

# Bytes that can only start a non-whitespace character: printable ASCII and every UTF-8 lead
# byte except C2, E1, E2 and E3.
_NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from `path`, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts, without adding or parsing special tokens.

    A byte-level BPE always starts a new token at the last whitespace before a word and at punctuation
    after a letter. Texts are split into chunks at these boundaries, and each distinct chunk is encoded
    once. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._chunked = _splits_before_spaces(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._known = _CACHE_SCHEMA.empty_table()

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        decoded = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return from_bytes(
            offsets * ID_TYPE.itemsize, np.array(encoding.ids, ID_TYPE)
        ).cast(pa.binary())

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Append a batch to the cache, compacting rarely. When full, evict the newest chunks, which tend to be rarer."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) * 3 // 4]
        if len(chunks):
            # Use the system pool: long-lived arrays in Arrow's default pool would stop freed pages from being released.
            cache_columns = [
                pa.concat_arrays([column], pa.system_memory_pool())
                for column in (chunks, ids)
            ]
            self._known = pa.concat_tables(
                [self._known, pa.table(cache_columns, schema=_CACHE_SCHEMA)]
            )
        if self._known["chunk"].num_chunks > _CACHE_BATCHES:
            self._known = self._known.combine_chunks(pa.system_memory_pool())

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["chunk"], chunks)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        batches = (
            new_chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(new_chunks), _CHUNKS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_new, batches), pa.binary()
        ).combine_chunks()
        self._remember(new_chunks, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate((hit_indices, miss_indices)))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` and return per-text offsets and a flat array of token ids."""
        text_offsets, content = to_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._chunked and len(content):
            raw = content.tobytes()
            is_boundary[:-2] = (
                byte_isin(raw, WHITESPACE)[:-1]
                & byte_isin(raw, _NON_WHITESPACE_BYTES)[1:]
            )
            # Don't split at a text's trailing whitespace, since the following word belongs to the next text.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= (
                byte_isin(raw, _LETTERS)[:-1] & byte_isin(raw, _PUNCTUATION)[1:]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_bytes(boundaries, content).dictionary_encode()
        encoded = self._encode_distinct(chunks.dictionary.cast(pa.binary()))
        chunk_offsets, ids = to_bytes(encoded.take(chunks.indices))
        return chunk_offsets[
            np.searchsorted(boundaries, text_offsets)
        ] // ID_TYPE.itemsize, ids.view(ID_TYPE)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder so that tasks on the same worker reuse its chunk cache."""
    return Encoder(definition)
