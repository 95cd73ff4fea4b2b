"""Count, in one pass over all shingles, how many of each document's shingles occur in other documents.

Near-duplicates have most of their shingles in common, so a document that shares few with the whole
corpus cannot match and need not be indexed. This prunes most documents.

Shingles are shuffled in packed blocks, as 32-bit hashes within hash buckets. A hash collision can
only increase a count, so there are no false negatives.

A very large corpus has more buckets than a batch has shingles, which would leave one shingle per
block. It uses a two-stage shuffle instead: with n * n buckets, each batch writes to n relays
(intermediate groups) and each relay to n buckets. Relays also pre-aggregate duplicates, so a hot
shingle reaches its bucket at most n times.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinmart.llm.arrays import (
    lengths_to_offsets,
    flat,
    to_list_array,
    owners,
    text_batches,
)
from clinmart.llm.shingles import mix64, shingle_sets

# Target input text size per bucket. The minimum bucket count keeps tasks balanced.
BUCKET_TEXT_BYTES = 16 << 20
MIN_BUCKETS = 256
# Up to this many buckets, a batch fills blocks of about 20 shingles without a relay stage.
MAX_DIRECT_BUCKETS = 1 << 15

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.int64(),
    }
)


def _message_schema(hash_type: pa.DataType) -> pa.Schema:
    """Build the shuffle message schema. `steps` holds the `lone` hashes' document ids, delta-encoded to compress well."""
    block_schema = pa.schema(
        {
            "lone": pa.list_(hash_type),
            "steps": pa.list_(pa.int64()),
            "common": pa.list_(hash_type),
        }
    )
    return pa.schema(
        [pa.field("address", pa.int64()), *_DOCUMENT_SCHEMA, *block_schema]
    )


_TO_BUCKET = _message_schema(pa.int32())
_TO_RELAY = _message_schema(pa.int64())


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Flag values that occur more than once. Most are unique, so sorting uses far less memory than a hash table."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate


def _sort_by_address(
    shingles: np.ndarray, num_addresses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles' addresses (shuffle keys) in ascending order, and the indices that sort them."""
    addresses = ((shingles >> 32) % num_addresses).astype(
        np.min_scalar_type(num_addresses)
    )
    order = np.argsort(addresses, kind="stable")
    return addresses[order], order


class _Sightings(NamedTuple):
    """Shingle occurrences: `lone` are unique so far, with document ids in `holders`; `common` are already counted."""

    lone: np.ndarray
    holders: np.ndarray
    common: np.ndarray

    @classmethod
    def unpack(cls, messages: pa.Table) -> "_Sightings":
        (offsets, singletons), (_, deltas), (_, common) = (
            flat(messages[name]) for name in ("lone", "steps", "common")
        )
        prefix_sums = lengths_to_offsets(deltas)
        return cls(
            singletons,
            prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
            common,
        )

    def pack(
        self, schema: pa.Schema, num_addresses: int, first_address: int = 0
    ) -> pa.RecordBatch:
        """Hash-partition the shingles over consecutive addresses, returning one block per non-empty address."""
        singleton_addresses, singleton_order = _sort_by_address(
            self.lone, num_addresses
        )
        common_addresses, common_order = _sort_by_address(self.common, num_addresses)
        used_addresses = np.union1d(singleton_addresses, common_addresses)
        singleton_offsets = np.append(
            np.searchsorted(singleton_addresses, used_addresses), len(self.lone)
        )
        common_offsets = np.append(
            np.searchsorted(common_addresses, used_addresses), len(self.common)
        )
        doc_ids = self.holders[singleton_order]
        hash_dtype = schema.field("lone").type.value_type.to_pandas_dtype()
        deltas = np.diff(doc_ids, prepend=0)
        block_starts = singleton_offsets[singleton_offsets < len(doc_ids)]
        deltas[block_starts] = doc_ids[block_starts]
        return _rows(
            schema,
            address=first_address + used_addresses.astype(np.int64),
            lone=to_list_array(
                singleton_offsets, self.lone[singleton_order].astype(hash_dtype)
            ),
            steps=to_list_array(singleton_offsets, deltas),
            common=to_list_array(
                common_offsets, self.common[common_order].astype(hash_dtype)
            ),
        )

    def seen_again(self) -> np.ndarray:
        """Return a mask of the `lone` shingles that also occur in another document."""
        return _duplicate_mask(np.concatenate((self.lone, self.common)))[
            : len(self.lone)
        ]

    def settled(self, is_duplicate: np.ndarray) -> "_Sightings":
        """Return the occurrences to forward after counting, with duplicates moved to `common` and deduplicated."""
        common = np.unique(np.concatenate((self.lone[is_duplicate], self.common)))
        return _Sightings(self.lone[~is_duplicate], self.holders[~is_duplicate], common)


def _build_messages(
    batch: pa.RecordBatch, width: int, num_buckets: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, then blocks for `fan_out` addresses: either all buckets or one group of relays."""
    schema = _TO_BUCKET if fan_out == num_buckets else _TO_RELAY
    doc_ids = batch["doc_id"].to_numpy()
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    rows = owners(lengths_to_offsets(sizes))
    is_duplicate = _duplicate_mask(shingles)
    fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    shared_counts = np.bincount(rows[is_duplicate], minlength=len(doc_ids))
    doc_buckets = mix64(doc_ids) % num_buckets
    yield _rows(
        schema,
        address=doc_buckets,
        doc_id=doc_ids,
        size=sizes,
        fingerprint=fingerprints,
        shared=shared_counts,
    )
    relay_group = xxhash.xxh3_64_intdigest(
        b"".join([doc_ids.tobytes(), *fingerprints])
    ) % (num_buckets // fan_out)
    yield _Sightings(shingles, doc_ids[rows], shingles[:0]).settled(is_duplicate).pack(
        schema, fan_out, relay_group * fan_out
    )


def _build_count_rows(messages: pa.Table, doc_ids: np.ndarray) -> pa.Table:
    """Return the document rows in `messages`, plus partial counts that add one shared shingle per entry of `doc_ids`."""
    unique_ids, shared_counts = np.unique(doc_ids, return_counts=True)
    doc_rows = (
        messages.select(_DOCUMENT_SCHEMA.names)
        .filter(messages["doc_id"].is_valid())
        .cast(_DOCUMENT_SCHEMA)
    )
    return pa.Table.from_batches(
        [
            *doc_rows.to_batches(),
            _rows(_DOCUMENT_SCHEMA, doc_id=unique_ids, shared=shared_counts),
        ]
    )


def _relay_messages(messages: pa.Table, num_buckets: int) -> pa.Table:
    occurrences = _Sightings.unpack(messages)
    is_duplicate = occurrences.seen_again()
    count_batches = [
        _rows(
            _TO_BUCKET,
            address=mix64(batch["doc_id"].to_numpy()) % num_buckets,
            **dict(zip(_DOCUMENT_SCHEMA.names, batch))
        )
        for batch in _build_count_rows(
            messages, occurrences.holders[is_duplicate]
        ).to_batches()
    ]
    return pa.Table.from_batches(
        [
            *count_batches,
            occurrences.settled(is_duplicate).pack(_TO_BUCKET, num_buckets),
        ]
    )


def _count_bucket(messages: pa.Table) -> pa.Table:
    occurrences = _Sightings.unpack(messages)
    return _build_count_rows(messages, occurrences.holders[occurrences.seen_again()])


def _bucket_messages(texts: DataFrame, width: int) -> DataFrame:
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = fan_out = max(MIN_BUCKETS, math.ceil(text_bytes / BUCKET_TEXT_BYTES))
    if num_buckets > MAX_DIRECT_BUCKETS:
        fan_out = math.ceil(math.sqrt(num_buckets))
        num_buckets = fan_out * fan_out

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield from _build_messages(batch, width, num_buckets, fan_out)

    def relay_to_buckets(messages: pa.Table) -> pa.Table:
        return _relay_messages(messages, num_buckets)

    # The messages depend on which texts share a batch, so a retried task must see its rows in the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    if fan_out == num_buckets:
        return sorted_texts.mapInArrow(emit_messages, from_arrow_schema(_TO_BUCKET))
    relay_input = sorted_texts.mapInArrow(emit_messages, from_arrow_schema(_TO_RELAY))
    return relay_input.groupBy("address").applyInArrow(
        relay_to_buckets, from_arrow_schema(_TO_BUCKET)
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per id and distinct shingle set: `doc_id`, `size`, a 128-bit `fingerprint`, and `shared`.

    `shared` is an upper bound on the number of the set's shingles that also occur in another row.
    """
    counts = (
        _bucket_messages(texts, width)
        .groupBy("address")
        .applyInArrow(_count_bucket, from_arrow_schema(_DOCUMENT_SCHEMA))
    )
    totals = counts.groupBy("doc_id", "size", "fingerprint").agg(
        F.sum("shared").alias("shared")
    )
    return totals.withColumn(
        "shared", F.expr("sum(shared) OVER (PARTITION BY doc_id)")
    ).dropna()
