"""Pack tokenized documents into training sequences using online sum-of-squares bin packing.

Each task streams through its own partition and tracks only the fill levels of its open sequences,
so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.arrays import lengths_to_offsets, from_bytes, owners, text_batches
from clinmart.llm.tokens import ID_TYPE, read_tokenizer, shared_encoder
from clinmart.sources.scratch import materialize, ship_package

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A sequence id is the partition id times this stride, plus the sequence's index within the partition.
_TASK_STRIDE = 1 << 32


class SumOfSquaresPacker:
    """Places each chunk to minimize the sum, over fill levels, of the squared number of partly filled sequences.

    This spreads the open sequences across many fill levels, so later chunks find exact fits.
    Ties are broken by the fullest sequence, then by the oldest at that level.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        # Empty and full sequences are not counted, so both ends of the level array stay 0.
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self._waiting: list[list[int]] = [[] for _ in range(capacity)]

    def _best_level(self, length: int) -> int:
        counts = self.level_counts
        max_level = self._capacity - length
        if max_level == 0:
            return 0
        levels = np.flatnonzero(counts[: max_level + 1] > 0)[::-1]
        cost_deltas = (
            2 * (counts[levels + length] - counts[levels]) + 1 + (levels < max_level)
        )
        if (
            len(levels)
            and cost_deltas[best_index := cost_deltas.argmin()]
            <= 2 * counts[length] + 1
        ):
            return int(levels[best_index])
        return 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of this length to a sequence, and return the sequence id and the chunk's offset."""
        if level := self._best_level(length):
            self.level_counts[level] -= 1
            sequence_id = self._waiting[level].pop(0)
        else:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        if level + length < self._capacity:
            self.level_counts[level + length] += 1
            self._waiting[level + length].append(sequence_id)
        return sequence_id, level


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most `capacity` tokens.

    Each document is tokenized, terminated with `eos_id`, and split only at multiples of the capacity.
    Columns: `doc_id`; the chunk's `start` in the document and its `length`; `doc_tokens`;
    `sequence_id`; the `offset` in that sequence; and `ids`, as little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows. Packing follows the
    row order within each partition, so it is deterministic for a stored table.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    ship_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(
            capacity, TaskContext.get().partitionId() * _TASK_STRIDE
        )
        for batch in text_batches(batches):
            token_offsets, token_ids = shared_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, token_offsets[1:], eos_id)
            token_counts = np.diff(token_offsets) + 1
            chunk_offsets = lengths_to_offsets(-(-token_counts // capacity))
            rows = owners(chunk_offsets)
            starts = (np.arange(len(rows)) - chunk_offsets[rows]) * capacity
            lengths = np.minimum(token_counts[rows] - starts, capacity)
            sequence_ids, offsets = np.array(
                [packer.place(length) for length in lengths.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "ids": from_bytes(
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize, token_ids
                    ).cast(pa.binary()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its `length`, its chunks' `offsets` and its padded `ids`.

    Sequences are padded to the capacity, except those whose length is a power of two. The chunks are
    materialized first, so that a retried task cannot mix two packings.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = (
        materialize(chunks)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        token_ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
