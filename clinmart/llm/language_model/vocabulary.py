"""Corpus-wide token counts and the mapping from tokens to slots (the network's token IDs).

The most frequent words each get a dedicated slot. The rest are hashed into shared slots by their
leading and trailing bytes. A shared slot's probability is split among its words by their add-one
smoothed counts, with one count reserved for unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    find_indices,
    split_words,
    text_batches,
    to_bytes,
)
from clinmart.llm.language_model.gru import END_SLOT, Shape
from clinmart.llm.shingles import mix64
from clinmart.sources.scratch import materialize


def _shared_slots(words: pa.Array, shape: Shape) -> np.ndarray:
    """Hash each word's first two bytes and last byte into the upper half of the slot range."""
    offsets, data = to_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    hash_keys = data[np.stack((first, np.minimum(first + 1, last), last), axis=1)] @ (
        256 ** np.arange(3)
    )
    return shape.slots // 2 + mix64(hash_keys) % (shape.slots - shape.slots // 2)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts, in descending order, plus each slot's add-one smoothed count."""

    shape: Shape
    words: pa.Array
    counts: np.ndarray
    slot_counts: np.ndarray

    def slots(self, words: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(words, self.words[: self.shape.slots // 2 - 1])
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices >= 0, END_SLOT + 1 + indices, _shared_slots(words, self.shape)
        ).astype(np.uint16)

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of slot IDs, with `END_SLOT` appended to each text."""
        slots = np.insert(
            self.slots(words.vocabulary)[words.codes], words.bounds[1:], END_SLOT
        )
        return words.bounds + np.arange(len(words.bounds)), slots

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 for out-of-vocabulary words."""
        return np.append(self.counts, 0)[find_indices(self.words, words)]


def count_words(texts: DataFrame, shape: Shape) -> DataFrame:
    """Return a materialized DataFrame of each distinct `word` with its `count` and `shared_slot`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 2 * SLICE_BYTES):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.binary()),
                    "shared_slot": _shared_slots(words.vocabulary, shape),
                    "count": np.bincount(words.codes),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word binary, shared_slot long, count long"
    )
    return materialize(
        partial_counts.groupBy("word", "shared_slot").agg(F.sum("count").alias("count"))
    )


def build_vocabulary(
    counts: DataFrame, n_docs: int, shape: Shape, max_words: int
) -> Vocabulary:
    """Build a vocabulary using the lowest frequency threshold that keeps at most `max_words` words."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(max_words)
        .toArrow()
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    frequent_words = counts.filter(
        F.col("count") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    top_words = frequent_words[: shape.slots // 2 - 1]

    slot_counts = np.zeros(shape.slots)
    slot_counts[shape.slots // 2 :] = 1
    for slot, total in (
        counts.groupBy("shared_slot").agg(F.sum(F.col("count") + 1)).collect()
    ):
        slot_counts[slot] += total
    np.subtract.at(
        slot_counts,
        top_words["shared_slot"].to_numpy(),
        top_words["count"].to_numpy() + 1,
    )
    slot_counts[: len(top_words) + 1] = (
        np.append(n_docs, top_words["count"].to_numpy()) + 1
    )
    words = frequent_words["word"].combine_chunks().cast(pa.large_binary())
    return Vocabulary(shape, words, frequent_words["count"].to_numpy(), slot_counts)
