"""Fit a language model on a corpus and use it to score documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    to_list_array,
    owners,
    split_words,
    text_batches,
    to_bytes,
)
from clinmart.llm.language_model.gru import END_SLOT, Shape, log_likelihoods
from clinmart.llm.language_model.training import train_network
from clinmart.llm.language_model.vocabulary import (
    Vocabulary,
    build_vocabulary,
    count_words,
)
from clinmart.sources.scratch import materialize, ship_package

_SCAN_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_slots double, rare array<binary>, network double"


def _encode(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Return each text's slot IDs, partial sums for frequent words, and the `rare` words that still need a lookup."""
    words = split_words(batch["text"])
    offsets, slots = vocabulary.encode(words)
    counts = vocabulary.look_up(words.vocabulary)
    text_indices = owners(words.bounds)
    is_rare = (counts == 0)[words.codes]
    rare_counts = np.bincount(text_indices[is_rare], minlength=len(batch))
    log_slot_counts = np.log10(np.maximum(vocabulary.slot_counts, 1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(words.bounds)
            - rare_counts
            + (vocabulary.slot_counts[END_SLOT] > 1),
            "log_counts": np.bincount(
                text_indices, np.log10(counts + 1)[words.codes], len(batch)
            )
            + log_slot_counts[END_SLOT],
            "log_slots": np.add.reduceat(log_slot_counts[slots], offsets[:-1]),
            "rare": to_list_array(
                lengths_to_offsets(rare_counts),
                words.vocabulary.take(words.codes[is_rare]).cast(pa.binary()),
            ),
            "slots": from_bytes(offsets * slots.itemsize, slots),
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: counts of all training words, a vocabulary of the most frequent, and the network weights.

    `tokens` and `types` are the total and distinct training token counts, including the end token.
    """

    counts: DataFrame
    tokens: int
    types: int
    vocabulary: Vocabulary
    weights: np.ndarray

    def _scan(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.weights)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, flat_weights = broadcast_model.value
            for batch in filter(len, batches):
                encoded = pa.concat_batches(
                    [_encode(chunk, vocabulary) for chunk in text_batches([batch])]
                )
                slots = to_bytes(encoded["slots"])[1].view(np.uint16)
                offsets = lengths_to_offsets(encoded["n_tokens"].to_numpy())
                network_scores = log_likelihoods(
                    vocabulary.shape.unflatten(flat_weights), slots, offsets
                ) / np.log(10)
                yield encoded.drop_columns(["slots"]).append_column(
                    "network", pa.array(network_scores)
                )

        scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            score_partition, _SCAN_SCHEMA
        )
        return materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        Tokens are a text's words, with ASCII letters lowercased, plus an end token. A token is known
        if it occurs in the training data. `score` is the model's log10 probability of the full,
        untruncated sequence, and `base_score` is the same under a unigram model with add-one smoothing.

        A null or empty text has only the end token. Duplicate rows and rows with a null ID are scored
        normally. Other columns are ignored, and empty input returns no rows.
        """
        scanned = self._scan(docs)
        # Only words that are too rare for the broadcast vocabulary are joined with the counts.
        rare_counts = scanned.select("row", F.explode("rare").alias("word")).join(
            self.counts, "word"
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        joined = (
            scanned.drop("rare")
            .join(rare_totals, "row", "left")
            .fillna(0, ["known", "logs"])
        )
        log_counts = F.col("log_counts") + F.col("logs")
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("known")).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens") * float(np.log10(self.tokens + self.types + 1))
            ).alias("base_score"),
            (F.col("network") + log_counts - F.col("log_slots")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    shape: Shape = Shape(),
    broadcast_words: int = 500_000,
    seed: int = 42,
) -> LanguageModel:
    """Count the tokens in `text` and train the network on every row, including duplicates.

    At most `broadcast_words` word counts are broadcast; the rest are looked up with a join.
    With empty input, the model has no known tokens and is uniform over the end token and the shared slots.
    """
    ship_package(docs.sparkSession)
    texts, n_docs = docs.select("text"), docs.count()
    counts = count_words(texts, shape)
    n_words, n_distinct_words = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = build_vocabulary(counts, n_docs, shape, broadcast_words)
    weights = train_network(texts, vocabulary, n_words + n_docs, seed)
    return LanguageModel(
        counts, n_words + n_docs, n_distinct_words + (n_docs > 0), vocabulary, weights
    )
