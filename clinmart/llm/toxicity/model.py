"""Train the toxicity model on labelled documents and score a corpus in a single pass without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.arrays import (
    TokenizedTexts,
    byte_slices,
    flat,
    to_list_array,
    owners,
    text_batches,
    to_bytes,
)
from clinmart.llm.examples import labelled_texts
from clinmart.llm.shingles import shingle_sets
from clinmart.llm.text import unpack_rows
from clinmart.llm.toxicity.calibration import Calibration
from clinmart.llm.toxicity.lexicon import SCORE_SCALE, Lexicon, split_tokens
from clinmart.llm.toxicity.segments import Segments, maximal_segments
from clinmart.operators.batches import to_lists, to_matrix
from clinmart.sources.scratch import materialize, ship_package

THRESHOLD = 0.7
FOLDS = 5
# Maximum E-value of a reported passage: the expected number of such passages in a clean text of the same length.
SIGNIFICANT_E_VALUE = 0.05

_PREDICTION_SCHEMA = "score double, passages array<struct<start long, length long, log_odds double, e_value double>>"


def _character_spans(
    texts: pa.Array, tokens: TokenizedTexts, segments: Segments
) -> tuple[np.ndarray, np.ndarray]:
    offsets, content = to_bytes(texts)
    continuation_bytes = np.flatnonzero((content & 0xC0) == 0x80)
    byte_offsets = np.stack(
        (
            offsets[segments.owners],
            tokens.starts[segments.firsts],
            tokens.ends[segments.lasts],
        )
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    return starts - text_starts, ends - starts


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and their calibration. A document's score depends only on its text."""

    lexicon: Lexicon
    calibration: Calibration

    def _rate(self, texts: pa.Array) -> pa.StructArray:
        tokens = split_tokens(texts)
        lengths, segments = np.diff(tokens.bounds), maximal_segments(
            self.lexicon.score(tokens), tokens.bounds
        )
        score = self.calibration.probability(segments.owners, segments.scores, lengths)
        e_values = np.exp(
            self.calibration.log_e_values(segments.scores, lengths[segments.owners])
        )
        is_significant = e_values <= SIGNIFICANT_E_VALUE
        segments = Segments(*(values[is_significant] for values in segments))
        fields = (
            *_character_spans(texts, tokens, segments),
            segments.scores / SCORE_SCALE,
            e_values[is_significant],
        )
        passages = pa.StructArray.from_arrays(
            fields, ["start", "length", "log_odds", "e_value"]
        )
        passages_per_text = to_list_array(
            np.searchsorted(segments.owners, np.arange(len(texts) + 1)), passages
        )
        return pa.StructArray.from_arrays(
            [score, passages_per_text], ["score", "passages"]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` from 0 to 1 and the significant `passages` to each row.

        Each passage has a `start` (zero-based character offset), `length`, `log_odds` and `e_value`.
        Ties between segments go to the shorter one. Null and empty texts get the lowest score and no
        passages, and long texts are never truncated. Duplicate rows get identical results, and empty
        input returns no rows. Existing `score` and `passages` columns are overwritten.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value._rate(texts[rows])
                    for rows in byte_slices(texts)
                ]
            )

        scored_df = docs.select(
            F.struct("*").alias("row"),
            score_texts(F.make_valid_utf8("text")).alias("verdict"),
        )
        return unpack_rows(scored_df.select("row", "verdict.*"))

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        scored_df = self.score(docs.select(F.struct("*").alias("document"), "text"))
        return scored_df.filter(F.col("score") < threshold).select("document.*")


def _minhash_keys(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which its exact duplicates and most near-duplicates share."""
    hash_sets = (
        shingles
        for rows in byte_slices(texts)
        for shingles in shingle_sets(texts[rows], 3)
    )
    return pa.array(
        [shingles[0] if len(shingles) else 0 for shingles in hash_sets], pa.int64()
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one text per MinHash key and label, so duplicates neither bias token scores nor leak across folds."""
    minhash_key = F.arrow_udf(_minhash_keys, "long")("text")
    row_number = F.row_number().over(
        Window.partitionBy("family", "positive").orderBy("doc_id", "text")
    )
    deduped_df = (
        sample_df.withColumn("family", minhash_key)
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    fold = F.pmod(F.xxhash64("family"), F.lit(FOLDS)).alias("fold")
    return deduped_df.select(
        F.make_valid_utf8("text").alias("text"),
        F.col("positive").cast("int").alias("toxic"),
        fold,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        tokens = split_tokens(batch["text"])
        fold_label_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        distinct_pairs = np.unique(
            tokens.codes.astype(np.int64) * len(batch) + owners(tokens.bounds)
        )
        token_ids, text_ids = np.divmod(distinct_pairs, len(batch))
        counts = np.bincount(
            token_ids * 2 * FOLDS + fold_label_ids[text_ids],
            minlength=len(tokens.vocabulary) * 2 * FOLDS,
        )
        yield pa.record_batch(
            {
                "token": tokens.vocabulary,
                "counts": to_lists(counts.reshape(-1, 2 * FOLDS)),
            }
        )


def _learn_lexicon(examples: DataFrame, max_tokens: int) -> Lexicon:
    sum_exprs = [
        F.sum(F.col("counts")[index]).cast("int") for index in range(2 * FOLDS)
    ]
    partial_df = examples.mapInArrow(_count_tokens, "token string, counts array<long>")
    counts_df = partial_df.groupBy("token").agg(
        F.array(*sum_exprs).alias("counts"), sum(sum_exprs).alias("documents")
    )
    table = counts_df.orderBy(F.desc("documents"), "token").limit(max_tokens).toArrow()
    counts = to_matrix(table["counts"], 2 * FOLDS).reshape(-1, FOLDS, 2)
    return Lexicon.from_counts(table["token"].combine_chunks(), counts)


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> Calibration:
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            tokens = split_tokens(batch["text"])
            scores = broadcast_lexicon.value.score(
                tokens, batch["fold"].to_numpy()[owners(tokens.bounds)]
            )
            segments = maximal_segments(scores, tokens.bounds)
            scores_per_text = to_list_array(
                np.searchsorted(segments.owners, np.arange(len(batch) + 1)),
                segments.scores,
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "length": np.diff(tokens.bounds),
                    "scores": scores_per_text,
                }
            )

    table = examples.mapInArrow(
        score_out_of_fold, "toxic int, length long, scores array<long>"
    ).toArrow()
    offsets, scores = flat(table["scores"])
    return Calibration.fit(
        owners(offsets),
        scores,
        table["length"].to_numpy(),
        table["toxic"].to_numpy() == 1,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_tokens: int = 250_000,
    seed: int = 42,
) -> ToxicityModel:
    """Train a toxicity model on the documents that have a `toxic` label of 0 or 1 in `labels`.

    Samples at most `max_examples` labelled documents by a seeded hash of the ID and keeps their
    `max_tokens` most frequent tokens, which bounds the size of the broadcast model. Null labels are
    ignored, and an ID with conflicting labels is treated as toxic. Every text scores 0 unless the
    training set has both clean and toxic examples.
    """
    ship_package(docs.sparkSession)
    sample_df = labelled_texts(docs, labels, F.col("toxic") == 1, max_examples, seed)
    examples = materialize(_deduplicate_examples(sample_df))
    lexicon = _learn_lexicon(examples, max_tokens)
    return ToxicityModel(
        replace(lexicon, scores=lexicon.scores[-1:]), _calibrate(examples, lexicon)
    )
