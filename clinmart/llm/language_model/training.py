"""Single-epoch distributed training with local updates and parameter averaging.

The corpus is split by hash into phases of increasing size. In each phase, every task trains on its
partition from the same initial weights, and Spark averages the results, weighted by token count.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.arrays import from_bytes, split_words, text_batches, to_bytes
from clinmart.llm.language_model.gru import Shape, Weights, Window, init_weights
from clinmart.llm.language_model.vocabulary import Vocabulary
from clinmart.operators.sampling import uniform
from clinmart.sources.scratch import materialize

# Document hash range and learning rate for each phase. A short first phase establishes what each
# hidden unit represents, so that units stay aligned across tasks when weights are averaged later.
PHASES = ((0.0, 0.1, 0.02), (0.1, 0.4, 0.01), (0.4, 1.0, 0.005))
WINDOW_STEPS = 16

# Batch size (lanes) is derived from the target update count, and task count from the minimum tokens per task.
_TARGET_UPDATES = 300
_MAX_LANES = 512
_TOKENS_PER_TASK = 400_000


class _Adam:
    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def _train_truncated_bptt(
    slots: np.ndarray, weights: Weights, shape: Shape, optimizer: _Adam, batch_size: int
) -> None:
    """Run truncated backpropagation through time on concatenated documents split into `batch_size` sequences."""
    seq_len = -(-len(slots) // batch_size)
    inputs, targets = (
        np.resize(stream, (batch_size, seq_len)).T.copy()
        for stream in (np.roll(slots, 1), slots)
    )
    state = np.zeros((shape.hidden, batch_size), np.float32)
    for start in range(0, seq_len, WINDOW_STEPS):
        steps = slice(start, start + WINDOW_STEPS)
        window = Window(weights, inputs[steps], targets[steps], state)
        optimizer.step(window.gradient(shape.unflatten()) / (WINDOW_STEPS * batch_size))
        state = window.state


def _train_phase(
    encoded: DataFrame,
    n_tokens: float,
    initial_weights: np.ndarray,
    shape: Shape,
    learning_rate: float,
) -> np.ndarray:
    n_partitions = max(1, int(n_tokens // _TOKENS_PER_TASK))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shape.unflatten(initial_weights.copy())
        tokens_seen = 0
        optimizer = None
        for batch in batches:
            slots = to_bytes(batch["slots"])[1].view(np.uint16)
            if optimizer is None:
                batch_size = int(
                    np.clip(
                        len(slots) // (WINDOW_STEPS * _TARGET_UPDATES), 4, _MAX_LANES
                    )
                )
                optimizer = _Adam(
                    weights.flat, learning_rate * min(1.0, (batch_size / 32) ** 0.5)
                )
            _train_truncated_bptt(slots, weights, shape, optimizer, batch_size)
            tokens_seen += len(slots)
        if tokens_seen:
            positions = np.arange(len(initial_weights), dtype=np.int32)
            yield pa.record_batch(
                {
                    "position": positions,
                    "value": weights.flat,
                    "tokens": np.full(len(initial_weights), tokens_seen),
                }
            )

    local_weights = (
        encoded.select("slots")
        .coalesce(n_partitions)
        .mapInArrow(train_partition, "position int, value float, tokens long")
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        local_weights.groupBy("position")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("position")
    )
    return (
        averaged["value"].to_numpy().astype(np.float32)
        if len(averaged)
        else initial_weights
    )


def train_network(
    texts: DataFrame, vocabulary: Vocabulary, n_tokens: int, seed: int
) -> np.ndarray:
    """Train for one epoch on `texts`, which contain `n_tokens` tokens, and return the flattened weights."""
    shape = vocabulary.shape
    trimmed_vocabulary = replace(
        vocabulary,
        words=pa.concat_arrays([vocabulary.words[: shape.slots]]),
        counts=np.zeros(0),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            offsets, slots = trimmed_vocabulary.encode(split_words(batch["text"]))
            yield pa.record_batch(
                {"slots": from_bytes(offsets * slots.itemsize, slots).cast(pa.binary())}
            )

    encoded = materialize(
        texts.mapInArrow(encode_partition, "slots binary").withColumn(
            "draw", uniform(seed, "slots")
        )
    )
    weights = init_weights(shape, vocabulary.slot_counts, seed).flat
    for low, high, learning_rate in PHASES:
        phase_rows = encoded.filter((F.col("draw") >= low) & (F.col("draw") < high))
        weights = _train_phase(
            phase_rows, n_tokens * (high - low), weights, shape, learning_rate
        )
    return weights
