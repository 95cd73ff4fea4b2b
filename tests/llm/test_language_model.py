import math
import random
from collections import Counter

import numpy as np
import pytest

from clinmart.llm import jobs
from clinmart.llm.arrays import lengths_to_offsets
from clinmart.llm.language_model import Shape, fit_language_model
from clinmart.llm.language_model.gru import END_SLOT, Window, log_likelihoods
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    random_words,
    with_extra_columns,
    split_words,
)

SHAPE = Shape(hidden=3, classes=2, members=3)


def random_weights(seed):
    return SHAPE.unflatten(
        np.random.default_rng(seed).normal(size=len(SHAPE.unflatten().flat))
    )


def reference_forward_pass(weights, slots):
    """Compute the log-likelihood one token at a time using the standard GRU recurrence."""
    state = np.zeros(SHAPE.hidden)
    log_likelihood = 0.0
    for prev_slot, slot in zip([END_SLOT, *slots], slots):
        input_proj = np.split(
            weights.input_gates @ weights.embedding[prev_slot]
            + weights.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(weights.state_gates @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(slot, SHAPE.members)
        for matrix, target in (
            (weights.class_output, class_id),
            (weights.member_output[class_id], member_id),
        ):
            exp_logits = np.exp(np.append(state, 1) @ matrix)
            log_likelihood += np.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


@pytest.mark.parametrize("window_tokens", [1, 7, 1000])
def test_hidden_state_carries_across_windows(window_tokens):
    rng = np.random.default_rng(1)
    weights = random_weights(1)
    sequences = [
        [*rng.integers(1, SHAPE.slots, length), END_SLOT]
        for length in (5, 0, 60, 17, 17)
    ]
    actual = log_likelihoods(
        weights,
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        window_tokens,
    )
    assert actual == pytest.approx(
        [reference_forward_pass(weights, slots) for slots in sequences]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = random_weights(2).flat
    inputs, targets = rng.integers(SHAPE.slots, size=(2, 6, 4))
    state = rng.uniform(-1, 1, (SHAPE.hidden, 4))

    def make_window(parameters):
        return Window(SHAPE.unflatten(parameters), inputs, targets, state)

    def central_difference(delta):
        return (
            make_window(flat_weights - delta).log_probabilities
            - make_window(flat_weights + delta).log_probabilities
        ).sum() / 2e-6

    actual = make_window(flat_weights).gradient(
        SHAPE.unflatten(np.zeros_like(flat_weights))
    )
    assert actual == pytest.approx(
        list(map(central_difference, np.eye(len(flat_weights)) * 1e-6)), abs=1e-6
    )


def reference_tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def test_edge_case_scores_match_with_broadcast_and_joined_counts(spark):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, 50, 3000)) for _ in range(40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "same row",
        "same row",
        " ".join(random_words(rng, 20_000, 3000)),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs = with_extra_columns(
        make_documents(spark, texts, ids), "score", "n_tokens", "word"
    )
    broadcast_df, joined_df = (
        fit_language_model(
            make_documents(spark, train_texts).coalesce(1),
            Shape(4, 4, 4),
            broadcast_limit,
        ).score(docs)
        for broadcast_limit in (10_000, 30)
    )
    assert_same_rows(broadcast_df, joined_df)

    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    rows = broadcast_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = reference_tokenize(texts[ids.index(row.doc_id)])
        expected_base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row.base_score == pytest.approx(expected_base_score)
            and -math.inf < row.score < 0
        )


def test_model_learns_word_order(spark):
    sentence = "the quick brown fox jumps over a lazy dog".split()
    model = fit_language_model(
        make_documents(spark, [" ".join(sentence * (1 + n % 40)) for n in range(200)])
    )
    docs = make_documents(spark, map(" ".join, (sentence * 3, sentence[::-1] * 3)))
    forward_row, reversed_row = model.score(docs).orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < forward_row.score * 4


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df)
    row = model.score(make_documents(spark, ["a b"])).first()
    assert (model.tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(empty_df).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium):
    scores = to_pandas(jobs.language_model_scores(spark, medium))
    held_out = scores[scores["held_out"]]
    assert (held_out["score"] - held_out["base_score"]).sum() / held_out[
        "n_tokens"
    ].sum() > 0.2
