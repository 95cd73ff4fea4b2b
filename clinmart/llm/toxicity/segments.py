"""Find all maximal-scoring segments in a batch of sequences in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np

from clinmart.llm.arrays import lengths_to_offsets


class Segments(NamedTuple):
    """Parallel arrays: segment i is in sequence `owners[i]` and spans positions `firsts[i]` to `lasts[i]` inclusive."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Return the maximal-scoring segments of each sequence delimited by `offsets`.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right.
    Scores are integers so that one sequence's result does not depend on the others. Only positive
    scores can start or end a segment, so the scan uses prefix sums to skip the rest.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(offsets, positive_indices, side="right") - 1
    # Per segment: start, end, prefix sums before and after it, and the nearest earlier segment with a lower start sum.
    starts, ends, start_sums, end_sums, prev_lower = stack = [], [], [], [], []
    num_finalized, current_id = 0, -1
    candidates = (
        sequence_ids,
        positive_indices,
        prefix_sums[positive_indices],
        prefix_sums[positive_indices + 1],
    )
    for sequence_id, end, start_sum, end_sum in zip(
        *(values.tolist() for values in candidates)
    ):
        if sequence_id != current_id:
            num_finalized = len(starts)
            current_id = sequence_id
        start, index = end, len(starts) - 1
        while index >= num_finalized:
            if start_sums[index] >= start_sum:
                index = prev_lower[index]
            elif end_sums[index] < end_sum:
                start = starts[index]
                start_sum = start_sums[index]
                prev_index = prev_lower[index]
                for values in stack:
                    del values[index:]
                index = prev_index
            else:
                break
        for values, value in zip(stack, (start, end, start_sum, end_sum, index)):
            values.append(value)
    starts = np.array(starts, np.int64)
    ends = np.array(ends, np.int64)
    segment_sequence_ids = np.searchsorted(offsets, starts, side="right") - 1
    return Segments(
        segment_sequence_ids, starts, ends, prefix_sums[ends + 1] - prefix_sums[starts]
    )
