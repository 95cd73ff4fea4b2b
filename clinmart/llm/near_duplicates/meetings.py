"""Exact Jaccard comparison of the sets in each candidate group, within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clinmart.llm.arrays import lengths_to_offsets, flat, concat_ranges
from clinmart.operators.batches import group_indices

LINKS_SCHEMA = "node long, other long"
PAIRS_SCHEMA = "doc_id long, other_id long, intersection long, union long"

# When only connectivity is needed, a set is compared with this many candidates first, then with growing batches.
_INITIAL_COMPARISONS = 8


class _CandidateGroup:
    """Shingle sets sorted by size and id. Each probe set is compared with the indexed sets that precede it."""

    def __init__(
        self, sizes: np.ndarray, shingles: np.ndarray, indexed: np.ndarray, percent: int
    ):
        self.sizes = sizes
        self._bounds = lengths_to_offsets(sizes)
        self._percent = percent
        self._codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        doc_frequencies = np.bincount(self._codes)
        self._shared = np.add.reduceat(
            doc_frequencies[self._codes] > 1, self._bounds[:-1]
        )
        priority_order = np.argsort(sizes - self._shared, kind="stable")
        self._likeliest = priority_order[indexed[priority_order]]
        self._held = np.zeros(len(doc_frequencies), bool)

    def _is_enough(
        self, overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self.sizes[probe] + self.sizes[candidates] - overlap
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets that share enough shingles with the group to possibly match `probe`, most likely first."""
        preceding = self._likeliest[self._likeliest < probe]
        return preceding[
            self._is_enough(
                np.minimum(self._shared[probe], self._shared[preceding]),
                probe,
                preceding,
            )
        ]

    def partners(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that match the probe set, and the sizes of their intersections with it."""
        probe_codes = self._codes[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self.sizes[candidates]
        self._held[probe_codes] = True
        overlap = np.add.reduceat(
            self._held[self._codes[concat_ranges(self._bounds[candidates], sizes)]],
            lengths_to_offsets(sizes)[:-1],
        )
        self._held[probe_codes] = False
        is_match = self._is_enough(overlap, probe, candidates)
        return candidates[is_match], overlap[is_match]


def _iter_candidate_groups(
    pack: pa.Table, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _CandidateGroup]]:
    """Yield (row indices, probe positions within those rows, group) for each candidate group in `pack`."""
    offsets, shingles = flat(pack["shingles"])
    sizes, (doc_ids, is_probe, is_indexed) = np.diff(offsets), (
        pack[name].to_numpy() for name in ("doc_id", "probes", "indexed")
    )
    for _, rows in group_indices(pack["meeting"].to_numpy()):
        rows = rows[np.lexsort((doc_ids[rows], sizes[rows]))]
        group = _CandidateGroup(
            sizes[rows],
            shingles[concat_ranges(offsets[rows], sizes[rows])],
            is_indexed[rows],
            percent,
        )
        yield rows, np.flatnonzero(is_probe[rows]), group


def spanning_links(pack: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect the `label`s of all matching sets, skipping pairs that are already connected."""
    old_labels = pack["label"].to_numpy()
    new_labels = old_labels.copy()
    for rows, probe_positions, group in _iter_candidate_groups(pack, percent):
        labels = old_labels[rows]
        for probe in probe_positions:
            pending = group.candidates(probe)
            batch_size = _INITIAL_COMPARISONS
            while len(pending := pending[labels[pending] != labels[probe]]):
                merged_labels = labels[
                    np.append(group.partners(probe, pending[:batch_size])[0], probe)
                ]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
        new_labels[rows] = labels
    yield pa.record_batch({"node": old_labels, "other": new_labels}).filter(
        old_labels != new_labels
    )


def linked_pairs(pack: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Yield all matching pairs, smaller id first, in one batch per probe set."""
    for rows, probe_positions, group in _iter_candidate_groups(pack, percent):
        ids = pack["doc_id"].take(rows).to_numpy()
        for probe in probe_positions:
            matches, overlap = group.partners(probe, group.candidates(probe))
            if len(matches):
                pair_ids = {
                    "doc_id": np.minimum(ids[probe], ids[matches]),
                    "other_id": np.maximum(ids[probe], ids[matches]),
                }
                union = group.sizes[probe] + group.sizes[matches] - overlap
                yield pa.record_batch(
                    {**pair_ids, "intersection": overlap, "union": union}
                )
