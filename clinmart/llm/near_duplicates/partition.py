"""Candidate generation by the pigeonhole principle on a partition of the shingle universe (Deng et al., VLDB 2015).

Sets are grouped into size bands, and each band hashes all shingles into its own number of segments.
Matching sets differ in at most H shingles. If H + 1 probes are allocated to the segments, at most two
each, the sets must agree on a segment with one probe, or differ by at most one shingle on a segment
with two. The index therefore holds each segment's full signature ("whole") and its one-deletion
signatures ("short"). Each set probes where the posting lists are shortest, which avoids boilerplate.

A set is indexed in its own band, and probes every band that could hold a match no larger than itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.arrays import lengths_to_offsets, flat, owners, concat_ranges
from clinmart.llm.shingles import mix64
from clinmart.operators.batches import group_indices

_SIGNATURE_KINDS = ("whole", "short")
_COUNT_COLUMNS = ("entries", "whole_entries", "n_whole", "n_short")
_SIGNATURE_COUNTS_SCHEMA = f"signature long, block long, {' int, '.join(_COUNT_COLUMNS)} int, whole_leader long, short_leader long"
_MEMBERS_SCHEMA = "hub long, doc_id long, size long, probes boolean, indexed boolean"


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2 ** b, 2 ** (b + 1))."""
    return np.frexp(sizes)[1].astype(np.int64) - 1


def segment_count(bands: np.ndarray, percent: int) -> np.ndarray:
    """Return each band's segment count: enough for one probe per segment at its midpoint and two at its upper bound."""
    return (100 - percent) * (3 << bands) // (2 * percent) + 1


def allocate_probes(
    query_ids: np.ndarray,
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    required_probes: np.ndarray,
) -> np.ndarray:
    """Greedily allocate 0 to 2 probes per segment, cheapest first, until each query has its `required_probes`.

    A query is a (set, band) pair. `first_cost` and `second_cost` are the numbers of candidates that a
    segment's first and second probe would add.
    """
    probe_queries = np.tile(query_ids, 2)
    costs = np.concatenate((first_cost, np.maximum(first_cost, second_cost)))
    order = np.lexsort((costs, probe_queries))
    selected = order[
        concat_ranges(
            np.searchsorted(probe_queries[order], np.arange(len(required_probes))),
            required_probes,
        )
    ]
    return np.bincount(selected % len(query_ids), minlength=len(query_ids))


@dataclass(frozen=True)
class _Signatures:
    """Signatures for a batch of shingle sets.

    Each query, a (set, band) pair, has a contiguous range of segments; `segment_visit` maps each
    segment to its query. Full-segment signatures come first, in order, then one-deletion signatures.
    """

    values: np.ndarray
    segment: np.ndarray
    whole: np.ndarray
    row: np.ndarray
    indexed: np.ndarray
    segment_visit: np.ndarray
    needed_probes: np.ndarray

    @classmethod
    def of(cls, sets: pa.Table | pa.RecordBatch, percent: int) -> "_Signatures":
        offsets, shingles = flat(sets["shingles"])
        sizes = np.diff(offsets)
        index_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * percent // 100))
        rows = owners(lengths_to_offsets(index_band - min_band + 1))
        bands = concat_ranges(min_band, index_band - min_band + 1)
        max_match_size = np.minimum(sizes[rows], (2 << bands) - 1)
        required_probes = (100 - percent) * (sizes[rows] + max_match_size) // (
            100 + percent
        ) + 1

        segment_counts = segment_count(bands, percent)
        segment_offsets = lengths_to_offsets(segment_counts)
        segment_queries = owners(segment_offsets)
        query_ids = owners(lengths_to_offsets(sizes[rows]))
        query_shingles = shingles[concat_ranges(offsets[rows], sizes[rows])]
        shingle_segments = (
            segment_offsets[query_ids] + query_shingles % segment_counts[query_ids]
        )
        # Subset hashes are additive, so a one-deletion signature takes a single subtraction.
        segment_hashes = mix64(
            (bands[segment_queries] << 40)
            + concat_ranges(np.ones_like(segment_counts), segment_counts)
        )
        shingle_hashes = mix64(query_shingles)
        np.add.at(segment_hashes, shingle_segments, shingle_hashes)
        segments = np.concatenate((np.arange(len(segment_hashes)), shingle_segments))
        values = np.concatenate(
            (segment_hashes, segment_hashes[shingle_segments] - shingle_hashes)
        )
        is_full = np.arange(len(segments)) < len(segment_hashes)
        query_ids = segment_queries[segments]
        return cls(
            values,
            segments,
            is_full,
            rows[query_ids],
            (bands == index_band[rows])[query_ids],
            segment_queries,
            required_probes,
        )


def _count_signatures(
    sets: pa.RecordBatch, block_id: int, percent: int
) -> pa.RecordBatch:
    """Aggregate a block by signature: total and full-segment occurrences, posting counts and minimum ranks."""
    signatures = _Signatures.of(sets, percent)
    unique_signatures, codes = np.unique(signatures.values, return_inverse=True)
    num_signatures = len(unique_signatures)
    columns = {
        "signature": unique_signatures,
        "block": np.full(num_signatures, block_id),
    }
    posting_masks = {
        "whole": signatures.indexed & signatures.whole,
        "short": signatures.indexed & ~signatures.whole,
    }
    for name, mask in zip(
        _COUNT_COLUMNS, (slice(None), signatures.whole, *posting_masks.values())
    ):
        columns[name] = np.bincount(codes[mask], minlength=num_signatures).astype(
            np.int32
        )
    for kind, mask in posting_masks.items():
        min_ranks = np.full(num_signatures, np.iinfo(np.int64).max)
        np.minimum.at(
            min_ranks, codes[mask], sets["rank"].to_numpy()[signatures.row[mask]]
        )
        columns[f"{kind}_leader"] = pa.array(min_ranks, mask=columns[f"n_{kind}"] == 0)
    return pa.record_batch(columns)


def _posting_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Return, per block, the length and minimum rank of each posting list that can produce a candidate pair.

    Blocks are pre-aggregated before the shuffle, so even the hottest signature has only one row per block.
    """

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in group_indices(batch["block"].to_numpy()):
                yield _count_signatures(batch.take(rows), block_id, percent)

    signature_window = Window.partitionBy("signature")
    totals = {name: F.sum(name).over(signature_window) for name in _COUNT_COLUMNS}
    min_ranks = {
        f"{kind}_leader": F.min(f"{kind}_leader").over(signature_window)
        for kind in _SIGNATURE_KINDS
    }
    posting_stats = sets.mapInArrow(
        aggregate_blocks, _SIGNATURE_COUNTS_SCHEMA
    ).withColumns({**totals, **min_ranks})
    return posting_stats.filter(
        "entries > 1 AND whole_entries > 0 AND n_whole + n_short > 0"
    ).drop("entries", "whole_entries")


def _choose_hubs(sets: pa.Table, posting_stats: pa.Table, percent: int) -> pa.Table:
    signatures = _Signatures.of(sets, percent)
    positions = pc.index_in(
        pa.array(signatures.values), posting_stats["signature"].combine_chunks()
    )
    matched, posting_stats = np.flatnonzero(positions.is_valid()), posting_stats.take(
        positions.drop_null()
    )
    segments, is_full, rows, is_indexed = (
        values[matched]
        for values in (
            signatures.segment,
            signatures.whole,
            signatures.row,
            signatures.indexed,
        )
    )
    lengths = {kind: posting_stats[f"n_{kind}"].to_numpy() for kind in _SIGNATURE_KINDS}
    candidate_counts = {
        "whole": lengths["whole"] - (is_full & is_indexed),
        "short": lengths["short"] * is_full,
    }

    def sum_by_segment(counts: np.ndarray) -> np.ndarray:
        return np.bincount(segments, counts, len(signatures.segment_visit))

    first_cost = sum_by_segment(candidate_counts["whole"] * is_full)
    second_cost = sum_by_segment(
        candidate_counts["whole"] * ~is_full + candidate_counts["short"]
    )
    probe_counts = allocate_probes(
        signatures.segment_visit, first_cost, second_cost, signatures.needed_probes
    )[segments]
    probe_masks = {
        "whole": probe_counts >= np.where(is_full, 1, 2),
        "short": probe_counts == 2,
    }
    posting_masks = {"whole": is_indexed & is_full, "short": is_indexed & ~is_full}

    # A set that probes a signature's one-deletion postings also probes its full-segment postings, so they can share a hub.
    full_min_rank = posting_stats["whole_leader"]
    min_ranks = {
        "whole": full_min_rank,
        "short": pc.min_element_wise(full_min_rank, posting_stats["short_leader"]),
    }
    probed_lengths = {
        "whole": lengths["whole"],
        "short": lengths["whole"] + lengths["short"],
    }

    def build_members(kind: str) -> pa.Table:
        hub_ids = min_ranks[kind].fill_null(0).to_numpy() ^ mix64(
            _size_band(probed_lengths[kind]) // 4
        )
        is_probe = probe_masks[kind] & (candidate_counts[kind] > 0)
        return pa.table(
            {
                "hub": hub_ids,
                "row": rows,
                "probes": is_probe,
                "indexed": posting_masks[kind],
            }
        ).filter(is_probe | posting_masks[kind])

    members = pa.concat_tables(map(build_members, _SIGNATURE_KINDS)).group_by(
        ["hub", "row"], use_threads=False
    )
    members = members.aggregate([("probes", "any"), ("indexed", "any")])
    return pa.table(
        {
            "hub": members["hub"],
            "doc_id": sets["doc_id"].take(members["row"]),
            "size": pc.list_value_length(sets["shingles"])
            .cast(pa.int64())
            .take(members["row"]),
            "probes": members["probes_any"],
            "indexed": members["indexed_any"],
        }
    )


def hub_members(sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate sets in each `hub`, flagged as `probes` and/or `indexed`, without enumerating pairs.

    For every matching pair, some hub has the larger set probing and the other indexed; for equal
    sizes, there is a hub in each direction. A hub merges posting lists of similar length that have the
    same minimum-`rank` set, so a cluster of near-duplicates is compared in a few hubs rather than once
    per segment. `sets` has `doc_id`, `shingles`, `rank` and `block`, which groups rows of bounded total size.
    """
    blocks = sets.groupBy("block").cogroup(
        _posting_lists(sets, percent).groupBy("block")
    )
    return blocks.applyInArrow(
        lambda block, posting_stats: _choose_hubs(block, posting_stats, percent),
        _MEMBERS_SCHEMA,
    )
