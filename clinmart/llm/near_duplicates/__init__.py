"""Near-duplicate detection using an exact, partition-based Jaccard self-join on word shingles and connected components."""

from clinmart.llm.near_duplicates.join import (
    drop_near_duplicates,
    link_near_duplicates,
    similar_pairs,
)

__all__ = ["drop_near_duplicates", "link_near_duplicates", "similar_pairs"]
