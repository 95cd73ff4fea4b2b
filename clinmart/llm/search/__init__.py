"""Exact top-k inner product search using M-trees."""

from clinmart.llm.search.index import VectorIndex, build_index, quantize

__all__ = ["VectorIndex", "build_index", "quantize"]
