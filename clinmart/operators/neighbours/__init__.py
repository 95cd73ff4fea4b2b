"""Nearest-neighbour (KNN) imputation.

The squared distance between two rows is summed over the features present in both, scaled to the total
feature count and rounded to 6 decimal places. It is undefined for rows with no features in common.
Arrays represent missing values as NaN.
"""

from clinmart.operators.neighbours.search import NEIGHBOURS, NeighbourSearch

__all__ = ["NEIGHBOURS", "NeighbourSearch"]
