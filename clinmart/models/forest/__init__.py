"""Random forests that are deterministic regardless of the order or partitioning of the training rows."""

__all__ = []
