"""The incrementally loaded star schema, its staging table, and a small full-refresh star schema."""

from clinmart.warehouse.star import Warehouse

__all__ = ["Warehouse"]
