"""Readers and writers for the retailer's tables and change feeds."""

from velomart.sources.tables import SCHEMAS, Shop, load_shop, read_table

__all__ = ["SCHEMAS", "Shop", "load_shop", "read_table"]
