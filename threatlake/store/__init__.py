"""Parquet tables managed by the library: the observation store and its derived tables."""

from threatlake.store.tables import Store

__all__ = ["Store"]
