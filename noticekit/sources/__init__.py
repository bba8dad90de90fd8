"""Readers for the library snapshot tables."""

from noticekit.sources.snapshot import LibrarySnapshot, SchemaMismatch, read_table
from noticekit.sources.schemas import TABLE_SCHEMAS

__all__ = ["LibrarySnapshot", "SchemaMismatch", "read_table", "TABLE_SCHEMAS"]
