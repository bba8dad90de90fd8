"""Build small snapshot folders from hand-written rows."""

from __future__ import annotations

import tempfile

from noticekit.sources.schemas import TABLE_SCHEMAS


def write_snapshot(spark, tables: dict[str, list[tuple]]) -> str:
    """Write every library table (empty unless given) under a fresh folder."""
    root = tempfile.mkdtemp(prefix="noticekit-tables-")
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
