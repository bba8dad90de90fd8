"""Reading the library tables from the circulation database over JDBC.

Each table is read in parallel range slices of its id column. Separate JDBC reads do not
share a database snapshot, so the usual path is to export all tables once with
``export_snapshot`` and run the jobs on the exported Parquet folder.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.sources.snapshot import SchemaMismatch
from noticekit.sources.schemas import LIBRARY_TABLES, TABLE_SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str | None = None,
                    properties: dict | None = None, num_partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC as the declared schema of library table ``name``.

    With ``num_partitions`` > 1 the read is split into that many range queries over the
    id column, between its smallest and largest value (found with one aggregate query).
    Columns are cast to the declared types; list-valued columns must already arrive as
    arrays (for example from a database array type).
    """
    name = name or table
    options = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    declared = TABLE_SCHEMAS[name]
    key = declared.fields[0].name
    reader = spark.read.format("jdbc").options(**options)
    if num_partitions > 1:
        quoted = f'"{key}"'
        bounds_query = f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}"
        bounds = spark.read.format("jdbc").options(**options).option("query", bounds_query).load().first()
        if bounds is not None and bounds[0] is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", str(int(bounds[0])))
                      .option("upperBound", str(int(bounds[1]) + 1)).option("numPartitions", str(num_partitions)))
    raw = reader.option("dbtable", table).load()
    present = {c.lower(): c for c in raw.columns}
    columns = []
    for field in declared.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise SchemaMismatch(f"table {table}: missing column {field.name}")
        columns.append(F.col(source).cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def export_snapshot(spark: SparkSession, url: str, out_dir: str, tables: Iterable[str] = LIBRARY_TABLES,
                    properties: dict | None = None, num_partitions: int = 8, table_names: dict | None = None) -> list[str]:
    """Export library tables to ``<out_dir>/<table>.parquet`` for the jobs to read.

    ``table_names`` maps a library table to its database name (for example
    ``{"usr": "patrons"}``). Each folder is written once; an existing one is an error.
    Returns the folders written.
    """
    written = []
    for name in tables:
        source = (table_names or {}).get(name, name)
        df = read_jdbc_table(spark, url, source, name=name, properties=properties, num_partitions=num_partitions)
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.parquet(path)
        written.append(path)
    return written
