"""The vendor's pipe-delimited feed file.

Fields are cleaned and minimally quoted by Column expressions, lines are LF-terminated
UTF-8. The header line is always written, so an empty feed is a header-only file.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from noticekit.functions.text import feed_line

# Column-name fragments (any case) that mark date-like feed columns.
DATE_COLUMN_MARKERS = ("DATE", "TIME", "AVAILABLE", "PICKUP", "DUE")
_DATE_PREFIX = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})[T\s].*$"


def truncate_date_columns(rows: DataFrame) -> DataFrame:
    """Cut date-like columns to their date: in every column whose name holds one of the
    markers, text starting with ``yyyy-MM-dd`` and then T or white space keeps only the
    date. Other columns are unchanged."""
    out = []
    for field in rows.schema.fields:
        col = F.col(field.name)
        if any(m in field.name.upper() for m in DATE_COLUMN_MARKERS):
            col = F.regexp_replace(col.cast("string"), _DATE_PREFIX, "$1")
        out.append(col.alias(field.name))
    return rows.select(*out)


def header_names(columns: Sequence[str], spaces: bool) -> list[str]:
    return [c.replace("_", " ") for c in columns] if spaces else list(columns)


def feed_lines(rows: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str],
               header_spaces: bool = False) -> DataFrame:
    """(is_header, sort columns..., line) for a feed: the header line plus one line per
    row. Date columns are written as ``yyyy-MM-dd``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keyed = rows.select(F.lit(False).alias("is_header"),
                        *[c.alias(f"_k{i}") for i, c in enumerate(order_cols)],
                        feed_line(*[F.col(c) for c in columns]).alias("line"))
    header_text = "|".join(header_names(columns, header_spaces))
    header = rows.sparkSession.range(1).select(
        F.lit(True).alias("is_header"),
        *[F.lit(None).cast(keyed.schema[f"_k{i}"].dataType).alias(f"_k{i}") for i in range(len(order_cols))],
        F.lit(header_text).alias("line"))
    return header.unionByName(keyed)


def in_order(lines: DataFrame) -> DataFrame:
    """The header first, then rows by the sort columns."""
    keys = [c for c in lines.columns if c.startswith("_k")]
    return lines.orderBy(F.desc("is_header"), *[F.asc_nulls_last(k) for k in keys])


def write_feed_file(lines: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> int:
    """Write feed lines in order and return the number of rows without the header, counted on the way.

    The global sort range-partitions the lines, so part files concatenated in name order
    form the feed; ``single_file`` writes one part and suits small feeds. An existing
    folder at ``path`` is an error unless ``mode`` says otherwise.
    """
    ordered = in_order(lines)
    if single_file:
        ordered = ordered.coalesce(1)
    written = Observation()
    ordered = ordered.observe(written, F.count_if(~F.col("is_header")).alias("rows"))
    ordered.select("line").write.mode(mode).option("lineSep", "\n").option("encoding", "UTF-8").text(path)
    return written.get["rows"]


def write_feed_files_by(rows: DataFrame, group_col: str, columns: Sequence[str], order_by: Sequence[Column | str],
                        path: str, header_spaces: bool = False, mode: str = "errorifexists") -> None:
    """One feed file per value of ``group_col`` (rows with a null value form their own
    file), each with its header first and rows in order.

    The header rows are made per group from the distinct groups; one global sort on
    (group, header first, sort keys) feeds a partitioned text write, so every group's
    folder holds its lines in order.
    """
    keyed = rows.select(F.col(group_col).alias("_group"), *[
        (F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(order_by)],
        feed_line(*[F.col(c) for c in columns]).alias("line")).withColumn("is_header", F.lit(False))
    groups = rows.select(F.col(group_col).alias("_group")).distinct()
    header_text = "|".join(header_names(columns, header_spaces))
    headers = groups.select("_group", *[F.lit(None).cast(keyed.schema[f"_k{i}"].dataType).alias(f"_k{i}")
                                        for i in range(len(order_by))],
                            F.lit(header_text).alias("line"), F.lit(True).alias("is_header"))
    keys = [f"_k{i}" for i in range(len(order_by))]
    ordered = headers.unionByName(keyed).orderBy(F.asc_nulls_last("_group"), F.desc("is_header"),
                                                 *[F.asc_nulls_last(k) for k in keys])
    (ordered.select(F.col("_group").alias(group_col), "line").write.mode(mode)
     .partitionBy(group_col).option("lineSep", "\n").text(path))
