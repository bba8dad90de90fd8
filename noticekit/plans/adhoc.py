"""Operator-supplied extract queries over a snapshot with the library scope bound."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from noticekit.functions.time import as_utc
from noticekit.plans.scope import scope_units
from noticekit.session import new_work_dir
from noticekit.sinks.feed_file import feed_lines, write_feed_file
from noticekit.sources.schemas import LIBRARY_TABLES
from noticekit.sources.snapshot import LibrarySnapshot

# A subscriber-style extract: SMS numbers of live patrons homed in the scope. The
# ``{scope}`` placeholder is bound to the resolved units; tables are named in braces.
DEFAULT_EXTRACT_SQL = """
SELECT s.id AS setting_id, u.id AS usr, u.home_ou, s.value AS sms_value
FROM (SELECT DISTINCT id, usr, name, value FROM {usr_setting}) s
JOIN {usr} u ON u.id = s.usr
WHERE s.name = 'opac.default_sms_notify'
  AND u.deleted = false
  AND u.home_ou IN (SELECT id FROM {scope})
"""


def run_scoped_sql(snap: LibrarySnapshot, sql: str, scope: DataFrame, **args) -> DataFrame:
    """Run ``sql`` with each ``{table}`` placeholder bound to that snapshot table and
    ``{scope}`` bound to the scope's unit ids. Values are bound as DataFrames, never
    spliced as text; ``args`` are named SQL parameters (``:name``)."""
    frames = {name: snap.table(name) for name in LIBRARY_TABLES if "{" + name + "}" in sql}
    return snap.spark.sql(sql, args=args or None, scope=scope, **frames)


def scoped_sql_extract(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_EXTRACT_SQL,
                       scope: str | None = None, **args) -> DataFrame:
    """Run an operator's extract query with the resolved library scope bound."""
    snap = LibrarySnapshot(spark, tables_dir)
    return run_scoped_sql(snap, sql, scope_units(snap, names=scope), **args)


# Text in which a question mark is no parameter marker: quoted strings and names, and comments.
_NO_MARKERS = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.DOTALL)
SCOPE_IDS = "$$ORG_UNIT_FILTER$$"

# Patrons with SMS notices whose account expires in a period, in the scope of their home library.
EXPIRY_SQL = """
SELECT c.barcode AS PATRON_BARCODE, CAST(u.expire_date AS DATE) AS EXPIRE_DATE, o.shortname AS HOME_LIBRARY
FROM {usr} u JOIN {card} c ON c.id = u.card JOIN {org_unit} o ON o.id = u.home_ou
WHERE u.deleted = false AND u.home_ou IN ($$ORG_UNIT_FILTER$$) AND u.expire_date >= ? AND u.expire_date < ?
  AND u.id IN (SELECT usr FROM {usr_setting} WHERE name = 'opac.default_sms_notify')
  AND u.id IN (SELECT usr FROM {usr_setting} WHERE name = 'opac.hold_notify' AND value ILIKE '%sms%')
"""


def run_sql_with_values(snap: LibrarySnapshot, sql: str, values: Sequence, scope: DataFrame) -> DataFrame:
    """Run ``sql`` with each ``?`` bound to the next value, as data, and ``$$ORG_UNIT_FILTER$$`` to the scope's unit ids.

    Tables are named in braces; other braces are doubled. Values and markers must be equal in number.
    """
    markers = _NO_MARKERS.sub("", sql).count("?")
    if markers != len(values):
        raise ValueError(f"the query has {markers} parameter markers for {len(values)} values")
    sql = sql.replace(SCOPE_IDS, "SELECT id FROM {scope}")
    frames = {name: snap.table(name) for name in LIBRARY_TABLES if "{" + name + "}" in sql}
    frames |= {"scope": scope} if "{scope}" in sql else {}
    return snap.spark.sql(sql, args=list(values) or None, **frames)


def account_expiry_extract(spark: SparkSession, tables_dir: str, sql: str = EXPIRY_SQL,
                           values: Sequence = (as_utc("2024-01-15 12:00:00"), as_utc("2024-04-15 12:00:00")),
                           scope: str | None = None, file_path: str | None = None) -> DataFrame:
    """A feed from an operator's own query, by default of accounts that expire within three months.

    The scope defaults to all libraries. The feed file goes to ``file_path``, a fresh folder by default, ordered by its columns.
    """
    snap = LibrarySnapshot(spark, tables_dir)
    units = scope_units(snap, names=scope) if scope else scope_units(snap, unit_ids=[1])
    rows = run_sql_with_values(snap, sql, values, units).checkpoint()
    write_feed_file(feed_lines(rows, rows.columns, rows.columns), file_path or new_work_dir(spark, "account_expiry"))
    return rows
