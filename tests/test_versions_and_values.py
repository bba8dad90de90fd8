"""Refreshed tables, queries with bound values, and long renewal chains; all rows are made up for the test."""

import glob
import os
from datetime import timedelta

import pytest

from noticekit.operators.chains import chain_roots
from noticekit.plans import adhoc
from noticekit.sources.schemas import TABLE_SCHEMAS
from noticekit.sources.snapshot import LibrarySnapshot
from noticekit.sources.versions import differing_keys, read_stored, refresh, store
from tests.builders import write_snapshot
from tests.test_feed_edges import AS_OF, loan, org, usr


def loans(spark, *rows):
    return spark.createDataFrame([loan(i, u, 100, 1, AS_OF) for i, u in rows], TABLE_SCHEMAS["circulation"])


def test_refresh(spark, tmp_path):
    root = str(tmp_path)
    assert read_stored(spark, root, "circulation").count() == 0
    store(loans(spark, (1, 1), (2, 1), (3, 1)), root, "circulation")
    changes = loans(spark, (2, 7), (2, 7), (4, 7))
    wanted = loans(spark, (1, 1), (2, 7), (3, 1), (4, 7))
    assert tuple(refresh(changes, root, "circulation").first()) == (1, 1, 2)
    assert differing_keys(read_stored(spark, root, "circulation"), wanted).isEmpty()
    assert {r.id for r in differing_keys(wanted, loans(spark, (1, 1), (2, 1), (5, 1))).collect()} == {2, 3, 4, 5}
    # A state whose writing stopped midway has files but no mark of completion.
    os.makedirs(tmp_path / "circulation" / "v3")
    (tmp_path / "circulation" / "v3" / "part-0.parquet").write_text("half a file")
    assert read_stored(spark, root, "circulation").count() == 4
    assert tuple(refresh(changes, root, "circulation").first()) == (0, 2, 2)
    assert differing_keys(read_stored(spark, root, "circulation"), wanted).isEmpty()


def test_values_and_scope(spark, tmp_path):
    tables = write_snapshot(spark, {
        "org_unit": [org(1, None, 1, "CONS"), org(2, 1, 2, "IN"), org(3, 1, 2, "OUT")],
        "usr": [usr(1, 11, 2), usr(2, 12, 3), usr(3, 13, 2, locale="x' OR '?'='?")]})
    snap, inside = LibrarySnapshot(spark, tables), spark.createDataFrame([(2,)], "id long")
    sql = "SELECT id, '?' AS mark /* ? */ FROM {usr} -- why?\nWHERE home_ou IN ($$ORG_UNIT_FILTER$$) AND locale = ? AND id < ?"
    run = lambda *values: [r.id for r in adhoc.run_sql_with_values(snap, sql, values, inside).collect()]
    assert run("x' OR '?'='?", 9) == [3] and run("en-US", 9) == [1] and run("en-US", 1) == []
    for values in ((), ("a",), ("a", 1, 2)):
        with pytest.raises(ValueError):
            run(*values)
    path = str(tmp_path / "feed")
    assert adhoc.account_expiry_extract(spark, tables, file_path=path).count() == 0
    text = "".join(open(part).read() for part in sorted(glob.glob(f"{path}/part-*")))
    assert text == "PATRON_BARCODE|EXPIRE_DATE|HOME_LIBRARY\n"


def test_accounts_that_expire(spark):
    end = lambda row, day: (*row[:7], day)
    sms = [(10 * u + i, u, name, '"SMS"') for u in (1, 2, 3, 4) for i, name in enumerate(("opac.default_sms_notify", "opac.hold_notify"))]
    tables = write_snapshot(spark, {
        "org_unit": [org(1, None, 1, "CONS"), org(2, 1, 2, "IN")], "usr_setting": [*sms, *sms],
        "card": [(u + 10, u, f"P{u}", True) for u in (1, 2, 3, 4, 5)],
        "usr": [end(usr(1, 11, 2), AS_OF), end(usr(2, 12, 2), AS_OF + timedelta(days=91)), end(usr(3, 13, 77), AS_OF),
                end(usr(4, 99, 2), AS_OF), end(usr(5, 15, 2), AS_OF)]})
    assert [(r.PATRON_BARCODE, str(r.EXPIRE_DATE), r.HOME_LIBRARY) for r in adhoc.account_expiry_extract(spark, tables).collect()] == [
        ("P1", "2024-01-15", "IN")]


def test_long_chains_and_circles(spark):
    """A chain of 1,000 loans, one that hangs on a missing loan, and two loans that renew each other with a third behind them."""
    rows = [(i, i - 1 if i else None) for i in range(1000)] + [(2000, 5000), (2001, 2000), (3000, 3001), (3001, 3000), (3002, 3000), (4000, 4000)]
    got = {r.circ_id: (r.root_circ, r.depth) for r in chain_roots(spark.createDataFrame(rows, "id long, parent_circ long")).collect()}
    assert got == {i: (0, i) for i in range(1000)} | {2000: (2000, 0), 2001: (2000, 1), 3000: (3001, 1), 3001: (3000, 1), 3002: (3001, 2), 4000: (4000, 0)}
