"""Feed boundaries on a small hand-made snapshot.

All patrons, barcodes and phone numbers below are made up for the test.
"""

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from noticekit.plans import feeds
from tests.builders import write_snapshot

UTC = timezone.utc
AS_OF = datetime(2024, 1, 15, 12, 0, tzinfo=UTC)
MIDNIGHT = datetime(2024, 1, 15, 0, 0, tzinfo=UTC)
START = datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
SEC = timedelta(seconds=1)


def org(i, parent, t, short, thresholds=None):
    return (i, parent, t, short, f"Unit {short}", thresholds)


def usr(i, card, home, deleted=False, locale="en-US"):
    return (i, card, 2, home, locale, deleted, START, START + timedelta(days=900))


def loan(i, u, lib, copy, due, *, checkin=None, finish=None, stop=None, ren=2, bal=None, checks=(True,),
         parent=None):
    return (i, u, lib, copy, parent, START, due, checkin, finish, stop, ren, None,
            None if bal is None else D(bal), None if checks is None else list(checks))


def hold(i, u, copy, *, shelf=AS_OF - timedelta(days=1), expire=AS_OF + timedelta(days=6), fulfilled=None,
         captured=True):
    return (i, u, u, 100, 100, "T", 1, copy, START, shelf if captured else None, shelf, expire, fulfilled,
            None, None, None, None)


COPIES = [5010, 5030, 5040, 5050, 5060, 5070, 5080, 5090, 5100, 1010, 1110, 1120, 1130, 1140, 1170, 1180, 1190,
          7010, 901]


@pytest.fixture(scope="module")
def snapshot(spark):
    tables = {
        "org_unit": [org(1, None, 1, "CONS"), org(2, 1, 2, "EPJ"), org(3, 1, 2, "VEX"),
                     org(100, 2, 3, "EPJ-QUI00", [(2, 1, D("10.00")), (3, 1, None), (2, 2, D("1.00"))]),
                     org(105, 3, 3, "VEX-WIL00", [(2, 1, D("12.00"))]), org(106, 3, 3, "vex-bel01")],
        "usr": [usr(1, 11, 100), usr(2, 12, 100), usr(3, 13, 100, deleted=None), usr(4, 99, 100),
                usr(5, 15, 105), usr(7, 17, 105)],
        "card": [(11, 1, "P0001", True), (12, 2, "P0002", True), (13, 3, "P0003", True), (15, 5, "P0005", True),
                 (17, 7, "P0007 ", True)],
        "usr_setting": [
            (1, 1, "opac.default_sms_notify", '"+1 (203) 555-0100"'), (2, 1, "opac.hold_notify", '"Email:SMS"'),
            (3, 2, "opac.default_sms_notify", '"2035550101"'), (4, 2, "opac.hold_notify", '"email"'),
            (5, 3, "opac.default_sms_notify", '"2035550102"'), (6, 3, "opac.hold_notify", '"sms"'),
            (7, 4, "opac.default_sms_notify", '"2035550103"'), (8, 4, "opac.hold_notify", '"sms"'),
            (9, 5, "opac.default_sms_notify", None), (10, 5, "opac.hold_notify", '"phone:sms"'),
            (10, 5, "opac.hold_notify", '"phone:sms"'),
            (11, 7, "opac.default_sms_notify", '"n/a"'), (12, 7, "opac.hold_notify", '"SMS"'),
            (13, 1, "opac.default_sms_notify", '"1035550100"')],
        "standing_penalty": [(1, 7, 105, 3, START, None, None), (2, 5, 105, 2, START, AS_OF, None),
                             (3, 5, 105, 4, START, None, None)],
        "circulation": [
            # patron 1 at unit 100: threshold 10, positive balances 8 + 4 = 12 -> 2.00 over
            loan(101, 1, 100, 1010, MIDNIGHT, bal="8.00"),
            loan(102, 1, 100, 1010, MIDNIGHT, checkin=START, bal="4.00"),
            loan(103, 1, 100, 1010, MIDNIGHT, checkin=START, bal="-5.00"),
            # overdue window cases for patron 1
            loan(111, 1, 100, 1110, MIDNIGHT, stop="MAXFINES"),
            loan(112, 1, 100, 1120, MIDNIGHT - SEC, stop="MAXFINES", ren=None),
            loan(113, 1, 100, 1130, MIDNIGHT - timedelta(days=180), stop="MAXFINES"),
            loan(114, 1, 100, 1140, MIDNIGHT - timedelta(days=180) + SEC, stop="MAXFINES", ren=1),
            loan(115, 1, 100, 1140, MIDNIGHT, checkin=START, parent=114),
            loan(116, 1, 100, 1140, MIDNIGHT, checkin=START, parent=114),
            loan(116, 1, 100, 1140, MIDNIGHT, checkin=START, parent=114),
            loan(117, 1, 100, 1170, MIDNIGHT - timedelta(days=5), stop="LOST"),
            loan(118, 1, 100, 1180, MIDNIGHT - timedelta(days=5), stop=None),
            loan(119, 1, 105, 1190, MIDNIGHT - timedelta(days=5), stop="MAXFINES"),
            # patron 5 at unit 105: threshold 12, balance 12 -> nothing over
            loan(501, 5, 105, 5010, MIDNIGHT + timedelta(days=4) - SEC, bal="12.00", checks=(True, None)),
            loan(502, 5, 105, 5010, MIDNIGHT + timedelta(days=4)),
            loan(503, 5, 105, 5030, MIDNIGHT + timedelta(days=1), checks=(True, False)),
            loan(504, 5, 105, 5040, MIDNIGHT + timedelta(days=1), checks=(None,)),
            loan(505, 5, 105, 5050, MIDNIGHT + timedelta(days=1), checks=()),
            loan(506, 5, 105, 5060, MIDNIGHT + timedelta(days=1), checks=None),
            loan(507, 5, 105, 5070, MIDNIGHT + timedelta(days=1), ren=None),
            loan(508, 5, 105, 5080, MIDNIGHT + timedelta(days=1), ren=3),
            loan(509, 5, 105, 5090, MIDNIGHT + timedelta(days=1), ren=3),
            loan(510, 5, 105, 5100, MIDNIGHT + timedelta(days=2), ren=0),
            loan(510, 5, 105, 5100, MIDNIGHT + timedelta(days=2), ren=0),
            # patron 7 is penalised; a permitted hold waits on the copy
            loan(701, 7, 105, 7010, MIDNIGHT + timedelta(days=1), ren=2),
        ],
        "hold_request": [
            hold(801, 2, 901), hold(802, 2, 901), hold(803, 2, 901),
            hold(901, 1, 1010, shelf=AS_OF), hold(902, 1, 1110, expire=AS_OF),
            hold(903, 1, 1120, fulfilled=AS_OF), hold(904, 2, 1130), hold(905, 1, 1140, captured=False),
        ],
        "hold_copy_map": [(1, 801, 5080, [True, False]), (2, 801, 5080, [True, False]), (3, 802, 5090, [False, True]),
                          (4, 803, 7010, [True])],
        "asset_copy": [(c, f"I{c:05d}", c, 100, 1, 0, False) for c in COPIES],
        "call_number": [(c, 1 if c != 5090 else 2, 100, f"CN {c}", False) for c in COPIES],
        "bib_record": [(1, "2024-01-01 A Diary|of things", None, False)],
    }
    return write_snapshot(spark, tables)


def test_notice_prefs(spark, snapshot):
    rows = feeds.notice_prefs_extract(spark, snapshot).collect()
    assert [tuple(r) for r in rows] == [("2035550100", "P0001", "en"), ("1035550100", "P0001", "en")]


def test_notice_prefs_scope_names(spark, snapshot):
    rows = feeds.notice_prefs_extract(spark, snapshot, scope=" vex , nosuch").collect()
    assert sorted((tuple(r) for r in rows), key=str) == [("", "P0007 ", "en"), (None, "P0005", "en")]


def test_hold_notice_edges(spark, snapshot):
    rows = feeds.hold_notice_extract(spark, snapshot).collect()
    assert [r.ITEM_BARCODE for r in rows] == ["I01010"]
    assert rows[0].HOLD_AVAILABLE_DATE.isoformat() == "2024-01-15"


def test_courtesy_edges(spark, snapshot):
    rows = {r.ITEM_BARCODE: r for r in feeds.courtesy_notice_extract(spark, snapshot).collect()}
    assert set(rows) == {"I01010", "I01110", "I05010", "I05030", "I05040", "I05050", "I05060", "I05070", "I05080",
                         "I05090", "I05100", "I07010"}
    assert rows["I01010"].FINES_OWED == D("2.00") and rows["I01010"].RENEWAL_REMAINING == 0
    assert rows["I05010"].FINES_OWED == D("0.00") and rows["I05010"].RENEWAL_REMAINING == 2
    for failing in ["I05030", "I05040", "I05050", "I05060"]:
        assert rows[failing].RENEWAL_REMAINING == 0
    assert rows["I05070"].RENEWAL_REMAINING is None
    assert (rows["I05080"].HOLD_COUNT, rows["I05080"].RENEWAL_REMAINING) == (1, 0)
    assert (rows["I05090"].HOLD_COUNT, rows["I05090"].RENEWAL_REMAINING) == (0, 3)
    assert rows["I05100"].RENEWAL_REMAINING == 0
    assert (rows["I07010"].HOLD_COUNT, rows["I07010"].RENEWAL_REMAINING) == (0, 0)
    assert rows["I05090"].TITLE is None
    assert rows["I01010"].TIMES_RENEWED == "Field not in use. See RENEWAL_REMAINING."


def test_block_reasons(spark, snapshot):
    got = {r.circ_id: r.reasons for r in feeds.renewal_block_reasons(spark, snapshot).collect()}
    assert got[101] == ["fines"]
    assert got[503] == ["policy"]
    assert got[507] == []
    assert got[508] == ["holds"]
    assert got[510] == ["no_renewals"]
    assert got[701] == ["penalty"]


def test_overdue_edges(spark, snapshot):
    rows = feeds.overdue_notice_extract(spark, snapshot).collect()
    assert [(r.ITEM_BARCODE, r.TIMES_RENEWED, r.MAX_RENEWAL) for r in rows] == [
        ("I01140", 2, 1), ("I01120", 0, None)]
    wider = feeds.overdue_notice_including_unstopped(spark, snapshot).collect()
    assert sorted(r.ITEM_BARCODE for r in wider) == ["I01120", "I01140", "I01180"]


def test_patron_digest(spark, snapshot):
    rows = feeds.patron_notice_digest(spark, snapshot).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "P0001", 1, 2, 3), (5, "P0005", 0, 9, 0), (7, "P0007 ", 0, 1, 0)]


def test_feed_columns(spark, snapshot):
    assert feeds.courtesy_notice_extract(spark, snapshot).dtypes == [
        ("PATRON_BARCODE", "string"), ("ITEM_BARCODE", "string"), ("TITLE", "string"), ("DUEDATE", "date"),
        ("FINES_OWED", "decimal(18,2)"), ("HOLD_COUNT", "bigint"), ("TIMES_RENEWED", "string"),
        ("MAX_RENEWAL", "string"), ("RENEWAL_REMAINING", "int")]
    assert [c for c, _ in feeds.overdue_notice_extract(spark, snapshot).dtypes] == [
        "PATRON_BARCODE", "ITEM_BARCODE", "TITLE", "OVERDUE_DATE", "TIMES_RENEWED", "MAX_RENEWAL"]
