"""Why notices are not sent, and trials of a library's own rules; all patrons and rows are made up for the test."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from noticekit.operators import notices as N
from noticekit.plans import feeds
from noticekit.sources.snapshot import LibrarySnapshot
from tests.builders import write_snapshot
from tests.test_feed_edges import AS_OF, MIDNIGHT, START, hold, loan, org, usr

SOON, LATE = MIDNIGHT + timedelta(days=1), MIDNIGHT - timedelta(days=9)


def settings(*patrons):
    return [(10 * u + i, u, name, '"sms"') for u in patrons for i, name in enumerate(("opac.default_sms_notify", "opac.hold_notify"))]


def at_pickup(row, library):
    return (*row[:3], library, *row[4:])


def expired(row):
    return (*row[:7], START)


@pytest.fixture(scope="module")
def tables(spark):
    return write_snapshot(spark, {
        "org_unit": [org(1, None, 1, "CONS"), org(100, 1, 3, "MAIN")],
        "usr": [usr(1, 11, 100), usr(2, 99, 100, deleted=None), usr(4, 14, 100), expired(usr(5, 15, 100))],
        "card": [(11, 1, "P1", True), (14, 4, "P4", True), (15, 5, "P5", True)],
        "usr_setting": [*settings(1, 2, 5), (90, 4, "opac.hold_notify", '"email"')],
        "asset_copy": [(c, f"I{c}", c, 100, 1, 0, False) for c in (10, 11, 12, 13, 14, 15)],
        "call_number": [(c, c, 100, "CN", False) for c in (10, 11, 13, 14, 15)],
        "bib_record": [(10, "Title", None, False), (11, None, None, False), *[(c, "Title", None, False) for c in (13, 14, 15)]],
        "hold_request": [hold(1, 1, 10), hold(2, 2, 10), hold(3, 3, 99), hold(4, 4, 11), at_pickup(hold(5, 1, 10), 77), hold(6, 1, None),
                         hold(7, 1, 10, expire=AS_OF), hold(8, 5, 10)],
        "hold_copy_map": [(1, 8, 15, [True]), (2, 1, 14, [False, True]), (3, 999, 13, [True])],
        "circulation": [loan(1, 1, 100, 11, SOON), loan(2, 1, 100, 12, SOON), loan(2, 1, 100, 12, SOON), loan(3, 1, 100, 11, LATE, stop="MAXFINES"),
                        loan(4, 3, 100, 10, LATE, stop="MAXFINES"), loan(5, 3, 100, 10, LATE, stop="LOST"),
                        loan(6, 1, 100, 13, SOON, checks=(False,)), loan(7, 5, 100, 14, SOON), loan(8, 1, 100, 15, SOON), loan(9, 1, 100, 14, SOON)]})


def test_every_reason(spark, tables):
    got = {(r.feed, r.id): r.reasons for r in feeds.unsent_notice_reasons(spark, tables).collect()}
    assert got == {
        ("hold", 2): ["patron", "card"], ("hold", 3): ["patron", "card", "number", "channel", "item"],
        ("hold", 4): ["number", "channel", "title"], ("hold", 5): ["pickup"], ("hold", 6): ["item"],
        ("courtesy", 2): ["item"], ("overdue", 3): ["title"], ("overdue", 4): ["patron", "card", "number", "channel"]}


def test_sent_or_explained(spark, odd):
    snap, at = LibrarySnapshot(spark, odd), [AS_OF]
    unsent = {(r.feed, r.id) for r in feeds.unsent_notice_reasons(spark, odd).select("feed", "id").collect()}
    sent = ({("hold", r.hold_id) for r in N.hold_notice_rows(snap, at).select("hold_id").collect()}
            | {("courtesy", r.circ_id) for r in N.courtesy_notice_rows(snap, at).select("circ_id").collect()})
    due = {("hold", r.id) for r in N.waiting_holds(snap, at).collect()} | {("courtesy", r.id) for r in N.due_soon_loans(snap, at).collect()}
    assert sent | {key for key in unsent if key[0] != "overdue"} == due and not sent & unsent and sent and unsent


def test_valid_accounts_only(spark, tables):
    got = {r.circ_id: tuple(r)[1:] for r in feeds.renewal_policy_trial(spark, tables).collect()}
    assert got == {6: (0, 0, 0, 2, []), 7: (0, 1, 2, 0, ["policy", "holds"]), 8: (1, 0, 0, 2, []), 9: (0, 1, 2, 0, ["holds"])}


def test_own_rule(spark, tables):
    """The first result of a permit list decides; rules see each case once and may leave cases undecided."""
    snap, seen = LibrarySnapshot(spark, tables), []

    def rule(cases):
        seen.append(cases.columns)
        return cases.where("target_copy = 14").withColumn("results", F.array(F.lit(True), F.lit(False)))

    got = {r.circ_id: (r.holds_after, r.renewals_after) for r in feeds.policy_trial(snap, AS_OF, permit_rule=rule).collect()}
    assert got == {7: (1, 0), 8: (0, 2), 9: (1, 0)} and seen == [["pickup_lib", "request_lib", "target_copy", "usr", "requestor"]]
    assert feeds.policy_trial(snap, AS_OF).isEmpty()
