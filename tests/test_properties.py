"""Properties: plan shapes, rule restatements on random text, feed invariants."""

import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from noticekit.functions import text as T
from noticekit.operators import notices as N
from noticekit.plans import  feeds, holds
from noticekit.sources.snapshot import LibrarySnapshot
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _phone_rule(value):
    if value is None:
        return None
    digits = re.sub(r"[^0-9]", "", value)
    return digits[1:] if len(digits) == 11 and digits.startswith("1") else digits


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-(). 1n/a‑ ２", max_size=16)),
                min_size=1, max_size=30))
def test_phone_rule_and_idempotence(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(T.normalize_phone(F.col("v")).alias("p"))
    got = [r.p for r in out.collect()]
    assert got == [_phone_rule(v) for v in values]
    assert [r[0] for r in out.select(T.normalize_phone(F.col("p"))).collect()] == got


def test_courtesy_invariants(spark, sf001):
    rows = N.courtesy_notice_rows(LibrarySnapshot(spark, sf001), [feeds.params.DEFAULT_AS_OF])
    stats = rows.agg(F.count("*"), F.count_distinct("circ_id")).first()
    assert stats[0] == stats[1] > 0
    odd = rows.where(~(F.col("effective_renewals").isNull() & F.col("renewal_remaining").isNull())
                     & ~(F.col("effective_renewals") == 0)
                     & ~(F.col("effective_renewals") == F.col("renewal_remaining")))
    assert odd.count() == 0
    assert rows.where((F.col("hold_count") > 0) & (F.col("effective_renewals") != 0)).count() == 0


def test_feed_keys_are_unique(spark, odd):
    snap = LibrarySnapshot(spark, odd)
    holds_rows = N.hold_notice_rows(snap, [feeds.params.DEFAULT_AS_OF])
    assert holds_rows.count() == holds_rows.select("hold_id").distinct().count()
    elig = feeds.loan_renewal_eligibility(spark, odd)
    assert elig.count() == elig.select("circ_id").distinct().count()


def _clean_rule(value):
    text = "" if value is None else value
    text = re.sub(r"[\r\n]+", " ", text)
    m = re.match(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T \t\x0b\f\r\n]", text)
    if m:
        text = m.group(1)
    return text.replace("|", "\\|")


def _quote_rule(text):
    return '"' + text.replace('"', '""') + '"' if ("|" in text or '"' in text) else text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab |"\r\n\t2024-01-15T é', max_size=20),
                          st.builds(lambda s: "2024-01-15" + s, st.text(alphabet=" Tx\n|", max_size=5))),
                min_size=1, max_size=25))
def test_field_cleaning_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.quote_field(T.sanitize_field(F.col("v")))).collect()]
    assert got == [_quote_rule(_clean_rule(v)) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=300)), max_size=6),
                min_size=1, max_size=20))
def test_scope_key_rule(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "ids array<bigint>")
    got = [r[0] for r in df.select(T.scope_key(F.col("ids"))).collect()]
    assert got == [",".join(sorted({str(i) for i in ids if i is not None})) for ids in lists]
