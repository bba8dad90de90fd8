"""Loan and hold jobs against direct Python computations."""

import pytest
from pyspark.sql import functions as F

from noticekit.operators.chains import chain_roots
from noticekit.plans import holds
from noticekit.sources.snapshot import read_table


def _walk(parents, start):
    path, cur = [start], start
    while True:
        nxt = parents.get(cur)
        if nxt is None or nxt not in parents or nxt in path:
            return cur, len(path) - 1
        path.append(nxt)
        cur = nxt


def test_chain_with_cycle(spark):
    # loans 1 -> 2 -> 3 -> 1 form a cycle; 4 -> 1 leads into it; 5 names a missing loan
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, 99), (6, None)], "id bigint, parent_circ bigint")
    got = {r.circ_id: (r.root_circ, r.depth) for r in chain_roots(edges).collect()}
    assert got == {1: (3, 2), 2: (1, 2), 3: (2, 2), 4: (3, 3), 5: (5, 0), 6: (6, 0)}


def _exact_quantile(values, q):
    ordered = sorted(values)
    need = q * len(ordered)
    for i, v in enumerate(ordered, start=1):
        if i >= need - 1e-9:
            return v, ordered


def _close(values, got, q):
    exact, ordered = _exact_quantile(values, q)
    rank = sum(1 for v in ordered if v <= got)
    return abs(rank - q * len(ordered)) <= 0.01 * len(ordered) + 1 or abs(got - exact) <= 0.05 * abs(exact)


def test_hold_wait_quantiles(spark, sf001):
    got = holds.approx_hold_wait_quantiles(spark, sf001).collect()
    rows = (read_table(spark, sf001, "hold_request").where(F.col("request_time").isNotNull() & F.col("shelf_time").isNotNull())
            .select("pickup_lib", ((F.unix_micros("shelf_time") - F.unix_micros("request_time")) / F.lit(3_600_000_000.0)).alias("h"))
            .collect())
    by_lib = {}
    for r in rows:
        by_lib.setdefault(r.pickup_lib, []).append(r.h)
    for r in got:
        assert r.holds == len(by_lib[r.pickup_lib])
        assert _close(by_lib[r.pickup_lib], r.p50_hours, 0.5) and _close(by_lib[r.pickup_lib], r.p90_hours, 0.9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_renewal_summary_matches_eligibility(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    from noticekit.plans import feeds
    elig = feeds.loan_renewal_eligibility(spark, tables)
    summary = feeds.renewal_block_summary(spark, tables)
    assert summary.agg(F.sum("open_loans")).first()[0] == elig.count()
    assert summary.agg(F.sum("renewable")).first()[0] == elig.where(F.col("renewal_remaining") > 0).count()
