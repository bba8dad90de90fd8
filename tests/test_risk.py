"""Risk scores: held-out ranking quality and output range."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from noticekit import params
from noticekit.plans import risk
from noticekit.sinks.feed_file import feed_lines, write_feed_file
from noticekit.sources.snapshot import LibrarySnapshot


def _held_out_auc(rows, label, fit):
    labelled = rows.where(F.col(label).isNotNull())
    model = fit(labelled.where(F.pmod("id", 10) < 8))
    scored = model.score(labelled.where(F.pmod("id", 10) >= 8)).withColumn("y", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="y").evaluate(scored)


def test_late_return_auc(spark, sf001):
    snap = LibrarySnapshot(spark, sf001)
    rows = risk.loan_risk_rows(snap.circulation, params.DEFAULT_AS_OF).cache()
    assert _held_out_auc(rows, "late", risk.late_return_model) >= 0.65


def test_no_show_auc(spark, sf001):
    snap = LibrarySnapshot(spark, sf001)
    rows = risk.hold_risk_rows(snap.hold_request, snap.usr, params.DEFAULT_AS_OF).cache()
    assert _held_out_auc(rows, "no_show", risk.no_show_model) >= 0.6


@pytest.mark.parametrize("job,key", [("late_return_risk", "circ_id"), ("shelf_no_show_risk", "hold_id")])
def test_scores_are_probabilities(spark, sf001, job, key, tmp_path):
    # Sessions that counted rows during a write must still be able to score.
    write_feed_file(feed_lines(spark.range(3), ["id"], ["id"]), str(tmp_path / "feed"))
    df = getattr(risk, job)(spark, sf001)
    stats = df.agg(F.min("risk"), F.max("risk"), F.count("*"), F.count_distinct(key)).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == stats[3] > 0


def test_prior_outcomes_against_python(spark):
    import random
    from datetime import datetime, timedelta, timezone

    from noticekit.operators.risk import prior_outcomes
    rnd = random.Random(5)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(300):
        usr = rnd.choice([1, 1, 1, 2, 3])  # patron 1 holds most rows
        at = base + timedelta(hours=rnd.randint(0, 24 * 20))
        label = rnd.choice([None, True, False])
        rows.append((i, usr, at, label))
    df = spark.createDataFrame(rows, "id bigint, usr bigint, t timestamp, y boolean")
    got = {r.id: (r.prior_n, r.prior_pos) for r in prior_outcomes(df, "usr", "t", "y").collect()}
    for i, usr, at, _ in rows:
        earlier = [y for _, u, t2, y in rows if u == usr and t2 < at and y is not None]
        assert got[i] == (float(len(earlier)), float(sum(earlier)))
