"""Ledger operations on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from trialkit.plans import ledger as L

T0 = dt.datetime(2026, 1, 1)
RUN = dt.datetime(2026, 7, 1, 12, 0, 0)


def ledger(spark):
    rows = [("A", "ctgov", "pending", None, T0, None, None, T0),
            ("B", "ctgov", "error", "old", T0, T0, None, T0),
            ("C", "isrctn", "failed", "x" * 20, T0, T0, None, T0),
            ("D", "ctgov", "completed", None, T0, T0, T0, T0),
            ("E", "ctgov", "processing", None, T0, T0, None, T0)]
    return spark.createDataFrame(rows, "source_record_id string, source_code string, status string, "
                                       "error_message string, created_at timestamp, last_attempt_at timestamp, "
                                       "processed_at timestamp, updated_at timestamp")


def test_record_applies_outcomes(spark):
    # Made-up outcomes: A succeeds, B fails with a long message, C fails without one; D and E have none.
    outcomes = spark.createDataFrame([("ctgov", "A", True, None), ("ctgov", "B", False, "e" * 800),
                                      ("isrctn", "C", False, None)],
                                     "source_code string, source_record_id string, ok boolean, error_message string")
    out = {r.source_record_id: r for r in
           L.ledger_record(ledger(spark), outcomes, F.lit(RUN).cast("timestamp")).collect()}
    assert out["A"].status == "completed" and out["A"].error_message is None and out["A"].processed_at == RUN
    assert out["B"].status == "error" and out["B"].error_message == "e" * 500 and out["B"].processed_at is None
    assert out["C"].status == "error" and out["C"].error_message == "unknown error"
    assert out["D"].status == "completed" and out["D"].updated_at == T0
    assert out["E"].status == "processing" and out["E"].last_attempt_at == T0
    assert all(out[k].last_attempt_at == RUN for k in "ABC")


def test_eligible_records_and_policies(spark):
    lg = ledger(spark)
    assert sorted(r.source_record_id for r in L.eligible_records(lg, "retry").collect()) == ["A", "B", "C"]
    assert sorted(r.source_record_id for r in L.eligible_records(lg, "errors").collect()) == ["B", "C"]
    assert sorted(r.source_record_id for r in L.eligible_records(lg, "errors_if_idle").collect()) == ["A"]
    idle = lg.where("status != 'pending'")
    assert sorted(r.source_record_id for r in L.eligible_records(idle, "errors_if_idle").collect()) == ["B", "C"]
    top = L.ledger_select(lg, "retry", 2).collect()
    assert [(r.rank, r.source_record_id) for r in top] == [(1, "A"), (2, "B")]


def test_requeue(spark):
    lg = ledger(spark)
    back = {r.source_record_id: r.status for r in L.ledger_requeue(lg, "processing").collect()}
    assert back["E"] == "pending" and back["D"] == "completed"
    done = {r.source_record_id: r.status for r in L.ledger_requeue(lg, "completed", 1).collect()}
    assert done["D"] == "pending"
