"""Standard codes on small rows built here, odd ones included."""

from trialkit.plans import codes


def test_codes_fold_case_and_space_and_leave_gaps(spark):
    trials = spark.createDataFrame(
        [("T1", "INTERVENTIONAL", "PHASE1/PHASE2", "RECRUITING"),
         ("T2", " observational ", "na", "Completed"),
         ("T3", None, "PHASE9", "")],
        "primary_registry_id string, study_type string, phase string, status string")
    out = {r.primary_registry_id: r for r in codes.standard_codes(trials).collect()}
    assert (out["T1"].study_type_code, out["T1"].phase_code, out["T1"].status_code) == \
        ("Interventional", "Phase 1/Phase 2", "Recruiting")
    assert (out["T2"].study_type_code, out["T2"].phase_code, out["T2"].status_code) == \
        ("Observational", "Not Applicable", "Completed")
    assert (out["T3"].study_type_code, out["T3"].phase_code, out["T3"].status_code) == (None, None, None)
    gaps = {(r.field, r.raw_value): r.n for r in codes.unmapped_codes(
        codes.standard_codes(trials), {"phase": "phase_code", "status": "status_code"}).collect()}
    assert gaps == {("phase", "PHASE9"): 1, ("status", ""): 1}


def test_codes_of_details_sponsors_and_outcomes(spark):
    coded = spark.createDataFrame([("T1",), ("T2",), ("T3",)], "primary_registry_id string")
    details = spark.createDataFrame([("T1", "All"), ("T1", "All"), ("T2", "unknown")], "nct_id string, gender string")
    sponsors = spark.createDataFrame([("T1", "lead"), ("T1", "Collaborator"), ("T1", "LEAD"), ("T2", None), ("T2", "owner")],
                                     "nct_id string, lead_or_collaborator string")
    outcomes = spark.createDataFrame([("T1", "post_hoc"), ("T1", "OTHER"), ("T1", "PRIMARY"), ("T9", "primary")], "nct_id string, outcome_type string")
    assert sorted(tuple(r) for r in codes.with_detail_codes(coded, details, sponsors, outcomes).collect()) == [
        ("T1", "All", "All", ["collaborator", "sponsor"], ["other", "primary"]), ("T2", "unknown", None, [], []), ("T3", None, None, [], [])]
