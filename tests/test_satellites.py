"""Conforming of design, identifier, contact, document, publication, eligibility and
reported-outcome tables, on small rows built here, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialkit.plans import details
from trialkit.plans import satellites as S
from trialkit.plans.conform import UNNAMED_OUTCOME
from trialkit.schemas import schema_of


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schema_of(table))


@pytest.fixture(scope="module")
def keys(spark):
    # NCT2 is a known trial without children; NCT9 rows belong to no loaded trial.
    return spark.createDataFrame([("NCT1",), ("NCT2",), ("NCT3",)], "nct_id string")


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_design_attribute(spark, keys):
    d = frame(spark, "designs", [
        (1, "NCT1", "RANDOMIZED", "PARALLEL", None, "TREATMENT", "", "NONE"),
        (2, "NCT1", "RANDOMIZED", None, None, "TREATMENT", None, "  "),
        (3, "NCT9", "RANDOMIZED", None, None, None, None, None)])
    assert rows(S.design_attribute(d, keys)) == sorted([
        ("NCT1", "allocation", "RANDOMIZED"), ("NCT1", "intervention_model", "PARALLEL"),
        ("NCT1", "primary_purpose", "TREATMENT"), ("NCT1", "masking", "NONE"), ("NCT1", "masking", "  ")])


def test_secondary_identifier_and_subject_tag(spark, keys):
    ids = frame(spark, "id_information", [(1, "NCT1", "X-1", None), (2, "NCT1", "X-1", None), (3, "NCT1", "", "org"),
                                          (4, "NCT3", "Y", "registry"), (5, "NCT3", "Y", "")])
    assert rows(S.secondary_identifier(ids, keys)) == sorted([
        ("NCT1", "X-1", "other"), ("NCT3", "Y", "registry"), ("NCT3", "Y", "other")])
    kw = frame(spark, "keywords", [(1, "NCT1", " Asthma"), (2, "NCT1", "asthma"), (3, "NCT1", " Asthma"),
                                   (4, "NCT1", ""), (5, "NCT1", None), (6, "NCT9", "x")])
    assert rows(S.subject_tag(kw, keys)) == sorted([("NCT1", " Asthma"), ("NCT1", "asthma")])


def test_contact_copies_rows(spark, keys):
    c = frame(spark, "central_contacts", [(1, "NCT1", "A", None, "a@x"), (2, "NCT1", "A", None, "a@x"),
                                          (2, "NCT1", "A", None, "a@x"), (3, "NCT3", None, None, None)])
    assert len(rows(S.contact(c, keys))) == 3


def test_publications(spark, keys):
    long = "c" * 600
    r = frame(spark, "study_references", [
        (1, "NCT1", "111", "RESULT", long), (2, "NCT3", "111", None, "other citation"),
        (3, "NCT1", "111", "background", "x"), (4, "NCT1", None, "RESULT", "no pmid"),
        (5, "NCT3", "222", "", None), (6, "NCT9", "333", None, "unloaded")])
    assert rows(S.dim_publication(r, keys)) == [("111", "c" * 500), ("222", "")]
    assert rows(S.trial_publication(r, keys)) == [("NCT1", "111", "result"), ("NCT3", "111", "related"),
                                                   ("NCT3", "222", "related")]


def test_eligibility_and_split(spark, keys):
    text = "Inclusion Criteria:\n\n* Adults\n* 1. Consent\n\nExclusion Criteria:\n\n - Pregnant\n"
    e = frame(spark, "eligibilities", [(1, "NCT1", text), (2, "NCT3", ""), (3, "NCT9", "x")])
    assert rows(S.eligibility_criterion(e, keys)) == [("NCT1", "full_text", text, 1)]
    items = S.criteria_split(e.join(keys, "nct_id", "left_semi"))
    assert rows(items) == [("NCT1", "exclusion", 1, "Pregnant"), ("NCT1", "inclusion", 1, "Adults"),
                           ("NCT1", "inclusion", 2, "1. Consent")]
    typed = spark.createDataFrame([("T1", "inclusion", "Adults\nNo heart disease"), ("T1", "exclusion", "Smokers"),
                                   ("T2", "exclusion", None)], "isrctn_id string, criterion_type string, criteria string")
    assert rows(S.criteria_split(typed, "isrctn_id", "criteria", "criterion_type")) == [
        ("T1", "exclusion", 1, "Smokers"), ("T1", "inclusion", 1, "Adults"), ("T1", "inclusion", 2, "No heart disease")]


def test_headings_and_bullets_of_criteria(spark):
    texts = spark.createDataFrame([
        ("T1", "inclusion", "INCLUSION criteria :\r\n\u2022 Adults\r12) Consent\nExclusion criteria\n-none\n\n"),
        ("T1", "exclusion", " 1. Pregnant\nInclusion criteria apply")],
        "record_id string, criterion_type string, criteria string")
    assert rows(S.criteria_split(texts, "record_id", "criteria", "criterion_type")) == [
        ("T1", "exclusion", 1, "-none"), ("T1", "exclusion", 2, "Pregnant"),
        ("T1", "exclusion", 3, "Inclusion criteria apply"), ("T1", "inclusion", 1, "Adults"),
        ("T1", "inclusion", 2, "Consent")]


def test_detail_rows_become_one_table_per_kind_of_item(spark):
    row = {"nct_id": "N1", "allocation": "RANDOMIZED", "criteria": "Adults", "keywords": ["b", "a", "b"],
           "id_information": [{"id_value": "X", "id_type": None}], "study_references": [],
           "design_outcomes": [{"outcome_type": "primary", "measure": m, "time_frame": t, "description": None}
                               for m, t in [("Pain", "1 y"), ("Pain", "2 y"), ("Sleep", "1 y")]]}
    # The first trial is exported twice; the second has no details.
    tables = details.detail_tables(spark.createDataFrame([row, row, {"nct_id": "N2"}], schema_of("study_details")))
    assert rows(tables["keywords"], "nct_id", "name") == [("N1", "a"), ("N1", "b"), ("N1", "b")]
    assert rows(tables["id_information"], "nct_id", "id_value", "id_type") == [("N1", "X", None)]
    assert rows(tables["study_references"]) == [] == rows(tables["central_contacts"])
    keys = spark.createDataFrame([("N1",), ("N2",)], "nct_id string")
    assert rows(S.design_outcome(tables["design_outcomes"], keys), "measure", "time_frame", "sequence_no") == [
        ("Pain", "1 y", 1), ("Sleep", "1 y", 3)]
    assert rows(S.design_attribute(tables["designs"], keys)) == [("N1", "allocation", "RANDOMIZED")]


def test_outcomes_measurements_and_analyses(spark, keys):
    planned_src = frame(spark, "design_outcomes", [
        (1, "NCT1", "PRIMARY", " Pain ", "1 y", "d1"), (2, "NCT1", "PRIMARY", "Pain", "2 y", "d2"),
        (3, "NCT1", "SECONDARY", "", "3 y", None), (4, "NCT3", "PRIMARY", "QoL", None, None)])
    planned = S.design_outcome(planned_src, keys)
    assert rows(planned) == sorted([("NCT1", "PRIMARY", "Pain", "1 y", "d1", 1),
                                    ("NCT1", "SECONDARY", UNNAMED_OUTCOME, "3 y", None, 3),
                                    ("NCT3", "PRIMARY", "QoL", None, None, 1)])
    reported = frame(spark, "outcomes", [
        (10, "NCT1", "PRIMARY", "Pain", "r1", "12 mo"), (11, "NCT1", "PRIMARY", "Pain ", "r2", "13 mo"),
        (12, "NCT1", "Primary", "Pain", "r3", "14 mo"), (13, "NCT3", "OTHER", None, None, "x")])
    merged, cw = S.result_outcome(planned, reported, keys)
    assert rows(merged) == sorted([
        ("NCT1", "PRIMARY", "Pain", "13 mo", "d1", 1), ("NCT1", "SECONDARY", UNNAMED_OUTCOME, "3 y", None, 3),
        ("NCT1", "Primary", "Pain", "14 mo", "r3", None), ("NCT3", "PRIMARY", "QoL", None, None, 1),
        ("NCT3", "OTHER", UNNAMED_OUTCOME, "x", None, None)])
    groups = spark.createDataFrame([(100, "NCT1", "OG000", "Outcome")],
                                   "source_id long, nct_id string, group_code string, result_type string")
    m = frame(spark, "outcome_measurements", [
        (1, "NCT1", 10, 100, None, None, "t", None, "u", "MEAN", "1.5", 1.5, None, None, None, None, None, None),
        (2, "NCT1", 11, 999, None, None, "t", None, "u", "MEAN", "2", 2.0, None, None, None, None, None, None),
        (3, "NCT1", 77, 100, None, None, "t", None, "u", "MEAN", "3", 3.0, None, None, None, None, None, None)])
    assert rows(S.outcome_measurement(m, cw, groups, keys), "nct_id", "measure", "group_code", "param_value") == [
        ("NCT1", "Pain", "OG000", "1.5")]
    a = frame(spark, "outcome_analyses", [
        (5, "NCT1", 10, None, None, None, None, None, None, "<", 0.0001, None, None, None, None, None, None, None, [100, 555]),
        (6, "NCT1", 77, None, None, None, None, None, None, None, 0.5, None, None, None, None, None, None, None, None)])
    an = S.outcome_analysis(a, cw, keys)
    assert rows(an, "measure", "p_value") == [("Pain", "0.0001")]
    import hashlib
    h = hashlib.md5(b"outcome_analysis_5").hexdigest()
    assert an.first().analysis_id == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    links = frame(spark, "outcome_analysis_groups", [(1, "NCT1", 5, 100), (2, "NCT1", 5, 100), (3, "NCT1", 6, 100),
                                                     (4, "NCT1", 5, 555)])
    assert rows(S.outcome_analysis_group(links, a, cw, groups, keys), "analysis_id", "group_code") == [
        (an.first().analysis_id, "OG000")]


def test_document(spark, keys):
    d = frame(spark, "provided_documents", [(1, "NCT1", "Protocol", dt.date(2020, 1, 1), "http://x"),
                                            (2, "NCT1", "Protocol", dt.date(2020, 1, 1), "http://x")])
    assert rows(S.document(d, keys, "ctgov")) == [("NCT1", "Protocol", "http://x", dt.date(2020, 1, 1), "ctgov")]


def test_whole_model_keys_unique_and_links_resolve(spark, odd):
    """With satellite tables present the whole load builds every table; keys are unique, no link dangles."""
    from trialkit.plans import registry as R
    from trialkit.schemas import RELATIONAL_TABLES
    from trialkit.sources.tables import read_table
    tables = {n: read_table(spark, odd, n) for n in RELATIONAL_TABLES}
    some = [r.nct_id for r in tables["studies"].select("nct_id").distinct().orderBy("nct_id").limit(3).collect()]
    a, b, c = some
    tables["designs"] = frame(spark, "designs", [(1, a, "RANDOMIZED", None, None, "TREATMENT", None, "")])
    tables["id_information"] = frame(spark, "id_information", [(1, a, "X", None), (2, b, "X", "org")])
    tables["keywords"] = frame(spark, "keywords", [(1, a, "k"), (2, a, "k")])
    tables["central_contacts"] = frame(spark, "central_contacts", [(1, a, "n", None, None), (2, a, "n", None, None)])
    tables["provided_documents"] = frame(spark, "provided_documents", [(1, b, "Protocol", None, "u")])
    tables["study_references"] = frame(spark, "study_references", [(1, a, "9", "RESULT", "cit"), (2, b, "9", None, "")])
    tables["eligibilities"] = frame(spark, "eligibilities", [(1, c, "Inclusion Criteria:\n* x")])
    tables["design_outcomes"] = frame(spark, "design_outcomes", [(1, a, "PRIMARY", "m", "t", None),
                                                                 (2, a, "PRIMARY", " m", "t2", None)])
    tables["outcomes"] = frame(spark, "outcomes", [(5, a, "PRIMARY", "m", None, "t3"), (6, b, "SECONDARY", "", None, None)])
    rg = tables["result_groups"].where(F.col("nct_id") == a).select("id").limit(1).collect()
    gid = rg[0].id if rg else -1
    tables["outcome_measurements"] = frame(spark, "outcome_measurements", [
        (1, a, 5, gid, None, None, "t", None, None, None, "1", 1.0, None, None, None, None, None, None)])
    tables["outcome_analyses"] = frame(spark, "outcome_analyses", [
        (7, a, 5, None, None, None, None, None, None, None, 0.03, None, None, None, None, None, None, None, None)])
    tables["outcome_analysis_groups"] = frame(spark, "outcome_analysis_groups", [(1, a, 7, gid), (2, a, 7, gid)])
    model = R.conform_model(tables)
    assert set(model) == set(R.MODEL_TABLES)
    for name, key in R.MODEL_KEYS.items():
        df = model[name]
        assert df.groupBy(*key).count().where("count > 1").count() == 0, name
    trials = model["trial"].select("trial_id")
    for name, df in model.items():
        if "trial_id" in df.columns and name != "trial":
            assert df.join(trials, "trial_id", "left_anti").count() == 0, name
    for child, parent, col in [("trial_sponsor", "organization", "organization_id"),
                               ("trial_site", "site", "site_id"), ("trial_indication", "indication", "indication_id"),
                               ("trial_publication", "publication", "publication_id"),
                               ("outcome_measurement", "outcome", "outcome_id"),
                               ("outcome_analysis_group", "outcome_analysis", "analysis_id"),
                               ("arm_intervention", "intervention", "intervention_id"),
                               ("adverse_event", "result_group", "result_group_id"),
                               ("trial_investigator", "organization", "organization_id"),
                               ("trial_investigator", "person", "person_id")]:
        dangling = model[child].where(F.col(col).isNotNull()).join(model[parent].select(col), col, "left_anti")
        assert dangling.count() == 0, child
    assert model["outcome_measurement"].count() == (1 if rg else 0)
    assert model["contact"].count() == 2
