"""Trial activity, shared names, assembled studies and the search index on literal rows."""

import re
from datetime import date

from trialkit.plans import analytics, details, search


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_activity_fills_months_and_stops_at_the_last_snapshot(spark):
    trials = spark.createDataFrame([
        ("a", date(2026, 1, 9), date(2026, 3, 1)), ("b", date(2026, 5, 2), None), ("c", date(2026, 2, 5), date(2026, 1, 5)),
        ("d", None, date(2026, 3, 31)), ("e", date(2026, 9, 1), None),
    ], "primary_registry_id string, start_date date, completion_date date")
    named = spark.createDataFrame([(t, n) for t in "abcde" for n in ("Flu", "FLU")], "nct_id string, indication_name string")
    last = spark.createDataFrame([(date(2026, 6, 2),)], "day date")
    assert rows(analytics.trial_activity(trials, named, last)) == [
        ("flu", date(2026, 1, 1), 1, 1, 1), ("flu", date(2026, 2, 1), 1, 0, 1), ("flu", date(2026, 3, 1), 0, 2, 1),
        ("flu", date(2026, 5, 1), 1, 0, 1), ("flu", date(2026, 6, 1), 0, 0, 1),
    ]


def test_names_are_shared_within_an_entity_only(spark):
    named = spark.createDataFrame([
        ("site", " Clinic A", "x", "1"), ("site", "clinic a", "x", "1"), ("site", "CLINIC A ", "y", "2"), ("site", "asthma", "x", "1"),
        ("indication", "Asthma", "y", "2"), ("site", " ", "x", "1"), ("site", None, "y", "2"), ("site", "", "y", "2"),
    ], "entity string, name string, source_code string, trial_id string")
    assert rows(analytics.shared_names(named)) == [("site", "clinic a", "x", "1"), ("site", "clinic a", "y", "2")]


def test_studies_keep_their_columns_and_may_lack_details(spark):
    studies = spark.createDataFrame([
        ("a", date(2026, 6, 1), "old", "P1"), ("a", date(2026, 6, 2), " new", "P2"), ("a", date(2026, 6, 2), " new", "P2"), ("b", date(2026, 6, 1), None, None),
    ], "nct_id string, snapshot_date date, brief_title string, phase string")
    known = spark.createDataFrame([tuple(["a", *["" if c != "adult" else None for c in details.STUDY_DETAILS]])] * 2,
                                  ", ".join(f"{c} string" for c in ["nct_id", *details.STUDY_DETAILS]))
    a, b = details.assemble_study(studies, known).orderBy("nct_id").collect()
    assert (a.brief_title, a.phase, a.sex, a.is_adult) == (" new", "P2", "", None)
    assert (b.brief_title, b.phase, b.sex, b.eligibility_criteria) == (None, None, None, None)


def test_index_counts_words_by_trial_and_is_read_back_in_order(spark, tmp_path):
    criteria = spark.createDataFrame([("a", "Follow-up: Äge 18+, AGE"), ("b", None)], "nct_id string, criterion_text string")
    outcomes = spark.createDataFrame([("b", "Age", "up_up"), ("b", "age", None)], "nct_id string, measure string, description string")
    index = search.stored_index(search.word_index(criteria, outcomes), str(tmp_path / "index"))
    assert rows(index) == [("18", "a", 1, 0, 1), ("age", "a", 1, 0, 2), ("age", "b", 0, 2, 2), ("follow", "a", 1, 0, 1),
                           ("up", "a", 1, 0, 2), ("up", "b", 0, 2, 2), ("äge", "a", 1, 0, 1)]


def test_more_trials_are_indexed_by_more_tasks(spark, capsys):
    criteria = spark.createDataFrame([("a", "Age")], "nct_id string, criterion_text string")
    outcomes = spark.createDataFrame([("b", "Age", None)], "nct_id string, measure string, description string")
    index = search.word_index(criteria, outcomes, trials=100 * search.TRIALS_PER_TASK)
    index.explain()
    assert re.search(r"hashpartitioning\(nct_id#\d+, 101\)", capsys.readouterr().out)
    assert rows(index) == [("age", "a", 1, 0, 2), ("age", "b", 0, 1, 2)]
