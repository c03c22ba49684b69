"""The source register and the XML registry mapped into the unified model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialkit import jobs
from trialkit.plans import conform as C
from trialkit.plans import registry as R
from trialkit.plans import shred, unify


def test_unknown_source_code_is_an_error(spark):
    sources = C.dim_source(spark.createDataFrame([("ctgov",), ("ctgov",), (None,)], "source_code string"))
    assert sources.count() == 1
    rows = spark.createDataFrame([("ctgov", 1)], "source_code string, n int")
    assert C.resolve_source(rows, sources).count() == 1
    bad = spark.createDataFrame([("ctgov", 1), ("other", 2)], "source_code string, n int")
    with pytest.raises(C.UnknownSourceError):
        C.resolve_source(bad, sources)


def test_xml_registry_in_the_unified_model(spark, sf001):
    model = unify.unify_xml(shred.shred_all(jobs._judged(spark, sf001)))
    assert sorted(model) == sorted(unify.SHARED_TABLES)
    keys = {"trial": ["trial_id"], "indication": ["indication_id"], "organization": ["organization_id"],
            "site": ["site_id"], "intervention": ["intervention_id"],
            "trial_indication": ["trial_id", "indication_id"], "trial_site": ["trial_id", "site_id"]}
    for name, key in keys.items():
        assert model[name].groupBy(*key).count().where("count > 1").count() == 0, name
    for child, parent, col in [("trial_indication", "indication", "indication_id"), ("trial_site", "site", "site_id"),
                               ("trial_sponsor", "organization", "organization_id"),
                               ("trial_indication", "trial", "trial_id"), ("intervention", "trial", "trial_id")]:
        assert model[child].join(model[parent].select(col), col, "left_anti").count() == 0, child
    hub = model["trial"]
    assert hub.columns == ["trial_id", "source_id"] + C.TRIAL_COLUMNS
    assert hub.select("source_id").distinct().count() == 1
    relational = R.conform_model({n: jobs._t(spark, sf001, n) for n in
                                  ["studies", "conditions", "sponsors", "overall_officials", "facilities",
                                   "interventions", "design_groups", "design_group_interventions", "result_groups",
                                   "reported_events"]})
    assert hub.select("source_id").first()[0] != relational["trial"].select("source_id").first()[0]
    # A site or indication named by both registries gets one id.
    shared = model["indication"].join(relational["indication"], "name")
    assert shared.where(model["indication"]["indication_id"] != relational["indication"]["indication_id"]).count() == 0


def test_records_of_one_trial_merge(spark):
    ours, other = (spark.range(1).select(R.source_id(c)).first()[0] for c in ("ctgov", "isrctn"))
    frame = spark.createDataFrame
    model = {
        # One trial has three records, one is known to the other registry alone, and one has neither names nor a title.
        "trial": frame([("t1", "u1", ours, "NCT2", "second"), ("t2", "u1", ours, "NCT1", "first"), ("t3", "u1", other, "ISRCTN1", "xml"),
                        ("t4", "u2", other, "ISRCTN2", "lone"), ("t5", "u3", ours, "NCT9", None)],
                       "trial_id string, unified_id string, source_id string, primary_registry_id string, title string"),
        "indication": frame([("i1", "Asthma", "asthma"), ("i2", "ASTHMA", "asthma"), ("i3", "Croup", "croup")], "indication_id string, name string, normalized_name string"),
        "trial_indication": frame([("t1", "i3"), ("t2", "i1"), ("t3", "i2"), ("t4", "i1")], "trial_id string, indication_id string"),
        "organization": frame([("o1", "\u00e9cole"), ("o2", "Z")], "organization_id string, normalized_name string"),
        "trial_sponsor": frame([("t3", "o1"), ("t3", "o2"), ("t1", "o2")], "trial_id string, organization_id string"),
    }
    assert sorted(tuple(r) for r in unify.unified_trials(model).collect()) == [
        ("u1", "NCT1", "first", ["ISRCTN1", "NCT1", "NCT2"], ["asthma", "croup"], ["Z", "\u00e9cole"]),
        ("u2", "ISRCTN2", "lone", ["ISRCTN2"], ["asthma"], []), ("u3", "NCT9", None, ["NCT9"], [], [])]
