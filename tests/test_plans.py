"""Physical plans: no Cartesian products, no Python outside the structure census,
filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from trialkit import jobs
from trialkit.schemas import RELATIONAL_TABLES

# Jobs planned here; whole loads and streams run eagerly and are checked by their own tests.
PLANNED = [
    "dim_source", "registry_quarantine", "conform_trial", "dim_organization", "dim_indication", "dim_person",
    "dim_site", "trial_indication", "trial_sponsor", "trial_investigator", "trial_site", "arm", "intervention",
    "arm_intervention", "result_group", "adverse_event", "adverse_event_totals", "lead_sponsor_phase_summary",
    "scan_xml", "xml_quarantine", "xml_trials", "xml_participant_details", "xml_outcomes", "xml_organizations",
    "xml_contact_types", "ledger_status", "ledger_select", "ledger_requeue", "profile_tables", "preview_tables",
    "trial_records", "cohort_sample", "nest_trial", "trial_related_entities", "trial_site_counts",
    "reconcile_counts", "reconcile_lookups", "snapshot_change_history", "scan_snapshot", "raw_landing_hash",
    "export_sectioned_csv", "scan_sectioned_csv", "export_json", "standard_codes", "xml_to_unified",
    "criteria_split", "cross_registry_links", "ledger_record",
]
CENSUS = ["xml_path_census", "xml_top_paths", "xml_value_samples", "xml_union_template"]


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_and_no_python(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"]:
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", CENSUS)
def test_census_python_is_batched(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_snapshot_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.scan_snapshot(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in plan
    scan = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "official_title" not in scan and "nct_id" in scan


def test_lookups_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.trial_site_counts(spark, sf001))
    for schema in [line for line in plan.splitlines() if line.startswith("ReadSchema: ")]:
        assert "official_title" not in schema and "description" not in schema


@pytest.mark.parametrize("name", ["xml_trials", "xml_outcomes", "xml_participant_types", "xml_contact_types",
                                  "cross_registry_links"])
def test_each_document_is_parsed_once(spark, sf001, name):
    assert plan_of(getattr(jobs, name)(spark, sf001)).count("from_xml(") == 1


@pytest.fixture
def no_broadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize(("name", "tables"), [("trial_records", len(RELATIONAL_TABLES)), ("export_sectioned_csv", len(jobs.EXPORT_TABLES))])
def test_tables_are_cut_before_they_are_shuffled(spark, sf001, no_broadcast, name, tables):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    limits = [block.split("Arguments: ")[1].split("\n")[0] for block in plan.split("\n\n") if "WindowGroupLimit\n" in block]
    assert sum("Partial" in a for a in limits) >= tables
    assert sum("Final" in a for a in limits) >= tables
