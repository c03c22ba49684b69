"""Jobs over a folder of source tables: one function per query.

Every function takes a SparkSession and the folder that holds the source
Parquet tables (`<root>/<table>.parquet`) and returns a lazy DataFrame.
Jobs that write state as part of their work (quarantine tables, ledger rows,
stream checkpoints) write below the session's shared checkpoint folder; the
whole loads and streams run their writes when called and return the
resulting table or a row count per written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trialkit.plans import conform as C
from trialkit.session import scratch_path
from trialkit.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- relational conforming -------------------------------------------------------

def dim_source(spark: SparkSession, root: str) -> DataFrame:
    return C.dim_source(_t(spark, root, "load_ledger"))


def registry_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return C.registry_quarantine(_t(spark, root, "studies"))


def conform_trial(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_trial(_t(spark, root, "studies"))


def dim_organization(spark: SparkSession, root: str) -> DataFrame:
    return C.dim_organization(_t(spark, root, "sponsors"), _t(spark, root, "overall_officials"),
                              _t(spark, root, "studies"))


def dim_indication(spark: SparkSession, root: str) -> DataFrame:
    return C.dim_indication(_t(spark, root, "conditions"), _t(spark, root, "studies"))


def dim_person(spark: SparkSession, root: str) -> DataFrame:
    return C.dim_person(_t(spark, root, "overall_officials"), _t(spark, root, "studies"))


def dim_site(spark: SparkSession, root: str) -> DataFrame:
    return C.dim_site(_t(spark, root, "facilities"), _t(spark, root, "studies"))


def trial_indication(spark: SparkSession, root: str) -> DataFrame:
    return C.trial_indication(_t(spark, root, "conditions"), _t(spark, root, "studies"))


def trial_sponsor(spark: SparkSession, root: str) -> DataFrame:
    return C.trial_sponsor(_t(spark, root, "sponsors"), _t(spark, root, "studies"))


def trial_investigator(spark: SparkSession, root: str) -> DataFrame:
    return C.trial_investigator(_t(spark, root, "overall_officials"), _t(spark, root, "studies"))


def trial_site(spark: SparkSession, root: str) -> DataFrame:
    return C.trial_site(_t(spark, root, "facilities"), _t(spark, root, "studies"))


def arm(spark: SparkSession, root: str) -> DataFrame:
    return C.arm(_t(spark, root, "design_groups"), _t(spark, root, "studies"))


def intervention(spark: SparkSession, root: str) -> DataFrame:
    return C.intervention(_t(spark, root, "interventions"), _t(spark, root, "studies"))


def arm_intervention(spark: SparkSession, root: str) -> DataFrame:
    return C.arm_intervention(_t(spark, root, "design_group_interventions"), _t(spark, root, "design_groups"),
                              _t(spark, root, "interventions"), _t(spark, root, "studies"))


def result_group(spark: SparkSession, root: str) -> DataFrame:
    return C.result_group(_t(spark, root, "result_groups"), _t(spark, root, "studies"))


def adverse_event(spark: SparkSession, root: str) -> DataFrame:
    return C.adverse_event(_t(spark, root, "reported_events"), _t(spark, root, "result_groups"),
                           _t(spark, root, "studies"))


# --- details, publications and reported outcomes -------------------------------------

def _satellite(spark: SparkSession, root: str, name: str, without: tuple[str, ...] = ()) -> DataFrame:
    """One table of the unified model that is conformed from the trials' details and results."""
    from trialkit.plans import details
    from trialkit.plans import registry as R
    sources = details.satellite_sources(_sources(spark, root, [
        "study_details", "outcomes", "outcome_measurements", "outcome_analyses", "result_groups"]))
    kept = {n: d for n, d in sources.items() if n not in without}
    return R.satellite_builders(kept, _t(spark, root, "studies").select("nct_id").distinct())[name]()


def design_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty design fields of each trial, one row per field."""
    return _satellite(spark, root, "design_attribute")


def secondary_identifier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct further identifiers of each trial with their type."""
    return _satellite(spark, root, "secondary_identifier")


def subject_tag(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keywords of each trial, as written."""
    return _satellite(spark, root, "subject_tag")


def contact(spark: SparkSession, root: str) -> DataFrame:
    """Central contacts of each trial."""
    return _satellite(spark, root, "contact")


def document(spark: SparkSession, root: str) -> DataFrame:
    """Documents provided with each trial."""
    return _satellite(spark, root, "document")


def dim_publication(spark: SparkSession, root: str) -> DataFrame:
    """Each cited publication once, titled by its citation."""
    return _satellite(spark, root, "publication")


def trial_publication(spark: SparkSession, root: str) -> DataFrame:
    """Links between trials and the publications that they cite."""
    return _satellite(spark, root, "trial_publication")


def eligibility_criterion(spark: SparkSession, root: str) -> DataFrame:
    """The whole eligibility text of each trial as one criterion."""
    return _satellite(spark, root, "eligibility_criterion")


def design_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Planned outcomes of each trial, before any results."""
    return _satellite(spark, root, "outcome", without=("outcomes",))


def result_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Planned outcomes with the reported ones merged in."""
    return _satellite(spark, root, "outcome")


def outcome_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Measured values whose outcome and result group are known."""
    return _satellite(spark, root, "outcome_measurement")


def outcome_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Statistical analyses of known outcomes."""
    return _satellite(spark, root, "outcome_analysis")


def outcome_analysis_group(spark: SparkSession, root: str) -> DataFrame:
    """Result groups that each analysis compares."""
    return _satellite(spark, root, "outcome_analysis_group")


# --- summaries -----------------------------------------------------------------

def lead_sponsor_phase_summary(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import analytics
    return analytics.lead_sponsor_phase_summary(_t(spark, root, "studies"), _t(spark, root, "sponsors"))


def adverse_event_totals(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import analytics
    return analytics.adverse_event_totals(_t(spark, root, "reported_events"), _t(spark, root, "studies"))


def trial_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly numbers of trials started, completed and running per indication."""
    from trialkit.plans import analytics
    return analytics.trial_activity(conform_trial(spark, root), trial_indication(spark, root),
                                    _t(spark, root, "studies").groupBy().agg({"snapshot_date": "max"}))


def shared_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites and indications that both registries name, with the trials of each side."""
    from trialkit.plans import analytics, shred
    docs = _stored_documents(spark, root)
    sides = [(trial_site(spark, root), "site", "site_name", "ctgov", "nct_id"),
             (trial_indication(spark, root), "indication", "indication_name", "ctgov", "nct_id"),
             (shred.xml_trial_centres(docs), "site", "name", "isrctn", "isrctn_id"),
             (shred.xml_conditions(docs), "indication", "description", "isrctn", "isrctn_id")]
    named = [table.selectExpr(f"'{entity}' as entity", f"{name} as name", f"'{source}' as source_code", f"{trial} as trial_id")
             for table, entity, name, source, trial in sides]
    return analytics.shared_names(spark.read.parquet(_write(reduce(DataFrame.unionAll, named), "names")))


def assemble_study(spark: SparkSession, root: str) -> DataFrame:
    """Each study's latest version with its descriptions and eligibility, which may be missing."""
    from trialkit.plans import details
    return details.assemble_study(_t(spark, root, "studies"), _t(spark, root, "study_details")).select(
        "nct_id", "brief_title", *details.STUDY_DETAILS.values())


def trial_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Stores a word index of the trials' criteria and outcomes, sorted by word, and returns it."""
    from trialkit.plans import registry as R
    from trialkit.plans import search
    ids = _t(spark, root, "studies").select("nct_id").distinct().withColumn("trial_id", R.trial_id(R.source_id(R.SOURCE_CODE), "nct_id"))
    index = search.word_index(eligibility_criterion(spark, root).join(ids, "trial_id"), result_outcome(spark, root).join(ids, "trial_id"),
                              ids.count())
    return search.stored_index(index, scratch_path(spark, "search-index"))


# --- XML registry ----------------------------------------------------------------

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.sources.xml import landed_documents, parse_documents
    return parse_documents(landed_documents(_t(spark, root, "trial_xml")))


def _judged(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans.shred import with_verdict
    return with_verdict(_parsed(spark, root))


def _stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The judged documents, parsed once and stored for jobs that read them several times."""
    return spark.read.parquet(_write(_judged(spark, root), "parsed-documents"))


def scan_xml(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.sources.xml import scan_xml as scan
    return scan(_t(spark, root, "trial_xml"))


def xml_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_quarantine(_parsed(spark, root))


XML_TRIAL_SUMMARY = ["isrctn_id", "last_updated", "version", "is_visible_to_public", "title", "acronym",
                     "plain_english_summary", "trial_types", "overall_end_date", "data_policy", "raw_xml"]


def xml_trials(spark: SparkSession, root: str) -> DataFrame:
    """The root trial table's identifying and descriptive columns (the full table has 37)."""
    from trialkit.plans import shred
    return shred.xml_trials(_judged(spark, root)).select(*XML_TRIAL_SUMMARY)


def xml_participant_details(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_participant_details(_judged(spark, root)).select(
        "isrctn_id", "age_range", "lower_age_limit", "lower_age_unit", "upper_age_limit", "upper_age_unit",
        "gender", "target_enrolment", "recruitment_start")


def xml_participant_types(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_participant_types(_judged(spark, root)).select("isrctn_id", "position", "participant_type")


def xml_outcomes(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_outcomes(_judged(spark, root)).select(
        "isrctn_id", "outcome_id", "outcome_type", "variable", "method", "timepoints")


def xml_interventional_designs(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_interventional_designs(_judged(spark, root))


def xml_trial_purposes(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_trial_purposes(_judged(spark, root)).select("isrctn_id", "position", "purpose")


def xml_external_identifiers(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_external_identifiers(_judged(spark, root))


def xml_secondary_identifiers(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_secondary_identifiers(_judged(spark, root))


def xml_recruitment_countries(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_recruitment_countries(_judged(spark, root)).select("isrctn_id", "position", "country")


def xml_trial_centres(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_trial_centres(_judged(spark, root)).select(
        "isrctn_id", "centre_id", "rts_id", "name", "address", "city", "state", "country", "zip")


def xml_ethics_committees(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_ethics_committees(_judged(spark, root)).select(
        "isrctn_id", "committee_id", "approval_status", "status_date", "committee_name", "committee_reference",
        "city", "country", "email")


def xml_conditions(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_conditions(_judged(spark, root)).select(
        "isrctn_id", "position", "description", "disease_class1", "disease_class2")


def xml_interventions(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_interventions(_judged(spark, root)).select(
        "isrctn_id", "position", "description", "intervention_type", "phase", "drug_names")


def xml_data_outputs(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_data_outputs(_judged(spark, root)).select(
        "isrctn_id", "output_id", "output_type", "artefact_type", "date_created", "peer_reviewed", "external_url",
        "file_id", "file_length", "description")


def xml_attached_files(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_attached_files(_judged(spark, root)).select(
        "isrctn_id", "file_id", "download_url", "name", "description", "is_public", "mime_type", "length")


def xml_organizations(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_organizations(_judged(spark, root)).select(
        "isrctn_id", "org_id", "org_role", "organization_name", "sponsor_type", "ror_id", "commercial_status",
        "fund_ref")


def xml_contacts(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_contacts(_judged(spark, root)).select(
        "isrctn_id", "contact_id", "title", "forename", "surname", "orcid", "privacy", "city", "country",
        "telephone", "email")


def xml_contact_types(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import shred
    return shred.xml_contact_types(_judged(spark, root)).select("isrctn_id", "contact_id", "position", "contact_type")


# --- ledger ----------------------------------------------------------------------

def _run_ts():
    from pyspark.sql import functions as F
    return F.current_timestamp()


def _write(df: DataFrame, name: str) -> str:
    """Write a result table to a fresh folder below the shared checkpoint folder."""
    from trialkit.session import scratch_path
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def ledger_status(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import ledger as L
    return L.ledger_status(_t(spark, root, "load_ledger"))


def ledger_seed(spark: SparkSession, root: str) -> DataFrame:
    """Queue unseen source ids as pending; writes the new ledger and returns the counts."""
    from trialkit.plans import ledger as L
    new, counts = L.ledger_seed(_t(spark, root, "load_ledger"),
                                L.seed_candidates(_t(spark, root, "studies"), _t(spark, root, "trial_xml")), _run_ts())
    _write(new, "ledger")
    return counts


def ledger_select(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import ledger as L
    return L.ledger_select(_t(spark, root, "load_ledger"), "pending", 500)


def ledger_requeue(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import ledger as L
    return L.ledger_requeue(_t(spark, root, "load_ledger"), "processing", None).select(
        "source_record_id", "source_code", "status", "error_message", "created_at")


def ledger_record(spark: SparkSession, root: str) -> DataFrame:
    """Validate outstanding records against their sources and record the outcomes."""
    from trialkit.plans import ledger as L
    from trialkit.plans import shred
    ledger = _t(spark, root, "load_ledger")
    selected = L.eligible_records(ledger, "retry")
    outcomes = L.validation_outcomes(selected, C.registry_quarantine(_t(spark, root, "studies")),
                                     shred.xml_quarantine(_parsed(spark, root)))
    return L.ledger_record(ledger, outcomes, _run_ts())


# --- profiling, lookups and reconciliation ----------------------------------------

def _sources(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in names}


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    from trialkit.schemas import ALL_SOURCE_TABLES
    from trialkit.sources.tables import table_path
    tables = _sources(spark, root, ALL_SOURCE_TABLES)
    stored = {n: spark.read.parquet(table_path(root, n)).schema for n in ALL_SOURCE_TABLES}
    return P.profile_tables(spark, tables, stored)


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    return P.preview_tables(_sources(spark, root, ["studies", "conditions", "sponsors", "facilities",
                                                   "reported_events", "load_ledger"]), 5)


def trial_records(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's rows from every relational table, capped at 1,000 per table."""
    from trialkit.plans import profile as P
    from trialkit.schemas import RELATIONAL_TABLES
    tables = _sources(spark, root, RELATIONAL_TABLES)
    return P.trial_records(tables, tables["studies"], 1000)


def cohort_sample(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    return P.cohort_sample(_t(spark, root, "studies"), _t(spark, root, "result_groups"), 2)


def nest_trial(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    return P.nest_trial(_t(spark, root, "studies"), _t(spark, root, "sponsors"), _t(spark, root, "design_groups"),
                        _t(spark, root, "interventions"), _t(spark, root, "facilities"))


def trial_related_entities(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    return P.trial_related_entities(_t(spark, root, "studies"), _t(spark, root, "sponsors"),
                                    _t(spark, root, "overall_officials"), _t(spark, root, "facilities"),
                                    _t(spark, root, "conditions"))


def trial_site_counts(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import profile as P
    return P.trial_site_counts(_t(spark, root, "studies"), _t(spark, root, "facilities"), _t(spark, root, "sponsors"),
                               _t(spark, root, "design_groups"), _t(spark, root, "result_groups"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import reconcile as R
    from trialkit.schemas import RELATIONAL_TABLES
    return R.reconcile_counts(_sources(spark, root, RELATIONAL_TABLES))


def reconcile_lookups(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import reconcile as R
    from trialkit.schemas import RELATIONAL_TABLES
    return R.reconcile_lookups(_sources(spark, root, RELATIONAL_TABLES))


def snapshot_change_history(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import history
    return history.snapshot_change_history(_t(spark, root, "studies"))


def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The 2026-06-01 snapshot of studies, exact repeats once, uncleaned."""
    from trialkit.sources.tables import scan_snapshot as scan
    return scan(spark, root, "2026-06-01", ["nct_id", "snapshot_date", "brief_title", "overall_status", "enrollment",
                                            "last_update_submitted_date"])


# --- cross-registry and lineage -------------------------------------------------

def cross_registry_links(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import crossref
    return crossref.cross_registry_links(_judged(spark, root), _t(spark, root, "studies"))


def cross_registry_clusters(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import crossref
    return crossref.cross_registry_clusters(_judged(spark, root), _t(spark, root, "studies"),
                                            _t(spark, root, "trial_xml"))


def raw_landing_hash(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import lineage
    return lineage.raw_landing_hash(_t(spark, root, "trial_xml"))


# --- XML structure census ---------------------------------------------------------

def xml_path_census(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import census
    return census.xml_path_census(_t(spark, root, "trial_xml"))


def xml_top_paths(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import census
    return census.xml_top_paths(_t(spark, root, "trial_xml"), 10)


def xml_value_samples(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import census
    return census.xml_value_samples(_t(spark, root, "trial_xml"))


def xml_union_template(spark: SparkSession, root: str) -> DataFrame:
    from trialkit.plans import census
    return census.xml_union_template(_t(spark, root, "trial_xml"))


# --- whole loads ----------------------------------------------------------------

def _registry_sources(spark: SparkSession, root: str, *more: str) -> dict[str, DataFrame]:
    """All source tables of the relational registry, with its details as one table per kind of item."""
    from trialkit.plans import details
    from trialkit.schemas import RELATIONAL_TABLES
    tables = _sources(spark, root, [*RELATIONAL_TABLES, "study_details", "outcomes", "outcome_measurements",
                                    "outcome_analyses", *more])
    return tables | details.satellite_sources(tables)


def conform_registry(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine and conform the snapshot into all model tables, written to a fresh run folder.

    Returns the number of rows written per table.
    """
    from trialkit.plans import registry as R
    return R.load_registry(spark, _registry_sources(spark, root, "load_ledger"), scratch_path(spark, "registry"))


#: Stored model tables that other jobs conform under another name.
MODEL_JOBS = {"organization": "dim_organization", "indication": "dim_indication", "person": "dim_person",
              "site": "dim_site", "publication": "dim_publication", "trial": "conform_trial",
              "outcome": "result_outcome"}


def _by_job(report: DataFrame) -> DataFrame:
    """A report on model tables, each named like the job that conforms it."""
    return report.where("model_table != 'source'").replace(MODEL_JOBS, subset=["model_table"])


def model_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Loads the whole registry, then checks the keys and references of every stored table."""
    from trialkit.plans import integrity
    from trialkit.plans import registry as R
    written = R.store_registry(spark, _registry_sources(spark, root), scratch_path(spark, "registry"))
    return _by_job(integrity.model_integrity(R.stored_model(spark, written)))


def reload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Loads the whole registry twice into one model and counts the rows that the second load changed."""
    from trialkit.plans import integrity
    from trialkit.plans import registry as R
    tables = _registry_sources(spark, root)
    before = R.stored_model(spark, R.store_registry(spark, tables, scratch_path(spark, "registry")))
    after = R.stored_model(spark, R.store_registry(spark, tables, scratch_path(spark, "registry"), stored=before))
    return _by_job(integrity.changed_rows(before, after))


def registry_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Seed unqueued trials, requeue interrupted ones, then load all outstanding trials in batches.

    Returns the final ledger records of the relational source.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from trialkit.plans import incremental as I
    from trialkit.plans import ledger as L
    from trialkit.schemas import RELATIONAL_TABLES
    from trialkit.session import scratch_path
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables = _sources(spark, root, RELATIONAL_TABLES)
    state = scratch_path(spark, "registry-incremental")
    candidates = tables["studies"].select(F.col("nct_id").alias("source_record_id")).distinct().withColumn(
        "source_code", F.lit("ctgov"))
    seeded, _ = L.ledger_seed(_t(spark, root, "load_ledger"), candidates, F.lit(run_ts).cast("timestamp"))
    seeded.transform(I.requeue_interrupted).write.parquet(f"{state}/base_ledger")
    base = spark.read.parquet(f"{state}/base_ledger")
    log = I.run_incremental_load(spark, tables, base, f"{state}/log", run_ts=run_ts)
    return I.current_ledger(base, log).where(F.col("source_code") == "ctgov").select(
        "source_record_id", "source_code", "status", "error_message")


# --- streams ----------------------------------------------------------------------

def trial_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the studies table into the trial hub until drained; returns the final hub."""
    from trialkit.session import scratch_path
    from trialkit.sources.tables import stream_table
    from trialkit.streaming import trials as S
    state = scratch_path(spark, "trial-stream")
    q = S.start_trial_upserts(stream_table(spark, root, "studies"), f"{state}/hub", f"{state}/checkpoint")
    q.awaitTermination()
    return S.stored_hub(spark, f"{state}/hub").select(
        "primary_registry_id", "title", "status", "enrollment_planned", "enrollment_actual", "source_last_updated")


def xml_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed documents through quarantine and shredding until drained; returns the final trials."""
    from trialkit.session import scratch_path
    from trialkit.sources.tables import stream_table
    from trialkit.streaming import documents as S
    state = scratch_path(spark, "xml-stream")
    q = S.start_document_ingest(stream_table(spark, root, "trial_xml"), f"{state}/tables", f"{state}/checkpoint")
    q.awaitTermination()
    return S.stored_table(spark, f"{state}/tables", "trials").select("isrctn_id", "version", "title")


def xml_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse, quarantine and shred every landed document and record the ledger; rows per table."""
    from trialkit.plans import xml_load
    from trialkit.session import scratch_path
    return xml_load.load_documents(spark, _t(spark, root, "trial_xml"), _t(spark, root, "load_ledger"),
                                   scratch_path(spark, "xml-load"), _run_ts())


# --- exports, codes and the XML registry in the unified model ------------------------

EXPORT_TABLES = ["studies", "conditions", "sponsors", "facilities", "reported_events"]


def export_sectioned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's rows of the exported tables as one sectioned CSV text per trial."""
    from trialkit.plans import export
    tables = _sources(spark, root, EXPORT_TABLES)
    return export.export_sectioned_csv(tables, tables["studies"])


def scan_sectioned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of every trial's sectioned export: tables, headers and row counts per file."""
    from pyspark.sql import functions as F

    from trialkit.plans import export
    texts = export_sectioned_csv(spark, root).select(
        F.concat(F.lit("trial_data_"), F.col("nct_id"), F.lit(".csv")).alias("file"), "text")
    return export.scan_sectioned_csv(texts)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Conformed trials serialized as JSON records, with ids, explicit nulls and ISO dates."""
    from trialkit.plans import export
    from trialkit.plans import registry as R
    trials = C.conform_trial(_t(spark, root, "studies"))
    from pyspark.sql import functions as F
    src = R.source_id(R.SOURCE_CODE)
    with_ids = trials.select(R.trial_id(src, "primary_registry_id").alias("trial_id"), src.alias("source_id"), "*")
    return export.export_json(with_ids, "trial_id").select(
        "trial_id", F.col("json").alias("record"))


def standard_codes(spark: SparkSession, root: str) -> DataFrame:
    """Standard codes of each conformed trial, its sponsors' roles and its reported outcomes."""
    from trialkit.plans import codes
    coded = codes.standard_codes(C.conform_trial(_t(spark, root, "studies")))
    return codes.with_detail_codes(coded, *[_t(spark, root, n) for n in ["study_details", "sponsors", "outcomes"]])


def _unified_model(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The stored model tables that both registries fill, before and after the XML registry's load."""
    from trialkit.plans import crossref, unify
    from trialkit.plans import registry as R
    docs = _stored_documents(spark, root)
    tables = _sources(spark, root, ["studies", "conditions", "sponsors", "overall_officials", "facilities", "interventions"])
    before = R.stored_model(spark, R.store_registry(spark, tables, scratch_path(spark, "registry"), names=unify.SHARED_TABLES))
    clusters = crossref.cross_registry_clusters(docs, tables["studies"], _t(spark, root, "trial_xml"))
    return before, unify.store_documents(spark, docs, before, clusters, scratch_path(spark, "unified"))


def unified_trial(spark: SparkSession, root: str) -> DataFrame:
    """Loads both registries into one model and returns a merged record for each real trial."""
    from trialkit.plans import unify
    return unify.unified_trials(_unified_model(spark, root)[1])


def xml_to_unified(spark: SparkSession, root: str) -> DataFrame:
    """Loads the XML registry into the model next to the relational one; returns each table's rows before and after."""
    from trialkit.plans import integrity
    before, after = _unified_model(spark, root)
    return integrity.table_rows(before, "rows_before").join(integrity.table_rows(after, "rows_after"), "model_table")


def criteria_split(spark: SparkSession, root: str) -> DataFrame:
    """Numbered inclusion and exclusion items of the eligibility texts of both registries."""
    from pyspark.sql import functions as F

    from trialkit.plans import satellites, shred
    trials = _t(spark, root, "studies").select("nct_id")
    relational = _t(spark, root, "study_details").join(trials, "nct_id", "left_semi").select(
        F.col("nct_id").alias("record_id"), F.lit("inclusion").alias("criterion_type"), "criteria").distinct()
    texts = F.array(*[F.struct(F.lit(kind).alias("criterion_type"), shred.text(f"{shred.PART}.{kind}").alias("criteria"))
                      for kind in ["inclusion", "exclusion"]])
    documents = shred.latest(_judged(spark, root), {"texts": texts}, having=shred.PART)
    xml = documents.select(F.col("isrctn_id").alias("record_id"), F.inline("texts"))
    return satellites.criteria_split(relational.unionByName(xml), "record_id", "criteria", "criterion_type")
