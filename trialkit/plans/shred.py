"""Shredding parsed registry documents into typed tables.

Input is the frame of `trialkit.sources.xml.parse_documents` over distinct
landed documents `(isrctn_id, fetched_at, raw_xml)`, judged by `with_verdict`.
Documents are quarantined all or nothing; accepted ones are applied per trial
in `fetched_at` order, which the functions below express as set operations:

* tables replaced by every load come from the trial's latest accepted
  document;
* tables replaced only by documents that contain an element (participants,
  externalRefs) come from the latest accepted document that contains it;
* upserted tables take their refreshed columns from the last applicable
  document and the rest from the first.

Choosing a document is one aggregate per trial over just the fields that the
table needs, with the verdict inside the aggregate.  A filter or a join on the
documents instead would make Spark parse each of them again.

Element texts follow the loader: untrimmed, missing is NULL, empty is '',
and for an element with child elements only the text before the first child
counts.  List items read the element's own text, so an empty item is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.functions import (blank_to_null, flag_equals, is_uuid, iso_date, leading_text, lenient_double,
                                lenient_int, lenient_long)
from trialkit.sources.xml import REGISTRY_NAMESPACE

D = "doc"
TRIAL = f"{D}.trial"
DESC = f"{TRIAL}.trialDescription"
DESIGN = f"{TRIAL}.trialDesign"
PART = f"{TRIAL}.participants"
REFS = f"{TRIAL}.externalRefs"
RESULTS = f"{TRIAL}.results"


def text(path: str) -> Column:
    """findtext semantics: NULL when missing, '' when empty, leading text when mixed."""
    return leading_text(F.col(path))


def item_text(c: Column) -> Column:
    """Element .text semantics for list items: empty (or children only) is NULL."""
    return blank_to_null(leading_text(c))


def _bad_ids(arr: Column, field: str) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x[field].isNotNull() & ~is_uuid(x[field])), F.lit(False))


def interventions_of(trial: str = TRIAL) -> Column:
    """Interventions under `interventions`, or directly under `trial` when there is no wrapper."""
    return F.coalesce(F.col(f"{trial}.interventions.intervention"), F.col(f"{trial}.intervention"))


def outputs_of(trial: str = TRIAL) -> Column:
    """Outputs under `outputs`, or directly under `trial` when there is no wrapper."""
    return F.coalesce(F.col(f"{trial}.outputs.output"), F.col(f"{trial}.output"))


# --- quarantine ----------------------------------------------------------------

def rejection_reason(max_acronym: int = 255) -> Column:
    """The first failing acceptance rule of a parsed document, NULL when it passes."""
    has_trial = F.col("trial_namespace").eqNullSafe(F.lit(REGISTRY_NAMESPACE))
    bad = (_bad_ids(F.col(f"{DESC}.primaryOutcomes.outcomeMeasure"), "_id")
           | _bad_ids(F.col(f"{DESC}.secondaryOutcomes.outcomeMeasure"), "_id")
           | _bad_ids(F.col(f"{REFS}.secondaryNumbers.secondaryNumber"), "_id")
           | _bad_ids(F.col(f"{PART}.trialCentres.trialCentre"), "_id")
           | _bad_ids(F.col(f"{DESC}.ethicsCommittees.ethicsCommittee"), "_id")
           | _bad_ids(outputs_of(), "_id")
           | F.coalesce(F.exists(outputs_of(), lambda o: o["localFile"]["_fileId"].isNotNull()
                                 & ~is_uuid(o["localFile"]["_fileId"])), F.lit(False))
           | _bad_ids(F.col(f"{D}.sponsor"), "_id")
           | _bad_ids(F.col(f"{D}.funder"), "_id")
           | _bad_ids(F.col(f"{D}.contact"), "_id")
           | _bad_ids(F.col(f"{TRIAL}.attachedFiles.attachedFile"), "id"))
    return (F.when(~F.col("well_formed"), F.lit("malformed"))
            .when(~has_trial, F.lit("no_trial"))
            .when(F.col(DESC).isNull(), F.lit("no_description"))
            .when(F.col(f"{DESC}.title").isNull(), F.lit("no_title"))
            .when(F.coalesce(F.length(text(f"{DESC}.acronym")) > max_acronym, F.lit(False)), F.lit("too_long"))
            .when(bad, F.lit("bad_uuid")))


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Parsed documents with `accepted` and the `reason` of the rejected ones."""
    r = rejection_reason()
    return parsed.withColumn("reason", r).withColumn("accepted", F.col("reason").isNull())


def xml_quarantine(parsed: DataFrame) -> DataFrame:
    """Accept or reject each landed document, with the first failing rule as reason."""
    return with_verdict(parsed).select("isrctn_id", "fetched_at", "accepted", "reason")


# --- choosing documents ----------------------------------------------------------

def _applied_at(having: str | None) -> Column:
    """When a document was applied: NULL for rejected ones and those without the element `having`."""
    applies = F.col("accepted") if having is None else F.col("accepted") & F.col(having).isNotNull()
    return F.when(applies, F.col("fetched_at"))


def latest(docs: DataFrame, fields: dict[str, Column], having: str | None = None) -> DataFrame:
    """Per trial, `fields` of its latest accepted document (optionally among those containing `having`)."""
    g = docs.groupBy("isrctn_id").agg(
        F.max_by(F.struct(*[c.alias(n) for n, c in fields.items()]), _applied_at(having)).alias("_last"))
    return g.where(F.col("_last").isNotNull()).select("isrctn_id", "_last.*")


def first_and_last(docs: DataFrame, first_cols: dict[str, Column], last_cols: dict[str, Column],
                   having: str | None = None) -> DataFrame:
    """One row per trial: `first_cols` from its earliest accepted document, `last_cols` from its latest."""
    at = _applied_at(having)
    g = docs.groupBy("isrctn_id").agg(
        F.min_by(F.struct(*[c.alias(n) for n, c in first_cols.items()]), at).alias("_first"),
        F.max_by(F.struct(*[c.alias(n) for n, c in last_cols.items()]), at).alias("_last"))
    return g.where(F.col("_last").isNotNull()).select("isrctn_id", "_first.*", "_last.*")


def _explode(docs: DataFrame, arr: Column, cols, position: bool = True, having: str | None = None) -> DataFrame:
    """One row per item of a list in each trial's latest document."""
    arr_of_latest = latest(docs, {"_items": arr}, having)
    e = arr_of_latest.select("isrctn_id", F.posexplode("_items").alias("_pos", "_x"))
    out = [F.col("isrctn_id")]
    if position:
        out.append((F.col("_pos") + 1).cast("int").alias("position"))
    return e.select(*out, *[c(F.col("_x")).alias(n) for n, c in cols])


def _explode_tagged(docs: DataFrame, lists, cols) -> DataFrame:
    """Explode several lists of one element type in each trial's latest document, in a single pass.

    `lists` is `[(array_column, tag), ...]`; each item keeps its 1-based
    position within its own list (`position`) and its list's tag (`_tag`),
    so one scan and one parse serve all the lists.
    """
    def tagger(tag: str):
        return lambda x, i: F.struct(F.lit(tag).alias("tag"), (i + 1).alias("pos"), x.alias("x"))

    tagged = [F.coalesce(F.transform(arr, tagger(tag)), F.array()) for arr, tag in lists]
    e = latest(docs, {"_items": F.concat(*tagged)}).select("isrctn_id", F.explode("_items").alias("_e"))
    return e.select("isrctn_id", F.col("_e.pos").cast("int").alias("position"), F.col("_e.tag").alias("_tag"),
                    *[c(F.col("_e.x")).alias(n) for n, c in cols])


# --- root and one-row tables -----------------------------------------------------

def trial_columns() -> dict[str, Column]:
    """The root trial table's columns kept from a trial's first accepted document."""
    tt = F.col(f"{DESIGN}.trialTypes")
    return {
        "is_visible_to_public": flag_equals(f"{TRIAL}._isVisibleToPublic", "true"),
        "public_id_type": F.col(f"{TRIAL}._publicIdentifierType"),
        "public_id_canonical": F.col(f"{TRIAL}._publicIdentifierCanonical"),
        "public_id_date": iso_date(f"{TRIAL}._publicIdentifierDateAssigned"),
        "isrctn_date_assigned": iso_date(f"{TRIAL}.isrctn._dateAssigned"),
        "third_party_files_acknowledgement": flag_equals(f"{DESC}._thirdPartyFilesAcknowledgement", "true"),
        "title": text(f"{DESC}.title"),
        "scientific_title": text(f"{DESC}.scientificTitle"),
        "acronym": text(f"{DESC}.acronym"),
        "study_hypothesis": text(f"{DESC}.studyHypothesis"),
        "plain_english_summary": text(f"{DESC}.plainEnglishSummary"),
        "study_design": text(f"{DESIGN}.studyDesign"),
        "primary_study_design": text(f"{DESIGN}.primaryStudyDesign"),
        "secondary_study_design": text(f"{DESIGN}.secondaryStudyDesign"),
        "trial_types": F.coalesce(
            F.when(F.size(F.filter(tt["trialType"], lambda x: blank_to_null(leading_text(x)).isNotNull())) > 0,
                   F.array_join(F.filter(F.transform(tt["trialType"], leading_text),
                                         lambda x: x.isNotNull() & (x != "")), ", ")),
            blank_to_null(leading_text(tt["_VALUE"]))),
        "overall_end_date": iso_date(text(f"{DESIGN}.overallEndDate")),
        "overall_status_override": text(f"{DESIGN}.overallStatusOverride"),
        "reason_abandoned": text(f"{DESIGN}.reasonAbandoned"),
        "inclusion_criteria": text(f"{PART}.inclusion"),
        "exclusion_criteria": text(f"{PART}.exclusion"),
        "ethics_approval_required": text(f"{DESC}.ethicsApprovalRequired"),
        "ethics_approval": text(f"{DESC}.ethicsApproval"),
        "recruitment_start_status_override": text(f"{PART}.recruitmentStartStatusOverride"),
        "recruitment_status_override": text(f"{PART}.recruitmentStatusOverride"),
        "primary_outcome": text(f"{DESC}.primaryOutcome"),
        "secondary_outcome": text(f"{DESC}.secondaryOutcome"),
        "publication_details": text(f"{RESULTS}.publicationDetails"),
        "publication_stage": text(f"{RESULTS}.publicationStage"),
        "basic_report": text(f"{RESULTS}.basicReport"),
        "plain_english_report": text(f"{RESULTS}.plainEnglishReport"),
        "ipd_sharing_plan": text(f"{TRIAL}.miscellaneous.ipdSharingPlan"),
        "ipd_sharing_statement": text(f"{RESULTS}.ipdSharingStatement"),
        "data_policy": leading_text(F.get(F.col(f"{RESULTS}.dataPolicies.dataPolicy"), 0)),
    }


TRIAL_REFRESHED = {
    "last_updated": lambda: F.col(f"{TRIAL}._lastUpdated"),
    "version": lambda: lenient_int(f"{TRIAL}._version"),
    "raw_xml": lambda: F.col("raw_xml"),
}

XML_TRIAL_COLUMNS = ["isrctn_id", "last_updated", "version", "is_visible_to_public", "public_id_type",
                     "public_id_canonical", "public_id_date", "isrctn_date_assigned",
                     "third_party_files_acknowledgement", "title", "scientific_title", "acronym",
                     "study_hypothesis", "plain_english_summary", "study_design", "primary_study_design",
                     "secondary_study_design", "trial_types", "overall_end_date", "overall_status_override",
                     "reason_abandoned", "inclusion_criteria", "exclusion_criteria", "ethics_approval_required",
                     "ethics_approval", "recruitment_start_status_override", "recruitment_status_override",
                     "primary_outcome", "secondary_outcome", "publication_details", "publication_stage",
                     "basic_report", "plain_english_report", "ipd_sharing_plan", "ipd_sharing_statement",
                     "data_policy", "raw_xml"]


def xml_trials(docs: DataFrame) -> DataFrame:
    """Root trial table: first accepted document's columns; last-updated, version and raw text from the last."""
    t = first_and_last(docs, trial_columns(), {k: f() for k, f in TRIAL_REFRESHED.items()})
    return t.select(*XML_TRIAL_COLUMNS)


def xml_participant_details(docs: DataFrame) -> DataFrame:
    """Participant details of documents with participants; age range and gender refresh on reload."""
    first = {
        "lower_age_limit": lenient_double(f"{PART}.lowerAgeLimit._value"),
        "lower_age_unit": F.col(f"{PART}.lowerAgeLimit._unit"),
        "upper_age_limit": lenient_double(f"{PART}.upperAgeLimit._value"),
        "upper_age_unit": F.col(f"{PART}.upperAgeLimit._unit"),
        "healthy_volunteers_allowed": flag_equals(text(f"{PART}.healthyVolunteersAllowed"), "true"),
        "target_enrolment": lenient_int(text(f"{PART}.targetEnrolment")),
        "total_final_enrolment": lenient_int(text(f"{PART}.totalFinalEnrolment")),
        "recruitment_start": iso_date(text(f"{PART}.recruitmentStart")),
        "recruitment_end": iso_date(text(f"{PART}.recruitmentEnd")),
    }
    last = {"age_range": text(f"{PART}.ageRange"), "gender": text(f"{PART}.gender")}
    t = first_and_last(docs, first, last, having=PART)
    return t.select("isrctn_id", "age_range", "lower_age_limit", "lower_age_unit", "upper_age_limit",
                    "upper_age_unit", "gender", "healthy_volunteers_allowed", "target_enrolment",
                    "total_final_enrolment", "recruitment_start", "recruitment_end")


def xml_external_identifiers(docs: DataFrame) -> DataFrame:
    """External identifiers of documents with externalRefs; DOI and NCT number refresh on reload."""
    first = {"eudract_number": text(f"{REFS}.eudraCTNumber"), "iras_number": text(f"{REFS}.irasNumber"),
             "protocol_serial_number": text(f"{REFS}.protocolSerialNumber")}
    last = {"doi": text(f"{REFS}.doi"), "clinical_trials_gov_number": text(f"{REFS}.clinicalTrialsGovNumber")}
    t = first_and_last(docs, first, last, having=REFS)
    return t.select("isrctn_id", "doi", "eudract_number", "iras_number", "clinical_trials_gov_number",
                    "protocol_serial_number")


def xml_interventional_designs(docs: DataFrame) -> DataFrame:
    """At most one interventional design per trial, from its latest accepted document."""
    itd = f"{DESIGN}.interventionalTrialDesign"
    fields = {n: text(f"{itd}.{n}") for n in ["allocation", "masking", "control", "assignment"]}
    d = latest(docs, {"_present": F.col(itd).isNotNull()} | fields)
    return d.where("_present").drop("_present")


# --- list tables -------------------------------------------------------------------

def _t(field: str):
    return lambda x: leading_text(x[field])


def xml_participant_types(docs: DataFrame) -> DataFrame:
    return _explode(docs, F.col(f"{PART}.participantTypes.participantType"), [("participant_type", item_text)], having=PART)


def xml_recruitment_countries(docs: DataFrame) -> DataFrame:
    return _explode(docs, F.col(f"{PART}.recruitmentCountries.country"), [("country", item_text)], having=PART)


def xml_trial_centres(docs: DataFrame) -> DataFrame:
    cols = [("centre_id", lambda x: x["_id"])] + [(n, _t(f)) for n, f in [
        ("rts_id", "rtsId"), ("name", "name"), ("address", "address"), ("city", "city"), ("state", "state"),
        ("country", "country"), ("zip", "zip")]]
    return _explode(docs, F.col(f"{PART}.trialCentres.trialCentre"), cols, position=False, having=PART)


def xml_outcomes(docs: DataFrame) -> DataFrame:
    cols = [("outcome_id", lambda x: x["_id"]), ("variable", _t("variable")), ("method", _t("method")),
            ("timepoints", _t("timepoints"))]
    e = _explode_tagged(docs, [(F.col(f"{DESC}.primaryOutcomes.outcomeMeasure"), "primary"),
                            (F.col(f"{DESC}.secondaryOutcomes.outcomeMeasure"), "secondary")], cols)
    return e.select("isrctn_id", "outcome_id", F.col("_tag").alias("outcome_type"), "variable", "method", "timepoints",
                    "position")


def xml_trial_purposes(docs: DataFrame) -> DataFrame:
    return _explode(docs, F.col(f"{DESIGN}.interventionalTrialDesign.purposes.purpose"), [("purpose", item_text)])


def xml_secondary_identifiers(docs: DataFrame) -> DataFrame:
    cols = [("number_id", lambda x: x["_id"]), ("number_type", lambda x: x["_numberType"]),
            ("canonical_number", lambda x: x["_canonicalSecondaryNumber"]), ("value", lambda x: item_text(x["_VALUE"]))]
    return _explode(docs, F.col(f"{REFS}.secondaryNumbers.secondaryNumber"), cols, position=False, having=REFS)


def _details(prefix: str, fields):
    return [(f"{prefix}{f}", (lambda f: lambda x: leading_text(x["contactDetails"][f]))(f)) for f in fields]


def xml_ethics_committees(docs: DataFrame) -> DataFrame:
    cols = [("committee_id", lambda x: x["_id"]), ("approval_status", lambda x: x["_approvalStatus"]),
            ("status_date", lambda x: iso_date(x["_statusDate"])), ("committee_name", _t("committeeName")),
            ("committee_reference", _t("committeeReference"))]
    cols += _details("", ["address", "city", "state", "country", "zip", "telephone", "email"])
    return _explode(docs, F.col(f"{DESC}.ethicsCommittees.ethicsCommittee"), cols, position=False)


def xml_conditions(docs: DataFrame) -> DataFrame:
    cols = [("description", _t("description")), ("disease_class1", _t("diseaseClass1")),
            ("disease_class2", _t("diseaseClass2"))]
    return _explode(docs, F.col(f"{TRIAL}.conditions.condition"), cols)


def _drug_names(x: Column) -> Column:
    dn = x["drugNames"]
    items = F.filter(F.transform(dn["drugName"], leading_text), lambda v: v.isNotNull() & (v != ""))
    return (F.when(dn.isNull(), F.lit(None).cast("string"))
            .when(F.coalesce(F.size(items), F.lit(0)) > 0, F.array_join(items, ", "))
            .otherwise(F.coalesce(leading_text(dn["_VALUE"]), F.lit(""))))


def xml_interventions(docs: DataFrame) -> DataFrame:
    cols = [("description", _t("description")), ("intervention_type", _t("interventionType")),
            ("phase", _t("phase")), ("drug_names", _drug_names)]
    return _explode(docs, interventions_of(), cols)


def xml_data_outputs(docs: DataFrame) -> DataFrame:
    cols = [("output_id", lambda x: x["_id"]), ("output_type", lambda x: x["_outputType"]),
            ("artefact_type", lambda x: x["_artefactType"]), ("date_created", lambda x: iso_date(x["_dateCreated"])),
            ("date_uploaded", lambda x: iso_date(x["_dateUploaded"])),
            ("peer_reviewed", lambda x: flag_equals(x["_peerReviewed"], "true")),
            ("patient_facing", lambda x: flag_equals(x["_patientFacing"], "true")),
            ("created_by", lambda x: x["_createdBy"]),
            ("external_url", lambda x: x["externalLink"]["_url"]),
            ("file_id", lambda x: x["localFile"]["_fileId"]),
            ("file_version", lambda x: x["localFile"]["_version"]),
            ("original_filename", lambda x: x["localFile"]["_originalFilename"]),
            ("download_filename", lambda x: x["localFile"]["_downloadFilename"]),
            ("mime_type", lambda x: x["localFile"]["_mimeType"]),
            ("file_length", lambda x: lenient_long(x["localFile"]["_length"])),
            ("md5sum", lambda x: x["localFile"]["_md5sum"]),
            ("description", _t("description")), ("production_notes", _t("productionNotes"))]
    return _explode(docs, outputs_of(), cols, position=False)


def xml_attached_files(docs: DataFrame) -> DataFrame:
    cols = [("file_id", _t("id")), ("download_url", lambda x: x["_downloadUrl"]), ("name", _t("name")),
            ("description", _t("description")), ("is_public", lambda x: flag_equals(leading_text(x["public"]), "true")),
            ("mime_type", _t("mimeType")), ("length", lambda x: lenient_long(leading_text(x["length"]))),
            ("md5sum", _t("md5sum"))]
    return _explode(docs, F.col(f"{TRIAL}.attachedFiles.attachedFile"), cols, position=False)


def xml_organizations(docs: DataFrame) -> DataFrame:
    """Root-level sponsors then funders of the latest document."""
    cols = [("org_id", lambda x: x["_id"]),
            ("organization_name", lambda x: F.coalesce(blank_to_null(leading_text(x["organisation"])),
                                                       leading_text(x["name"]))),
            ("sponsor_type", _t("sponsorType")), ("ror_id", _t("rorId")),
            ("commercial_status", _t("commercialStatus")), ("fund_ref", _t("fundRef"))]
    e = _explode_tagged(docs, [(F.col(f"{D}.sponsor"), "SPONSOR"), (F.col(f"{D}.funder"), "FUNDER")], cols)
    order = F.when(F.col("_tag") == "FUNDER", F.lit(1_000_000)).otherwise(F.lit(0)) + F.col("position")
    return e.select("isrctn_id", "org_id", F.col("_tag").alias("org_role"), "organization_name", "sponsor_type",
                    "ror_id", "commercial_status", "fund_ref", order.alias("position"))


def xml_contacts(docs: DataFrame) -> DataFrame:
    cols = [("contact_id", lambda x: x["_id"]), ("title", _t("title")), ("forename", _t("forename")),
            ("surname", _t("surname")), ("orcid", _t("orcid")), ("privacy", _t("privacy"))]
    cols += _details("", ["address", "city", "state", "country", "zip", "telephone", "email"])
    return _explode(docs, F.col(f"{D}.contact"), cols)


def xml_contact_types(docs: DataFrame) -> DataFrame:
    c = latest(docs, {"_contacts": F.col(f"{D}.contact")}).select("isrctn_id", F.posexplode("_contacts").alias("contact_position", "_c"))
    e = c.select("isrctn_id", "contact_position", F.col("_c._id").alias("contact_id"),
                 F.posexplode(F.col("_c.contactTypes.contactType")).alias("_pos", "_x"))
    return e.select("isrctn_id", "contact_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    item_text(F.col("_x")).alias("contact_type"), (F.col("contact_position") + 1).alias("contact_position"))


SHREDDERS = {
    "trials": xml_trials,
    "participant_details": xml_participant_details,
    "participant_types": xml_participant_types,
    "outcomes": xml_outcomes,
    "interventional_designs": xml_interventional_designs,
    "trial_purposes": xml_trial_purposes,
    "external_identifiers": xml_external_identifiers,
    "secondary_identifiers": xml_secondary_identifiers,
    "recruitment_countries": xml_recruitment_countries,
    "trial_centres": xml_trial_centres,
    "ethics_committees": xml_ethics_committees,
    "conditions": xml_conditions,
    "interventions": xml_interventions,
    "data_outputs": xml_data_outputs,
    "attached_files": xml_attached_files,
    "organizations": xml_organizations,
    "contacts": xml_contacts,
    "contact_types": xml_contact_types,
}


def shred_all(docs: DataFrame) -> dict[str, DataFrame]:
    """All 18 shredded tables from judged documents."""
    return {name: f(docs) for name, f in SHREDDERS.items()}


def shred_builders(docs: DataFrame, prefix: str = "") -> dict:
    """One function per shredded table that builds its plan, for concurrent writers."""
    return {prefix + name: (lambda f=f: f(docs)) for name, f in SHREDDERS.items()}
