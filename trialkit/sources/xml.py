"""Landed XML documents: parse once with a declared schema.

Each document is parsed by Spark's built-in `from_xml` against the fixed
paths the loader reads.  Malformed input (truncated, empty, mismatched tags)
lands in the corrupt-record column.  Options keep text exactly as written:
surrounding spaces are not trimmed, `<x/>` reads as '' and a missing element
as NULL.

`from_xml` leaves three things open, which this module settles on the raw text:

* it stops at the end of the root, so `_one_root` renames the root's start tag
  and the text's last end tag: a second root then no longer fits together;
* it returns an element's text unescaped, where an escaped '<' looks like a
  child element, so `_escaped_text` replaces such characters by a marker that
  `trialkit.functions.leading_text` turns back;
* it ignores namespaces, so `_start_tags` keeps the tags of documents that use
  prefixes and the namespaces are read from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.functions.text import ESCAPED_LESS_THAN

REGISTRY_NAMESPACE = "http://registry.example.org/trial/v1"

_DETAILS = ("struct<address: string, city: string, state: string, country: string, zip: string, "
            "telephone: string, email: string>")
_OUTCOME = "array<struct<_id: string, variable: string, method: string, timepoints: string>>"
_ORG = ("array<struct<_id: string, _xmlns: string, organisation: string, name: string, sponsorType: string, "
        "rorId: string, commercialStatus: string, fundRef: string>>")
_INTERVENTION = ("array<struct<description: string, interventionType: string, phase: string, "
                 "drugNames: struct<_VALUE: string, drugName: array<string>>>>")
_OUTPUT = ("array<struct<_id: string, _outputType: string, _artefactType: string, _dateCreated: string, "
           "_dateUploaded: string, _peerReviewed: string, _patientFacing: string, _createdBy: string, "
           "description: string, productionNotes: string, externalLink: struct<_url: string>, "
           "localFile: struct<_fileId: string, _version: string, _originalFilename: string, "
           "_downloadFilename: string, _mimeType: string, _length: string, _md5sum: string>>>")

# The parsed document: the root's children `trial`, `sponsor*`, `funder*` and
# `contact*`, with attributes prefixed by '_' and element text of an element
# with attributes in `_VALUE`.  Repeated elements are arrays so that the first
# occurrence can be chosen where the loader reads only one.
DOCUMENT_SCHEMA = f"""
_xmlns string,
trial struct<
  _xmlns: string, _lastUpdated: string, _version: string, _isVisibleToPublic: string,
  _publicIdentifierType: string, _publicIdentifierCanonical: string, _publicIdentifierDateAssigned: string,
  isrctn: struct<_VALUE: string, _dateAssigned: string>,
  trialDescription: struct<
    _thirdPartyFilesAcknowledgement: string, title: string, scientificTitle: string, acronym: string,
    studyHypothesis: string, plainEnglishSummary: string, ethicsApprovalRequired: string,
    ethicsApproval: string, primaryOutcome: string, secondaryOutcome: string,
    ethicsCommittees: struct<ethicsCommittee: array<struct<_id: string, _approvalStatus: string,
      _statusDate: string, committeeName: string, committeeReference: string, contactDetails: {_DETAILS}>>>,
    primaryOutcomes: struct<outcomeMeasure: {_OUTCOME}>,
    secondaryOutcomes: struct<outcomeMeasure: {_OUTCOME}>>,
  trialDesign: struct<
    studyDesign: string, primaryStudyDesign: string, secondaryStudyDesign: string,
    trialTypes: struct<_VALUE: string, trialType: array<string>>, overallEndDate: string,
    overallStatusOverride: string, reasonAbandoned: string,
    interventionalTrialDesign: struct<allocation: string, masking: string, control: string,
      assignment: string, purposes: struct<purpose: array<string>>>>,
  participants: struct<
    inclusion: string, exclusion: string, recruitmentStartStatusOverride: string,
    recruitmentStatusOverride: string, ageRange: string,
    lowerAgeLimit: struct<_value: string, _unit: string>, upperAgeLimit: struct<_value: string, _unit: string>,
    gender: string, healthyVolunteersAllowed: string, targetEnrolment: string, totalFinalEnrolment: string,
    recruitmentStart: string, recruitmentEnd: string,
    participantTypes: struct<participantType: array<string>>,
    recruitmentCountries: struct<country: array<string>>,
    trialCentres: struct<trialCentre: array<struct<_id: string, rtsId: string, name: string, address: string,
      city: string, state: string, country: string, zip: string>>>>,
  conditions: struct<condition: array<struct<description: string, diseaseClass1: string, diseaseClass2: string>>>,
  interventions: struct<intervention: {_INTERVENTION}>,
  intervention: {_INTERVENTION},
  externalRefs: struct<doi: string, eudraCTNumber: string, irasNumber: string, clinicalTrialsGovNumber: string,
    protocolSerialNumber: string,
    secondaryNumbers: struct<secondaryNumber: array<struct<_id: string, _numberType: string,
      _canonicalSecondaryNumber: string, _VALUE: string>>>>,
  outputs: struct<output: {_OUTPUT}>,
  output: {_OUTPUT},
  attachedFiles: struct<attachedFile: array<struct<_downloadUrl: string, id: string, name: string,
    description: string, public: string, mimeType: string, length: string, md5sum: string>>>,
  results: struct<publicationDetails: string, publicationStage: string, basicReport: string,
    plainEnglishReport: string, ipdSharingStatement: string, dataPolicies: struct<dataPolicy: array<string>>>,
  miscellaneous: struct<ipdSharingPlan: string>>,
sponsor {_ORG},
funder {_ORG},
contact array<struct<_id: string, _xmlns: string, title: string, forename: string, surname: string,
  orcid: string, privacy: string, contactDetails: {_DETAILS},
  contactTypes: struct<contactType: array<string>>>>,
_corrupt_record string
"""

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}


# Quantifiers over groups are possessive: Java then loops instead of recursing, whatever the length.
_QUOTED = r""""[^"]*"|'[^']*'"""
_ATTRIBUTES = rf"""(?:[^<>"']|{_QUOTED})*+"""
_MARKUP = rf"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<{_ATTRIBUTES}>"
_MISC = r"\s++|<\?.*?\?>|<!--.*?-->"
_PROLOG = rf"(?s)\A(\x{{FEFF}}?(?:{_MISC}|<!DOCTYPE{_ATTRIBUTES}>)*+)"
_ROOT = rf"{_PROLOG}<([^\s/<>!?]++)({_ATTRIBUTES}(?<!/)>.*)</\2\s*>((?:{_MISC})*+)\z"
_EMPTY_ROOT = rf"{_PROLOG}<[^\s/<>!?]++{_ATTRIBUTES}(?<=/)>(?:{_MISC})*+\z"
_PREFIXED = r"<[^\s<>!?/:]+:|\s[^\s<>=:/]+:[^\s<>=:/]+\s*="


def _escaped_text(raw: Column) -> Column:
    """The document with every escaped '<' of its texts, CDATA sections included, as a marker."""
    def text(t: Column) -> Column:
        return F.regexp_replace(F.coalesce(t, F.lit("")), "&(?:lt|#0*60|#x0*3[cC]);", ESCAPED_LESS_THAN)

    def markup(m: Column) -> Column:
        inner = F.regexp_replace(m, r"(?s)\A<!\[CDATA\[(.*)\]\]>\z", "$1")
        for character, escape in [("&", "&amp;"), ("<", ESCAPED_LESS_THAN), (">", "&gt;")]:
            inner = F.replace(inner, F.lit(character), F.lit(escape))
        return F.when(m.startswith("<![CDATA["), inner).otherwise(F.coalesce(m, F.lit("")))

    parts = F.zip_with(F.split(raw, _MARKUP, -1), F.regexp_extract_all(raw, F.lit(_MARKUP), F.lit(0)),
                       lambda t, m: F.concat(text(t), markup(m)))
    return F.when(raw.rlike(r"&lt;|&#|<!\[CDATA\["), F.array_join(parts, "")).otherwise(raw)


def _one_root(xml: Column) -> Column:
    """The document with its root renamed; NULL when anything but comments surrounds the root."""
    return (F.when(xml.rlike(_ROOT), F.regexp_replace(xml, _ROOT, "$1<landed.document$3</landed.document>$4"))
            .when(xml.rlike(_EMPTY_ROOT), xml))


def _start_tags(raw: Column) -> Column:
    """All element tags of a document that uses prefixes, NULL for others."""
    tags = F.filter(F.regexp_extract_all(raw, F.lit(_MARKUP), F.lit(0)), lambda t: ~t.rlike(r"\A<[!?]"))
    return F.when(raw.rlike(_PREFIXED), tags)


def _undeclared_prefix(tags: Column) -> Column:
    """Whether a tag or attribute has a prefix that no tag of the document declares."""
    names = F.regexp_replace(F.array_join(tags, ""), rf"=\s*(?:{_QUOTED})", "= ")
    used = F.regexp_extract_all(names, F.lit(r"(?:</?|\s)([^\s<>=:/]+):"), F.lit(1))
    declared = F.regexp_extract_all(names, F.lit(r"\sxmlns:([^\s<>=:/]+)"), F.lit(1))
    unknown = F.array_except(used, F.concat(declared, F.array(F.lit("xml"), F.lit("xmlns"))))
    return F.coalesce(F.size(unknown) > 0, F.lit(False))


def _namespace(tag: Column, scopes: list[Column], default: Column) -> Column:
    """Namespace URI of a tag: its prefix's declaration in the nearest of `scopes`, else the default one."""
    prefix = F.regexp_extract(tag, r"\A<([^\s<>=:/]+):", 1)
    declaration = F.concat(F.lit(r"\sxmlns:\Q"), prefix, F.lit(r"""\E\s*=\s*["']([^"']*)"""))
    found = [F.call_function("regexp_extract", s, declaration, F.lit(1)) for s in scopes]
    return F.when(prefix != "", F.coalesce(*[F.when(f != "", f) for f in found])).otherwise(default)


def parse_documents(landed: DataFrame, xml_col: str = "raw_xml") -> DataFrame:
    """Add `doc` (the parsed document), `well_formed`, `namespace`, `trial_namespace` and `has_trial`.

    One pass, no shuffle: parsing is a projection evaluated per row on the
    executors.  `namespace` is the root's namespace, `trial_namespace` that of
    its first `trial`; `has_trial` tells whether the root has a `trial` child in
    its own namespace.  Don't filter on the result before aggregating it: Spark
    moves such a filter below the projection and parses once more for it.
    """
    raw = F.col(xml_col)
    d = landed.withColumn("_xml", _escaped_text(raw)).withColumn("_tags", _start_tags(raw))
    d = d.withColumn("doc", F.from_xml(_one_root(F.col("_xml")), DOCUMENT_SCHEMA, XML_OPTIONS))
    root = F.get("_tags", F.lit(0))
    trial = F.get(F.filter("_tags", lambda t: t.rlike(r"\A<(?:[^\s<>=:/]+:)?trial[\s/>]")), F.lit(0))
    well_formed = F.col("doc._corrupt_record").isNull() & F.col("doc").isNotNull() & ~_undeclared_prefix(F.col("_tags"))
    d = d.select(*landed.columns, "doc", well_formed.alias("well_formed"),
                 _namespace(root, [root], F.col("doc._xmlns")).alias("_root_ns"),
                 _namespace(trial, [trial, root], F.coalesce("doc.trial._xmlns", "doc._xmlns")).alias("_trial_ns"))
    has_trial = F.col("well_formed") & F.col("doc.trial").isNotNull()
    return d.select(*landed.columns, "doc", "well_formed", F.when(F.col("well_formed"), F.col("_root_ns")).alias("namespace"),
                    F.when(has_trial, F.col("_trial_ns")).alias("trial_namespace"),
                    (has_trial & F.col("_trial_ns").eqNullSafe(F.col("_root_ns"))).alias("has_trial"))


def landed_documents(trial_xml: DataFrame) -> DataFrame:
    """Distinct landed documents: rows equal in (isrctn_id, fetched_at) are copies.

    Documents are hash-partitioned by trial into `spark.sql.shuffle.partitions`
    partitions and deduplicated within them (the dedup reuses that
    partitioning).  The count is explicit because parsing costs CPU per
    document, not per shuffled byte: left to adaptive coalescing, a corpus
    that compresses well would be parsed by a single task.  A trial has a
    handful of documents, so the key cannot skew.
    """
    n = int(trial_xml.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return trial_xml.repartition(n, "isrctn_id").dropDuplicates(["isrctn_id", "fetched_at"])


def scan_xml(trial_xml: DataFrame) -> DataFrame:
    """Per landed document: well-formedness, root namespace and presence of `trial`."""
    p = parse_documents(landed_documents(trial_xml))
    return p.select("isrctn_id", "fetched_at", "well_formed", "namespace", "has_trial")
