"""Conforming the registry tables that describe designs, identifiers, contacts,
documents, publications, eligibility and reported outcomes.

Each function takes the source table(s) and the accepted trial keys
(`nct_id`) and returns one target table keyed by its natural key, in the
style of `trialkit.plans.conform`.  Ids of reported outcomes and analyses
are derived from natural keys or source ids, so children resolve their
parents through small crosswalks built before any dedup (every collapsed
duplicate maps to its survivor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialkit.functions import default_if_blank, md5_uuid, number_to_text, strip_ws, truncate_text
from trialkit.operators import restrict_to_keys, trial_keys
from trialkit.plans.conform import UNNAMED_OUTCOME

# The six design fields unpivoted into attribute rows, named as the attribute type.
DESIGN_FIELDS = ["allocation", "intervention_model", "observational_model", "primary_purpose",
                 "time_perspective", "masking"]

OUTCOME_KEY = ["nct_id", "outcome_type", "measure"]

MEASUREMENT_VALUES = ["classification", "category", "title", "description", "units", "param_type", "param_value",
                      "param_value_num", "dispersion_type", "dispersion_value", "dispersion_value_num",
                      "dispersion_lower_limit", "dispersion_upper_limit", "explanation_of_na"]

ANALYSIS_VALUES = ["non_inferiority_type", "non_inferiority_description", "param_type", "param_value",
                   "dispersion_type", "dispersion_value", "p_value", "p_value_modifier", "ci_n_sides", "ci_percent",
                   "ci_lower_limit", "ci_upper_limit", "method", "method_description", "estimate_description"]


def _of(df: DataFrame, keys: DataFrame) -> DataFrame:
    return restrict_to_keys(df, trial_keys(keys))


def _non_empty(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def design_attribute(designs: DataFrame, keys: DataFrame) -> DataFrame:
    """`(nct_id, attribute_type, attribute_value)` for every non-empty design field, distinct."""
    u = _of(designs, keys).unpivot(["nct_id"], DESIGN_FIELDS, "attribute_type", "attribute_value")
    return u.where(_non_empty("attribute_value")).distinct()


def secondary_identifier(id_information: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct non-empty identifiers per trial; a missing type is `other`."""
    i = _of(id_information, keys).where(_non_empty("id_value"))
    return i.select("nct_id", F.col("id_value").alias("identifier_value"),
                    F.coalesce(F.when(_non_empty("id_type"), F.col("id_type")), F.lit("other"))
                    .alias("identifier_type")).distinct()


def subject_tag(keywords: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct non-empty keywords per trial, as written (no stripping, no case folding)."""
    return _of(keywords, keys).where(_non_empty("name")).select("nct_id", F.col("name").alias("subject_tag")).distinct()


def contact(central_contacts: DataFrame, keys: DataFrame) -> DataFrame:
    """Every central contact row as it is: name, phone and email; repeated source ids once."""
    c = _of(central_contacts, keys).dropDuplicates(["id"])
    return c.select("nct_id", "name", "phone", "email")


def document(provided_documents: DataFrame, keys: DataFrame, source_code: str) -> DataFrame:
    """Provided documents with type, URL, date and source, distinct over all columns."""
    d = _of(provided_documents, keys)
    return d.select("nct_id", "document_type", F.col("url").alias("document_url"), "document_date",
                    F.lit(source_code).alias("source_code")).distinct()


def dim_publication(references: DataFrame, keys: DataFrame) -> DataFrame:
    """One publication per PMID; the title is the first 500 characters of its citation, or ''.

    Among several citations of one PMID the smallest source id wins.
    """
    r = _of(references, keys).where(_non_empty("pmid"))
    title = F.coalesce(truncate_text("citation", 500), F.lit(""))
    return r.groupBy("pmid").agg(F.min_by(title, F.struct("id", title)).alias("title"))


def trial_publication(references: DataFrame, keys: DataFrame) -> DataFrame:
    """One link per trial and PMID; the smallest source id's lower-cased type wins, default `related`."""
    r = _of(references, keys).where(_non_empty("pmid"))
    rel = F.lower(F.coalesce(F.when(_non_empty("reference_type"), F.col("reference_type")), F.lit("related")))
    return r.groupBy("nct_id", "pmid").agg(F.min_by(rel, F.struct("id", rel)).alias("relationship_type"))


def eligibility_criterion(eligibilities: DataFrame, keys: DataFrame) -> DataFrame:
    """The whole criteria text as one `full_text` criterion with sequence 1, for trials with text."""
    e = _of(eligibilities, keys).where(_non_empty("criteria"))
    e = e.groupBy("nct_id").agg(F.min_by("criteria", F.struct("id", "criteria")).alias("criterion_text"))
    return e.select("nct_id", F.lit("full_text").alias("criterion_type"), "criterion_text",
                    F.lit(1).alias("sequence_no"))


_HEADING = r"(?i)^(inclusion|exclusion) criteria\s*:?$"
_BULLET = r"^(?:[-*\u2022]|[0-9]+[.)])\s+"


def criteria_split(texts: DataFrame, id_col: str = "nct_id", text_col: str = "criteria",
                   type_col: str | None = None) -> DataFrame:
    """Numbered inclusion and exclusion items: `(id, criterion_type, sequence_no, criterion_text)`.

    A text is split into lines.  A line 'Inclusion Criteria:' or 'Exclusion
    Criteria:' (any case) sets the type of the lines below it in that text;
    every other non-blank line is an item, without its leading bullet or list
    number.  Lines before any heading have the type in `type_col`, or
    `inclusion` without that column.  Items are numbered from 1 per id and type,
    an inclusion text before an exclusion text.  The windows hold one trial's
    lines, which its texts bound.
    """
    default = F.col(type_col) if type_col else F.lit("inclusion")
    lines = texts.where(_non_empty(text_col)).select(
        F.col(id_col).alias("_id"), default.alias("_default"),
        F.posexplode(F.split(F.col(text_col), r"\r\n|\n|\r")).alias("_line_no", "_line"))
    lines = lines.withColumn("_line", strip_ws("_line")).where(F.col("_line") != "")
    heading = F.lower(F.regexp_extract("_line", _HEADING, 1))
    lines = lines.withColumn("_heading", F.when(heading != "", heading))
    above = Window.partitionBy("_id", "_default").orderBy("_line_no").rowsBetween(Window.unboundedPreceding, 0)
    section = F.coalesce(F.last("_heading", ignorenulls=True).over(above), F.col("_default"))
    items = lines.withColumn("_section", section).where(F.col("_heading").isNull())
    order = Window.partitionBy("_id", "_section").orderBy(F.col("_default") == "exclusion", "_line_no")
    return items.select(F.col("_id").alias(id_col), F.col("_section").alias("criterion_type"),
                        F.row_number().over(order).alias("sequence_no"),
                        F.regexp_replace("_line", _BULLET, "").alias("criterion_text"))


def design_outcome(design_outcomes: DataFrame, keys: DataFrame) -> DataFrame:
    """Planned outcomes keyed by (trial, type, stripped measure); the first of a key wins.

    Rows are numbered 1..n per trial by source id before the dedup, so a
    dropped duplicate leaves a gap in the numbering.
    """
    d = _of(design_outcomes, keys).dropDuplicates(["id"])
    d = d.withColumn("sequence_no", F.row_number().over(Window.partitionBy("nct_id").orderBy("id")))
    d = d.withColumn("measure", default_if_blank("measure", UNNAMED_OUTCOME, strip=True))
    g = d.groupBy(*OUTCOME_KEY).agg(
        F.min_by(F.struct("time_frame", "description", "sequence_no"), "id").alias("_v"))
    return g.select(*OUTCOME_KEY, "_v.time_frame", "_v.description", "_v.sequence_no")


def reported_outcomes(outcomes: DataFrame, keys: DataFrame) -> DataFrame:
    """Reported outcomes, repeated source ids once; the measure is the stripped title, or a placeholder."""
    o = _of(outcomes, keys).dropDuplicates(["id"])
    return o.withColumn("measure", default_if_blank("title", UNNAMED_OUTCOME, strip=True))


def outcome_crosswalk(outcomes: DataFrame, keys: DataFrame) -> DataFrame:
    """Maps every reported source id to its outcome key."""
    return reported_outcomes(outcomes, keys).select(F.col("id").alias("source_id"), *OUTCOME_KEY)


def result_outcome(planned: DataFrame, outcomes: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reported outcomes merged into the planned outcome table, plus the source-id crosswalk.

    A reported outcome's measure is its stripped title (placeholder when
    blank); types compare case-sensitively.  Per key the largest source id
    wins.  A key already planned only takes the reported time frame; a new
    key is added with a NULL sequence.  The crosswalk maps every reported
    source id to its outcome key.
    """
    last = reported_outcomes(outcomes, keys).groupBy(*OUTCOME_KEY).agg(F.max_by(F.struct("time_frame", "description"), "id").alias("_r"))
    p = planned.alias("p")
    r = last.alias("r")
    j = p.join(r, [F.col(f"p.{k}").eqNullSafe(F.col(f"r.{k}")) for k in OUTCOME_KEY], "full_outer")
    in_p = F.col("p.measure").isNotNull()
    merged = j.select(
        *[F.when(in_p, F.col(f"p.{k}")).otherwise(F.col(f"r.{k}")).alias(k) for k in OUTCOME_KEY],
        F.when(F.col("r.measure").isNotNull(), F.col("r._r.time_frame")).otherwise(F.col("p.time_frame"))
        .alias("time_frame"),
        F.when(in_p, F.col("p.description")).otherwise(F.col("r._r.description")).alias("description"),
        F.when(in_p, F.col("p.sequence_no")).alias("sequence_no"))
    return merged, outcome_crosswalk(outcomes, keys)


def outcome_measurement(measurements: DataFrame, outcome_crosswalk: DataFrame,
                        group_crosswalk: DataFrame, keys: DataFrame) -> DataFrame:
    """Measurements whose outcome and result group both resolve, with the 14 value columns; no dedup
    beyond repeated source ids.  `outcome_nct_id` and `group_nct_id` are the trials of the two."""
    m = _of(measurements, keys).dropDuplicates(["id"])
    oc = outcome_crosswalk.select(F.col("source_id").alias("outcome_id"), F.col("nct_id").alias("outcome_nct_id"),
                                  "outcome_type", "measure")
    gc = group_crosswalk.select(F.col("source_id").alias("result_group_id"), F.col("nct_id").alias("group_nct_id"),
                                "group_code", "result_type")
    j = m.join(oc, "outcome_id").join(gc, "result_group_id")
    return j.select(F.col("id").alias("source_id"), "nct_id", "outcome_nct_id", "outcome_type", "measure",
                    "group_nct_id", "group_code", "result_type", *MEASUREMENT_VALUES)


def analysis_id(source_id) -> F.Column:
    """Id of an analysis: the MD5 of 'outcome_analysis_' and its source id, as a UUID."""
    c = F.col(source_id) if isinstance(source_id, str) else source_id
    return md5_uuid(F.concat(F.lit("outcome_analysis_"), c.cast("string")))


def outcome_analysis(analyses: DataFrame, outcome_crosswalk: DataFrame, keys: DataFrame) -> DataFrame:
    """Analyses whose outcome resolves, with the p-value as Python renders it and a hashed id."""
    a = _of(analyses, keys).dropDuplicates(["id"])
    oc = outcome_crosswalk.select(F.col("source_id").alias("outcome_id"), F.col("nct_id").alias("outcome_nct_id"),
                                  "outcome_type", "measure")
    j = a.join(oc, "outcome_id")
    cols = [number_to_text("p_value").alias("p_value") if c == "p_value" else F.col(c) for c in ANALYSIS_VALUES]
    return j.select(analysis_id("id").alias("analysis_id"), "nct_id", "outcome_nct_id", "outcome_type", "measure", *cols)


def outcome_analysis_group(links: DataFrame, analyses: DataFrame, outcome_crosswalk: DataFrame,
                           group_crosswalk: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct (analysis, result group) pairs whose both ends resolve."""
    resolved = outcome_analysis(analyses, outcome_crosswalk, keys).select("analysis_id")
    l = _of(links, keys).select("nct_id", "outcome_analysis_id", "result_group_id").distinct()
    gc = group_crosswalk.select(F.col("source_id").alias("result_group_id"), F.col("nct_id").alias("group_nct_id"),
                                "group_code", "result_type")
    j = l.withColumn("analysis_id", analysis_id("outcome_analysis_id")).join(resolved, "analysis_id", "left_semi")
    return j.join(gc, "result_group_id").select("analysis_id", "nct_id", "group_nct_id", "group_code", "result_type").distinct()
