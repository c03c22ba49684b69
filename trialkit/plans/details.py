"""The registry's per-trial detail rows as one table per kind of item.

`study_details` holds one row per trial with single values and lists of items.
`trialkit.plans.satellites` conforms one table per kind of item, each with a
row id that gives the registry's order; here that id is the trial with the
item's position in its list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_LISTS = ["id_information", "central_contacts", "provided_documents", "study_references", "design_outcomes"]


def _items(details: DataFrame, column: str) -> DataFrame:
    """`(id, nct_id, item)` of one list; a trial exported twice counts once."""
    items = details.select("nct_id", column).distinct().select("nct_id", F.posexplode(column).alias("position", "item"))
    item_id = F.concat_ws(":", "nct_id", F.lpad(F.col("position").cast("string"), 9, "0"))
    return items.select(item_id.alias("id"), "nct_id", "item")


def detail_tables(details: DataFrame) -> dict[str, DataFrame]:
    """Designs, eligibilities, keywords and the listed items of `study_details`."""
    one_row = {"designs": ["allocation", "intervention_model", "observational_model", "primary_purpose",
                           "time_perspective", "masking"], "eligibilities": ["criteria"]}
    tables = {name: details.select(F.col("nct_id").alias("id"), "nct_id", *columns).distinct()
              for name, columns in one_row.items()}
    tables["keywords"] = _items(details, "keywords").withColumnRenamed("item", "name")
    return tables | {name: _items(details, name).select("id", "nct_id", "item.*") for name in ITEM_LISTS}


def analysis_groups(analyses: DataFrame) -> DataFrame:
    """`(nct_id, outcome_analysis_id, result_group_id)` for every group that an analysis compares."""
    return analyses.select("nct_id", F.col("id").alias("outcome_analysis_id"),
                           F.explode("result_group_ids").alias("result_group_id"))


def satellite_sources(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All source tables of `trialkit.plans.registry.satellite_builders`."""
    reported = {n: tables[n] for n in ["outcomes", "outcome_measurements", "outcome_analyses", "result_groups"]}
    return detail_tables(tables["study_details"]) | reported | {
        "outcome_analysis_groups": analysis_groups(tables["outcome_analyses"])}


#: Columns of `study_details` that an assembled study has, and their names there.
STUDY_DETAILS = {
    "brief_summary": "brief_summary", "detailed_description": "detailed_description", "gender": "sex",
    "minimum_age": "minimum_age", "maximum_age": "maximum_age", "healthy_volunteers": "healthy_volunteers",
    "adult": "is_adult", "child": "is_child", "older_adult": "is_older_adult", "sampling_method": "sampling_method",
    "population": "population_description", "criteria": "eligibility_criteria",
    "number_of_facilities": "number_of_facilities", "were_results_reported": "were_results_reported",
}


def assemble_study(studies: DataFrame, details: DataFrame) -> DataFrame:
    """Each study's latest row, all columns unchanged, widened by its details, NULL where there are none."""
    others = [c for c in studies.columns if c not in ("nct_id", "snapshot_date")]
    latest = studies.where("nct_id is not null").groupBy("nct_id").agg(F.max(F.struct("snapshot_date", *others)).alias("s"))
    wide = details.groupBy("nct_id").agg(F.max(F.struct(*[F.col(c).alias(n) for c, n in STUDY_DETAILS.items()])).alias("d"))
    return latest.join(wide, "nct_id", "left").select("nct_id", "s.*", "d.*")
