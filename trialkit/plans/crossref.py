"""Linking the two registries: declared identifiers and connected clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.functions import leading_text, strip_ws
from trialkit.operators.components import connected_components
from trialkit.plans.shred import REFS, latest

CTGOV_NUMBER_TYPE = "ClinicalTrials.gov number"


def declared_nct_numbers(docs: DataFrame) -> DataFrame:
    """Other-registry numbers each trial's latest accepted document declares."""
    direct = F.array(F.col(f"{REFS}.clinicalTrialsGovNumber"))
    listed = F.filter(f"{REFS}.secondaryNumbers.secondaryNumber", lambda n: n["_numberType"] == CTGOV_NUMBER_TYPE)
    numbers = F.concat(direct, F.coalesce(F.transform(listed, lambda n: n["_VALUE"]), F.array()))
    d = latest(docs, {"numbers": numbers}).select("isrctn_id", F.explode("numbers").alias("number"))
    return d.select("isrctn_id", F.upper(strip_ws(leading_text("number"))).alias("nct_id")).where(F.col("nct_id").isNotNull())


def cross_registry_links(docs: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct (isrctn_id, nct_id) pairs whose declared number names a known trial."""
    nums = declared_nct_numbers(docs)
    return nums.join(studies.select("nct_id").distinct(), "nct_id").select("isrctn_id", "nct_id").distinct()


def cross_registry_clusters(docs: DataFrame, studies: DataFrame, trial_xml: DataFrame) -> DataFrame:
    """One row per record of either registry with the smallest id of its linked cluster."""
    links = cross_registry_links(docs, studies)
    nodes = studies.select(F.col("nct_id").alias("id")).unionByName(
        trial_xml.select(F.col("isrctn_id").alias("id"))).distinct()
    linked = connected_components(links, "isrctn_id", "nct_id")
    return nodes.join(linked, nodes["id"] == linked["node"], "left").select(
        F.col("id").alias("record_id"), F.coalesce("component", "id").alias("cluster_id"))
