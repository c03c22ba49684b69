"""Connected components and the split of criteria texts on small tables."""

from trialkit.operators.components import connected_components
from trialkit.plans.satellites import criteria_split


def test_long_chains_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 999), (999, 1000), (5000, 5000), (None, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert {n: c for n, c in found.items() if n != c} == {i: 0 for i in range(1, 301)} | {1000: 999}


def test_a_heading_ends_with_its_text(spark):
    rows = [("T1", "inclusion", "Inclusion criteria:\n1. Adult"), ("T1", "exclusion", "1. Pregnant")]
    items = criteria_split(spark.createDataFrame(rows, "id string, kind string, text string"), "id", "text", "kind").collect()
    assert {(r.criterion_type, r.sequence_no, r.criterion_text) for r in items} == {("inclusion", 1, "Adult"), ("exclusion", 1, "Pregnant")}
