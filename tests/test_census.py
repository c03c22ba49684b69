"""Structure census jobs against a direct ElementTree walk of the same documents."""

import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from trialkit import jobs


def local(tag):
    return tag.split("}", 1)[1] if tag.startswith("{") else tag


def expected(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["isrctn_id"], r["fetched_at"]), r["raw_xml"])
    counts, values, docs = Counter(), defaultdict(set), 0
    for raw in seen.values():
        try:
            root = ET.fromstring(raw)
        except ET.ParseError:
            continue
        docs += 1

        def visit(e, path):
            counts[("element", path)] += 1
            t = (e.text or "").strip()[:200]
            if t:
                values[("element", path)].add(t)
            for k, v in e.attrib.items():
                counts[("attribute", f"{path}@{local(k)}")] += 1
                values[("attribute", f"{path}@{local(k)}")].add(v)
            for c in e:
                visit(c, f"{path}/{local(c.tag)}")
        visit(root, local(root.tag))
    return counts, values, docs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/trial_xml.parquet").collect()]
    return root, expected(rows)


def test_path_census(spark, case):
    root, (counts, _, _) = case
    got = {(r.kind, r.path): r.n for r in jobs.xml_path_census(spark, root).collect()}
    assert got == dict(counts)


def test_top_paths(spark, case):
    root, (counts, _, docs) = case
    el = sorted(((p, n) for (k, p), n in counts.items() if k == "element"), key=lambda x: (-x[1], x[0]))[:10]
    got = [(r.path, r.n, round(r.pct, 9)) for r in jobs.xml_top_paths(spark, root).orderBy("n", "path").collect()]
    want = sorted([(p, n, round(100.0 * n / docs, 9)) for p, n in el], key=lambda x: (x[1], x[0]))
    assert sorted(got, key=lambda x: (x[1], x[0])) == want


def test_value_samples(spark, case):
    root, (counts, values, _) = case
    rows = jobs.xml_value_samples(spark, root).collect()
    assert {(r.kind, r.path) for r in rows} == set(counts)
    for r in rows:
        key = (r.kind, r.path)
        assert r.n == counts[key]
        assert len(set(r.samples)) == len(r.samples) == min(3, len(values[key]))
        assert set(r.samples) <= values[key]


def test_union_template_lists_each_path_once(spark, case):
    root, (counts, values, _) = case
    rows = jobs.xml_union_template(spark, root).collect()
    assert sorted((r.kind, r.path) for r in rows) == sorted(counts)
    assert sorted(r.order for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        if r.value is not None and r.kind == "element":
            assert r.value in {v for v in values[(r.kind, r.path)]} or len(r.value) > 200
