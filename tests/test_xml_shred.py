"""XML jobs against a document-by-document ElementTree reading of the same tables."""

import pytest
from trialkit import jobs
from trialkit.plans import census, shred
from trialkit.sources.xml import parse_documents

NAMES = ["xml_quarantine", "xml_trials", "xml_participant_details", "xml_participant_types", "xml_outcomes",
         "xml_interventional_designs", "xml_trial_purposes", "xml_external_identifiers",
         "xml_secondary_identifiers", "xml_recruitment_countries", "xml_trial_centres", "xml_ethics_committees",
         "xml_conditions", "xml_interventions", "xml_data_outputs", "xml_attached_files", "xml_organizations",
         "xml_contacts", "xml_contact_types"]

TRIAL_COLS = ["isrctn_id", "last_updated", "version", "is_visible_to_public", "title", "acronym",
              "plain_english_summary", "overall_end_date", "data_policy", "raw_xml"]


@pytest.mark.parametrize(("types", "expected"), [
    ("<trialType>Prevention</trialType><trialType>Screening</trialType>", "Prevention, Screening"), ("Treatment", "Treatment"), ("", None)])
def test_trial_types_are_joined_or_plain_text(spark, types, expected):
    xml = ('<fullTrial xmlns="http://registry.example.org/trial/v1"><trial><trialDescription><title>T</title></trialDescription>'
           f"<trialDesign><trialTypes>{types}</trialTypes></trialDesign></trial></fullTrial>")
    landed = spark.createDataFrame([("ISRCTN1", xml)], "isrctn_id string, raw_xml string").selectExpr("*", "timestamp '2026-05-01' as fetched_at")
    assert shred.xml_trials(shred.with_verdict(parse_documents(landed))).first().trial_types == expected


def test_template_takes_the_first_value_that_is_not_blank(spark):
    rows = [(f"I{i:02}", "<r><a>found</a></r>" if i == 30 else "<r><a/></r>") for i in range(40)]
    landed = spark.createDataFrame(rows, "isrctn_id string, raw_xml string").selectExpr("*", "timestamp '2026-05-01' as fetched_at")
    assert {r.path.strip("/").split("/")[-1]: r.value for r in census.xml_union_template(landed).collect()}["a"] == "found"


NAMESPACE = "http://registry.example.org/trial/v1"


def document(title, end=""):
    return (f'<fullTrial xmlns="{NAMESPACE}"><trial lastUpdated="1 &lt; 2"><trialDescription><title>{title}</title>'
            f"</trialDescription></trial></fullTrial>{end}")


def judged(spark, documents):
    landed = spark.createDataFrame(list(documents.items()), "isrctn_id string, raw_xml string")
    return shred.with_verdict(parse_documents(landed.selectExpr("*", "timestamp '2026-05-01' as fetched_at")))


def test_texts_are_kept_whole_up_to_the_first_child_element(spark):
    titles = {
        "dose &lt;five mg, p&#60;0.05 &#x3c;b": "dose <five mg, p<0.05 <b",
        "<![CDATA[ x <b>y</b> & z ]]>": " x <b>y</b> & z ",
        "a &lt; b > c &amp;lt; d": "a < b > c &lt; d",
        "p<b>q</b>r": "p",
        "": "",
        "word " * 100_000: "word " * 100_000,
    }
    trials = shred.xml_trials(judged(spark, {str(i): document(t) for i, t in enumerate(titles)})).collect()
    assert {int(t.isrctn_id): t.title for t in trials} == dict(enumerate(titles.values()))
    assert {t.last_updated for t in trials} == {"1 < 2"}


def test_the_whole_text_must_be_one_well_formed_document(spark):
    documents = {
        "comment after the root": (document("a", "\n<!-- </fullTrial> -->"), None),
        "text after the root": (document("a", "tail"), "malformed"),
        "second root": (document("a", document("b")), "malformed"),
        "second root of another name": (document("a", "<b/>"), "malformed"),
        "undeclared prefix": (document("<x:i>a</x:i>"), "malformed"),
        "reserved prefix": (document('a<i xml:lang="en"/>'), None),
        "prefixed namespace": (f'<t:fullTrial xmlns:t="{NAMESPACE}"><t:trial><t:trialDescription><t:title>a</t:title>'
                               "</t:trialDescription></t:trial></t:fullTrial>", None),
        "other namespace": ('<fullTrial xmlns="urn:other"><trial/></fullTrial>', "no_trial"),
        "cut": (document("a")[:-4], "malformed"),
        "empty": ("", "malformed"),
        "missing": (None, "malformed"),
    }
    found = judged(spark, {name: text for name, (text, _) in documents.items()}).collect()
    assert {r.isrctn_id: r.reason for r in found} == {name: reason for name, (_, reason) in documents.items()}
