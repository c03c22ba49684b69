"""Whole loads: streams equal the batch jobs under any split and order; restarts add nothing."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trialkit import jobs
from trialkit.plans import conform as C
from trialkit.plans import incremental as I
from trialkit.plans import ledger as L
from trialkit.plans import registry as R
from trialkit.plans import shred
from trialkit.schemas import RELATIONAL_TABLES
from trialkit.sources.tables import read_table
from trialkit.streaming import documents as SD
from trialkit.streaming import trials as ST

HUB_COLUMNS = ["primary_registry_id", "title", "status", "enrollment_planned", "enrollment_actual",
               "source_last_updated"]


def land_in_pieces(spark, df, pieces, seed):
    """Write `df` as `pieces` files in a random order; returns the folder and the file order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = df.withColumn("_piece", (F.abs(F.xxhash64(*df.columns)) % pieces).cast("int"))
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    return folder, parts, order


def write_piece(parts, folder, piece, seq):
    parts.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(f"{folder}/p{seq:03d}")



@pytest.mark.parametrize("seed", [1, 2])
def test_trial_stream_equals_batch_and_restarts(spark, odd, seed):
    studies = read_table(spark, odd, "studies")
    folder, parts, order = land_in_pieces(spark, studies, 5, seed)
    state = tempfile.mkdtemp(prefix="hub-")
    reader = spark.readStream.schema(studies.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true")
    for seq, piece in enumerate(order[:3]):
        write_piece(parts, folder, piece, seq)
    ST.start_trial_upserts(reader.parquet(folder), f"{state}/hub", f"{state}/ck").awaitTermination()
    first = ST.stored_hub(spark, f"{state}/hub").count()
    for seq, piece in enumerate(order[3:], start=3):
        write_piece(parts, folder, piece, seq)
    ST.start_trial_upserts(reader.parquet(folder), f"{state}/hub", f"{state}/ck").awaitTermination()
    final = ST.stored_hub(spark, f"{state}/hub")
    assert first <= final.count()
    assert spark_rows(final, HUB_COLUMNS) == spark_rows(C.conform_trial(studies), HUB_COLUMNS)
    assert final.groupBy("trial_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("seed", [3])
def test_document_stream_equals_batch(spark, sf001, seed):
    trial_xml = read_table(spark, sf001, "trial_xml")
    folder, parts, order = land_in_pieces(spark, trial_xml, 4, seed)
    for seq, piece in enumerate(order):
        write_piece(parts, folder, piece, seq)
    state = tempfile.mkdtemp(prefix="docs-")
    reader = spark.readStream.schema(trial_xml.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true")
    SD.start_document_ingest(reader.parquet(folder), f"{state}/t", f"{state}/ck").awaitTermination()
    documents = jobs._judged(spark, sf001)
    for name in ["trials", "conditions", "outcomes", "participant_types", "external_identifiers",
                 "secondary_identifiers", "contact_types"]:
        got = SD.stored_table(spark, f"{state}/t", name)
        want = shred.SHREDDERS[name](documents)
        assert spark_rows(got, want.columns) == spark_rows(want), name
    rejected = jobs.xml_quarantine(spark, sf001).where(~F.col("accepted")).select("isrctn_id", "fetched_at", "reason")
    assert spark_rows(SD.stored_quarantine(spark, f"{state}/t"), rejected.columns) == spark_rows(rejected)


def test_incremental_load_resumes_to_the_full_load(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in RELATIONAL_TABLES}
    ledger = read_table(spark, odd, "load_ledger")
    ts = F.lit("2026-07-01 00:00:00").cast("timestamp")
    cands = tables["studies"].select(F.col("nct_id").alias("source_record_id")).distinct() \
        .withColumn("source_code", F.lit("ctgov"))
    seeded, _ = L.ledger_seed(ledger, cands, ts)
    base_path = tempfile.mkdtemp(prefix="ledger-") + "/l"
    # A fresh target: every queued record is outstanding, so the load must reach the full model.
    L.ledger_requeue(I.requeue_interrupted(seeded), "completed").write.parquet(base_path)
    base = spark.read.parquet(base_path)
    state = tempfile.mkdtemp(prefix="inc-")
    size = max(1, base.where("source_code = 'ctgov'").count() // 3)
    I.run_incremental_load(spark, tables, base, state, batch_size=size, max_batches=1)
    log = I.run_incremental_load(spark, tables, base, state, batch_size=size)
    assert len(log.commits()) >= 3
    loaded = I.stored_model(log)
    full = R.conform_model(tables)
    for name in ["trial", "organization", "site", "trial_sponsor", "trial_site", "intervention", "result_group",
                 "adverse_event"]:
        cols = full[name].columns
        if name == "organization":
            # The first stored spelling of an organization stays, so only its key is order-independent.
            cols = ["organization_id", "normalized_name", "organization_type"]
        assert spark_rows(loaded[name], cols) == spark_rows(full[name], cols), name
    assert loaded["trial"].groupBy("trial_id").count().where("count > 1").count() == 0
    final = I.current_ledger(base, log).where("source_code = 'ctgov'")
    outstanding = final.where(F.col("status").isin("pending", "processing"))
    assert outstanding.count() == 0
    missing = final.where("error_message = 'not found in source'").select("source_record_id")
    assert missing.join(tables["studies"], F.col("source_record_id") == F.col("nct_id"), "left_semi").count() == 0


def test_a_larger_registry_takes_larger_batches_not_more():
    assert [I.batch_count(n) for n in (0, 100_000, 100_001, 3_600_000)] == [1, 1, 2, I.MOST_BATCHES]
    assert I.batch_count(3_600_000, 100_000) == 36


def test_each_batch_reads_only_its_part_of_the_sources(spark, odd, tmp_path):
    studies = read_table(spark, odd, "studies")
    batches = studies.select("nct_id").distinct().withColumn("_part", F.pmod(F.hash("nct_id"), F.lit(3)))
    split = I.split_sources({"studies": studies, "codes": spark.range(1)}, batches, str(tmp_path))
    one = split["studies"].where("_part = 1")
    assert "_part" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert spark_rows(split["studies"].drop("_part")) == spark_rows(studies)
    assert one.select("nct_id").distinct().count() == batches.where("_part = 1").count()
