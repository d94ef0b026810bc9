"""Archiving pulls and quarantining invalid records: round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens.operators import feed as fd
from gridlens.plans import loads
from gridlens.session import new_run_dir
from gridlens.sources import archive, tables


def test_archive_round_trip_and_rearchive_adds_nothing(spark, small):
    feed, runs = tables.feed_records(spark, small), tables.pull_runs(spark, small)
    out = new_run_dir(spark, "t-archive")
    archive.archive_pull_records(feed, runs, out)
    archive.archive_pull_records(feed, runs, out)
    back = archive.read_archive(spark, out)
    want = feed.join(fd.ok_pulls(runs).select("run_id"), "run_id", "left_semi")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    folders = {r[0] for r in spark.read.json(out).select("pull").distinct().collect()}
    stamps = {r[0] for r in fd.ok_pulls(runs).select(
        F.date_format("run_ts", archive.STAMP_FORMAT)).collect()}
    assert folders <= stamps


def test_quarantine_mode_sets_aside_exactly_the_invalid_records(spark, small):
    raw, feed, runs = (tables.generation_raw(spark, small), tables.feed_records(spark, small),
                       tables.pull_runs(spark, small))
    counts = {r["run_id"]: r["bad"] for r in fd.with_reason(feed).groupBy("run_id").agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad")).collect()}
    run_id = next((r for r in loads.archived_ok_pulls(feed, runs) if counts.get(r)), None)
    if run_id is None:
        return
    root = new_run_dir(spark, "t-quarantine")
    table = loads.bootstrap(loads.raw_table(spark, root), raw)
    report = loads.ingest_pull(table, feed, runs, run_id, on_invalid="quarantine",
                               quarantine_dir=f"{root}/quarantine")
    assert report.committed and report.invalid == counts[run_id]
    kept = spark.read.parquet(f"{root}/quarantine").where(F.col("run_id") == run_id)
    assert kept.count() == counts[run_id]
    assert kept.where(F.col("reason").isNull()).count() == 0


def test_archive_is_compressed_and_written_without_a_sort(spark, small):
    feed, runs = tables.feed_records(spark, small), tables.pull_runs(spark, small)
    out = new_run_dir(spark, "t-compressed")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    archive.archive_pull_records(feed, runs, out)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(out).select("path", "length")
    assert files.count() and all(r["path"].endswith(".json.gz") for r in files.collect())
    texts = feed.select(F.to_json(F.struct(*feed.columns)).alias("record")).agg(F.sum(F.length("record")))
    assert files.agg(F.sum("length")).first()[0] * 5 < texts.first()[0]
