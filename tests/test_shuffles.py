"""What must not cross a shuffle, and audits that compare only what differs."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans import loads, refresh
from gridlens.session import new_run_dir
from gridlens.sources import landing, tables



def _shuffled_texts(df) -> list[str]:
    """Text columns that cross a shuffle when ``df`` is worked out."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        open_nodes, found = [df.select("*")._jdf.queryExecution().executedPlan()], []
        while open_nodes:
            node = open_nodes.pop()
            children, output = node.children(), node.output()
            open_nodes += [children.apply(i) for i in range(children.size())]
            if node.nodeName() == "Exchange":
                columns = [output.apply(i) for i in range(output.size())]
                found += [c.name() for c in columns if c.dataType().simpleString() == "string"]
        return found
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")


def test_page_bodies_stay_where_they_lie(spark, small):
    folder = new_run_dir(spark, "t-pages")
    pages = tables.landing_pages(spark, small)
    pages.union(pages.limit(3)).repartition(3).write.parquet(f"{folder}/landing_pages.parquet")
    found = jobs.unnest_landing_pages(spark, folder)
    assert _shuffled_texts(landing.unnest_landing_pages(pages))  # without file places they do move
    assert not _shuffled_texts(found)
    assert not _shuffled_texts(jobs.landing_page_audit(spark, folder))
    want = landing.unnest_landing_pages(pages)
    assert found.count() == want.count() and found.exceptAll(want).count() == 0


def test_many_copies_are_joined_by_key(spark, small, monkeypatch):
    monkeypatch.setattr(landing, "COPIES", 1)
    folder = new_run_dir(spark, "t-copies")
    pages = tables.landing_pages(spark, small).dropDuplicates(["run_id", "page_no"])
    pages.union(pages).union(pages).repartition(4).write.parquet(folder)
    assert landing.read_distinct_pages(spark, folder).exceptAll(pages).count() == 0
    assert landing.read_distinct_pages(spark, folder).count() == pages.count()


def test_audit_counts_a_planted_difference(spark, small):
    table = loads.bootstrap(loads.raw_table(spark, new_run_dir(spark, "t-audit")), tables.generation_raw(spark, small))
    rows = table.read()
    days = table.days_in(rows)
    table.commit(rows.orderBy(F.desc("id")), days, "the same rows in another order")
    same = refresh.compare_versions(table, 1, 2)
    assert same.passed and same.rows_before == same.rows_after == rows.count()
    day = table.read(days[:1])
    first = day.agg(F.min("id")).first()[0]
    value = F.when(F.col("id") == first, F.col("value") + 1).otherwise(F.col("value"))
    changed = day.withColumn("value", value.cast("decimal(15,2)"))
    table.commit(changed.union(changed.where(F.col("id") == first)), days[:1], "one value changed, and repeated")
    result = refresh.compare_versions(table, 2, 3)
    assert (result.only_before, result.only_after, result.rows_after - result.rows_before) == (1, 2, 1)
    assert not result.passed
