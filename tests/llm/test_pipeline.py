from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm.store import documents, stored


def test_each_stage_keeps_the_columns_and_takes_effect(spark, sf001):
    docs = documents(spark, sf001)
    columns = docs.columns
    # Made-up rows: an exact copy and a near copy of one long English text, and a text that is in no language.
    longest = docs.where("lang = 'en'").orderBy(F.desc("n_chars"), "doc_id").limit(1)
    added = {900001: F.col("text"), 900002: F.concat("text", F.lit(" end")), 900003: F.lit("1234 5678")}
    for key, text in added.items():
        docs = docs.unionByName(longest.withColumn("doc_id", F.lit(key).cast("long")).withColumn("text", text))
    docs, original = stored(docs, "pipeline-test"), longest.first().doc_id

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stored(stage(spark, docs, sf001), f"pipeline-test-{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept[name] and kept[name] <= before
        assert name == "packing" or docs.columns == columns

    assert 900003 not in kept["language"] and {original, 900001, 900002} <= kept["language"]
    assert len(kept["exact_copies"] & {original, 900001}) == 1
    assert len(kept["near_copies"] & {original, 900001, 900002}) == 1
    assert kept["packing"] == kept["mixture"]
