import corpus_pipeline
from kestrel.llm import decontaminate, simhash


def test_each_stage_takes_effect_on_all_that_the_one_before_kept(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    benchmark = spark.read.parquet(f"{tiny}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tiny)
        if name != "token shards":
            assert docs.columns == before.columns
            docs = corpus_pipeline.stored(docs, "test-stage")
            kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
            assert kept[name] and kept[name] <= {r["doc_id"] for r in before.select("doc_id").collect()}
        if name == "near copies":
            groups = simhash.near_copies(before).collect()
            assert kept[name] == {r["component_id"] for r in groups}
        if name == "benchmark decontamination":
            assert decontaminate.find_leaks(docs, benchmark).isEmpty()
            assert kept[name] == kept["near copies"] - {r["doc_id"] for r in decontaminate.find_leaks(before, benchmark).collect()}
    rows = docs.collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert {i for r in rows for i in r["doc_ids"]} == kept["source mix"]
