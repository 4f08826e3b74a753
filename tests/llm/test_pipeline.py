"""Each stage of the pipeline against the plain versions, on all that the stage before it kept."""

import corpus_pipeline
from tessera.llm import toxicity
from tessera.session import read_table
from tests.llm import plain
from tests.llm.test_operators import rows


def test_every_stage_takes_effect(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    steps, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.staged(stage(spark, before, small_root), "test-stage")
        steps[name] = (before, docs)
        assert name == "packing" or docs.columns == columns

    before, after = steps["toxicity"]
    scored = toxicity.score_toxicity(before, read_table(spark, small_root, "labels"))
    assert rows(after, "doc_id", "text") == rows(scored.where(f"score < {toxicity.THRESHOLD}"), "id", "text")

    before, after = steps["line dedup"]
    assert rows(after, "doc_id", "text") == sorted(plain.kept_lines(rows(before, "doc_id", "text")), key=repr)
    assert after.where("n_chars != char_length(text)").count() == 0

    before, after = steps["near duplicates"]
    kept = {group for _, group in plain.groups(rows(before, "doc_id", "text"))}
    assert {d for d, in rows(after, "doc_id")} == kept and len(kept) < before.count()

    before, after = steps["decontamination"]
    items = rows(read_table(spark, small_root, "benchmark"), "item_id", "text")
    clean = {doc for doc, _, hit, _ in plain.contaminated(rows(before, "doc_id", "text"), items) if not hit}
    assert {d for d, in rows(after, "doc_id")} == clean

    before, after = steps["packing"]
    assert {d for d, in rows(after, "doc_id")} == {d for d, in rows(before, "doc_id")}
    assert after.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
