"""The pipeline drops the rows that were judged, also where ids are missing or shared."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, drop_toxic, mask_personal_data, run
from tests.llm.rows import prose


def test_verdicts_hold_for_rows_and_not_for_ids(spark, scratch_dir):
    # Made-up insults and benchmark items.
    rng, schema = random.Random(9), "doc_id long, text string"
    item, clean, other = prose(rng, 40), prose(rng, 60), prose(rng, 60)
    toxic = [f"{prose(rng, 20)} zork blarg {prose(rng, 20)}" for _ in range(102)]
    labelled = [*enumerate(toxic[:100]), *((i, prose(rng, 42)) for i in range(100, 300))]
    spark.createDataFrame([(i, int(i < 100)) for i, _ in labelled], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    def left(stage, rows):
        kept = stage(spark, spark.createDataFrame(rows, schema), scratch_dir).collect()
        return sorted(((r["doc_id"], r["text"]) for r in kept if r["doc_id"] is None or r["doc_id"] >= 400), key=str)

    fine = sorted([(None, clean), (400, other), (None, None)], key=str)
    assert left(drop_toxic, [*labelled, *fine, (None, toxic[100]), (400, toxic[101])]) == fine
    assert left(drop_contaminated, [*fine, (None, f"{toxic[0]} {item}"), (400, f"{item} {toxic[1]}")]) == fine
    copies = [(None, clean), (None, other), (401, other), (500, toxic[0]), (400, toxic[0])]
    assert left(drop_near_duplicates, [*fine, *copies]) == sorted([*fine, (400, toxic[0])], key=str)


def test_all_stages_run_on_odd_rows(spark, scratch_dir):
    # Made-up insults, address and benchmark item.
    rng = random.Random(11)
    item, copied, mail = prose(rng, 40), prose(rng, 60), "jo.doe@mail.example.org"
    texts = [f"{prose(rng, 20)} zork blarg {prose(rng, 20)}" if i % 3 == 0 else prose(rng, 42) for i in range(240)]
    labels = [(i, int(i % 3 == 0)) for i in range(240)]
    texts += [None, "", copied, copied, f"{prose(rng, 9)} {item}", f"{prose(rng, 30)} {mail} {prose(rng, 30)}"]
    rows = [(i, text, "en", "src", len(text or ""), 7, "x") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row long, _row string"
    documents = spark.createDataFrame([*rows, rows[1]], schema)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept = {r["doc_id"] for r in run(spark, scratch_dir).collect()}
    assert kept == {i for i in range(240) if i % 3} | {240, 241, 242, 245}
    masked = {r["doc_id"]: r for r in mask_personal_data(spark, documents, scratch_dir).collect()}
    assert mail not in masked[245]["text"] and masked[245]["n_chars"] == len(masked[245]["text"])
    assert masked[2]["text"] == texts[2] and (masked[2]["row"], masked[2]["_row"]) == (7, "x")
    for name, stage in STAGES:
        none = stage(spark, documents.limit(0), scratch_dir)
        assert none.count() == 0 and (name == "packing" or none.columns == documents.columns)
