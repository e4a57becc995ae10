"""The corpus pipeline stage by stage, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from circdesk.llm.near_duplicates import near_duplicates
from circdesk.llm.packing import pack_documents
from circdesk.llm.quality import _dictionary

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in rows], DOCS).repartition(3)


def test_one_of_each_group_stays(spark):
    rng = random.Random(1)
    first, other = _text(rng, 100), _text(rng, 50)
    near = first.replace(first.split()[50], "changed")
    rows = [(5, first), (5, first), (5, first), (3, near), (3, other), (None, None), (None, other + " end"), (7, ""), (8, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, _docs(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert (3, near) in found and (5, first) not in found
    assert len([t for _, t in found if t and t.startswith(other)]) == 1
    assert {(None, None), (7, ""), (8, None)} <= found and kept.count() == len(found)
    thrice = corpus_pipeline.keep_one_of_near_copies(spark, _docs(spark, [(1, first)] * 3), "")
    assert [r.doc_id for r in thrice.collect()] == [1]


def test_all_stages(spark, scratch):
    rng = random.Random(2)
    good, bad = _text(rng, 60).split(), _text(rng, 60, "qrstuvwxyz").split()
    some = lambda words, n: " ".join(rng.choices(words, k=n))
    clean = {k: some(good, 80) for k in range(120)}
    junk = {k: some(bad, 80) for k in range(200, 320)}
    item = some(good, 30)
    # Made-up credential: it opens nothing.
    extra = {400: clean[0], 401: f"{clean[1]} {some(good, 60)} {item}", 402: f"{some(good, 90)} password=hunter2hunter2"}
    rows = [*clean.items(), *junk.items(), *extra.items()]
    _docs(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k < 200)) for k in [*clean, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality"]) == {*clean, *extra}
    assert set(left["near_copies"]) == {*clean, 401, 402}
    assert set(left["benchmark_leaks"]) == {*clean, 402}
    assert left["secrets"] == {**clean, 402: extra[402].replace("password=hunter2hunter2", "[secret]")}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*clean, 402}


def test_ids_can_be_text(spark):
    rows = spark.createDataFrame([("b", "a b c d e f"), ("a", "a b c d e f"), (None, "other words")], "doc_id string, text string")
    assert {(r.doc_id, r.class_id) for r in near_duplicates(rows).collect()} == {("a", "a"), ("b", "a"), (None, None)}
    assert {r.doc_id for r in pack_documents(rows).collect()} == {"a", "b", None}


def test_every_chosen_text_is_in_the_dictionary():
    slices = [f"{k:06d}" + "é" * 900 for k in range(1000)]
    held = _dictionary(slices)
    assert len(held) <= 400_000 and all(text[:6].encode() in held for text in slices)
