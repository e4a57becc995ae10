"""Near copies, leaked benchmark items and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from circdesk.llm.decontamination import find_leaks
from circdesk.llm.near_duplicates import choose_bands, near_duplicates, shared_counts
from circdesk.llm.repeated_text import remove_repeats

DOCS = "doc_id long, text string, class_id string, spans int"


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, a shared passage, a long one, and odd ones."""
    rng = random.Random(5)
    base, passage = _words(rng, 200), " ".join(_words(rng, 60))
    found = {1: " ".join(base), 2: " ".join([*base[:100], "new", *base[101:]]), 3: " ".join(base), 4: " ".join(_words(rng, 90))}
    found |= {5: f"{found[4][:200]} {passage}", 6: f"{passage} {' '.join(_words(rng, 30))} {passage}", 7: None, 8: "", 9: "  ", 10: "two words"}
    found |= {11: "two words", 12: "x" * 900, 13: " ".join(_words(rng, 30_000)), 14: "é" * 130 + " " + passage}
    return found


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, "clash", 0) for k, t in texts.items()], DOCS).repartition(3)


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark, texts):
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(_frame(spark, texts)).collect()}
    sets = {k: _shingles(t) for k, t in texts.items()}
    near = lambda a, b: a != b and len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b]))
    assert {k: v[1] for k, v in got.items()} == {k: sum(near(k, o) for o in texts) for k in texts}
    assert [got[k][0] for k in (1, 2, 3, 7, 8, 9, 10, 11)] == [1, 1, 1, 7, 8, 9, 10, 10]


def test_near_copies_of_repeated_rows_and_of_nothing(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.class_id, r.links) for r in near_duplicates(rows).collect()) == [(0, None, 0), (1, 1, 1), (1, 1, 1)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_bands_and_shared_counts():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4], [9])]
    assert shared_counts(sets, columns=1)[0, 1] == 2


def _without_repeats(texts, length=100):
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        out[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    rows = remove_repeats(_frame(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == _without_repeats(texts)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in rows)
    assert remove_repeats(_frame(spark, texts).limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark, texts):
    rows = [(k, texts[k]) for k in (4, 4, 5, 5, 5, 6, 12, 12)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = _without_repeats({k: texts[k] for k, _ in rows})
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == sorted((k, expected[k]) for k, _ in rows)


def test_texts_that_share_an_id_or_have_none(spark, texts):
    rows = [(k, texts[t]) for k, t in ((2, 4), (2, 5), (2, 6), (1, 1), (None, 2), (None, 3), (None, 14), (None, 14), (3, 14), (None, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    hashes = {r.text: r.h for r in docs.select("text", F.xxhash64(F.col("text").cast("binary")).alias("h")).collect()}
    place = lambda k, t: (k is None, k or 0, hashes[t])
    expected = _without_repeats({place(k, t): t for k, t in rows})
    got = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == sorted((k or 0, expected[place(k, t)]) for k, t in rows)


def test_leaks_are_found_where_they_are(spark):
    rng = random.Random(9)
    item, other = _words(rng, 30), _words(rng, 40)
    edited = [*item[:29], "else"]
    docs = {1: f"{' '.join(other[:7])} {' '.join(item).upper()}\nmore", 2: " ".join(edited), 3: " ".join(item[:12] + other[:20]), 4: None, 5: ""}
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = find_leaks(_frame(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 7, 7), (2, 7, 0)}
    assert find_leaks(_frame(spark, docs), benchmark.limit(0)).count() == 0
    one_id = _frame(spark, docs).withColumn("doc_id", F.lit(None).cast("long"))
    for block_rows in (1_000_000, 7):  # in one pass and in four
        assert [(r.doc_id, r.first_word, r.similarity) for r in find_leaks(one_id, benchmark, block_rows=block_rows).collect()] == [(None, 7, 1)]
