"""Deduplication by n-grams, byte strings, passages and vectors against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import anchors, ngram_join, passage_dedup, suffix_dedup, vector_dedup

from brute_force import jaccard_components, kept_after_passages, kept_after_repeats, vector_components
from samples import by_id, copies_and_overlaps, frame, words


@pytest.mark.parametrize("n, percent, tile_rows", [(3, 90, 2048), (5, 80, 8)])
def test_ngram_groups(spark, n, percent, tile_rows):
    docs = copies_and_overlaps()
    got = ngram_join.ngram_components(frame(spark, docs), n, percent, tile_rows)
    assert by_id(got, "n_shingles", "component_id") == jaccard_components(docs, n, percent)


def test_large_groups_with_parts_that_stay_apart(spark, monkeypatch):
    # one template with a word of its own in most texts, and halves that are similar to some of them only
    monkeypatch.setattr(ngram_join, "PIVOTS", 3)
    base, other = words(70, 60), words(71, 60)
    docs = {k: " ".join([*base[:k % 50], f"own{k}", *base[k % 50 + 1:]]) for k in range(150)}
    docs |= {200 + k: " ".join(base[:60 - k] + other[:k]) for k in range(60)}
    for percent in (60, 90):
        got = ngram_join.ngram_components(frame(spark, docs), 3, percent, tile_rows=10)
        assert by_id(got, "n_shingles", "component_id") == jaccard_components(docs, 3, percent)


def test_small_tiles_are_multiplied_in_portions(monkeypatch):
    product, multiplied = ngram_join.linked_rows, []
    monkeypatch.setattr(ngram_join, "linked_rows", lambda sets, percent: multiplied.append(len(sets)) or product(sets, percent))
    ids = np.arange(3000)
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids // 3), pa.array([[k // 3, 10_000 + k // 3] for k in ids])], ["doc_id", "tile", "grams"])
    links = pa.Table.from_batches(ngram_join._links(80)(iter([batch])))
    assert set(zip(*(links.column(c).to_pylist() for c in ("src", "dst")))) == {(k - k % 3, k) for k in range(3000) if k % 3}
    assert sum(multiplied) == 3000 and max(multiplied) < 100


def test_one_document_of_each_group_stays(spark):
    docs = copies_and_overlaps()
    got = ngram_join.keep_first_of_each_group(frame(spark, docs))
    named = jaccard_components(docs, 5, 80)
    assert {r.doc_id for r in got.collect()} == {i for i in docs if named[i][1] == i}
    assert got.columns == frame(spark, docs).columns


@pytest.mark.parametrize("most_pieces", [20_000, 2])
def test_repeated_strings(spark, most_pieces):
    docs = copies_and_overlaps()
    got = suffix_dedup.repeat_digests(frame(spark, docs), most_pieces=most_pieces)
    assert by_id(got, "n_bytes", "n_removed", "n_spans", "kept_sha256") == kept_after_repeats(docs)


def test_texts_without_repeats_stay_whole_characters(spark):
    docs = {1: "é" * 120, 2: "start " + "é" * 120 + " end", 3: None, 4: "alone"}
    got = by_id(suffix_dedup.without_repeats(frame(spark, docs)), "text")
    assert got[3] is None and got[4] == "alone" and got[2].replace("é", "") == "start  end" and len(got[1]) < 120


def test_repeated_passages(spark):
    docs = copies_and_overlaps()
    assert by_id(passage_dedup.passage_digests(frame(spark, docs)), "n_words", "n_removed", "kept_sha256") == kept_after_passages(docs)


def test_vectors(spark):
    draw = random.Random(3)
    rows = []
    for group in range(60):
        centre = [draw.gauss(0, 1) for _ in range(24)]
        rows += [(len(rows) + k, [x + draw.gauss(0, 0.08) for x in centre], group % 3) for k in range(8)]
    rows += [(900 + k, [1.0, 2.0, 3.0], 1) for k in range(5)]
    rows += [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, rows[0][1], None), (1003, [float("nan")] * 24, 0),
             (1004, [None, 1.0], 0), (1005, [], 0), (1006, [-2 * x for x in rows[0][1]], 0), (1007, [2 * x for x in rows[0][1]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'own' as cell", "'own' as weight")
    same_length = [(i, None if v is not None and len(v) == 3 else v, label) for i, v, label in rows]
    want = vector_components(same_length, 0.98) | {900 + k: (4, 900) for k in range(5)}
    for cells in (16, 1024):
        got = vector_dedup.vector_components(table, cell_rows=cells, tile_rows=64)
        assert by_id(got, "n_links", "component_id") == want


def test_vectors_in_single_precision(spark):
    draw = random.Random(4)
    rows = [(k, [float(np.float32(draw.gauss(0, 1 if d < 3 else 0.05))) for d in range(16)], k % 2) for k in range(400)]
    got = vector_dedup.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=32)
    assert by_id(got, "n_links", "component_id") == vector_components(rows, 0.98)


def test_vectors_linked_across_cells(spark):
    # vectors that differ in four directions only, so that many links cross the borders of small cells
    draw = random.Random(5)
    rows = [(k, [draw.gauss(0, 1 if d < 4 else 0.02) for d in range(24)], 0) for k in range(800)]
    got = vector_dedup.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=16)
    assert by_id(got, "n_links", "component_id") == vector_components(rows, 0.98)


def test_hot_anchors_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(anchors, "HOT_RUNS", 2)
    docs = copies_and_overlaps()
    strings, passages = suffix_dedup.repeat_digests(frame(spark, docs)), passage_dedup.passage_digests(frame(spark, docs))
    assert by_id(strings, "n_bytes", "n_removed", "n_spans", "kept_sha256") == kept_after_repeats(docs)
    assert by_id(passages, "n_words", "n_removed", "kept_sha256") == kept_after_passages(docs)


def test_rows_with_the_same_id(spark):
    text, other = "one of many words " * 30, "another text about it " * 30
    text, other = (" ".join(f"{w}{k}" for k, w in enumerate(t.split())) for t in (text, other))
    docs = spark.createDataFrame([(5, text, 1), (5, text, 1), (5, other, 2), (None, other, 3), (2, "short", 4), (2, "short", 4)], "doc_id long, text string, part int")
    assert sorted(r.part for r in ngram_join.keep_first_of_each_group(docs).collect()) == [1, 3, 4]
    kept = suffix_dedup.without_repeats(docs).collect()
    assert sorted((r.part, r.text) for r in kept) == [(1, ""), (1, text), (2, ""), (3, other), (4, "short"), (4, "short")]
    assert sorted((str(r.doc_id), r.n_removed) for r in suffix_dedup.repeat_digests(docs).collect()) == sorted(
        [("5", 0), ("5", len(text)), ("5", len(other)), ("None", 0), ("2", 0), ("2", 0)])


def test_empty_tables(spark):
    docs = frame(spark, {1: "a"}).limit(0)
    for job in (ngram_join.ngram_components, ngram_join.keep_first_of_each_group, suffix_dedup.repeat_digests,
                suffix_dedup.without_repeats, passage_dedup.passage_digests):
        assert job(docs).collect() == []
    assert vector_dedup.vector_components(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []
