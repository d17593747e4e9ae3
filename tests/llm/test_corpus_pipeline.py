"""The corpus pipeline on a small table with one case for each stage."""

import corpus_pipeline

from samples import words


def test_every_stage_takes_effect(spark, tmp_path):
    # documents made up for the test
    item = words(50, 40, 5000)
    shared = " ".join(words(51, 60, 5000))
    texts = {1: " ".join(words(1, 200, 5000)), 2: " ".join(words(1, 200, 5000)) + " more", 3: "you idiot, you moron, you worthless scum",
             4: " ".join(words(4, 90, 5000)) + " " + shared, 5: " ".join(words(5, 90, 5000)) + " " + shared, 6: " ".join(words(6, 50, 5000) + item), 7: None, 8: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 4, 5, 7, 8]
    assert got[4].text == texts[4] and shared[10:-10] not in got[5].text and got[5].n_chars == len(got[5].text)
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in got.values())
