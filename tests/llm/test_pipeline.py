"""The corpus pipeline keeps clean documents and lets the others go."""

from __future__ import annotations

import corpus_pipeline
from conftest import prose


def test_pipeline_stages(spark, tmp_path):
    clean = {i: prose(i, 120) for i in range(60)}
    passage, item = prose(900, 80), prose(901, 40)
    shouted = {i: prose(i, 120).upper().replace(" ", "!! ") for i in range(100, 160)}
    texts = clean | shouted | {200: clean[3], 201: clean[4] + "\n" + passage, 202: passage + "\n" + prose(300, 90), 203: prose(301, 200) + " " + item + " " + prose(302, 50)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 160").selectExpr("doc_id", "cast(doc_id < 100 as int) quality", "0 toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        seen.append({r.doc_id: r.text for r in kept.collect()})
    good, single, cut, held_out = seen
    assert not shouted.keys() & good.keys() and clean.keys() <= good.keys()
    assert single.keys() == good.keys() - {200}
    assert passage in cut[201] and passage not in cut[202] and all(cut[i] == t for i, t in clean.items())
    assert held_out.keys() == cut.keys() - {203}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed == held_out.keys()


def test_repeated_and_missing_ids(spark):
    passage = prose(900, 80)
    rows = [(1, prose(1, 120))] * 3 + [(None, prose(2, 120))] * 2 + [(3, passage + " " + prose(3, 90))] + [(4, passage + " " + prose(4, 90))] * 2 + [(None, prose(5, 90) + " " + passage)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted({(i or 0, t) for i, t in rows})
    cut = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()]
    assert sorted(i or 0 for i, _ in cut) == [0, 0, 1, 3, 4]
    assert [i for i, t in cut if passage in t] == [3]
