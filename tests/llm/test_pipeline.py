"""The corpus pipeline over odd rows with columns named like those its operators use."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = "the of river mill stood empty spring water under old stone bridge near where people came again".split()
SCHEMA = "doc_id long, text string, lang string, n_chars long, keep string, removed_lines string, `a.b` int, document string"


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words)) + "."


def test_every_stage_keeps_clean_rows_and_their_columns(spark, tmp_path):
    passage, item = prose(1000, 60), prose(2000, 25)
    texts = {i: prose(i, 80) for i in range(40)}
    texts |= {40: texts[0], 41: texts[1] + "\n" + passage, 42: texts[2][::-1] + "\n" + passage, 43: f"{prose(43, 50)} {item} {prose(44, 50)}",
              44: None, 45: "", 46: prose(46, 40_000), 2**60 + 1: prose(47, 70)}
    # Poor texts, made up of symbols, for the classifier to learn.
    texts |= {100 + i: " ".join(f"{w}$$$" for w in prose(100 + i, 60).split()) for i in range(40)}
    rows = [(i, t, "en", len(t or ""), "k", "r", 7, "d") for i, t in texts.items()] + [(None, prose(48, 70), "en", 1, "k", "r", 7, "d")]
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rated = [(i, 1, 0) for i in range(3, 30)] + [(100 + i, 0, 0) for i in range(30)]
    spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", "keep", "removed_lines", "a.b", "document"], name
        assert {tuple(r)[4:] for r in docs.collect()} == {("k", "r", 7, "d")}, name
        left[name] = [r.doc_id for r in docs.collect()]
    clean = set(range(3, 40)) | {46, 2**60 + 1, None}
    assert clean <= set(left["quality classifier"]) and not set(range(100, 140)) & set(left["quality classifier"])
    last = left["benchmark decontamination"]
    assert clean <= set(last) and 43 not in last and len({0, 40} & set(last)) == 1 and last.count(5) == 1

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(last)
    # Sequences are full without gaps or overlaps.
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for sequence in places.values():
        assert [o for o, _ in sorted(sequence)] == list(np.cumsum([0] + [n for _, n in sorted(sequence)])[:-1])
        assert sum(n for _, n in sequence) <= 1024
