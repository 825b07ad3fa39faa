"""The five stages together on a small invented corpus."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = "river valley morning light across fields where farmers carry fresh bread home".split()
BAD = "click buy cheap casino bonus win now free offer deal".split()


def made_up(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, made_up(rng, BAD if i % 4 == 0 else GOOD, 120), "en", "abc"[i % 3], 0)
            for i in range(240)]
    rows += [(1_000 + i, rows[1][1], "en", "a", 0) for i in range(5)]
    rows += [(2_000, None, None, None, None), (2_001, "", "en", "b", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), 0) for i in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i in range(240) if i % 4}
    assert len(kept[0] & good) > 0.9 * len(good)
    assert len(kept[1] & ({1} | set(range(1_000, 1_005)))) == 1
    assert kept[2] and kept[3]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == kept[3]
