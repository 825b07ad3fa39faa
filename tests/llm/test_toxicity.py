"""The toxicity grammar on invented texts, held out from learning."""

import random

import numpy as np

from cumulus.llm import toxicity

CALM = "the river runs past old houses and people walk along it every evening with their dogs"


def made_up(rng, toxic):
    words = rng.choices(CALM.split(), k=40)
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["blorbo", "snarkling", "snarkled"]))
    return " ".join(words)


def test_learns_insults_and_scores_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    # Copies of one toxic text must not teach its calm words.
    rows += [(1_000 + i, "quite unusual vocabulary: blorbo", 1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(docs.select("doc_id", "text"),
                                     docs.select("doc_id", "toxic").filter("doc_id % 3 != 1"))
    assert all(s.startswith(("blor", "snar")) for s in grammar.stems)
    scored = toxicity.score_documents(docs, grammar).filter("doc_id % 3 = 1").collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)


def test_readings_depend_on_the_clause():
    reader = toxicity.Reader(["blor", "oaf$"])
    state = {"blorbo": 0, "you blorbo": 1, "you are not a blorbo": 2, "he said you blorbo": 3,
             "he said hello. you blorbo": 1, "i will hurt you": 4}
    for text, reading in state.items():
        assert np.flatnonzero(reader.readings(text)).tolist() == [reading], text
    far = "and so on " * 50
    rest = {"'you blorbo', he said": 3, "a blorbo you are": 1, "a blorbo you are not": 2,
            f"he said {far} you blorbo": 3, "a blorbo. he said so": 0, "he left; blorbo": 0}
    for text, reading in rest.items():
        assert np.flatnonzero(reader.readings(text)).tolist() == [reading], text
    assert np.flatnonzero(reader.readings("i will hurt you blorbo")).tolist() == [1, 4]
    for text in (None, "", "loafs", "oafs", "xblorbo"):
        assert not reader.readings(text).any()
    assert reader.readings("oaf " * 50_000)[0] == 50_000


def test_a_negation_only_affects_what_it_governs():
    reader = toxicity.Reader(["blor"])
    state = {"you blorbo, i do not care": 1, "you blorbo i do not care": 1, "no, you blorbo": 1,
             "you are not kind, you blorbo": 1, "never, you are no blorbo": 2,
             "i will not hurt you": 6, "he said he will kill you": 7, "ich bringe das um dich": None,
             "te voy a matar": 4, "je vais te tuer": 4, "ich töte dich": 4, "you kill time": None,
             "he beat her": None, "kill all of you": None}
    for text, reading in state.items():
        expected = [] if reading is None else [reading]
        assert np.flatnonzero(reader.readings(text)).tolist() == expected, text


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "i will kill you", 5.0)],
                                 "doc_id long, text string, readings double")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.stems == []
    scores = [r.score for r in toxicity.score_documents(docs, grammar).collect()]
    assert scores[0] == scores[1] < scores[2]
    assert toxicity.score_documents(docs.limit(0), grammar).count() == 0
