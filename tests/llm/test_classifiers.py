"""The classifiers on labelled documents that they did not learn from, and on odd rows."""

import pytest

from bondlens.llm import quality_model, queries, sampling, toxicity


@pytest.mark.parametrize("label, scores", [("quality", queries.quality_scores), ("toxic", queries.toxicity_scores)])
def test_held_out_documents_are_told_apart(spark, data_dir, label, scores):
    folder = f"{data_dir}/sf0.1"
    labels = queries.table(spark, folder, "labels").select("doc_id", label)
    found = scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert found["score"].between(0, 1).all()
    good, bad = found[found[label] == 1]["score"], found[found[label] == 0]["score"]
    ahead = sum((bad < s).sum() + (bad == s).sum() / 2 for s in good) / (len(good) * len(bad))
    assert ahead > 0.85
    assert (found["predicted"] == found[label]).mean() > 0.8


def test_odd_rows_get_scores(spark, docs, made, no_docs):
    sample = spark.createDataFrame([("a nice calm day", 0), ("", 0), (None, 1), ("you awful awful fool", 1)] * 5, "text string, label int")
    for fit, score in ((quality_model.fit_quality, quality_model.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        for model in (fit(sample), fit(sample.limit(0))):
            got = score(docs, model).where("score between 0 and 1 and predicted in (0, 1)")
            assert got.count() == len(made)
            assert score(no_docs, model).count() == 0


def test_toxicity_is_learned_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 500)
    # made-up texts: one word in a few late ones is the only sign of "toxic" there
    usual = "case when id % 2 = 0 then 'you vile fool' else 'a calm day' end"
    docs = spark.range(12_000).selectExpr("id doc_id", f"concat(case when id < 11000 then {usual} when id % 2 = 0 then 'zorgle' else 'plain' end, ' text ', id) text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) toxic")
    learnable = sampling.labelled_texts(docs, labels, "toxic")
    assert learnable.count() == docs.where(~sampling.held_out()).count()
    scored = toxicity.score_toxicity(docs.where(sampling.held_out()), toxicity.fit_toxicity(learnable))
    assert scored.where("predicted != int(doc_id % 2 = 0)").count() == 0


def test_words_are_hashed_and_counted_by_one_python_process(spark, capsys):
    # made-up texts; "awful" and its stem "awfu" are two entries of two texts each
    texts = spark.createDataFrame([("awful awful day", 1), ("an awful day", 0), (None, 0), ("", 1)], "text string, label int").coalesce(1)
    counts = toxicity._word_counts(texts)
    counts.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted((r.texts, r.toxic) for r in counts.collect()) == [(1, 0)] * 2 + [(2, 1)] * 4
