"""Steps of the corpus pipeline on a few made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(30)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, three), (3, three), (4, "x y"), (4, "other words")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    want = [(1, one), (None, two), (3, three), (4, "x y"), (4, "other words")]
    assert sorted(map(repr, map(tuple, left.select("doc_id", "text").collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_every_step_takes_odd_rows(spark, data_dir, name, step):
    """Clean rows stay as they are, whatever else a row lacks or is called."""
    folder = f"{data_dir}/sf0.001"
    clean = [" ".join(f"{w}{k}" for k in range(30)) for w in ("calm", "plain", "quiet")]
    rows = [(1, None), (2, ""), (3, clean[0]), (3, clean[0]), (4, clean[1]), (None, clean[2]), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None, len(t or ""), "x", "y") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _key string, digest string")
    left = step(spark, docs, folder)
    once = name == "near-duplicates"  # here repeated rows are copies
    assert sorted(map(repr, (r.doc_id for r in left.collect()))) == sorted(map(repr, (i for i, _ in (set(rows) if once else rows))))
    if name == "byte-level BPE":
        assert left.where("round_trip and (n_tokens > 0 or doc_id < 3 or doc_id is null)").count() == len(rows)
    else:
        assert left.columns == docs.columns
        assert left.join(docs.distinct(), ["doc_id"]).count() > 0 and left.where("_key = 'x' and digest = 'y'").count() == left.count()
        texts = {(r.doc_id, r.text or "") for r in left.collect()}
        assert texts == {(i, t or "") for i, t in rows}
    assert step(spark, docs.where(F.lit(False)), folder).count() == 0


def test_texts_are_not_written_by_the_tasks_that_score_them(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).explain()
    assert "MapInArrow" not in capsys.readouterr().out
