"""The corpus pipeline keeps clean documents and drops what its stages reject."""

import corpus_pipeline
from complake.llm.storage import Workspace


def test_every_stage_takes_what_its_predecessor_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, work = docs.columns, Workspace(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, work.save(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        assert docs.count() > 0.8 * before.count()
    _, write = corpus_pipeline.STAGES[-1]
    assert write(spark, docs, folder).count() == docs.count()
    assert write(spark, docs.where("false"), folder).count() == 0


def test_only_near_copies_go_whatever_their_ids(spark):
    # Made-up texts: unique ones without an id or under a shared id, and copies with and without an id.
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("kana", "lopo", "misi", "ruve", "tezu")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, (None, None, 7, 7, 8)))


def test_stages_take_columns_named_like_their_own(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ("row", "row_key", "found", "component_id", "fingerprint", "copies", "share", "n", "key")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60).selectExpr("*", *(f"'kept' AS {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.where("row_key <> 'kept'").count() == 0
    assert corpus_pipeline.write_token_ids(spark, docs, folder).count() == 60
