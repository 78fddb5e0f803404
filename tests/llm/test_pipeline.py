import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_with_repeated_and_missing_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 150").first().text
    clean, second = (r.text for r in docs.where("lang = 'en' AND length(text) > 800").orderBy("doc_id").limit(2).collect())
    secret = "password = abcdefgh12345"  # made up for this test
    rows = [(1, clean), (2, clean), (None, f"{second} {secret}"), (7, f"{secret} and {second[:300]}"), (7, second[300:700]),
            (None, f"{second[:200]} {item}"), (None, None), (8, "12 34"), (9, "")]
    made = spark.createDataFrame([(*r, "en", "s", 5) for r in rows], docs.schema)
    learn = docs.where("doc_id > 100")
    left = corpus_pipeline.known_language(spark, learn.union(made), sf0001).where("source = 's'")
    assert left.columns == docs.columns and left.count() == 6
    for _, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, left, sf0001)
        assert left.schema.names == docs.columns
    texts = {(r.doc_id, r.text) for r in left.collect()}
    assert texts == {(1, clean), (None, f"{second} [SECRET]"), (7, f"[SECRET] and {second[:300]}"), (7, second[300:700])}
    ids = corpus_pipeline.token_ids(spark, left, sf0001)
    assert ids.count() == 4 and ids.where(F.size("ids") == 0).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, made.limit(0), sf0001).count() == 0
