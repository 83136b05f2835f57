"""The stages of the corpus pipeline on a whole small table set."""

import corpus_pipeline


def test_stages_pass_on_documents(spark, tables_odd):
    docs = spark.read.parquet(f"{tables_odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_odd).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    toxic, distinct, redacted, mixed = counts[1:]
    assert counts[0] > toxic > distinct == redacted > 0 and mixed > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables_odd).count() == mixed
