"""What workers keep between the tasks of a stage."""

from railpulse.llm.texts import kept_for_stage, map_texts


def model(name):
    return [name]


def test_models_last_for_one_stage_and_no_longer(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(40)], "doc_id long, text string").repartition(20)

    def start():
        from railpulse.llm import texts
        first = kept_for_stage(model, "large")
        return lambda text: (first is kept_for_stage(model, "large"), len(texts._kept))

    for _ in range(3):
        rows = map_texts(docs, ["doc_id"], "same boolean, n_kept int", start).collect()
        assert {(row["same"], row["n_kept"]) for row in rows} == {(True, 1)}
