"""Mixing quotas against the targets, which the test works out by hand or by plain loops."""

import pytest

from railpulse.llm.mixing import mix_documents, repeat_documents


def plain_targets(sizes, weights, total):
    """Share by weight; whoever is above twice its size stops there and the others share again."""
    full = {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        left, weight = total - sum(full.values()), sum(weights[i] for i in rest)
        above = [i for i in rest if left * weights[i] / weight > 2 * sizes[i]]
        if not above:
            return [full.get(i, left * weights[i] / weight if rest else 0) for i in range(len(sizes))]
        full |= {i: 2 * sizes[i] for i in above}


@pytest.fixture(scope="module")
def docs(spark):
    sources = {"big": 900, "a": 60, "é": 40, None: 30, "z": 80}
    rows = [(None, "big", "no id", "x"), (1, "a", None, "x"), (1, "a", "same id", "x"), (2, "empty", "", "x")]
    for source, count in sources.items():
        rows += [(len(rows), source, "word  " * (len(rows) % 90 + 1) + "\x0bend", "x") for _ in range(count)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(3)


def test_sources_come_near_their_targets(docs):
    rows = mix_documents(docs).collect()
    assert len(rows) == docs.count() and all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_documents(docs.repartition(7)).collect()), key=str)
    sources = {row["source_size"]: row["target"] for row in rows}
    order = ["a", "big", "empty", "z", "é", None]
    sizes = [sum(len((row["text"] or "").split()) for row in docs.collect() if row["source"] == source) for source in order]
    for size, target in zip(sizes, plain_targets(sizes, [5, 2, 1, 5, 2, 1], 1.5 * sum(sizes))):
        assert sources[size] == pytest.approx(target)
        assert sum(row["taken"] for row in rows if row["source_size"] == size) == pytest.approx(target, rel=0.03, abs=8)


def test_repeats_follow_the_mix(docs):
    mixed = repeat_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((row["text"] or "").split()) for row in mixed.collect())
    whole = sum(len((row["text"] or "").split()) for row in docs.collect())
    assert words == pytest.approx(1.5 * whole, rel=0.1)
    assert mixed.where("doc_id = 2").count() == 1
    assert mix_documents(docs.limit(0)).isEmpty() and repeat_documents(docs.limit(0)).isEmpty()


def test_lists_of_blocks_do_not_pass_through_the_driver(docs):
    """Their number grows with the documents; the table of sources, which may, does not."""
    plan = mix_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "of_shard" in plan
    assert plan.count("BroadcastExchange") <= 1
