"""Near-duplicate classes of copies that the test makes."""

import random
import time

import numpy as np

from railpulse.llm.order_minhash import drop_near_duplicates, edits_within, near_duplicates


def words(draw, n):
    return ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def edited(draw, text, edits):
    text = list(text)
    for place in draw.sample(range(len(text)), edits):
        text[place] = draw.choice(["changed", "other", "words"])
    return text


def plain_edits(left, right):
    above = list(range(len(right) + 1))
    for i, a in enumerate(left):
        row = [i + 1]
        for j, b in enumerate(right):
            row.append(min(above[j] + (a != b), above[j + 1] + 1, row[-1] + 1))
        above = row
    return above[-1]


def test_banded_alignment_equals_the_full_table():
    draw = random.Random(2)
    for _ in range(400):
        left, right = ([draw.randint(0, 3) for _ in range(draw.randint(0, 9))] for _ in range(2))
        edits = plain_edits(left, right)
        assert edits_within(left, right, 20) == edits
        assert edits_within(left, right, 2) == (edits if edits <= 2 else None)


def test_classes(spark):
    draw = random.Random(4)
    base, passage = words(draw, 200), words(draw, 60)
    groups = {1: [base] + [edited(draw, base, 3) for _ in range(40)], 2: [words(draw, 120)] * 5, 3: [["short", "text"]] * 2}
    groups |= {10 + i: [words(draw, 100) + passage + words(draw, 100)] for i in range(30)}
    groups[50] = [base[100:] + base[:100]]
    rows, group_of = [], {}
    for group, texts in groups.items():
        for text in texts:
            group_of[len(rows)] = group
            rows.append((len(rows), " ".join(text), "x"))
    start = len(rows)
    rows += [(start, None, None), (start + 1, "", None), (start + 2, "!!!", None), (start + 3, "???", None),
             (None, "no id", None), rows[0], (start + 4, rows[0][1].upper() + "!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(4)
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates(docs).collect()}
    for group in groups:
        members = [i for i in group_of if group_of[i] == group]
        assert {found[i] for i in members} == {min(members)}
    assert found[start] == found[start + 1] == start
    assert (found[start + 2], found[start + 3], found[start + 4]) == (start + 2, start + 3, 0)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(found.values())) and ids.count(None) == 1
    assert near_duplicates(docs.limit(0)).isEmpty() and drop_near_duplicates(docs.limit(0)).isEmpty()


def test_near_copies_among_unlike_texts_with_a_common_passage(spark):
    draw = random.Random(6)
    passage, rows = words(draw, 156), []
    for i in range(150):
        own = words(draw, 44)
        rows += [(i, " ".join(passage + own)), (1000 + i, " ".join(passage + own[:27] + words(draw, 17)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(row["doc_id"], row["class_id"]) for row in near_duplicates(docs).collect()} == {
        (i, i % 1000) for i, _ in rows}


def test_long_text_sketches():
    from railpulse.llm.order_minhash import SKETCHES, labelled_kmers, sketches
    codes = np.arange(300_000, dtype=np.uint64)
    assert len(set(sketches(labelled_kmers(codes)).tolist())) == SKETCHES


def test_long_texts_align_in_little_time():
    draw = random.Random(6)
    text = [draw.randint(0, 9_999) for _ in range(60_000)]
    other = text.copy()
    for place in draw.sample(range(len(text)), 5_000):
        other[place] = 10_000
    began = time.monotonic()
    assert edits_within(text, other, 12_000) == 5_000
    assert edits_within(text, text[30_000:] + text[:30_000], 12_000) is None
    assert time.monotonic() - began < 30
