"""Sentence histories against a loop over each page's revisions."""

import random

import duckdb
import pytest

from lede import jobs
from lede.operators.history import equal_spans
from tests import plain_model as M


def plain_spans(rows):
    """rows: (order, value) of one key."""
    spans = []
    for at, value in sorted(rows):
        if spans and spans[-1][0] == value:
            spans[-1][3] += 1
        else:
            if spans:
                spans[-1][2] = at
            spans.append([value, at, None, 1])
    return [tuple(span) for span in spans]


def test_spans_of_a_key_over_many_tasks(spark):
    """One key has most rows; stretches are short, or longer than a task's part."""
    draw = random.Random(1)
    rows, values = [], {}
    for at in range(6_000):
        key = draw.choice(["hot"] * 6 + ["a", "b", "c"])
        if draw.random() < (0.5 if at < 2_000 else 0.001):
            values[key] = draw.choice(["x", "y", None])
        rows.append((key, at, values.get(key)))
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, at int, v string")
    found = [(r.k, r.v, r.first["at"], r.next and r.next["at"], r.n_rows) for r in equal_spans(frame, ["k"], ["at"], "v").collect()]
    expected = [(key, *span) for key in ("hot", "a", "b", "c") for span in plain_spans((at, v) for k, at, v in rows if k == key)]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lead_sentence_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"select distinct lang, page_id, rev_id, rev_ts, title, text from '{folder}/page_revisions.parquet'").fetchall()
    pages = {}
    for row in rows:
        lang, page_id, rev_id, rev_ts = row[:4]
        sentence = M.lead_sentences([row], []).get((lang, page_id), (None,) * 3)[2]
        pages.setdefault((lang, page_id), []).append(((rev_ts, rev_id), sentence))
    expected = {
        (*key, first[1], sentence, first[0], after and after[0], n)
        for key, revisions in pages.items()
        for sentence, first, after, n in plain_spans(revisions)
        if sentence is not None
    }
    found = jobs.lead_sentence_history(spark, folder).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    standing = {(row.lang, row.page_id, row.sentence) for row in found if row.valid_to is None}
    assert standing == {(r.lang, r.page_id, r.sentence) for r in jobs.lead_sentences_linked(spark, folder).collect()}
