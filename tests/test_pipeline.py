import duckdb
import pytest

from lede import jobs
from lede.operators.sentences import REASONS
from tests import plain_model

SCALES = ["sf0.001", "sf0.01", "odd"]


def load(path, sql):
    return duckdb.connect().execute(sql.replace("{d}", path)).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_lead_sentences_match_plain_model(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    revs = load(d, "select lang, page_id, rev_id, rev_ts, title, text from '{d}/page_revisions.parquet'")
    ents = load(d, "select entity_id, type, sitelinks from '{d}/kb_entities.parquet'")
    want = plain_model.lead_sentences(revs, ents)
    got = {(r.lang, r.page_id): (r.title, r.entity_id, r.sentence) for r in jobs.lead_sentences_linked(spark, d).collect()}
    assert got == want


def test_report_accounts_for_every_page(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    report = jobs.page_validation_report(spark, d)
    rows = report.collect()
    assert len(rows) == jobs.current_revisions(spark, d).count()
    assert {r.reason for r in rows} <= set(REASONS)
    ok = {(r.lang, r.page_id) for r in rows if r.reason == "ok"}
    linked = {(r.lang, r.page_id) for r in jobs.lead_sentences_linked(spark, d).collect()}
    assert ok == linked


def test_counts_match_filters(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    counts = {r.lang: r.valid_count for r in jobs.page_counts(spark, d).collect()}
    valid = jobs.valid_pages(spark, d).groupBy("lang").count().collect()
    assert counts == {r.lang: r["count"] for r in valid}


def test_index_keeps_linked_rows(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    index = {(r.lang, r.page_id): r for r in jobs.lead_sentence_index(spark, d).collect()}
    linked = {(r.lang, r.page_id): r for r in jobs.lead_sentences_linked(spark, d).collect()}
    assert index.keys() == linked.keys()
    for k, r in index.items():
        assert r.subject_id == [linked[k].entity_id]
        assert r.sentence == linked[k].sentence
        if r.lang not in ("en", "de"):
            assert r.lem_sentence == ""
