"""Jobs compared with plain-Python versions of their rules on the sf0.01 tables."""

import duckdb
import pytest

from lede import jobs
from tests import plain_model as M

SCALE = "sf0.01"


@pytest.fixture(scope="module", params=[SCALE, "odd"])
def tables(request, data_dir):
    d = f"{data_dir}/{request.param}"
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql.replace("{d}", d)).fetchall()

    return {
        "dir": d,
        "revs": q("select lang, page_id, rev_id, rev_ts, title, text from '{d}/page_revisions.parquet'"),
        "ents": q("select entity_id, type, sitelinks from '{d}/kb_entities.parquet'"),
        "labels": q("select entity_id, type, labels from '{d}/kb_entities.parquet'"),
        "lemma": q("select lang, form, tag, lemma from '{d}/lemma_lexicon.parquet'"),
        "tag": q("select form, prev_form, tag from '{d}/tag_lexicon.parquet'"),
        "mentions": q("select mention_id, lang, mention from '{d}/mentions.parquet'"),
    }


@pytest.fixture(scope="module")
def linked(tables):
    return M.lead_sentences(tables["revs"], tables["ents"])


def test_lemmas_and_tags(spark, tables, linked):
    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    want = {k: M.lem_sentence(k[0], v[2], maps) for k, v in linked.items()}
    got = {(r.lang, r.page_id): r.lem_sentence for r in jobs.lemmatize_sentences(spark, tables["dir"]).collect()}
    assert got == want
    want_de = {}
    for (lang, pid), v in linked.items():
        if lang == "de":
            for i, (t, tag, lem, _) in enumerate(M.lemma_tokens("de", M.tokens(v[2]), maps)):
                want_de[(pid, i)] = (t, tag, lem)
    got_de = {(r.page_id, r.pos): (r.token, r.tag, r.lemma) for r in jobs.lemmatize_de(spark, tables["dir"]).collect()}
    assert got_de == want_de


def test_lemma_reports(spark, tables, linked):
    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    cover, unknown = {}, {}
    for (lang, pid), v in linked.items():
        if lang not in ("en", "de"):
            continue
        for t, _, _, known in M.lemma_tokens(lang, M.tokens(v[2]), maps):
            if any(m in t for m in M.MARKS):
                continue
            n, k = cover.get(lang, (0, 0))
            cover[lang] = (n + 1, k + int(known))
            if not known and any(ch.isalpha() for ch in t):
                occ, pages = unknown.get((lang, t), (0, set()))
                unknown[(lang, t)] = (occ + 1, pages | {pid})
    got = {r.lang: (r.n_tokens, r.n_known) for r in jobs.lemma_coverage(spark, tables["dir"]).collect()}
    assert got == cover
    got_u = {(r.lang, r.token): (r.occurrences, r.pages) for r in jobs.unknown_token_counts(spark, tables["dir"]).collect()}
    assert got_u == {k: (o, len(p)) for k, (o, p) in unknown.items()}


def test_subject_names(spark, tables, linked):
    want = {k: M.subject_name(v[2]) for k, v in linked.items()}
    got = {(r.lang, r.page_id): r.subject_name for r in jobs.extract_subject_names(spark, tables["dir"]).collect()}
    assert got == want


def label_index(tables):
    out = []
    for eid, typ, labels in tables["labels"]:
        if typ == "item" and labels:
            for lang, label in labels.items():
                if label is not None:
                    out.append((lang, eid, M.words(label)))
    return out


def test_label_candidates(spark, tables):
    labels = label_index(tables)
    want = set()
    ranked = {}
    for mid, lang, mention in tables["mentions"]:
        q = M.words(mention)
        hits = sorted((len(w), eid) for l, eid, w in labels if l == lang and M.contains_phrase(w, q))
        for _, eid in hits:
            want.add((mid, eid))
        ranked[mid] = [eid for _, eid in hits][:10000]
    got = {(r.mention_id, r.entity_id) for r in jobs.candidates_by_label(spark, tables["dir"]).collect()}
    assert got == want
    lists = {r.mention_id: r.candidate_ids for r in jobs.collect_candidates(spark, tables["dir"]).collect()}
    assert lists == ranked


def test_phrase_search(spark, tables, linked):
    want = set()
    docs = [(k[0], k[1], M.words(v[2])) for k, v in linked.items()]
    for mid, lang, mention in tables["mentions"]:
        q = M.words(mention)
        for l, pid, w in docs:
            if l == lang and M.contains_phrase(w, q):
                want.add((mid, pid))
    got = {(r.mention_id, r.page_id) for r in jobs.search_sentences(spark, tables["dir"]).collect()}
    assert got == want


def test_search_index(spark, tables, linked):
    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    want = {}
    for (lang, pid), (title, eid, sentence) in linked.items():
        for field, value in (("sentence", sentence), ("lem_sentence", M.lem_sentence(lang, sentence, maps))):
            for i, w in enumerate(M.words(value)):
                want.setdefault((lang, field, w, pid), []).append(i)
        want[(lang, "subject_id", eid, pid)] = [0]
    got = {(r.lang, r.field, r.term, r.page_id): r.positions for r in jobs.build_search_index(spark, tables["dir"]).collect()}
    assert got == want
    tdf = {}
    for (lang, field, term, _), pos in want.items():
        df, tf = tdf.get((lang, field, term), (0, 0))
        tdf[(lang, field, term)] = (df + 1, tf + len(pos))
    got_tdf = {(r.lang, r.field, r.term): (r.df, r.tf) for r in jobs.term_document_frequency(spark, tables["dir"]).collect()}
    assert got_tdf == tdf
    for r in jobs.approx_distinct_terms(spark, tables["dir"]).collect():
        exact = sum(1 for (lang, field, _) in tdf if lang == r.lang and field == r.field)
        assert abs(r.distinct_terms - exact) <= 0.05 * exact
    top = jobs.approx_top_terms(spark, tables["dir"]).collect()
    for lang in {r.lang for r in top}:
        counts = sorted((tf for (l, f, _), (_, tf) in tdf.items() if l == lang and f == "lem_sentence"), reverse=True)
        total = sum(counts)
        t = counts[min(99, len(counts) - 1)]
        listed = {r.term: r.est_count for r in top if r.lang == lang}
        assert len(listed) == min(100, len(counts))
        for term, est in listed.items():
            true = tdf[(lang, "lem_sentence", term)][1]
            assert abs(est - true) <= 0.001 * total and true >= t - 0.002 * total


def test_redirects(spark, tables):
    cur = M.current(tables["revs"])
    titles = {}
    for (lang, pid), (title, _, _) in cur.items():
        nt = M.normalize(title)
        titles[(lang, nt)] = min(pid, titles.get((lang, nt), pid))
    redirect = {k: v[2] is not None and v[2].startswith(M.REDIRECT_PREFIXES) for k, v in cur.items()}
    target = {}
    for (lang, pid), (title, _, text) in cur.items():
        if redirect[(lang, pid)]:
            m = M.regex.search(r"(?s)\[\[(.*?)\]\]", text)
            t = M.normalize(M.regex.split(r"[|#]", m.group(1))[0]) if m else ""
            target[(lang, pid)] = t or None
    got = {(r.lang, r.page_id): r.target for r in jobs.redirect_targets(spark, tables["dir"]).collect()}
    assert got == target
    want = {}
    for (lang, pid) in target:
        seen, cur_id, hops = [pid], pid, 0
        while True:
            hops += 1
            t = target.get((lang, cur_id))
            nxt = titles.get((lang, t)) if t is not None else None
            if nxt is None:
                want[(lang, pid)] = (None, hops, "missing")
                break
            if nxt in seen:
                want[(lang, pid)] = (None, hops, "cycle")
                break
            if not redirect[(lang, nxt)]:
                want[(lang, pid)] = (nxt, hops, "resolved")
                break
            seen.append(nxt)
            cur_id = nxt
    got = {(r.lang, r.page_id): (r.final_page_id, r.hops, r.status) for r in jobs.resolve_redirect_chains(spark, tables["dir"]).collect()}
    assert got == want


def valid_current(tables):
    out = {}
    for (lang, pid), (title, rid, text) in M.current(tables["revs"]).items():
        if text is None or text.startswith(M.REDIRECT_PREFIXES) or any(m in title for m in M.INTERNAL_TITLE_MARKERS):
            continue
        out[(lang, pid)] = (title, rid, text)
    return out


def test_page_reports(spark, tables, linked):
    valid = valid_current(tables)
    firsts = {k: M.first_sentence(M.clean(v[2])) for k, v in valid.items()}
    got = {(r.lang, r.page_id): r.first_sentence for r in jobs.first_sentences(spark, tables["dir"]).collect()}
    assert got == firsts
    n_tokens = sum(len(M.tokens(M.clean(v[2]))) for v in valid.values())
    assert jobs.tokenize_pages(spark, tables["dir"]).count() == n_tokens
    by_title = {}
    for (lang, pid), (title, _, _) in valid.items():
        by_title.setdefault((lang, M.normalize(title)), []).append(pid)
    want = {k: sorted(v) for k, v in by_title.items() if len(v) > 1}
    got = {(r.lang, r.norm_title): r.page_ids for r in jobs.title_collisions(spark, tables["dir"]).collect()}
    assert got == want
    links = M.sitelink_index(tables["ents"])
    dis = {
        k: (M.normalize(valid[k][0]), links.get((k[0], M.normalize(valid[k][0])), ""))
        for k, fs in firsts.items()
        if "may refer to" in fs
    }
    got = {(r.lang, r.page_id): (r.norm_title, r.entity_id) for r in jobs.disambiguation_pages(spark, tables["dir"]).collect()}
    assert got == dis


def test_link_reviews(spark, tables, linked):
    rates = {}
    for (lang, _), (_, eid, _) in linked.items():
        n, k = rates.get(lang, (0, 0))
        rates[lang] = (n + 1, k + (eid != ""))
    got = {r.lang: (r.n_sentences, r.n_linked, r.rate) for r in jobs.link_rate_by_lang(spark, tables["dir"]).collect()}
    assert got == {lang: (n, k, k / n) for lang, (n, k) in rates.items()}

    near = {}
    for eid, typ, sitelinks in tables["ents"]:
        if typ == "item" and sitelinks:
            for lang, v in sitelinks.items():
                if v is not None:
                    key = (lang, v.lower().replace(" ", "_"))
                    near[key] = min(eid, near.get(key, eid))
    want = {
        k: near.get((k[0], title.lower().replace(" ", "_")))
        for k, (title, eid, _) in linked.items()
        if eid == ""
    }
    got = {(r.lang, r.page_id): r.near_entity_id for r in jobs.unlinked_titles(spark, tables["dir"]).collect()}
    assert got == want

    labels = {}
    for eid, typ, lab in tables["labels"]:
        if typ == "item" and lab:
            for lang, v in lab.items():
                labels[(eid, lang)] = v
    want = {}
    for (lang, pid), (_, eid, sentence) in linked.items():
        if eid == "":
            continue
        name = M.subject_name(sentence)
        label = labels.get((eid, lang))
        if label is None or M.java_trim(label.lower()) != M.java_trim(name.lower()):
            want[(lang, pid)] = (eid, name, label)
    got = {(r.lang, r.page_id): (r.entity_id, r.subject_name, r.label) for r in jobs.subject_label_mismatch(spark, tables["dir"]).collect()}
    assert got == want


def test_sample_is_exact_in_size_and_seeded(spark, tables, linked):
    from lede.operators.review import sample_per_lang

    rows = jobs.lead_sentences_linked(spark, tables["dir"])
    per_lang = {}
    for lang, _ in linked:
        per_lang[lang] = per_lang.get(lang, 0) + 1
    a = sample_per_lang(rows, 100, seed=1).collect()
    b = sample_per_lang(rows.repartition(5), 100, seed=1).collect()
    c = sample_per_lang(rows, 100, seed=2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))
    counts = {}
    for r in a:
        counts[r.lang] = counts.get(r.lang, 0) + 1
        assert linked[(r.lang, r.page_id)] == (r.title, r.entity_id, r.sentence)
    assert counts == {lang: min(100, n) for lang, n in per_lang.items()}


def test_strip_markup_html(spark, data_dir):
    d = f"{data_dir}/{SCALE}"
    rows = duckdb.connect().execute(f"select page_id, html from '{d}/pages.parquet'").fetchall()
    want = {pid: (M.markup(html) if html is not None else None) for pid, html in rows}
    got = {r.page_id: r.text for r in jobs.strip_markup_html(spark, d).collect()}
    assert got == want


def test_sample_is_uniform_over_seeds(spark):
    from pyspark.sql import functions as F

    from lede.operators.review import sample_per_lang

    # 40 made-up rows in one language, 5 drawn per seed, 400 seeds in one
    # job: each row is expected 50 times.
    rows = spark.createDataFrame([("en", i) for i in range(40)], "lang string, page_id long")
    seeded = rows.select("lang", "page_id", F.explode(F.sequence(F.lit(1), F.lit(400))).alias("seed"))
    drawn = sample_per_lang(seeded, 5, seed=F.col("seed"), by=("seed", "lang"))
    assert drawn.groupBy("seed").count().filter("count != 5").count() == 0
    counts = [r["count"] for r in drawn.groupBy("page_id").count().collect()]
    assert len(counts) == 40 and sum(counts) == 2000
    chi2 = sum((c - 50) ** 2 / 50 for c in counts)
    assert chi2 < 80  # 39 degrees of freedom; the 0.9999 quantile is about 80


def test_subject_candidates(spark, tables, linked):
    labels = label_index(tables)
    want = {}
    for (lang, pid), (_, _, sentence) in linked.items():
        name = M.subject_name(sentence)
        q = M.words(name)
        hits = sorted((len(w), eid) for l, eid, w in labels if l == lang and M.contains_phrase(w, q))
        want[(lang, pid)] = (name, [eid for _, eid in hits][:10000])
    got = {(r.lang, r.page_id): (r.subject_name, r.candidate_ids) for r in jobs.subject_candidates(spark, tables["dir"]).collect()}
    assert got == want


def test_validation_reasons_and_tokens(spark, tables):
    cur = M.current(tables["revs"])
    want = {}
    for (lang, pid), (title, rid, text) in cur.items():
        if any(m in title for m in M.INTERNAL_TITLE_MARKERS):
            reason = "internal_title"
        elif text is None:
            reason = "null_text"
        elif text.startswith(M.REDIRECT_PREFIXES):
            reason = "redirect"
        else:
            fs = M.first_sentence(M.clean(text))
            reason = "empty_sentence" if fs == "" else "disambiguation" if "may refer to" in fs else "ok"
        want[(lang, pid)] = (rid, reason)
    got = {(r.lang, r.page_id): (r.rev_id, r.reason) for r in jobs.page_validation_report(spark, tables["dir"]).collect()}
    assert got == want
    toks = {}
    for k, (title, rid, text) in valid_current(tables).items():
        for i, t in enumerate(M.tokens(M.clean(text))):
            toks[(k[0], k[1], i)] = t
    got_t = {(r.lang, r.page_id, r.pos): r.token for r in jobs.tokenize_pages(spark, tables["dir"]).collect()}
    assert got_t == toks


def test_sentence_table_diff(spark, tables, linked):
    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    d = tables["dir"]
    prior = duckdb.connect().execute(
        f"select lang, page_id, rev_id, indexed_ts, title, subject_id, sentence, lem_sentence from '{d}/prior_sentences.parquet'"
    ).fetchall()
    old = {}
    for lang, pid, rid, ts, title, sid, sent, lem in prior:
        if (lang, pid) not in old or (rid, ts) > old[(lang, pid)][0]:
            old[(lang, pid)] = ((rid, ts), (title, list(sid), sent, lem))
    new = {k: (t, [e], s, M.lem_sentence(k[0], s, maps)) for k, (t, e, s) in linked.items()}
    want = {}
    for k in set(old) | set(new):
        o = old[k][1] if k in old else None
        n = new.get(k)
        if o is None:
            want[k] = ("added", None, n[2])
        elif n is None:
            want[k] = ("removed", o[2], None)
        elif o != n:
            want[k] = ("changed", o[2], n[2])
    got = {(r.lang, r.page_id): (r.change, r.old_sentence, r.new_sentence) for r in jobs.sentence_table_diff(spark, d).collect()}
    assert got == want


def test_bulk_actions_hold_the_records(spark, tables, linked):
    import json

    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    for r in jobs.export_bulk_actions(spark, tables["dir"]).collect():
        title, eid, sentence = linked[(r.lang, r.page_id)]
        assert json.loads(r.action) == {"index": {"_index": f"test-wiki-sentence-index-{r.lang}", "_type": "wikipedia-sentences"}}
        assert json.loads(r.source) == {
            "page-id": r.page_id,
            "title": title,
            "subject-id": [eid],
            "sentence": sentence,
            "lem-sentence": M.lem_sentence(r.lang, sentence, maps),
        }


def test_hot_page_with_a_third_of_all_rows(spark):
    import random

    from lede.operators.pages import current_revisions

    # made-up revisions: page 1 holds a third of all rows, in shuffled order
    rng = random.Random(11)
    rows = []
    for i in range(9000):
        pid = 1 if i % 3 == 0 else 100 + i % 500
        rows.append((i, pid, "de", 0, f"P{pid}", rng.randint(0, 10**6), f"text {i}"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "rev_id long, page_id long, lang string, ns int, title string, ts long, text string")
    df = df.selectExpr("rev_id", "page_id", "lang", "ns", "title", "timestamp_seconds(ts) as rev_ts", "text").repartition(12)
    best = {}
    for rid, pid, _, _, _, ts, _ in rows:
        if pid not in best or (ts, rid) > best[pid]:
            best[pid] = (ts, rid)
    got = {r.page_id: r.rev_id for r in current_revisions(df).collect()}
    assert got == {pid: rid for pid, (_, rid) in best.items()}


def test_whole_text_lemmas(spark, tables):
    maps = M.lexicon_maps(tables["lemma"], tables["tag"])
    want = {}
    for (lang, pid), (title, rid, text) in valid_current(tables).items():
        if lang in ("en", "de"):
            lemmas = [x[2] for x in M.lemma_tokens(lang, M.tokens(M.clean(text)), maps)]
            want[(lang, pid)] = M.java_trim(" ".join(lemmas))
        else:
            want[(lang, pid)] = ""
    got = {(r.lang, r.page_id): r.lem_text for r in jobs.lemmatize_clean_text(spark, tables["dir"]).collect()}
    assert got == want


def test_titles_and_links_of_all_pages(spark, tables):
    links = M.sitelink_index(tables["ents"])
    want = {}
    for (lang, pid), (title, rid, text) in M.current(tables["revs"]).items():
        nt = M.normalize(title)
        want[(lang, pid)] = (nt, links.get((lang, nt), ""))
    got = {(r.lang, r.page_id): (r.norm_title, r.entity_id) for r in jobs.link_by_sitelink(spark, tables["dir"]).collect()}
    assert got == want
    got_t = {(r.lang, r.page_id): r.norm_title for r in jobs.normalize_titles(spark, tables["dir"]).collect()}
    assert got_t == {k: v[0] for k, v in want.items()}


def test_per_revision_cleaning(spark, tables):
    from lede.functions.balanced import strip_balanced
    from lede.rules import NAMESPACE_LINK_PREFIXES

    texts = {rid: text for _, _, rid, _, _, text in tables["revs"] if text is not None}

    def links(t):
        for p in NAMESPACE_LINK_PREFIXES:
            t = strip_balanced(t, p, "[", "]")
        return t

    expected = {
        "strip_templates": lambda t: strip_balanced(t, "{{", "{", "}"),
        "strip_parentheticals": lambda t: strip_balanced(t, "(", "(", ")"),
        "strip_namespace_links": links,
        "strip_markup": M.markup,
        "clean_text": M.clean,
    }
    for name, fn in expected.items():
        got = {r.rev_id: r.text for r in getattr(jobs, name)(spark, tables["dir"]).collect()}
        assert got == {rid: fn(t) for rid, t in texts.items()}, name
