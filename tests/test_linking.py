import pytest

from lede.operators import linking

ENTITY_SCHEMA = "entity_id string, type string, labels map<string,string>, sitelinks map<string,string>, modified timestamp_ntz"


def entities(spark):
    rows = [
        ("Q7259", "item", {"en": "Ada Lovelace"}, {"en": "Ada_Lovelace"}, None),
        ("Q5017979", "item", {"en": "Cajeput tree"}, {"en": "Cajeput_tree"}, None),
        ("Q1724", "item", {"de": "Saarbrücken"}, {"de": "Saarbrücken"}, None),
        ("Q1073", "item", {"en": "brain"}, {"en": "Brain"}, None),
        ("Q6728007", "item", {"en": "Madison High School"}, {"en": "Madison_High_School_(Nebraska)"}, None),
        # a property with a sitelink never matches
        ("P31", "property", {"en": "Ada Lovelace"}, {"en": "Brain"}, None),
        # a second item claiming a sitelink: the smaller id wins
        ("Q99999", "item", {"en": "Ada Lovelace Day"}, {"en": "Ada_Lovelace"}, None),
        ("Q5", "item", None, None, None),
    ]
    return spark.createDataFrame(rows, ENTITY_SCHEMA)


def test_link_by_sitelink(spark):
    pages = spark.createDataFrame(
        [
            ("en", 1, "Ada_Lovelace"),
            ("en", 2, "Brain"),
            ("en", 3, "Madison_High_School_(Nebraska)"),
            ("de", 4, "Saarbrücken"),
            ("en", 5, "brain"),
            ("en", 6, None),
            ("de", 7, "Brain"),
        ],
        "lang string, page_id long, title string",
    )
    out = {r.page_id: r.entity_id for r in linking.link_titles(pages, entities(spark)).collect()}
    assert out == {1: "Q7259", 2: "Q1073", 3: "Q6728007", 4: "Q1724", 5: "", 6: "", 7: ""}


def test_sitelink_tables(spark):
    ents = entities(spark)
    uniq = {(r.lang, r.sitelink): (r.entity_id, r.n_items) for r in linking.unique_sitelinks(ents).collect()}
    assert uniq[("en", "Ada_Lovelace")] == ("Q7259", 2)
    assert ("en", "Brain") in uniq and uniq[("en", "Brain")] == ("Q1073", 1)
    amb = [(r.lang, r.sitelink, r.entity_ids) for r in linking.ambiguous_sitelinks(ents).collect()]
    assert amb == [("en", "Ada_Lovelace", ["Q7259", "Q99999"])]


def test_candidates_by_label(spark):
    mentions = spark.createDataFrame(
        [
            (1, "en", "Ada Lovelace", None),
            (2, "en", "Cajeput tree", None),
            (3, "de", "Saarbrücken", None),
            (4, "en", "lovelace ada", None),
            (5, "en", "  ADA   lovelace!", None),
            (6, "en", "", None),
            (7, "en", None, None),
            (8, "en", "Lovelace", None),
        ],
        "mention_id long, lang string, mention string, page_id long",
    )
    ents = entities(spark)
    got = sorted((r.mention_id, r.entity_id) for r in linking.candidates_by_label(mentions, ents).collect())
    assert got == [
        (1, "Q7259"), (1, "Q99999"), (2, "Q5017979"), (3, "Q1724"),
        (5, "Q7259"), (5, "Q99999"), (8, "Q7259"), (8, "Q99999"),
    ]
    lists = {r.mention_id: r.candidate_ids for r in linking.collect_candidates(mentions, ents).collect()}
    assert lists[1] == ["Q7259", "Q99999"]  # the shorter label ranks first
    assert lists[4] == [] and lists[6] == [] and lists[7] == []
    top = sorted((r.mention_id, r.entity_id, r.rank) for r in linking.top_candidates(mentions, ents, k=1).collect())
    assert top == [(1, "Q7259", 1), (2, "Q5017979", 1), (3, "Q1724", 1), (5, "Q7259", 1), (8, "Q7259", 1)]


def brute_phrase(qwords, dwords):
    n = len(qwords)
    return any(dwords[i : i + n] == qwords for i in range(len(dwords) - n + 1))


def test_phrase_matches_brute_force(spark):
    docs = [("en", i, d.split()) for i, d in enumerate(["a b c a b", "b a", "c c c", "a", "b c", "x y z a b c"])]
    queries = [("en", " ".join(q), q) for q in (["a", "b"], ["c"], ["b", "a"], ["a", "b", "c"], ["q"], ["c", "a", "b"])]
    dq = spark.createDataFrame(queries, "lang string, phrase string, qwords array<string>")
    dd = spark.createDataFrame(docs, "lang string, doc_id long, dwords array<string>")
    got = sorted((r.phrase, r.doc_id) for r in linking.phrase_matches(dq, dd).collect())
    want = sorted((p, i) for _, p, q in queries for _, i, d in docs if brute_phrase(q, d))
    assert got == want


def test_common_words_are_paired(spark):
    """Labels that share a word with a phrase are not looked at unless they have its rarest pair."""
    rows = [(f"Q{i}", "item", {"en": f"the {i} of the"}, None, None) for i in range(3_000)]
    rows += [("R1", "item", {"en": "of the sea"}, None, None), ("R2", "item", {"en": "The Sea of the sea"}, None, None)]
    catalogue = spark.createDataFrame(rows, ENTITY_SCHEMA)
    names = ["of the sea", "the the", "Sea", "sea of", "the 7"]
    mentions = spark.createDataFrame([(i, "en", name) for i, name in enumerate(names)], "mention_id long, lang string, mention string")
    found = linking.candidates_by_label(mentions, catalogue)
    assert sorted(map(tuple, found.collect())) == [(0, "R1"), (0, "R2"), (2, "R1"), (2, "R2"), (3, "R2"), (4, "Q7")]


@pytest.mark.parametrize("k", [1, 7, 5_000])
def test_first_rows_of_a_large_group(spark, k):
    rows = spark.range(0, 9_000, 1, 9).selectExpr("if(id % 10 < 8, 'hot', concat('g', id % 70)) as g", "id * 7919 % 1000 as n", "id")
    found = {}
    for row in linking.first_of_each(rows, ["g"], ["n", "id"], k).collect():
        found.setdefault(row.g, []).append((row["rank"], row.n, row.id))
    groups = {}
    for row in rows.collect():
        groups.setdefault(row.g, []).append((row.n, row.id))
    assert {g: sorted(found[g]) for g in found} == {g: [(i, *row) for i, row in enumerate(sorted(groups[g])[:k], 1)] for g in groups}


def test_no_cross_joins_in_the_label_lookup(spark):
    mentions = spark.createDataFrame([(1, "en", "a b c")], "mention_id long, lang string, mention string")
    plan = linking.top_candidates(mentions, entities(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
