import pytest
from pyspark.sql import functions as F

from lede.operators import lemmas
from lede.operators.lemmas import LexiconConflict, Lexicons, lemmatize_column, lexicon_conflicts, sentence_token_lemmas

LEMMA_SCHEMA = "lang string, form string, tag string, lemma string"
TAG_SCHEMA = "form string, prev_form string, tag string"


def lexicons(spark):
    # A small lexicon seeded with the forms the examples need; it proves the
    # lookups and their order, not the coverage of a real lexicon.
    lemma_rows = [
        ("en", "amines", None, "amine"),
        ("en", "are", None, "be"),
        ("en", "compounds", None, "compound"),
        ("en", "was", None, "be"),
        ("en", "is", None, "be"),
        ("en", "names", None, "name"),
        ("en", "referred", None, "refer"),
        ("en", "(", None, "-lrb-"),
        ("en", "are", None, "be"),
        ("de", "kam", "VVFIN", "kommen"),
        ("de", "zur", "APPRART", "zu"),
        ("de", "Toten", "NN", "Tote"),
        ("de", "das", "ART", "der"),
        ("de", "das", "PDS", "das"),
        ("de", "bzw.", None, "--"),
        ("de", "eine", None, "ein"),
    ]
    tag_rows = [
        ("kam", None, "VVFIN"),
        ("zur", None, "APPRART"),
        ("Toten", None, "NN"),
        ("das", None, "PDS"),
        ("das", "kam", "ART"),
        ("das", "kam", "ART"),
    ]
    return (
        spark.createDataFrame(lemma_rows, LEMMA_SCHEMA),
        spark.createDataFrame(tag_rows, TAG_SCHEMA),
    )


def test_english_lemmas(spark):
    lemma, tag = lexicons(spark)
    lex = Lexicons(lemma, tag)
    rows = spark.createDataFrame(
        [("en", 1, "Amines are [[ organic compounds ]] . Names St. '''x''' ( y")], "lang string, page_id long, sentence string"
    )
    out = lemmatize_column(rows, "sentence", ["lang", "page_id"], lex).first().lem_sentence
    assert out == "amine be [[ organic compound ]] . name st. ''' x ''' ( y"


def test_german_tags_and_lemmas(spark):
    lemma, tag = lexicons(spark)
    lex = Lexicons(lemma, tag)
    rows = spark.createDataFrame(
        [("de", 1, "Es kam das Buch zur Stadt , bzw. das Haus ."), ("fr", 2, "Le chat .")],
        "lang string, page_id long, sentence string",
    )
    toks = {(r.page_id, r.pos): r for r in sentence_token_lemmas(rows, lex).collect()}
    assert toks[(1, 1)].tag == "VVFIN" and toks[(1, 1)].lemma == "kommen"
    assert toks[(1, 2)].tag == "ART" and toks[(1, 2)].lemma == "der"  # context "kam"
    assert toks[(1, 8)].tag == "PDS" and toks[(1, 8)].lemma == "das"  # default tag
    assert toks[(1, 7)].lemma == "bzw."  # "--" keeps the token
    assert toks[(1, 0)].lemma == "es"  # unknown: lower-cased
    out = {r.page_id: r.lem_sentence for r in lemmatize_column(rows, "sentence", ["lang", "page_id"], lex).collect()}
    assert out[1] == "es kommen der buch zu stadt , bzw. das haus ."
    assert out[2] == ""


def test_empty_sentence_keeps_its_row(spark):
    lemma, tag = lexicons(spark)
    rows = spark.createDataFrame([("en", 1, ""), ("de", 2, "   ")], "lang string, page_id long, sentence string")
    out = lemmatize_column(rows, "sentence", ["lang", "page_id"], Lexicons(lemma, tag)).collect()
    assert sorted((r.page_id, r.lem_sentence) for r in out) == [(1, ""), (2, "")]


def test_lexicon_conflicts_stop_the_job(spark):
    lemma, tag = lexicons(spark)
    assert lexicon_conflicts(lemma, tag).count() == 0
    bad = lemma.unionByName(spark.createDataFrame([("en", "are", None, "are")], LEMMA_SCHEMA))
    rows = lexicon_conflicts(bad, tag).collect()
    assert [(r.lexicon, r.lang, r.form, r.context, r.n_answers) for r in rows] == [("lemma_lexicon", "en", "are", None, 2)]
    with pytest.raises(LexiconConflict):
        Lexicons(bad, tag)


def test_lemmas_do_not_depend_on_partitioning(spark):
    lemma, tag = lexicons(spark)
    lex = Lexicons(lemma, tag)
    rows = spark.createDataFrame(
        [("en", i, "Names are compounds .") for i in range(50)], "lang string, page_id long, sentence string"
    )
    a = lemmatize_column(rows.repartition(7), "sentence", ["lang", "page_id"], lex)
    b = lemmatize_column(rows.coalesce(1), "sentence", ["lang", "page_id"], lex)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select(F.countDistinct("lem_sentence")).first()[0] == 1


def test_joined_neighbours_group_to_the_same_texts(spark):
    """Rows out of order, without tokens, with null keys or of interleaved texts included."""
    rows = [("en", 1, pos, f"w{pos}") for pos in range(50)]
    rows += [("en", 2, None, None), (None, 3, 0, "x"), (None, 3, 1, "y"), ("de", None, 0, "n"), ("de", None, 1, "")]
    rows += [("de", 4, 2, "c"), ("de", 4, 0, "a"), ("de", 4, 1, "b"), ("de", 5, 0, "a"), ("de", 6, 1, "q"), ("de", 5, 1, "b"), ("de", 6, 0, "p")]
    tokens = spark.createDataFrame(rows, "lang string, page_id long, pos int, lemma string").coalesce(1)
    joined = lemmas.join_neighbours(tokens, ["lang", "page_id"])
    assert joined.where("page_id = 1").count() == 1

    def texts(df):
        return {(row.lang, row.page_id): row.lem_sentence for row in lemmas.regroup_lemmas(df, ["lang", "page_id"]).collect()}

    assert texts(joined) == texts(tokens)
    assert texts(joined)["de", 4] == "a b c" and texts(joined)["en", 2] == ""
    assert joined.where("false").count() == 0 and lemmas.join_neighbours(tokens.where("page_id < 0"), ["lang", "page_id"]).count() == 0
