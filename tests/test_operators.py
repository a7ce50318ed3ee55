import json

from lede.operators import lemmas, markup, sentences
from lede.plans import sentence_table
from lede.sources.tables import read_entities


def test_sentence_filters(spark):
    df = spark.createDataFrame(
        [(1, ""), (2, "''' A ''' may refer to :"), (3, "''' B ''' is a town ."), (4, "Steht für x")], "page_id long, sentence string"
    )
    kept = sentences.drop_disambiguation(sentences.drop_empty_sentences(df))
    assert sorted(r.page_id for r in kept.collect()) == [3, 4]
    spaced = sentences.space_quotes(spark.createDataFrame([("'''abc'''xyz'''",)], "sentence string"))
    assert spaced.first().sentence == "''' abc ''' xyz '''"


def test_balanced_spans_operator(spark):
    df = spark.createDataFrame([("a{{b|{{c}}}}d",), ("x{{y",), (None,)], "t string")
    out = [r.t for r in markup.strip_balanced_spans(df, "t", "{{", "{", "}").collect()]
    assert out == ["ad", "x", None]


def test_annotation_flag(spark):
    df = spark.createDataFrame([("[[",), ("'''",), ("''",), ("word",)], "token string")
    assert [r.is_mark for r in lemmas.flag_annotation_tokens(df).collect()] == [True, True, False, False]


def test_entities_from_json(spark, scratch_dir):
    path = f"{scratch_dir}/entities.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps({"entity_id": "Q1", "type": "item", "labels": {"en": " A "}, "sitelinks": {"en": "A"}}) + "\n")
        f.write(json.dumps({"entity_id": "P2", "type": None, "labels": None, "sitelinks": {}}) + "\n")
    rows = {r.entity_id: r for r in read_entities(spark, path, "json").collect()}
    assert rows["Q1"].labels == {"en": " A "} and rows["P2"].sitelinks == {} and rows["P2"].labels is None


def test_sharded_write(spark, scratch_dir):
    recs = spark.createDataFrame([("de", i, "T", [""], "s", "l") for i in range(40)], sentence_table.SENTENCE_TABLE)
    sentence_table.write_sentences(recs, f"{scratch_dir}/s", shards=4)
    assert spark.read.parquet(f"{scratch_dir}/s").rdd.getNumPartitions() >= 1
    assert spark.read.parquet(f"{scratch_dir}/s").count() == 40


def test_clean_column(spark):
    df = spark.createDataFrame([("{{t}}A (b) [[File:x|y]]<!-- c -->z",), (None,)], "text string")
    assert [r.text for r in markup.clean_column(df).collect()] == ["A  z", None]


def test_require_consistent_stops_on_conflicts(spark):
    import pytest

    lemma = spark.createDataFrame([("en", "are", None, "be"), ("en", "are", None, "are")], "lang string, form string, tag string, lemma string")
    tags = spark.createDataFrame([("das", None, "ART")], "form string, prev_form string, tag string")
    with pytest.raises(lemmas.LexiconConflict):
        lemmas.require_consistent(lemma, tags)
    lemmas.require_consistent(lemma.limit(0), tags)


def test_write_quarantine_keeps_raw_xml(spark, scratch_dir):
    from lede.sources import wiki_dump

    # made-up chunks: one readable page and one cut off
    rows = [
        (1, "dewiki-x.xml", "  <page>\n    <title>A</title>\n    <ns>0</ns>\n    <id>1</id>\n    <revision><id>2</id><text>t</text></revision>\n  </page>\n"),
        (2, "dewiki-x.xml", "  <page>\n    <title>B</title>\n    <ns>0</ns>\n    <id>3</id>\n    <revision><id>4</id><text>cut"),
    ]
    chunks = spark.createDataFrame(rows, "chunk_id long, dump_file string, xml string")
    wiki_dump.write_quarantine(chunks, f"{scratch_dir}/q")
    out = spark.read.parquet(f"{scratch_dir}/q").collect()
    assert [(r.chunk_id, r.xml) for r in out] == [(2, rows[1][2])] and out[0].reason


def test_entities_missing_column_fails(spark, scratch_dir):
    import pytest

    from lede.sources.tables import SchemaMismatch

    path = f"{scratch_dir}/kb.parquet"
    spark.createDataFrame([("Q1", "item")], "entity_id string, type string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_entities(spark, path)


def test_failed_input_leaves_the_old_table(spark, scratch_dir):
    import pytest
    from pyspark.sql import functions as F

    path = f"{scratch_dir}/table"
    old = spark.createDataFrame([("de", 1, "T", [""], "s", "l")], sentence_table.SENTENCE_TABLE)
    old.write.parquet(path)
    broken = old.withColumn("sentence", F.when(F.col("page_id") > 0, F.raise_error(F.lit("input failed"))).cast("string"))
    with pytest.raises(Exception):
        sentence_table.write_sentence_table(broken, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [tuple(r) for r in old.collect()]


def test_templates_leave_every_text_of_a_large_batch(spark):
    """Each text keeps its own row, over many more texts than the cleaner holds at a time."""
    text = "case when id % 7 = 0 then null else concat('a', id, '{{b|{{', id, '}}}}d') end as text"
    revisions = spark.range(0, 1000, 1, 1).selectExpr("id as rev_id", text)  # made up
    found = {r.rev_id: r.text for r in markup.strip_templates(revisions.unionByName(revisions)).collect()}
    assert found == {i: f"a{i}d" for i in range(1000) if i % 7}
