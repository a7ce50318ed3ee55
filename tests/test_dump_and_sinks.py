import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from lede.plans import sentence_table
from lede.schemas import STORED_SENTENCES
from lede.sources import wiki_dump

# Made-up export chunks for the test: a header, pages with every kind of
# text element, a cut-off page, a damaged id and the closing tag.
HEADER = '<mediawiki xmlns="http://export.invalid/xml/export-0.11/">\n  <siteinfo><sitename>T</sitename></siteinfo>\n'


def page(pid, title, revisions, redirect=None):
    red = f'    <redirect title="{redirect}" />\n' if redirect else ""
    return f"  <page>\n    <title>{title}</title>\n    <ns>0</ns>\n    <id>{pid}</id>\n{red}{revisions}  </page>\n"


def rev(rid, ts, text_xml):
    return (
        f"    <revision>\n      <id>{rid}</id>\n      <timestamp>{ts}</timestamp>\n"
        f"      <contributor><username>u</username><id>7</id></contributor>\n{text_xml}    </revision>\n"
    )


def chunks(spark):
    rows = [
        (1, "dewiki-x.xml", HEADER),
        (2, "dewiki-x.xml", page(10, "A &amp; B", rev(100, "2020-01-02T03:04:05Z", '      <text xml:space="preserve"> #REDIRECT [[X]]\r\n&lt;b&gt; &quot;q&quot;</text>\n'))),
        (3, "dewiki-x.xml", page(11, "Empty", rev(101, "2020-01-02T03:04:05Z", '      <text bytes="0" xml:space="preserve" />\n'))),
        (4, "dewiki-x.xml", page(12, "Deleted", rev(102, "2020-01-02T03:04:05Z", '      <text deleted="deleted" />\n'))),
        (5, "dewiki-x.xml", page(13, "Absent", rev(103, "2020-01-02T03:04:05Z", ""))),
        (6, "dewiki-x.xml", page(14, "Two", rev(104, "2019-01-01T00:00:00Z", "      <text>old</text>\n") + rev(105, "2021-01-01T00:00:00Z", "      <text>new</text>\n"), redirect="Z")),
        (7, "dewiki-x.xml", page(15, "Cut", rev(106, "2020-01-01T00:00:00Z", "      <text>never clo"))[:120]),
        (8, "dewiki-x.xml", page("16x", "Bad id", rev(107, "2020-01-01T00:00:00Z", "      <text>t</text>\n"))),
        (9, "enwiki-y.xml", page(17, "En", rev(108, "2020-01-01T00:00:00Z", "      <text>e</text>\n"))),
        (11, "enwiki-y.xml", page("99999999999999999999999", "Huge id", rev(109, "2020-01-01T00:00:00Z", "      <text>h</text>\n"))),
        (10, "dewiki-x.xml", "</mediawiki>\n"),
    ]
    return spark.createDataFrame(rows, "chunk_id long, dump_file string, xml string")


def test_read_wiki_dump(spark):
    got = {r.chunk_id: r for r in wiki_dump.read_wiki_dump(chunks(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 9]
    assert got[2].title == "A & B" and got[2].page_id == 10 and got[2].lang == "de"
    assert got[2].text == ' #REDIRECT [[X]]\r\n<b> "q"'
    assert got[2].rev_ts == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got[3].text == ""
    assert got[4].text is None and got[5].text is None
    assert got[6].text == "new" and got[6].rev_id == 105 and got[6].redirect_title == "Z"
    assert got[9].lang == "en"


def test_quarantine_holds_every_unreadable_page(spark):
    bad = {r.chunk_id: r.reason for r in wiki_dump.dump_quarantine(chunks(spark)).collect()}
    assert sorted(bad) == [7, 8, 11]
    good = {r.chunk_id for r in wiki_dump.read_wiki_dump(chunks(spark)).collect()}
    pages = {r.chunk_id for r in chunks(spark).filter(F.col("xml").contains("<page>")).collect()}
    assert good | set(bad) == pages and not good & set(bad)


def test_odd_chunks(spark):
    # made-up chunks: a text of white space, content after the page, a page without a title
    blank = page(20, "Blank", rev(1, "2020-01-01T00:00:00Z", "      <text> \n </text>\n"))
    rows = [(1, "dewiki-x.xml", blank), (2, "dewiki-x.xml", blank + "garbage </x>"), (3, "dewiki-x.xml", blank.replace("<title>Blank</title>", ""))]
    parsed = wiki_dump.parse_dump_chunks(spark.createDataFrame(rows, "chunk_id long, dump_file string, xml string"))
    got = {r.chunk_id: (r.title, r.text) for r in wiki_dump.readable_pages(parsed).collect()}
    assert got == {1: ("Blank", " \n "), 3: (None, " \n ")}
    assert [(r.chunk_id, r.xml) for r in wiki_dump.unreadable_chunks(parsed).collect()] == [(2, rows[1][2])]


def records(spark, rows):
    return spark.createDataFrame(
        rows, "lang string, page_id long, rev_id long, title string, subject_id array<string>, sentence string, lem_sentence string"
    )


def stored(spark, rows):
    return spark.createDataFrame(rows, STORED_SENTENCES)


T0 = dt.datetime(2025, 1, 1)


def test_upsert_rules(spark):
    old = stored(spark, [
        (1, "de", 10, "A", [""], "a", "a", T0),
        (1, "de", 10, "A", [""], "a", "a", T0),  # repeated row
        (2, "de", 30, "B", [""], "b", "b", T0),  # newer than the run
        (3, "de", 10, "C", [""], "c", "c", T0),  # page no longer qualifies
        (4, "de", 10, "D", [""], "d", "d", T0),  # page not in this run
    ])
    new = records(spark, [
        ("de", 1, 11, "A", ["Q1"], "a2", "a2"),
        ("de", 2, 20, "B", [""], "b2", "b2"),
        ("de", 5, 50, "E", [""], "e", "e"),
    ])
    seen = spark.createDataFrame([("de", i) for i in (1, 2, 3, 5)], "lang string, page_id long")
    out = {r.page_id: r for r in sentence_table.upsert_sentences(old, new, seen).collect()}
    assert sorted(out) == [1, 2, 4, 5]
    assert out[1].sentence == "a2" and out[1].indexed_ts != T0
    assert out[2].sentence == "b" and out[4].indexed_ts == T0
    again = sentence_table.upsert_sentences(
        spark.createDataFrame(list(out.values()), STORED_SENTENCES), new, seen
    ).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_append_recreate_and_resume(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    stored(spark, [(1, "de", 10, "A", [""], "a", "a", T0)]).write.parquet(path)
    sentence_table.append_sentences(records(spark, [("de", 1, 11, "A", [""], "a", "a")]), path)
    assert spark.read.parquet(path).count() == 2
    empty = sentence_table.recreate_sentence_table(spark, path)
    assert empty.count() == 0 and empty.columns == ["lang", "page_id", "title", "subject_id", "sentence", "lem_sentence"]
    assert sentence_table.recreate_sentence_table(spark, f"{scratch_dir}/absent").count() == 0

    root = f"{scratch_dir}/runs"
    recs = records(spark, [("de", i, i, "T", [""], "s", "l") for i in range(20)])
    sentence_table.resume_sentence_run(spark, recs, root, "r1")
    sentence_table.resume_sentence_run(spark, recs, root, "r1")
    assert sentence_table.read_published_run(spark, root, "r1").count() == 20


def files(folder):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{folder}/lang=*/bucket=*/*.parquet")}


def page_table(spark, folder, rows):
    table = sentence_table.sentence_pages(spark, folder, buckets=8)
    frame = stored(spark, rows)
    table.replace(table.parts_of(frame), frame)
    return table


def test_upsert_writes_only_changed_parts(spark, scratch_dir):
    rows = [(i, "de", 10, f"A{i}", [""], "a", "a", T0) for i in range(40)]
    table = page_table(spark, f"{scratch_dir}/table", rows)
    before = files(table.path)
    new = records(spark, [("de", 1, 11, "A1", ["Q1"], "a2", "a2"), ("de", 2, 10, "A2", [""], "a", "a"), ("fr", 9, 1, "F", [""], "f", "")])
    seen = spark.createDataFrame([("de", 1), ("de", 2), ("de", 3), ("fr", 9)], "lang string, page_id long")
    assert 2 <= sentence_table.upsert_table(table, new, seen) <= 3
    first = sorted(map(tuple, table.read().collect()))
    expected = {(i, "a2" if i == 1 else "a") for i in range(40) if i != 3} | {(9, "f")}
    assert {(row[0], row[5]) for row in first} == expected and len(first) == 40
    after = files(table.path)
    assert sum(before[name] == after.get(name) for name in before) >= len(before) - 2
    assert sentence_table.upsert_table(table, new, seen) == 0 and files(table.path) == after
    # a part that loses its last page
    gone = spark.createDataFrame([("fr", 9)], "lang string, page_id long")
    assert sentence_table.upsert_table(table, new.where("false"), gone) == 1
    assert table.read().where("lang = 'fr'").count() == 0


def test_relink_after_a_new_catalogue(spark, scratch_dir):
    rows = [(i, "de", 10, f"A{i}", ["Q1" if i == 5 else ""], "a", "a", T0) for i in range(40)]
    rows += [rows[7], rows[7], (50, "en", 1, "A7", ["Q9"], "b", "b", T0)]
    table = page_table(spark, f"{scratch_dir}/table", rows)
    entity_rows = [("Q3", "item", None, {"de": "A7"}), ("Q20", "item", None, {"de": "A7", "en": "a7"}), ("P1", "property", None, {"de": "A8"}), ("Q2", "item", None, None)]
    entities = spark.createDataFrame(entity_rows, "entity_id string, type string, labels map<string,string>, sitelinks map<string,string>")
    before = files(table.path)
    assert 2 <= sentence_table.relink_table(table, entities) <= 3
    found = table.read().collect()
    changed = {(row.page_id, row.lang, *row.subject_id) for row in found if row.indexed_ts != T0}
    assert len(found) == len(rows) and changed == {(5, "de", ""), (7, "de", "Q20"), (50, "en", "")}
    after = files(table.path)
    assert sum(before[name] == after.get(name) for name in before) >= len(before) - 3
    assert sentence_table.relink_table(table, entities) == 0 and files(table.path) == after


def test_a_stopped_replacement_is_finished(spark, scratch_dir):
    """The rows were stored, but the run ended before they replaced the old ones."""
    table = page_table(spark, f"{scratch_dir}/table", [(1, "de", 10, "A", [""], "a", "a", T0)])
    changed = table.bucketed(stored(spark, [(1, "de", 11, "A", [""], "b", "b", T0)]))
    changed.write.mode("overwrite").parquet(f"{table.path}/_next")
    assert [row.sentence for row in table.read().collect()] == ["a"]
    table.finish()
    assert [row.sentence for row in table.read().collect()] == ["b"]


def test_search_index_table(spark, scratch_dir):
    from lede.operators.search import build_search_index, write_search_index

    recs = records(spark, [("de", 1, 1, "T", ["Q1"], "Ein Haus", "ein haus"), ("en", 2, 2, "U", [""], "A b", "a b")])
    write_search_index(build_search_index(recs.drop("rev_id")), f"{scratch_dir}/idx")
    parts = sorted(os.listdir(f"{scratch_dir}/idx"))
    assert "lang=de" in parts and "lang=en" in parts
    assert sorted(os.listdir(f"{scratch_dir}/idx/lang=de")) == ["field=lem_sentence", "field=sentence", "field=subject_id"]
