import bz2

from lede.__main__ import run
from lede.sources import wiki_dump
from tests.test_dump_and_sinks import HEADER, chunks


def test_dump_files_read_like_chunks(spark, scratch_dir):
    made = chunks(spark).orderBy("chunk_id").collect()
    # a whole export file assembled from the made-up chunks, minus the cut-off one
    body = "".join(r.xml for r in made if r.chunk_id not in (1, 7, 9, 10, 11))
    text = HEADER + body + "</mediawiki>\n"
    with open(f"{scratch_dir}/dewiki-test.xml", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    with open(f"{scratch_dir}/dewiki-test2.xml.bz2", "wb") as f:
        f.write(bz2.compress(text.encode("utf-8")))
    want = sorted(
        (r.page_id, r.title, r.rev_id, r.text)
        for r in wiki_dump.read_wiki_dump(chunks(spark)).collect()
        if r.lang == "de"
    )
    for name in ("dewiki-test.xml", "dewiki-test2.xml.bz2"):
        read = wiki_dump.read_wiki_dump(wiki_dump.read_dump_files(spark, f"{scratch_dir}/{name}"))
        got = sorted((r.page_id, r.title, r.rev_id, r.text) for r in read.collect())
        assert got == want, name
        assert {r.lang for r in read.collect()} == {"de"}
    bad = wiki_dump.dump_quarantine(wiki_dump.read_dump_files(spark, f"{scratch_dir}/dewiki-test.xml"))
    assert bad.count() == 1  # the page with a damaged id


def test_dump_file_split_into_many_tasks(spark, data_dir, scratch_dir):
    from lede.sources.tables import read_table

    d = f"{data_dir}/sf0.01"
    de = read_table(spark, d, "dump_xml").filter("dump_file like 'dewiki%'").orderBy("chunk_id").collect()
    with open(f"{scratch_dir}/dewiki-big.xml.bz2", "wb") as f:
        f.write(bz2.compress("".join(r.xml for r in de).encode("utf-8")))
    with open(f"{scratch_dir}/dewiki-big.xml", "w", encoding="utf-8", newline="") as f:
        f.write("".join(r.xml for r in de))
    want = sorted(
        (r.page_id, r.rev_id, r.text)
        for r in wiki_dump.read_wiki_dump(read_table(spark, d, "dump_xml")).collect()
        if r.lang == "de"
    )
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        chunks_df = wiki_dump.read_dump_files(spark, f"{scratch_dir}/dewiki-big.xml")
        assert chunks_df.rdd.getNumPartitions() > 4
        got = sorted((r.page_id, r.rev_id, r.text) for r in wiki_dump.read_wiki_dump(chunks_df).collect())
        assert got == want
        got_bz2 = sorted(
            (r.page_id, r.rev_id, r.text)
            for r in wiki_dump.read_wiki_dump(wiki_dump.read_dump_files(spark, f"{scratch_dir}/dewiki-big.xml.bz2")).collect()
        )
        assert got_bz2 == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_dump_folder_of_two_languages(spark, scratch_dir):
    from tests.test_dump_and_sinks import page, rev

    # made-up export files of two wikis in one folder
    for name, pid in (("dewiki-a.xml", 1), ("enwiki-b.xml.bz2", 2)):
        body = HEADER + page(pid, f"T{pid}", rev(pid * 10, "2020-01-01T00:00:00Z", f"      <text>p{pid}.</text>\n")) + "</mediawiki>\n"
        data = body.encode("utf-8")
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(bz2.compress(data) if name.endswith(".bz2") else data)
    chunks = wiki_dump.read_dump_files(spark, scratch_dir)
    got = sorted((r.lang, r.page_id, r.text) for r in wiki_dump.read_wiki_dump(chunks).collect())
    assert got == [("de", 1, "p1."), ("en", 2, "p2.")]
    assert chunks.select("chunk_id").distinct().count() == chunks.count()


def test_pages_after_a_cut_off_page(spark, data_dir, scratch_dir):
    """Two compressed files of several blocks, run with one wiki's settings."""
    from tests.test_dump_and_sinks import page, rev

    # made-up articles, with page 7 cut off inside its text, page 9 after its last revision, and the last one by the file's end
    filler = " ".join(f"{i * i % 9973:x}" for i in range(40_000))
    texts = {i: f"Artikel {i} [[Vorlage:X|fort]]ist da. {filler}" for i in range(1, 20)}
    texts |= {4: "#WEITERLEITUNG [[A]]", 5: "#REDIRECT [[A]]"}
    pages = {i: page(i, "Hilfe:Y" if i == 6 else f"P{i}", rev(i, "2020-01-01T00:00:00Z", f"<text>{text}</text>")) for i, text in texts.items()}
    pages[7] = pages[7][:400]
    pages[9] = pages[9].replace("</page>", "")
    pages[19] = pages[19].replace("</page>", "")
    for name, ids in (("dewiki-1.xml.bz2", range(1, 12)), ("dewiki-2.xml.bz2", range(12, 20)), ("enwiki-1.xml.bz2", [1])):
        end = "" if 19 in ids else "</mediawiki>\n"
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(bz2.compress((HEADER + "".join(pages[i] for i in ids) + end).encode(), compresslevel=1))
    out = f"{scratch_dir}/out"
    settings = ["--lang", "de", "--redirect-prefix", "#WEITERLEITUNG", "--title-marker", "Hilfe:", "--link-prefix", "[[Vorlage:"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert wiki_dump.read_dump_files(spark, scratch_dir, "de").rdd.getNumPartitions() > 5
        folders = ["--files", scratch_dir, "--tables", f"{data_dir}/sf0.001", "--out", out, "--quarantine", f"{scratch_dir}-quarantine"]
        report = run(["dump", *folders, *settings])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {row.page_id: (row.lang, row.sentence) for row in spark.read.parquet(out).collect()}
    assert found == {i: ("de", f"Artikel {i} ist da .") for i in range(1, 20) if i not in (4, 5, 6, 7, 9, 19)}
    assert report.page_counts == {"de": (13, 1)} and report.quarantined_chunks == 3
    set_aside = spark.read.parquet(f"{scratch_dir}-quarantine").collect()
    assert sorted(row.xml.split("<id>")[1].split("<")[0] for row in set_aside) == ["19", "7", "9"]
    assert {row.dump_file for row in set_aside} == {"dewiki-1.xml.bz2", "dewiki-2.xml.bz2"} and all(row.reason for row in set_aside)
