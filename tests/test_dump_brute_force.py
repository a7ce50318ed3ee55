"""The export reader compared with Python's XML parser on every sf0.1 chunk."""

import datetime as dt
import xml.etree.ElementTree as ET

import duckdb

from lede import jobs


def parse(xml: str):
    """(row or None) for one chunk by Python's parser; carriage returns kept."""
    try:
        page = ET.fromstring(xml.replace("\r", "&#13;"))
    except ET.ParseError:
        return "bad"
    pid = page.findtext("id")
    if pid is None or not pid.isdigit():
        return "bad"
    revs = page.findall("revision")
    last = revs[-1] if revs else None
    text_el = last.find("text") if last is not None else None
    if text_el is None or text_el.get("deleted") is not None:
        text = None
    else:
        text = text_el.text or ""
    red = page.find("redirect")
    ts = last.findtext("timestamp") if last is not None else None
    return (
        int(pid),
        page.findtext("title"),
        red.get("title") if red is not None else None,
        int(last.findtext("id")) if last is not None else None,
        dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ") if ts else None,
        text,
    )


def test_reader_matches_python_parser(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    chunks = duckdb.connect().execute(f"select chunk_id, xml from '{d}/dump_xml.parquet'").fetchall()
    want, bad = {}, set()
    for cid, xml in chunks:
        if "<page>" not in xml:
            continue
        r = parse(xml)
        if r == "bad":
            bad.add(cid)
        else:
            want[cid] = r
    got = {
        r.chunk_id: (r.page_id, r.title, r.redirect_title, r.rev_id, r.rev_ts, r.text)
        for r in jobs.read_wiki_dump(spark, d).collect()
    }
    assert got == want
    assert {r.chunk_id for r in jobs.dump_quarantine(spark, d).collect()} == bad
