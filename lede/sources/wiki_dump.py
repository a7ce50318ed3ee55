"""Reading raw MediaWiki XML export chunks as typed page rows.

Each chunk row holds one <page> element (or a file header / closing tag).
Chunks are parsed in parallel with Spark's native from_xml and a declared
schema; a chunk that is cut off, malformed or has a non-numeric page id is
set aside in a quarantine instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fields of a <page> element the job reads. Ids are read as strings so a
# damaged id can be recognized instead of becoming null.
PAGE_XML_SCHEMA = (
    "title string, ns string, id string, redirect struct<_title: string>, "
    "revision array<struct<id: string, timestamp: string, "
    "text: struct<_VALUE: string, _deleted: string>>>, _corrupt_record string"
)

# Put at the end of every text before parsing and taken off after it, as the
# parser drops texts of white space only. A private-use character.
_TEXT_END = "\ue000"

# What an export file begins with, before its first page.
FILE_HEADER = r"\A[\s\x{FEFF}]*+<(\?xml|mediawiki)"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Keep the text exactly: no trimming of leading or trailing white space.
    "ignoreSurroundingSpaces": "false",
}


def _parsed(chunks: DataFrame) -> DataFrame:
    page_chunks = chunks.filter(F.col("xml").contains("<page>"))
    # An XML parser turns literal carriage returns into line feeds; writing
    # them as character references keeps every character of the text.
    xml = F.replace(F.col("xml"), F.lit("\r"), F.lit("&#13;"))
    xml = F.replace(xml, F.lit("</text>"), F.lit(f"{_TEXT_END}</text>"))
    # As a generator's output, a chunk is parsed once and not again in each filter.
    return page_chunks.select(
        "chunk_id",
        "dump_file",
        "xml",
        F.explode(F.array(F.from_xml(xml, PAGE_XML_SCHEMA, _PARSE_OPTIONS))).alias("p"),
    )


def _has_more_than_page(xml) -> F.Column:
    """True when anything but white space stands around the first page element."""
    trimmed = F.btrim(xml, F.lit(" \t\r\n"))
    return ~trimmed.startswith("<page>") | (F.instr(trimmed, "</page>") != F.length(trimmed) - len("</page>") + 1)


def _problem(p) -> F.Column:
    return (
        F.when(p.isNull() | p["_corrupt_record"].isNotNull(), "malformed or cut-off page element")
        .when(_has_more_than_page(F.col("xml")), "content around the page element")
        .when(p["id"].isNull(), "page without id")
        .when(~p["id"].rlike(r"^[0-9]+$"), "non-numeric page id")
        .when(p["id"].try_cast("long").isNull(), "page id out of range")
    )


def parse_dump_chunks(chunks: DataFrame) -> DataFrame:
    """Every page chunk with its parsed fields and a ``problem`` (null when readable).

    Unreadable chunks keep their raw xml in ``unread_xml``.
    """
    parsed = _parsed(chunks)
    p = F.col("p")
    last = F.element_at(p["revision"], -1)
    text = last["text"]
    value = text["_VALUE"]
    return parsed.select(
        "chunk_id",
        "dump_file",
        _problem(p).alias("problem"),
        F.substring("dump_file", 1, 2).alias("lang"),
        p["id"].alias("_id"),
        p["ns"].alias("_ns"),
        p["title"].alias("title"),
        p["redirect"]["_title"].alias("redirect_title"),
        last["id"].alias("_rev_id"),
        last["timestamp"].alias("_rev_ts"),
        # Empty element: "" ; deleted or absent element: null.
        F.when(text.isNull() | text["_deleted"].isNotNull(), F.lit(None))
        .otherwise(F.coalesce(F.left(value, F.length(value) - 1), F.lit("")))
        .alias("text"),
        F.when(_problem(p).isNotNull(), F.col("xml")).alias("unread_xml"),
    )


def read_wiki_dump(chunks: DataFrame) -> DataFrame:
    """One typed row per readable page chunk.

    Columns: chunk_id, lang, page_id, ns, title, redirect_title, rev_id,
    rev_ts (UTC wall time), text (last revision, entities decoded, untrimmed).
    """
    return readable_pages(parse_dump_chunks(chunks))


def page_columns() -> list[Column]:
    """The typed columns of a page, from already parsed chunks (see parse_dump_chunks)."""
    return [
        F.col("chunk_id"),
        F.col("lang"),
        F.col("_id").try_cast("long").alias("page_id"),
        F.col("_ns").try_cast("int").alias("ns"),
        F.col("title"),
        F.col("redirect_title"),
        F.col("_rev_id").try_cast("long").alias("rev_id"),
        F.to_timestamp_ntz(F.regexp_replace("_rev_ts", "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("rev_ts"),
        F.col("text"),
    ]


def readable_pages(parsed: DataFrame) -> DataFrame:
    """Typed page rows of already parsed chunks (see parse_dump_chunks)."""
    return parsed.filter(F.col("problem").isNull()).select(*page_columns())


def dump_quarantine(chunks: DataFrame, keep_xml: bool = False) -> DataFrame:
    """Page chunks that give no page row, with the reason (and optionally the xml)."""
    out = unreadable_chunks(parse_dump_chunks(chunks))
    return out if keep_xml else out.drop("xml")


def unreadable_chunks(parsed: DataFrame) -> DataFrame:
    """chunk_id, dump_file, reason and raw xml of the parsed chunks that give no page."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "chunk_id", "dump_file", F.col("problem").alias("reason"), F.col("unread_xml").alias("xml")
    )


def write_quarantine(chunks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the quarantined chunks with their raw xml for inspection."""
    dump_quarantine(chunks, keep_xml=True).write.mode(mode).parquet(path)


def read_dump_files(spark: SparkSession, path: str, lang: str = "") -> DataFrame:
    """Raw MediaWiki export files (plain or .bz2) as (chunk_id, dump_file, xml) chunks.

    Only files whose name starts with ``lang`` are read. They are read as text
    records that begin after each "<page>", so Spark splits even one huge file
    (bzip2 is a splittable codec) into parallel tasks. A page ends at its
    "</page>"; what follows is dropped, as is the file's header. A page that is
    cut off, by the next page or the end of the file, stays unclosed, so the parser
    sets it aside, and the next page is whole. chunk_id increases in file order
    within each file.
    """
    files = spark.read.option("lineSep", "<page>").option("pathGlobFilter", f"{lang}*").text(path)
    body = F.substring_index("value", "</page>", 1)
    closing = F.when(F.contains("value", F.lit("</page>")), "</page>").otherwise("")
    return files.where((F.col("value") != "") & ~F.rlike("value", F.lit(FILE_HEADER))).select(
        F.monotonically_increasing_id().alias("chunk_id"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.concat(F.lit("<page>"), body, closing).alias("xml"),
    )
