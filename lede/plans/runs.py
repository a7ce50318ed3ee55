"""Whole runs: read the inputs, write the outputs, report what was done.

A run resolves every input first (declared schemas, lexicon check), writes
the sentence table only once its rows are materialized, sets aside what it
cannot use (rejected pages, unreadable export chunks) instead of dropping it
silently, and returns its counters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lede.operators.lemmas import Lexicons
from lede.operators.pages import current_revisions, page_counts, page_counts_of_revisions
from lede.operators.reuse import stored
from lede.operators.sentences import emitted_sentences, first_sentence_stage
from lede.plans.lead_sentences import records_of_sentences, sentence_records
from lede.plans.sentence_table import write_sentence_table
from lede.rules import DEFAULT_RULES, PageRules
from lede.sources import wiki_dump
from lede.sources.tables import read_declared, read_entities, read_table, table_path
from lede.schemas import DUMP_XML


class DuplicatePages(ValueError):
    """A page id occurs in two readable export chunks of one language."""


@dataclass
class RunReport:
    """Counters of one run: per language (valid_count, invalid_count)."""

    page_counts: dict[str, tuple[int, int]]
    sentences_written: int
    quarantined_chunks: int = 0
    notes: list[str] = field(default_factory=list)


def _counts(df: DataFrame) -> dict[str, tuple[int, int]]:
    return {r.lang: (r.valid_count, r.invalid_count) for r in df.collect()}


def run_sentence_table(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    rejected_path: str | None = None,
    rules: PageRules = DEFAULT_RULES,
) -> RunReport:
    """The main job over a table folder: write the sentence table at ``out_path``.

    Pages that yield no sentence are written with their reason to
    ``rejected_path`` when given. Returns the run's page counters.
    """
    revisions = read_table(spark, tables_dir, "page_revisions")
    entities = read_entities(spark, table_path(tables_dir, "kb_entities"))
    lexicons = Lexicons(read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "tag_lexicon"))
    counts = _counts(page_counts_of_revisions(revisions, rules))
    stage = first_sentence_stage(current_revisions(revisions), rules)
    if rejected_path:
        stage = stored(stage, "first-sentences")  # both tables come from one cleaning
        rejected = stage.filter(F.col("reason") != "ok").select("lang", "page_id", "rev_id", "reason")
        rejected.write.mode("overwrite").parquet(rejected_path)
    written = write_sentence_table(records_of_sentences(emitted_sentences(stage), entities, lexicons), out_path)
    return RunReport(counts, written.count())


def run_dump_to_sentence_table(
    spark: SparkSession,
    chunks_path: str,
    tables_dir: str,
    out_path: str,
    quarantine_path: str,
    rules: PageRules = DEFAULT_RULES,
) -> RunReport:
    """The whole run from stored export chunks to the sentence table (see run_dump)."""
    return run_dump(read_declared(spark, chunks_path, DUMP_XML), tables_dir, out_path, quarantine_path, rules)


def run_dump_files(
    spark: SparkSession,
    files_path: str,
    tables_dir: str,
    out_path: str,
    quarantine_path: str,
    lang: str = "",
    rules: PageRules = DEFAULT_RULES,
) -> RunReport:
    """The whole run from the export files of one wiki, or of all, to the sentence table (see run_dump)."""
    return run_dump(wiki_dump.read_dump_files(spark, files_path, lang), tables_dir, out_path, quarantine_path, rules)


def run_dump(
    chunks: DataFrame, tables_dir: str, out_path: str, quarantine_path: str, rules: PageRules = DEFAULT_RULES
) -> RunReport:
    """From raw export chunks to the sentence table.

    Every page chunk of every file is parsed once (the parsed pages are
    checkpointed); unreadable chunks go to ``quarantine_path`` with their raw
    xml and a reason; a page id found in two readable chunks of one language
    stops the run. Entities and lexicons come from ``tables_dir``.
    """
    spark = chunks.sparkSession
    entities = read_entities(spark, table_path(tables_dir, "kb_entities"))
    lexicons = Lexicons(read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "tag_lexicon"))
    parsed = wiki_dump.parse_dump_chunks(chunks).checkpoint()
    quarantine = wiki_dump.unreadable_chunks(parsed)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    pages = wiki_dump.readable_pages(parsed)
    repeated = pages.groupBy("lang", "page_id").count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        ids = ", ".join(f"{r.lang}:{r.page_id}" for r in repeated)
        raise DuplicatePages(f"page ids in more than one readable chunk: {ids}")
    counts = _counts(page_counts(pages, rules))
    # One row per page is verified above, so no ranking (and no shuffle of
    # the texts) is needed before cleaning.
    written = write_sentence_table(sentence_records(pages, entities, lexicons, rules), out_path)
    return RunReport(counts, written.count(), quarantine.count())
