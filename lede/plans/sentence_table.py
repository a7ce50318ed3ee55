"""Maintaining the stored sentence table: refresh, append, merge, diff, resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lede.schemas import SENTENCE_TABLE, STORED_SENTENCES
from lede.operators.linking import link_titles
from lede.sources.page_table import PageTable
from lede.sources.storage import is_committed

STORED_COLUMNS = [f.name for f in STORED_SENTENCES.fields]
CONTENT_COLUMNS = ["title", "subject_id", "sentence", "lem_sentence"]
KEY = ["lang", "page_id"]


def run_timestamp() -> dt.datetime:
    """The run time stamped on written rows (UTC wall time)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def recreate_sentence_table(spark: SparkSession, path: str) -> DataFrame:
    """Replace whatever is at ``path`` with an empty sentence table.

    Spark's overwrite mode drops the old files and writes an empty table with
    the fixed schema; running it twice gives the same empty table, and an
    absent target is simply created.
    """
    empty = spark.createDataFrame([], SENTENCE_TABLE)
    empty.write.mode("overwrite").parquet(path)
    return spark.read.schema(SENTENCE_TABLE).parquet(path)


def write_sentence_table(records: DataFrame, path: str) -> DataFrame:
    """Write the sentence table at ``path`` once all its inputs are read.

    The records are first materialized with checkpoint() into the session's
    checkpoint directory, so a failure while reading any input leaves the
    previous table untouched; only then is the target overwritten.
    """
    ready = records.select(*[f.name for f in SENTENCE_TABLE.fields]).checkpoint(eager=True)
    ready.write.mode("overwrite").parquet(path)
    return ready


def write_sentences(records: DataFrame, path: str, mode: str = "overwrite", shards: int | None = None) -> None:
    """Store sentence records at ``path`` with ``mode`` ("overwrite" or "append").

    With ``shards`` the records are hash-partitioned by page_id into that many
    files, one per shard, as a search index would split them.
    """
    out = records.repartition(shards, "page_id") if shards else records
    out.write.mode(mode).parquet(path)


def stamped(records: DataFrame, ts: dt.datetime) -> DataFrame:
    """Sentence records with rev_id in the stored column order, stamped ``ts``."""
    # From text, so neither the Python nor the session time zone shifts it.
    stamp = F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
    return records.withColumn("indexed_ts", stamp).select(*STORED_COLUMNS)


def append_sentences(records: DataFrame, path: str, ts: dt.datetime | None = None) -> None:
    """Append records (with rev_id) to the stored table without deduplication.

    Old files are never rewritten; a page already stored appears again.
    """
    stamped(records, ts or run_timestamp()).write.mode("append").parquet(path)


def collapse_stored(stored: DataFrame) -> DataFrame:
    """One stored row per (lang, page_id): greatest rev_id, then latest indexed_ts."""
    w = Window.partitionBy(*KEY).orderBy(F.col("rev_id").desc(), F.col("indexed_ts").desc())
    return stored.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merged_sentences(stored: DataFrame, records: DataFrame, current_keys: DataFrame, ts: dt.datetime) -> DataFrame:
    """The rows of upsert_sentences and those it removes, with ``change``: "kept", "written" or "removed"."""
    old = collapse_stored(stored).select(*[F.col(c).alias("o_" + c) if c not in KEY else F.col(c) for c in STORED_COLUMNS])
    new = stamped(records, ts).select(*[F.col(c).alias("n_" + c) if c not in KEY else F.col(c) for c in STORED_COLUMNS])
    seen = current_keys.select(*KEY).distinct().withColumn("_seen", F.lit(True))
    merged = old.join(new, KEY, "full").join(seen, KEY, "left")
    same = F.lit(True)
    for c in ["rev_id"] + CONTENT_COLUMNS:
        same = same & F.col("o_" + c).eqNullSafe(F.col("n_" + c))
    has_old = F.col("o_rev_id").isNotNull()
    has_new = F.col("n_rev_id").isNotNull()
    take_new = has_new & (~has_old | ((F.col("n_rev_id") >= F.col("o_rev_id")) & ~same))
    change = F.when(take_new, "written").when(~has_new & F.col("_seen").isNotNull(), "removed").otherwise("kept")
    rows = merged.withColumn("change", change).where(has_old | has_new)
    return rows.select(
        *[
            F.col(c) if c in KEY else F.when(F.col("change") == "written", F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c)
            for c in STORED_COLUMNS
        ],
        "change",
    )


def upsert_sentences(
    stored: DataFrame,
    records: DataFrame,
    current_keys: DataFrame,
    ts: dt.datetime | None = None,
) -> DataFrame:
    """Merge this run's records into the stored table, one row per page.

    ``records``: the run's sentence records with rev_id. ``current_keys``:
    (lang, page_id) of every page the run saw. A record replaces the stored
    row unless the stored rev_id is greater; a page the run saw without a
    record is removed; a page the run did not see keeps its stored row. A
    record equal to its stored row keeps the stored row and its time stamp,
    so a rerun with the same inputs changes nothing.
    """
    return merged_sentences(stored, records, current_keys, ts or run_timestamp()).where("change != 'removed'").drop("change")


def sentence_pages(spark: SparkSession, path: str, buckets: int = 64) -> PageTable:
    """The stored sentence table at ``path``, kept in partitions that runs can replace."""
    return PageTable(spark, path, STORED_SENTENCES, buckets)


def upsert_table(table: PageTable, records: DataFrame, current_keys: DataFrame, ts: dt.datetime | None = None) -> int:
    """Merge this run's records into the stored table (see upsert_sentences).

    Only partitions with a page that changes, or that is stored more than once,
    are written. Returns their number: 0 for a rerun with the same inputs.
    """
    table.finish()
    ts = ts or run_timestamp()
    stored = table.read()
    changed = merged_sentences(stored, records, current_keys, ts).where("change != 'kept'").select(*KEY)
    parts = table.parts_of(changed.unionByName(sentence_table_duplicates(stored).select(*KEY)))
    if parts:
        table.replace(parts, upsert_sentences(table.read(parts), table.within(parts, records), table.within(parts, current_keys), ts))
    return sum(map(len, parts.values()))


def relinked(stored: DataFrame, entities: DataFrame) -> DataFrame:
    """Stored rows with ``new_subject_id``: the item that their title has in ``entities``."""
    return link_titles(stored, entities, "title", "_item").withColumn("new_subject_id", F.array("_item")).drop("_item")


def relink_table(table: PageTable, entities: DataFrame, ts: dt.datetime | None = None) -> int:
    """Give every stored sentence the item that its title has in a new entity catalogue.

    Titles are compared as they are stored. Rows whose item changes get this
    run's time stamp, all others stay as they are, repeated rows included. A first
    pass reads only titles and items, and only partitions with a change are then
    read whole and written. Returns their number.
    """
    table.finish()
    moved = relinked(table.read().select(*KEY, "title", "subject_id"), entities)
    differs = ~F.col("subject_id").eqNullSafe(F.col("new_subject_id"))
    parts = table.parts_of(moved.where(differs))
    if parts:
        stamp = F.lit((ts or run_timestamp()).isoformat(sep=" ")).cast("timestamp_ntz")
        rows = relinked(table.read(parts), entities).withColumn("indexed_ts", F.when(differs, stamp).otherwise(F.col("indexed_ts")))
        table.replace(parts, rows.withColumn("subject_id", F.col("new_subject_id")))
    return sum(map(len, parts.values()))


def sentence_table_diff(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Pages added, removed or changed by this run against the stored table."""
    old = collapse_stored(stored).select(*KEY, *[F.col(c).alias("o_" + c) for c in CONTENT_COLUMNS], F.lit(True).alias("_o"))
    new = records.select(*KEY, *[F.col(c).alias("n_" + c) for c in CONTENT_COLUMNS], F.lit(True).alias("_n"))
    joined = old.join(new, KEY, "full")
    same = F.lit(True)
    for c in CONTENT_COLUMNS:
        same = same & F.col("o_" + c).eqNullSafe(F.col("n_" + c))
    change = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "removed")
        .when(~same, "changed")
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *KEY,
        "change",
        F.col("o_sentence").alias("old_sentence"),
        F.col("n_sentence").alias("new_sentence"),
    )


def sentence_table_duplicates(stored: DataFrame) -> DataFrame:
    """Pages stored more than once: row count and distinct-row count.

    Exact row copies are counted first (pre-aggregated per task), so a page
    with many copies never sends them all through one shuffle.
    """
    per_row = stored.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*KEY)
        .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_rows") > 1)
    )


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}"


def resume_sentence_run(spark: SparkSession, records: DataFrame, root: str, run_id: str) -> str:
    """Write run ``run_id`` of the sentence table under ``root``, resuming safely.

    A run directory is published by Spark's commit marker only when every
    task committed. If the run is already published, nothing is written;
    otherwise the run is written again with overwrite, which discards what a
    stopped attempt of this run left behind. Returns the run's path.
    """
    target = run_path(root, run_id)
    if not is_committed(spark, target):
        records.select(*[f.name for f in SENTENCE_TABLE.fields]).write.mode("overwrite").parquet(target)
    return target


def read_published_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The rows of a published run; fails when the run is not complete."""
    target = run_path(root, run_id)
    if not is_committed(spark, target):
        raise FileNotFoundError(f"run {run_id} under {root} is not published")
    return spark.read.schema(SENTENCE_TABLE).parquet(target)


# The duplicate report stated in SQL over the stored table (DuckDB dialect).
SENTENCE_TABLE_DUPLICATES_SQL = """
    SELECT lang, page_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct FROM (
        SELECT page_id, lang, rev_id, title, subject_id, sentence, lem_sentence, indexed_ts, count(*) AS copies
        FROM prior_sentences GROUP BY ALL)
    GROUP BY lang, page_id HAVING sum(copies) > 1
"""
