"""How values changed over time, for any number of rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lede.operators.parallelism import spread
from lede.operators.reuse import stored
from lede.operators.sentences import final_sentence, first_sentence_stage
from lede.rules import DEFAULT_RULES, PageRules


def equal_spans(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Stretches of neighbouring rows of a key with an equal ``value``, in ``order``.

    ``keys, value, first, next, n_rows``: ``first`` and ``next`` are structs of the
    ``order`` columns of the stretch's first row and of the key's first row after
    it (null at the end). Null is a value like any other. ``order`` must tell
    the rows of a key apart.

    Rows are sorted by range, so a key with very many rows is spread over many
    tasks. Each task finds the stretches of its part. Only the first and the last
    stretch of a key in each part can go on in another one; those few are merged.
    """
    part = stored(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    in_part = Window.partitionBy("_part", *keys)
    before = F.lag(F.struct(value)).over(in_part.orderBy(*order))
    changes = F.coalesce(~before[value].eqNullSafe(F.col(value)) | before.isNull(), F.lit(True)).cast("int")
    pieces = (
        part.withColumn("_changes", changes)
        .withColumn("_piece", F.sum("_changes").over(in_part.orderBy(*order)))
        .groupBy("_part", *keys, "_piece")
        .agg(F.first(value).alias(value), F.min(F.struct(*order)).alias("first"), F.count("*").alias("n_rows"))
        .withColumn("next", F.lead("first").over(in_part.orderBy("_piece")))
    )
    pieces = stored(pieces, "pieces")
    at_edge = (F.col("_piece") == 1) | F.col("next").isNull()
    by_key = Window.partitionBy(*keys).orderBy("first")
    earlier = F.lag(F.struct("_part", value)).over(by_key)
    goes_on = earlier.isNotNull() & (earlier["_part"] != F.col("_part")) & earlier[value].eqNullSafe(F.col(value))
    merged = (
        pieces.where(at_edge)
        .withColumn("next", F.coalesce("next", F.lead("first").over(by_key)))
        .withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_span", F.sum("_starts").over(by_key))
        .groupBy(*keys, "_span")
        .agg(
            F.first(value).alias(value), F.max_by("next", "first").alias("next"), F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
        )
    )
    columns = [*keys, value, "first", "next", "n_rows"]
    return pieces.where(~at_edge).select(*columns).unionByName(merged.select(*columns))


def lead_sentence_history(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every wording of each page's lead sentence with the time in which it stood.

    ``lang, page_id, first_rev_id, sentence, valid_from, valid_to, n_revisions``.
    Revisions count in the order of their time, however they arrive, and repeated
    rows count once. Revisions without a sentence end a span. ``valid_to`` is null
    for the wording that still stands.
    """
    stage = first_sentence_stage(spread(revisions), rules, ("lang", "page_id", "rev_id", "rev_ts", "title"))
    sentences = stage.select("lang", "page_id", "rev_ts", "rev_id", F.when(F.col("reason") == "ok", final_sentence()).alias("sentence"))
    spans = equal_spans(sentences.dropDuplicates(["rev_id"]), ["lang", "page_id"], ["rev_ts", "rev_id"], "sentence")
    return spans.where("sentence is not null").select(
        "lang",
        "page_id",
        F.col("first.rev_id").alias("first_rev_id"),
        "sentence",
        F.col("first.rev_ts").alias("valid_from"),
        F.col("next.rev_ts").alias("valid_to"),
        F.col("n_rows").alias("n_revisions"),
    )
