"""Quality reports over the lead sentences and the title link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lede.functions.text import java_trim, normalize_title, subject_name
from lede.operators.linking import item_sitelinks, items, link_titles, unique_sitelinks
from lede.operators.reuse import materialize, stored


def link_rate_by_lang(linked: DataFrame) -> DataFrame:
    """Per language: sentences, linked sentences and their ratio."""
    return (
        linked.groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_sentences"),
            F.count_if(F.col("entity_id") != "").alias("n_linked"),
        )
        .withColumn("rate", F.col("n_linked") / F.col("n_sentences"))
    )


def subject_label_mismatch(linked: DataFrame, entities: DataFrame) -> DataFrame:
    """Linked sentences whose subject name differs from the item's label.

    Labels and names are compared lower-cased and trimmed; a missing label
    is always reported.
    """
    labels = items(entities).select("entity_id", F.explode("labels").alias("lang", "label"))
    rows = (
        linked.filter(F.col("entity_id") != "")
        .select("lang", "page_id", "entity_id", subject_name("sentence").alias("subject_name"))
        .join(labels, ["entity_id", "lang"], "left")
    )

    def fold(c):
        return java_trim(F.lower(c))

    return rows.filter(
        F.col("label").isNull() | (fold(F.col("label")) != fold(F.col("subject_name")))
    ).select("lang", "page_id", "entity_id", "subject_name", "label")


def title_collisions(valid: DataFrame) -> DataFrame:
    """Normalized titles held by two or more valid pages of one language.

    Titles are counted first (pre-aggregated per task); page id arrays are
    built only for the titles that collide, not for every title.
    """
    titled = materialize(valid.select("lang", "page_id", normalize_title("title").alias("norm_title")))
    shared = (
        titled.groupBy("lang", "norm_title")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("lang", "norm_title")
    )
    return (
        titled.join(shared, ["lang", "norm_title"], "left_semi")
        .groupBy("lang", "norm_title")
        .agg(F.array_sort(F.collect_list("page_id")).alias("page_ids"))
    )


def disambiguation_pages(stage: DataFrame, entities: DataFrame) -> DataFrame:
    """Valid pages whose first sentence is a disambiguation, with their item.

    ``stage``: pages with their reason (see first_sentence_stage).
    """
    hits = stage.filter(F.col("reason") == "disambiguation").select(
        "lang", "page_id", normalize_title("title").alias("norm_title")
    )
    return link_titles(hits, entities, "norm_title").select("lang", "page_id", "norm_title", "entity_id")


def sample_per_lang(rows: DataFrame, n: int = 500, seed: int | Column = 0, by: tuple[str, ...] = ("lang",)) -> DataFrame:
    """Exactly min(n, rows of the group) rows per group of ``by``, uniformly.

    Each row gets a pseudo-random key from a hash of (seed, lang, page_id),
    so the sample does not depend on partitioning or task retries. Keeping
    the n smallest keys is a group limit that Spark applies before the
    shuffle, so no task ever holds more than n rows per group and map task.
    ``seed`` may be a column, to draw many seeded samples in one job.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    key = F.xxhash64(seed_col, F.col("lang"), F.col("page_id"))
    w = Window.partitionBy(*by).orderBy(key, F.col("page_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def item_sentence_coverage(stage: DataFrame, entities: DataFrame) -> DataFrame:
    """Whether the sentence table has a sentence for each item's page title, and if not, why.

    ``entity_id, lang, sitelink, page_id, status``, one row for each sitelink of each
    item. ``stage`` has the current pages with their reason (see first_sentence_stage).
    The status is "linked"; "other_item" if another item with the same sitelink has
    the sentence; the reason why the page yields none; or "missing" without a page.
    """
    ok_id = F.when(F.col("reason") == "ok", F.col("page_id"))
    titles = stored(
        stage.groupBy("lang", normalize_title("title").alias("sitelink")).agg(
            F.min(ok_id).alias("ok_id"), F.min(F.struct("page_id", "reason")).alias("first")
        ),
        "titles",
    )
    owners = unique_sitelinks(entities).select("lang", "sitelink", F.col("entity_id").alias("owner"))
    found = item_sitelinks(entities).join(owners, ["lang", "sitelink"]).join(titles, ["lang", "sitelink"], "left")
    status = (
        F.when(F.col("first").isNull(), "missing")
        .when(F.col("ok_id").isNull(), F.col("first.reason"))
        .when(F.col("entity_id") == F.col("owner"), "linked")
        .otherwise("other_item")
    )
    return found.select("entity_id", "lang", "sitelink", F.coalesce("ok_id", "first.page_id").alias("page_id"), status.alias("status"))
