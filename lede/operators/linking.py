"""Linking pages and names to knowledge-base items.

Every lookup the job would make one request at a time is a distributed join
here: the title link is a left equi-join on (lang, sitelink), the label
lookup a join on each phrase's rarest pair of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lede.functions.text import words
from lede.operators.reuse import stored

TOP_K = 10_000

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(spark, k: int) -> None:
    """Let Spark plan a top-``k`` window filter as a map-side group limit.

    Spark inserts the limit only for bounds up to this threshold (1,000 by
    default); below ``k`` a hot group would reach its ranking task whole.
    The threshold is only ever raised.
    """
    current = int(spark.conf.get(_GROUP_LIMIT_CONF, "1000"))
    if current < k:
        spark.conf.set(_GROUP_LIMIT_CONF, str(k))


def items(entities: DataFrame) -> DataFrame:
    """Entities whose type is exactly "item"."""
    return entities.filter(F.col("type") == "item")


def item_names(entities: DataFrame) -> DataFrame:
    """One row per (entity_id, field, lang): every label and sitelink of every item."""
    it = items(entities)
    labels = it.select(
        "entity_id", F.lit("label").alias("field"), F.explode("labels").alias("lang", "name")
    )
    sitelinks = it.select(
        "entity_id", F.lit("sitelink").alias("field"), F.explode("sitelinks").alias("lang", "name")
    )
    return labels.unionByName(sitelinks).filter(F.col("name").isNotNull())


def item_sitelinks(entities: DataFrame) -> DataFrame:
    """(lang, sitelink, entity_id) for every sitelink of every item."""
    return (
        items(entities)
        .select("entity_id", F.explode("sitelinks").alias("lang", "sitelink"))
        .filter(F.col("sitelink").isNotNull())
    )


def unique_sitelinks(entities: DataFrame) -> DataFrame:
    """At most one item per (lang, sitelink): the smallest id, and the claim count.

    Entity ids are unique and a map has one value per language, so each
    (lang, sitelink, entity_id) occurs once and count(*) counts distinct items.
    """
    return item_sitelinks(entities).groupBy("lang", "sitelink").agg(
        F.min("entity_id").alias("entity_id"), F.count(F.lit(1)).alias("n_items")
    )


def ambiguous_sitelinks(entities: DataFrame) -> DataFrame:
    """Sitelinks claimed by two or more items, with all their ids sorted.

    Claims are counted first (pre-aggregated per task), and id arrays are
    built only for the few sitelinks claimed twice or more, not for every
    sitelink of the catalogue.
    """
    links = item_sitelinks(entities)
    claimed = (
        links.groupBy("lang", "sitelink")
        .agg(F.count(F.lit(1)).alias("_claims"))
        .filter(F.col("_claims") > 1)
        .select("lang", "sitelink")
    )
    return (
        links.join(claimed, ["lang", "sitelink"], "left_semi")
        .groupBy("lang", "sitelink")
        .agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
    )


def link_titles(
    pages: DataFrame, entities: DataFrame, title: str = "title", out: str = "entity_id"
) -> DataFrame:
    """Add the item whose sitelink equals ``title`` in the page's language, "" if none.

    A left join on (lang, title) with the deduplicated sitelinks: it never adds
    or drops page rows. Spark picks broadcast or sort-merge from the sizes;
    nothing forces the catalogue into memory.
    """
    links = unique_sitelinks(entities).select(
        "lang", F.col("sitelink").alias("_link_title"), F.col("entity_id").alias("_link_id")
    )
    joined = pages.join(
        links,
        (pages["lang"] == links["lang"]) & (pages[title] == links["_link_title"]),
        "left",
    ).drop(links["lang"])
    return joined.withColumn(out, F.coalesce(F.col("_link_id"), F.lit(""))).drop(
        "_link_title", "_link_id"
    )


def near_titles(pages: DataFrame, entities: DataFrame, title: str = "title") -> DataFrame:
    """Add ``near_entity_id``: the smallest item whose sitelink equals ``title``
    once both are lower-cased with spaces as underscores; null if none."""

    def fold(c):
        return F.replace(F.lower(c), F.lit(" "), F.lit("_"))

    near = (
        item_sitelinks(entities)
        .groupBy("lang", fold(F.col("sitelink")).alias("_fold"))
        .agg(F.min("entity_id").alias("near_entity_id"))
    )
    keyed = pages.withColumn("_fold", fold(F.col(title)))
    return keyed.join(near, ["lang", "_fold"], "left").drop("_fold")


# ---------------------------------------------------------------------------
# Phrase matching: a query's word sequence inside a document's word sequence.


def phrase_terms(words_col: Column | str) -> Column:
    """What a phrase can be looked up by, with positions: its one word, or each pair of neighbours."""
    words_col = F.col(words_col) if isinstance(words_col, str) else words_col
    pairs = F.transform(
        F.slice(words_col, 1, F.size(words_col) - 1), lambda word, i: F.concat(word, F.lit(" "), F.get(words_col, i + 1))
    )
    return F.when(F.size(words_col) > 1, pairs).otherwise(words_col)


def phrase_matches(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents whose words contain each query's words contiguously, in order.

    ``queries``: (lang, phrase, qwords) with distinct (lang, phrase), where
    phrase is the words joined by spaces. ``docs``: (lang, doc_id, dwords).
    Returns distinct (lang, phrase, doc_id, n_doc_words).

    Documents are found by single words and by pairs of neighbouring words, of
    which only those that some query needs are kept. Each phrase is looked up by
    its one word or its rarest pair, so phrases with a common word don't meet
    every document that has it. For one or two words that is the answer; longer
    phrases are compared with the words around the pair.
    """
    terms = queries.select("lang", "phrase", "qwords", F.posexplode(phrase_terms("qwords")).alias("qpos", "term"))
    size = F.size("dwords")
    entries = F.concat("dwords", F.when(size > 1, phrase_terms("dwords")).otherwise(F.array().cast("array<string>")))
    postings = (
        docs.select("lang", "doc_id", size.alias("n_doc_words"), F.posexplode(entries).alias("place", "term"))
        .withColumn("dpos", F.col("place") % F.col("n_doc_words"))  # pairs follow the words
        .join(terms.select("lang", "term").distinct(), ["lang", "term"], "left_semi")
    )
    postings = stored(postings.drop("place"), "postings")
    found = postings.groupBy("lang", "term").agg(F.count("*").alias("n"))
    # A term that no document has doesn't come up here; its phrase is dropped below.
    rarest = (
        terms.join(found, ["lang", "term"], "left")
        .groupBy("lang", "phrase")
        .agg(F.min_by(F.struct("term", "qpos", "qwords"), F.struct(F.coalesce("n", F.lit(0)), "qpos")).alias("by"))
        .select("lang", "phrase", "by.*")
    )
    hits = rarest.join(postings, ["lang", "term"])
    result = ["lang", "phrase", "doc_id", "n_doc_words"]
    long = hits.where(F.size("qwords") > 2).join(docs.select("lang", "doc_id", "dwords"), ["lang", "doc_id"])
    start = F.col("dpos") - F.col("qpos")
    same = (start >= 0) & (F.slice("dwords", F.greatest(start, F.lit(0)) + 1, F.size("qwords")) == F.col("qwords"))
    return hits.where(F.size("qwords") <= 2).select(*result).unionByName(long.where(same).select(*result)).dropDuplicates(result[:3])


def phrase_key(qwords_col) -> F.Column:
    return F.array_join(qwords_col, " ")


def label_docs(entities: DataFrame) -> DataFrame:
    """(lang, doc_id = entity_id, dwords) for every item label with words."""
    return (
        items(entities)
        .select(F.col("entity_id").alias("doc_id"), F.explode("labels").alias("lang", "label"))
        .select("lang", "doc_id", words("label").alias("dwords"))
        .filter(F.size("dwords") > 0)
    )


def distinct_phrases(named: DataFrame, text: str) -> DataFrame:
    """(lang, phrase, qwords) for the distinct word sequences of ``text``."""
    return (
        named.select("lang", words(text).alias("qwords"))
        .filter(F.size("qwords") > 0)
        .select("lang", phrase_key(F.col("qwords")).alias("phrase"), "qwords")
        .dropDuplicates(["lang", "phrase"])
    )


def first_of_each(df: DataFrame, keys: list[str], order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank``.

    Ranking in two steps: first within buckets, each of which takes its rows from
    some of the tasks before it, then the best ``k`` of every bucket. Both steps
    cut in the tasks too, so even for a group that every task has rows of, no
    task receives more than ``k`` rows from each of about the square root of all tasks.
    """
    spark = df.sparkSession
    allow_group_limit(spark, k)
    buckets = max(1, round(int(spark.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    bucketed = df.withColumn("_bucket", F.spark_partition_id() % buckets)
    for partition in (["_bucket", *keys], keys):
        place = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
        bucketed = bucketed.withColumn("rank", place).where(F.col("rank") <= k)
    return bucketed.drop("_bucket")


def ranked_label_candidates(phrases: DataFrame, entities: DataFrame, k: int = TOP_K) -> DataFrame:
    """(lang, phrase, entity_id, rank) for the best ``k`` items per phrase.

    Fewer words in the matching label rank first, then entity_id ascending.
    """
    matches = phrase_matches(phrases, label_docs(entities))
    ranked = first_of_each(matches, ["lang", "phrase"], ["n_doc_words", "doc_id"], k)
    return ranked.select("lang", "phrase", F.col("doc_id").alias("entity_id"), "rank")


def _mention_phrases(mentions: DataFrame, text: str = "mention") -> DataFrame:
    return mentions.withColumn("_qwords", words(text)).filter(F.size("_qwords") > 0).withColumn(
        "phrase", phrase_key(F.col("_qwords"))
    ).drop("_qwords")


def candidates_by_label(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    """(mention_id, entity_id) for every item whose label contains the mention."""
    phrases = distinct_phrases(mentions, "mention")
    matches = phrase_matches(phrases, label_docs(entities))
    keyed = _mention_phrases(mentions).select("mention_id", "lang", "phrase")
    return keyed.join(matches, ["lang", "phrase"]).select(
        "mention_id", F.col("doc_id").alias("entity_id")
    )


def top_candidates(mentions: DataFrame, entities: DataFrame, k: int = TOP_K) -> DataFrame:
    """(mention_id, entity_id, rank) for the best ``k`` candidates per mention."""
    phrases = distinct_phrases(mentions, "mention")
    ranked = ranked_label_candidates(phrases, entities, k)
    keyed = _mention_phrases(mentions).select("mention_id", "lang", "phrase")
    return keyed.join(ranked, ["lang", "phrase"]).select(
        "mention_id", "entity_id", F.col("rank").cast("int").alias("rank")
    )


def _ranked_lists(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("lang", "phrase").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "entity_id"))), lambda x: x["entity_id"]
        ).alias("candidate_ids")
    )


def _with_lists(keyed: DataFrame, lists: DataFrame, columns: list[str]) -> DataFrame:
    """Attach ranked candidate lists to rows keyed by (lang, phrase); [] without one.

    Rows without a phrase (no words) cannot match, so they bypass the join:
    a shuffle join would send all of their null keys to a single task.
    """
    empty = F.array().cast("array<string>")
    worded = keyed.filter(F.col("phrase").isNotNull())
    joined = worded.join(lists, ["lang", "phrase"], "left").select(
        *columns, F.coalesce(F.col("candidate_ids"), empty).alias("candidate_ids")
    )
    wordless = keyed.filter(F.col("phrase").isNull()).select(*columns, empty.alias("candidate_ids"))
    return joined.unionByName(wordless)


def collect_candidates(mentions: DataFrame, entities: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every mention with its ranked candidate ids, [] when none match."""
    phrases = distinct_phrases(mentions, "mention")
    lists = _ranked_lists(ranked_label_candidates(phrases, entities, k))
    keyed = mentions.withColumn("_qwords", words("mention")).withColumn(
        "phrase", F.when(F.size("_qwords") > 0, phrase_key(F.col("_qwords")))
    )
    return _with_lists(keyed, lists, ["mention_id", "lang", "mention"])


def subject_candidates(subjects: DataFrame, entities: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every (lang, page_id, subject_name) with the ranked items matching the name."""
    phrases = distinct_phrases(subjects, "subject_name")
    lists = _ranked_lists(ranked_label_candidates(phrases, entities, k))
    keyed = subjects.withColumn("_qwords", words("subject_name")).withColumn(
        "phrase", F.when(F.size("_qwords") > 0, phrase_key(F.col("_qwords")))
    )
    return _with_lists(keyed, lists, ["lang", "page_id", "subject_name"])

# The same results stated in SQL over the raw tables (DuckDB dialect).
_ITEM_SITELINKS_SQL = """
    SELECT entity_id, e.key AS lang, e.value AS sitelink
    FROM (SELECT entity_id, unnest(map_entries(sitelinks)) AS e FROM kb_entities WHERE type = 'item')
    WHERE e.value IS NOT NULL
"""
ITEM_NAMES_SQL = """
    SELECT entity_id, field, e.key AS lang, e.value AS name FROM (
        SELECT entity_id, 'label' AS field, unnest(map_entries(labels)) AS e FROM kb_entities WHERE type = 'item'
        UNION ALL
        SELECT entity_id, 'sitelink' AS field, unnest(map_entries(sitelinks)) AS e FROM kb_entities WHERE type = 'item')
    WHERE e.value IS NOT NULL
"""
UNIQUE_SITELINKS_SQL = f"""
    SELECT lang, sitelink, min(entity_id) AS entity_id, count(DISTINCT entity_id) AS n_items
    FROM ({_ITEM_SITELINKS_SQL}) GROUP BY lang, sitelink
"""
AMBIGUOUS_SITELINKS_SQL = f"""
    SELECT lang, sitelink, list_sort(list(DISTINCT entity_id)) AS entity_ids
    FROM ({_ITEM_SITELINKS_SQL}) GROUP BY lang, sitelink HAVING count(DISTINCT entity_id) > 1
"""
