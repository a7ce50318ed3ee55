"""Lemmas learned from data: suffix rules from the lexicon, and a form model
learned from an earlier run's stored lemma sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lede.functions.text import has_annotation
from lede.operators.lemmas import token_rows
from lede.operators.reuse import stored as stored_table


def _common_prefix_length(a, b):
    """Length of the longest common prefix of two string columns (native fold)."""
    n = F.least(F.length(a), F.length(b))
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            (acc == i - 1) & (i <= n) & (F.substring(a, i, 1) == F.substring(b, i, 1)), i
        ).otherwise(acc),
    )


def learn_suffix_rules(
    lemma_lexicon: DataFrame, min_support: int = 2, min_confidence: float = 0.5
) -> DataFrame:
    """Suffix rewrite rules (lang, suffix, replacement, support, confidence).

    Each lexicon pair (lower-cased form, lower-cased lemma) with a real lemma
    yields the rule "replace the form's ending after the common prefix by the
    lemma's ending". Per (lang, suffix) the most supported replacement wins,
    if it has enough support and covers enough of the pairs with that suffix.
    Endings may have any length.
    """
    pairs = (
        lemma_lexicon.filter((F.col("lemma") != "--") & (F.length("form") > 0))
        .select("lang", F.lower("form").alias("form"), F.lower("lemma").alias("lemma"))
        .distinct()
    )
    p = _common_prefix_length(F.col("form"), F.col("lemma"))
    rules = pairs.select(
        "lang",
        F.substring(F.col("form"), p + 1, F.length("form")).alias("suffix"),
        F.substring(F.col("lemma"), p + 1, F.length("lemma")).alias("replacement"),
        (F.length("form") - p).alias("_len"),
        p.alias("_stem"),
    ).filter((F.col("_len") >= 1) & (F.col("_stem") >= 2))
    counted = rules.groupBy("lang", "suffix", "replacement").agg(F.count(F.lit(1)).alias("support"))
    w = Window.partitionBy("lang", "suffix")
    ranked = counted.withColumn("_total", F.sum("support").over(w)).withColumn(
        "_rn",
        F.row_number().over(w.orderBy(F.col("support").desc(), F.col("replacement"))),
    )
    return ranked.filter(
        (F.col("_rn") == 1)
        & (F.col("support") >= min_support)
        & (F.col("support") / F.col("_total") >= min_confidence)
    ).select(
        "lang",
        "suffix",
        "replacement",
        "support",
        (F.col("support") / F.col("_total")).alias("confidence"),
    )


def apply_suffix_rules(words_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Lemma of each (lang, token) by the longest matching suffix rule.

    Tokens with no matching rule get their lower-cased form. The stem left
    after removing the suffix must keep at least two characters.
    """
    longest = rules.agg(F.max(F.length("suffix"))).first()[0] or 1
    lowered = words_df.select("lang", "token", F.lower("token").alias("_low"))
    cands = lowered.select(
        "lang",
        "token",
        "_low",
        F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("_k"),
    ).filter(F.length("_low") >= F.col("_k") + 2)
    cands = cands.withColumn("suffix", F.expr("substring(_low, -_k)"))
    hits = cands.join(rules, ["lang", "suffix"])
    w = Window.partitionBy("lang", "token").orderBy(F.col("_k").desc())
    best = hits.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "lang",
        "token",
        F.concat(F.expr("substring(_low, 1, length(_low) - _k)"), F.col("replacement")).alias("lemma"),
        F.col("suffix").alias("rule_suffix"),
        F.col("replacement").alias("rule_replacement"),
        "support",
    )
    return lowered.join(best, ["lang", "token"], "left").select(
        "lang",
        "token",
        F.coalesce("lemma", "_low").alias("lemma"),
        "rule_suffix",
        "rule_replacement",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
    )


def aligned_lemma_pairs(stored: DataFrame) -> DataFrame:
    """(lang, token, prev_token, lemma) from stored sentences and their lemmas.

    A stored lemma sentence holds one lemma per token of its sentence, both
    joined by spaces; sentences whose counts differ (a lemma with inner spaces)
    are left out rather than misaligned.
    """
    pairs = stored.select(
        "lang",
        F.split("sentence", " ").alias("_t"),
        F.split("lem_sentence", " ").alias("_l"),
    ).filter((F.size("_t") == F.size("_l")) & (F.size("_t") > 0))
    return pairs.select(
        "lang",
        F.inline(
            F.transform(
                "_t",
                lambda t, i: F.struct(
                    t.alias("token"),
                    F.when(i > 0, F.element_at("_t", i)).alias("prev_token"),
                    F.element_at("_l", i + 1).alias("lemma"),
                ),
            )
        ),
    )


def _majority(pairs: DataFrame, keys: list[str], min_support: int) -> DataFrame:
    counted = pairs.groupBy(*keys, "lemma").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    return (
        counted.withColumn("_total", F.sum("n").over(w))
        .withColumn("_rn", F.row_number().over(w.orderBy(F.col("n").desc(), F.col("lemma"))))
        .filter((F.col("_rn") == 1) & (F.col("_total") >= min_support))
        .select(*keys, "lemma", (F.col("n") / F.col("_total")).alias("confidence"))
    )


def token_kind(token: Column) -> Column:
    """Whether a token is capitalized, another word or a mark."""
    return F.when(token.rlike(r"^\p{Lu}"), "capitalized").when(token.rlike(r"\p{L}"), "word").otherwise("mark")


def token_ending(token: Column) -> Column:
    return F.concat_ws(" ", token_kind(token), F.right(token, F.lit(3)))


class FormModel:
    """Lemmas the stored run chose: by the previous token and the token, else by the
    previous token's kind (see token_kind) and the token, where that context was
    seen at least ``min_context`` times, else by the token alone."""

    def __init__(self, stored: DataFrame, min_context: int = 2):
        pairs = aligned_lemma_pairs(stored)
        # Stored, so that small tables are broadcast and joins on very common tokens can be split.
        self.by_token = stored_table(_majority(pairs, ["lang", "token"], 1), "lemmas")
        after = pairs.filter(F.col("prev_token").isNotNull()).withColumn("prev_kind", token_kind(F.col("prev_token")))
        self.by_context = stored_table(_majority(after, ["lang", "prev_token", "token"], min_context), "lemmas")
        self.by_kind = stored_table(_majority(after, ["lang", "prev_kind", "token"], min_context), "lemmas")

    def annotate(self, rows: DataFrame) -> DataFrame:
        """Add ``model_lemma`` to rows of (lang, prev_token, token); null when unseen."""
        ctx = self.by_context.select("lang", "prev_token", "token", F.col("lemma").alias("_ctx"))
        kind = self.by_kind.select("lang", "prev_kind", "token", F.col("lemma").alias("_kind"))
        tok = self.by_token.select("lang", "token", F.col("lemma").alias("_tok"))
        out = (
            rows.withColumn("prev_kind", token_kind(F.col("prev_token")))
            .join(ctx, ["lang", "prev_token", "token"], "left")
            .join(kind, ["lang", "prev_kind", "token"], "left")
            .join(tok, ["lang", "token"], "left")
        )
        return out.withColumn("model_lemma", F.coalesce("_ctx", "_kind", "_tok")).drop("_ctx", "_kind", "_tok", "prev_kind")


def learn_form_model(stored: DataFrame) -> FormModel:
    """The stored run's lemma choices, learned from its sentences and lemmas."""
    return FormModel(stored)


def _guess(token="token", model="model_lemma"):
    return F.when(has_annotation(token), F.col(token)).otherwise(F.coalesce(F.col(model), F.lower(token)))


class TagModel:
    """German part-of-speech tags from a lexicon, for any token.

    The tag of a token after the previous one, else that of the token alone,
    else the most frequent tag of forms with the same ending, or of the same kind
    (capitalized, other words, marks).
    """

    def __init__(self, tag_lexicon: DataFrame):
        tag, form = F.mode("tag", True), F.col("form")
        default = F.max(F.when(F.col("prev_form").isNull(), F.col("tag")))
        known = tag_lexicon.distinct()
        self.levels = [
            (["token", "prev_token"], known.where("prev_form is not null").groupBy(form.alias("token"), F.col("prev_form").alias("prev_token")).agg(tag.alias("tag"))),
            (["token"], known.groupBy(form.alias("token")).agg(F.coalesce(default, tag).alias("tag"))),
            (["ending"], known.groupBy(token_ending(form).alias("ending")).agg(tag.alias("tag"))),
            (["kind"], known.groupBy(token_kind(form).alias("kind")).agg(tag.alias("tag"))),
        ]
        self.most_frequent = known.agg(tag).first()[0]

    def annotate(self, rows: DataFrame) -> DataFrame:
        """Add ``tag`` to token rows, null for other languages."""
        rows = rows.withColumn("kind", token_kind(F.col("token"))).withColumn("ending", token_ending(F.col("token")))
        for level, (keys, tags) in enumerate(self.levels):
            rows = rows.join(stored_table(tags.withColumnRenamed("tag", f"_tag{level}"), "tags"), keys, "left")
        tag = F.coalesce(*[f"_tag{level}" for level in range(len(self.levels))], F.lit(self.most_frequent))
        return rows.withColumn("tag", F.when(F.col("lang") == "de", tag))


def lemmatize_with_form_model(sentences: DataFrame, lemmas: FormModel, tags: TagModel) -> DataFrame:
    """(lang, page_id, pos, token, lemma, tag) for every token of English and German sentences.

    Tokens that the lemma model hasn't seen are lower-cased, and wiki marks are
    their own lemmas. Only German tokens have tags.
    """
    rows = token_rows(sentences, "sentence", ["lang", "page_id"]).where("pos is not null")
    return tags.annotate(lemmas.annotate(rows)).select(
        "lang", "page_id", F.col("pos").cast("int").alias("pos"), "token", _guess().alias("lemma"), "tag"
    )


def _held_out(key, fraction: float, seed: int):
    """True for the held-out share of rows, chosen by a hash of ``key``."""
    return (F.abs(F.xxhash64(F.lit(seed), key)) % 10_000) < int(fraction * 10_000)


def suffix_rule_accuracy(lemma_lexicon: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Held-out accuracy of learned suffix rules, per language.

    Forms are split by a hash: rules are learned from the others and applied
    to the held-out forms. Returns lang, n_forms, rule_correct and
    identity_correct (the lower-cased form taken as its own lemma). A form with
    several lemmas is right with any of them.
    """
    pairs = (
        lemma_lexicon.filter(F.col("lemma") != "--")
        .groupBy("lang", F.col("form").alias("token"))
        .agg(F.collect_set(F.lower("lemma")).alias("truths"))
    )
    test_mask = _held_out(F.concat_ws("|", "lang", "token"), fraction, seed)
    train = lemma_lexicon.join(
        pairs.filter(test_mask).select("lang", F.col("token").alias("form")), ["lang", "form"], "left_anti"
    )
    held = pairs.filter(test_mask)
    predicted = apply_suffix_rules(held.select("lang", "token"), learn_suffix_rules(train))
    scored = held.join(predicted, ["lang", "token"])
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count_if(F.array_contains("truths", F.col("lemma"))).alias("rule_correct"),
        F.count_if(F.array_contains("truths", F.lower("token"))).alias("identity_correct"),
    )


def form_model_accuracy(stored: DataFrame, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Held-out token accuracy of the form model learned from stored lemma sentences.

    Pages are split by a hash; the model learns from the others and is
    scored on the held-out pages' aligned (token, lemma) pairs. Returns lang,
    n_tokens, model_correct and identity_correct.
    """
    mask = _held_out(F.concat_ws("|", "lang", F.col("page_id").cast("string")), fraction, seed)
    model = learn_form_model(stored.filter(~mask))
    scored = model.annotate(aligned_lemma_pairs(stored.filter(mask)))
    guess = _guess()
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(guess == F.col("lemma")).alias("model_correct"),
        F.count_if(F.lower("token") == F.col("lemma")).alias("identity_correct"),
    )
