"""Ready-made jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the tables
(``page_revisions.parquet``, ``kb_entities.parquet``, ...) and returns the
job's result as a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lede.operators import history, lemma_models, lemmas, link_graph, link_rank, linking, markup, pages, redirects, review, search
from lede.operators.reuse import materialize
from lede.operators.sentences import current_clean_texts, first_sentence_stage, validation_report
from lede.operators.sentences import extract_subject_names as _subjects
from lede.operators.sentences import first_sentences as _first_sentences
from lede.operators.sentences import lead_sentences as lead_sentences_op
from lede.operators.sentences import tokenize_pages as _tokenize_pages
from lede.plans import export, lead_sentences
from lede.rules import DEFAULT_RULES
from lede.sources import wiki_dump
from lede.sources.tables import read_entities as _read_entities_at
from lede.sources.tables import read_table, table_path


def _revision_rows(spark: SparkSession, tables_dir: str, languages=None) -> DataFrame:
    """Raw revision rows, optionally of some languages only.

    The language filter reaches the parquet scan (lang is a partition key of
    the ranking window), so pages of other languages are never cleaned.
    """
    revisions = read_table(spark, tables_dir, "page_revisions")
    if languages is not None:
        revisions = revisions.filter(F.col("lang").isin(*languages))
    return revisions


def _current(spark: SparkSession, tables_dir: str, languages=None) -> DataFrame:
    """The current revision of every page, whole rows (text included).

    The sentence jobs clean only these winners: ranking first costs a
    shuffle of the current texts, but cleaning is by far the dearer step.
    """
    return pages.current_revisions(_revision_rows(spark, tables_dir, languages))


def _entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_entities")


def _lexicons(spark: SparkSession, tables_dir: str) -> lemmas.Lexicons:
    return lemmas.Lexicons(
        read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "tag_lexicon")
    )


# --- pages ---------------------------------------------------------------


def current_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of every page, export repeats removed."""
    return _current(spark, tables_dir)


def drop_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages that are not redirects."""
    return pages.drop_redirects(_current(spark, tables_dir)).select("lang", "page_id", "title", "text")


def drop_internal_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages without an internal-page title marker."""
    return pages.drop_internal_pages(_current(spark, tables_dir)).select(
        "lang", "page_id", "title", "text"
    )


def valid_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages with text that are neither redirects nor internal pages."""
    return pages.valid_pages(_current(spark, tables_dir)).select("lang", "page_id", "title", "text")


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current page title in link form."""
    return pages.normalize_titles(_current(spark, tables_dir)).select(
        "lang", "page_id", "title", "norm_title"
    )


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and internal-title page counts per language."""
    return pages.page_counts_of_revisions(read_table(spark, tables_dir, "page_revisions"))


def page_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current page with the reason it yields no sentence, or "ok"."""
    return validation_report(_current(spark, tables_dir))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized titles shared by several valid pages of one language."""
    facts = pages.latest_per_page(_revision_rows(spark, tables_dir), title=F.col("title"), valid=pages.valid_flag())
    return review.title_collisions(facts.filter(F.col("valid")))


# --- markup --------------------------------------------------------------


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_revisions")


def strip_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision's text without templates."""
    return markup.strip_templates(_revisions(spark, tables_dir))


def strip_parentheticals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision's text without parenthesised spans."""
    return markup.strip_parentheticals(_revisions(spark, tables_dir))


def strip_namespace_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision's text without namespace links."""
    return markup.strip_namespace_links(_revisions(spark, tables_dir))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision's text after the six markup deletions."""
    return markup.strip_markup_texts(_revisions(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision's fully cleaned text."""
    return markup.clean_texts(_revisions(spark, tables_dir))


def strip_markup_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The markup deletions applied to raw web pages."""
    return markup.strip_markup_html(read_table(spark, tables_dir, "pages"))


# --- sentences -----------------------------------------------------------


def tokenize_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token table of every valid page's cleaned text."""
    return _tokenize_pages(_current(spark, tables_dir))


def first_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sentence of every valid page."""
    return _first_sentences(_current(spark, tables_dir))


def lead_sentences_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sentence and linked item of every emitted page, without lemmas."""
    return lead_sentences.linked_lead_sentences(
        _current(spark, tables_dir), _entities(spark, tables_dir)
    ).drop("rev_id")


def _linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_sentences.linked_lead_sentences(_current(spark, tables_dir), _entities(spark, tables_dir))


def lead_sentence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wording of each page's lead sentence with the time in which it stood."""
    return history.lead_sentence_history(_revisions(spark, tables_dir))


def extract_subject_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject name marked in each lead sentence."""
    return _subjects(_linked(spark, tables_dir))


def lead_sentence_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence table: sentence, lemmas and linked item of every emitted page."""
    return lead_sentences.lead_sentence_index(
        _revisions(spark, tables_dir), _entities(spark, tables_dir), _lexicons(spark, tables_dir)
    )


def sentence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence table with each page's current rev_id."""
    return lead_sentences.sentence_records(
        _current(spark, tables_dir), _entities(spark, tables_dir), _lexicons(spark, tables_dir)
    )


def export_bulk_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk index requests (action and source JSON) for every sentence record."""
    return export.bulk_actions(lead_sentence_index(spark, tables_dir))


# --- lemmas --------------------------------------------------------------


def _sentence_tokens(spark: SparkSession, tables_dir: str, languages) -> DataFrame:
    linked = lead_sentences.linked_lead_sentences(
        _current(spark, tables_dir, languages), _entities(spark, tables_dir)
    )
    return lemmas.sentence_token_lemmas(linked, _lexicons(spark, tables_dir), languages)


def lemmatize_en(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma of every English lead-sentence token."""
    return _sentence_tokens(spark, tables_dir, ("en",)).select("page_id", "pos", "token", "lemma")


def tag_pos_de(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part-of-speech tag of every German lead-sentence token."""
    return _sentence_tokens(spark, tables_dir, ("de",)).select("page_id", "pos", "token", "tag")


def lemmatize_de(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma of every German lead-sentence token from its form and tag."""
    return _sentence_tokens(spark, tables_dir, ("de",)).select("page_id", "pos", "token", "tag", "lemma")


def lemmatize_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lemma sentence of every lead sentence."""
    linked = _linked(spark, tables_dir)
    return lemmas.lemmatize_column(
        linked, "sentence", ["lang", "page_id"], _lexicons(spark, tables_dir)
    )


def lemma_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lead-sentence tokens the lexicons cover, per language."""
    return lemmas.lemma_coverage(_sentence_tokens(spark, tables_dir, ("en", "de")))


def unknown_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens no lexicon covers, with occurrences and pages."""
    return lemmas.unknown_token_counts(_sentence_tokens(spark, tables_dir, ("en", "de")))


def validate_lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon lookup keys with more than one answer."""
    return lemmas.lexicon_conflicts(
        read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "tag_lexicon")
    )


def lemmatize_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lemma text of every valid page's whole cleaned text."""
    cleaned = current_clean_texts(_current(spark, tables_dir)).filter(F.col("clean").isNotNull())
    return lemmas.lemmatize_column(
        cleaned, "clean", ["lang", "page_id"], _lexicons(spark, tables_dir), "lem_text", long_texts=True
    )


def _unlinked_sentences(spark: SparkSession, tables_dir: str, languages) -> DataFrame:
    """Lead sentences without the entity link, which lemmas never need."""
    return lead_sentences_op(_current(spark, tables_dir, languages))


def suffix_rule_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas from learned suffix rules for lead-sentence tokens the lexicon misses."""
    lex = read_table(spark, tables_dir, "lemma_lexicon")
    rules = lemma_models.learn_suffix_rules(lex)
    toks = lemmas.sentence_token_lemmas(
        _unlinked_sentences(spark, tables_dir, ("en", "de")), _lexicons(spark, tables_dir)
    )
    unknown = lemmas.unknown_token_counts(toks).select("lang", "token")
    return lemma_models.apply_suffix_rules(unknown, rules)


def lemmatize_with_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma and German tag of every lead-sentence token, by models learned from stored lemmas and the tag lexicon."""
    lemma_model = lemma_models.learn_form_model(read_table(spark, tables_dir, "prior_sentences"))
    tag_model = lemma_models.TagModel(read_table(spark, tables_dir, "tag_lexicon"))
    return lemma_models.lemmatize_with_form_model(_unlinked_sentences(spark, tables_dir, ("en", "de")), lemma_model, tag_model)


# --- linking -------------------------------------------------------------


def read_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity catalogue with a declared schema."""
    return _read_entities_at(spark, table_path(tables_dir, "kb_entities"))


def item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label and sitelink of every item."""
    return linking.item_names(_entities(spark, tables_dir))


def unique_sitelinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item per (lang, sitelink), with the number of claiming items."""
    return linking.unique_sitelinks(_entities(spark, tables_dir))


def ambiguous_sitelinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sitelinks claimed by several items."""
    return linking.ambiguous_sitelinks(_entities(spark, tables_dir))


def link_by_sitelink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item of every current page by its normalized title."""
    titled = pages.normalize_titles(_current(spark, tables_dir)).select("lang", "page_id", "norm_title")
    return linking.link_titles(titled, _entities(spark, tables_dir), "norm_title")


def candidates_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose label contains each mention as a phrase."""
    return linking.candidates_by_label(read_table(spark, tables_dir, "mentions"), _entities(spark, tables_dir))


def top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 10,000 candidates per mention, ranked."""
    return linking.top_candidates(read_table(spark, tables_dir, "mentions"), _entities(spark, tables_dir))


def collect_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranked candidate list per mention."""
    return linking.collect_candidates(read_table(spark, tables_dir, "mentions"), _entities(spark, tables_dir))


def subject_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked items matching each lead sentence's subject name."""
    subjects = materialize(_subjects(_linked(spark, tables_dir)))
    return linking.subject_candidates(subjects, _entities(spark, tables_dir))


def unlinked_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlinked lead-sentence pages with an item matching up to case and spaces."""
    unlinked = _linked(spark, tables_dir).filter(F.col("entity_id") == "").select("lang", "page_id", "title")
    return linking.near_titles(unlinked, _entities(spark, tables_dir)).select(
        "lang", "page_id", "title", "near_entity_id"
    )


def link_rate_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked share of the lead sentences per language."""
    return review.link_rate_by_lang(_linked(spark, tables_dir))


def subject_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked sentences whose subject name differs from the item's label."""
    return review.subject_label_mismatch(_linked(spark, tables_dir), _entities(spark, tables_dir))


def disambiguation_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disambiguation pages with their linked item."""
    return review.disambiguation_pages(
        first_sentence_stage(_current(spark, tables_dir)), _entities(spark, tables_dir)
    )


def item_sentence_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page title of every item, whether the sentence table has its sentence, and if not, why."""
    return review.item_sentence_coverage(first_sentence_stage(_current(spark, tables_dir)), _entities(spark, tables_dir))


def sample_sentences_for_review(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Up to 500 uniformly drawn lead sentences per language."""
    linked = _linked(spark, tables_dir).drop("rev_id")
    return review.sample_per_lang(linked, 500, seed)


# --- redirects -----------------------------------------------------------


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized target of every redirect page."""
    return redirects.redirect_targets(_revision_rows(spark, tables_dir))


def resolve_redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every redirect followed to its final page, loop or dead end."""
    return redirects.resolve_redirect_chains(_revision_rows(spark, tables_dir))


def redirect_resolved_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect pages without an item of their own, linked to the item of their final page."""
    return link_graph.redirect_resolved_links(_revision_rows(spark, tables_dir), _entities(spark, tables_dir))


# --- the link graph ------------------------------------------------------


def resolve_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every article with the page and the item it leads to."""
    return link_graph.resolve_page_links(_revision_rows(spark, tables_dir), _entities(spark, tables_dir))


def link_text_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every link text the items it leads to, most used first."""
    return link_graph.link_text_candidates(_revision_rows(spark, tables_dir), _entities(spark, tables_dir))


def page_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prominent each article is in the link graph of its wiki."""
    return link_rank.page_link_rank(_revision_rows(spark, tables_dir))


def link_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one item that every requested name most likely means, and what decided it."""
    mentions = read_table(spark, tables_dir, "mentions")
    return link_graph.link_mentions(mentions, _revision_rows(spark, tables_dir), _entities(spark, tables_dir))


# --- search --------------------------------------------------------------


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the sentence table's searchable fields."""
    return search.build_search_index(lead_sentence_index(spark, tables_dir))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and term frequency of every indexed term."""
    return search.term_document_frequency(build_search_index(spark, tables_dir))


def _lemma_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead sentences with their lemma sentences, without the entity link."""
    lead = lead_sentences_op(_current(spark, tables_dir))
    return lemmas.lemmatize_column(lead, "sentence", ["lang", "page_id", "sentence"], _lexicons(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per language and text field."""
    return search.approx_distinct_terms(_lemma_sentences(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent lemma terms per language."""
    return search.top_terms(_lemma_sentences(spark, tables_dir), "lem_sentence", 100)


def search_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead sentences containing each mention as a phrase."""
    return search.search_sentences(
        read_table(spark, tables_dir, "mentions"), lead_sentences_op(_current(spark, tables_dir))
    )


# --- raw export chunks ---------------------------------------------------


def read_wiki_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page rows of the readable export chunks."""
    return wiki_dump.read_wiki_dump(read_table(spark, tables_dir, "dump_xml"))


def dump_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export chunks that cannot be read, with the reason."""
    return wiki_dump.dump_quarantine(read_table(spark, tables_dir, "dump_xml"))


def dump_to_sentence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence table computed from the raw export chunks."""
    dump_pages = wiki_dump.read_wiki_dump(read_table(spark, tables_dir, "dump_xml"))
    # Ranked like revisions, so a page id repeated across chunks still yields one row.
    return lead_sentences.lead_sentence_index(
        dump_pages, _entities(spark, tables_dir), _lexicons(spark, tables_dir), DEFAULT_RULES
    )


# --- the stored sentence table -------------------------------------------


def sentence_table_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages the stored sentence table holds more than once."""
    from lede.plans.sentence_table import sentence_table_duplicates as duplicates

    return duplicates(read_table(spark, tables_dir, "prior_sentences"))


def sentence_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages this run adds, removes or changes against the stored table."""
    from lede.plans.sentence_table import sentence_table_diff as diff

    return diff(read_table(spark, tables_dir, "prior_sentences"), lead_sentence_index(spark, tables_dir))


# --- lemma quality -------------------------------------------------------


def suffix_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of suffix-rule lemmas per language (10% of forms held out)."""
    return lemma_models.suffix_rule_accuracy(read_table(spark, tables_dir, "lemma_lexicon"), 0.1, seed=0)


def form_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out token accuracy of the form model learned from stored lemma sentences (20% of pages held out)."""
    return lemma_models.form_model_accuracy(read_table(spark, tables_dir, "prior_sentences"), 0.2, seed=0)
