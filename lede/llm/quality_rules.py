"""Line-first cleaning of documents, in DataFrame functions only.

Every line is judged by itself, failing lines are removed, and a document goes
if too little text is left or if its words are too few or too repetitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = r"[^\x20\x09-\x0D]++"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words inside word triples that occur again
MIN_TEXT_LEFT = 0.5  # share of characters that must survive the line rules

# A word that ends in a symbol or in doubled marks, as spam and broken markup have.
MARKED_WORD = r"[^\x20\x09-\x0D](?:[#*$%&<>]|[!?]{2,}+)++(?![^\x20\x09-\x0D])"
MAX_MARKED = 0.3
# A separator between menu entries, such as | or >.
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|>»•·]++(?![^\x20\x09-\x0D])"
MAX_SEPARATORS = 0.2
MARKS = r"[#*$%&<>!?|»•·]"
# Lines that say nothing about the document's subject: rights, licences and site notices.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|(licensed|released) under|terms of (use|service)|privacy policy"
    r"|this (site|website) uses cookies|accept cookies|click here|sign up for our newsletter|skip to content)\b"
)
PHRASE_WORDS = 30  # a line with more words than this for each such phrase is prose that mentions it


def line_fails(line: Column) -> Column:
    """True for lines of marked-up words, navigation or boilerplate; blank lines pass."""
    words = F.regexp_count(line, F.lit(WORD))
    marked = F.regexp_count(line, F.lit(MARKED_WORD)) > MAX_MARKED * words
    navigation = F.regexp_count(line, F.lit(SEPARATOR)) > MAX_SEPARATORS * words
    boilerplate = F.when(line.rlike(BOILERPLATE), F.regexp_count(line, F.lit(BOILERPLATE)) * PHRASE_WORDS >= words).otherwise(False)
    # Most lines hold none of the marks, which one quick search settles.
    return F.when(line.rlike(MARKS), marked | navigation | boilerplate).otherwise(boilerplate)


def without_spaces(text: Column) -> Column:
    return F.translate(text, SPACES, "")


def repeated_words(triples: Column) -> Column:
    """How many words lie in a triple that occurs twice or more.

    ``triples`` is a sorted array of (hash, position), in which equal triples are
    neighbours; it is null where no triple repeats.
    """
    again = F.filter(
        triples,
        lambda triple, i: (triple["hash"] == F.get(triples, i + 1)["hash"])
        | ((i > 0) & (triple["hash"] == F.get(triples, i - 1)["hash"])),
    )
    places = F.transform(again, lambda triple: F.sequence(triple["at"], triple["at"] + 2))
    return F.coalesce(F.size(F.array_distinct(F.flatten(places))), F.lit(0))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every column of ``docs`` with ``rules``, a struct of counts and the verdict.

    Counts describe the text as it came: ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier line) and ``n_repeat_words``. ``base_failed`` marks texts of too few
    or too repetitive words. ``clean_text`` is the text without failing lines,
    and ``kept`` is true if enough of it is left. Null and empty texts have no
    words and are not kept. Every row is judged by itself, so repeated rows get
    equal verdicts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    starts = F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + n) for n in range(3))))
    triples = F.transform("_hashes", lambda triple, i: F.struct(triple.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    lines = (
        docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("_hashes", hashes)
        .withColumn("_triples", F.when(repeats, F.sort_array(triples)))
        .withColumn("_chars", F.char_length(without_spaces(text)))
        .withColumn("_lines", F.split(text, "\n"))
        .withColumn("_worded", F.filter("_lines", lambda line: without_spaces(line) != ""))
        .withColumn("_clean", F.array_join(F.filter("_lines", lambda line: ~line_fails(line)), "\n"))
        .withColumn("_n_words", F.size("_words").cast("long"))
        .withColumn("_n_repeat", repeated_words(F.col("_triples")).cast("long"))
        .withColumn(
            "_failed",
            (F.col("_n_words") < MIN_WORDS) | (F.col("_n_repeat") > MAX_REPEATED * F.col("_n_words")),
        )
    )
    rules = F.struct(
        F.col("_n_words").alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        F.col("_n_repeat").alias("n_repeat_words"),
        F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & (F.char_length(without_spaces(F.col("_clean"))) >= MIN_TEXT_LEFT * F.col("_chars"))).alias("kept"),
        F.col("_clean").alias("clean_text"),
    )
    # The generator keeps filters on the verdict above these steps. Pushed below, a
    # filter would hold copies of them all and work them out for every array element.
    return lines.select(*[docs[name] for name in docs.columns if name != "rules"], F.explode(F.array(rules)).alias("rules"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines; all columns stay.

    Null and empty texts don't pass, and repeated rows stay or go together.
    """
    judged = judge_documents(docs.select("text", F.struct("*").alias("document"))).where("rules.kept")
    return judged.select(*[F.col("rules.clean_text" if name == "text" else f"document.`{name}`").alias(name) for name in docs.columns])
