"""Lexicons and patterns that vote on whether a text is toxic."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.staging import write_stage

# English insults, matched as whole words.
INSULTS = (
    "asshole bastard bitch buffoon clown cretin dirtbag disgusting dumbass dunce filthy idiot idiotic imbecile "
    "loser lowlife moron moronic pathetic pig repulsive revolting scum scumbag stupid trash vermin worthless"
).split()
STEM_CHARS = (4, 5, 6)
MIN_CONTEXTS = 5  # different words before a stem, in toxic texts
MIN_LIFT = 15  # how many times more often than clean texts toxic ones use a stem
MAX_STEMS = 400
INSULT_LEXICONS, STEM_LEXICONS = 4, 8
LEXICONS = INSULT_LEXICONS + STEM_LEXICONS
PATTERNS = ("repeated", "varied", "insistent", "dense", "very dense")
VOTERS = LEXICONS + len(PATTERNS)
WORDS_PER_HIT = 200


def toxic_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that labelled toxic texts use far more often than clean ones,
    from the surest to the least sure.

    Insults of a corpus's own languages come from its labelled texts. A stem is
    counted once for each word that stands before it, so copies of one text add
    no evidence. At most MAX_STEMS short strings reach the driver.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    before = F.concat(F.array(F.lit("")), "_words")
    sizes = F.array(*map(F.lit, STEM_CHARS))
    contexts = (
        sample.select("label", words.alias("_words"))
        .select("label", F.explode(F.arrays_zip(F.col("_words").alias("word"), before.alias("before"))).alias("pair"))
        .select("label", "pair.before", F.explode(F.transform(sizes, lambda n: F.substring("pair.word", F.lit(1), n))).alias("stem"))
        .distinct()
    )
    contexts = write_stage(contexts.where(F.char_length("stem") >= min(STEM_CHARS)), "contexts")
    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    total = contexts.agg(toxic.alias("toxic"), clean.alias("clean")).first()
    lift = F.col("toxic") / (F.col("clean") + 1) * ((total["clean"] + 1) / (total["toxic"] + 1))
    found = (
        contexts.groupBy("stem")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
        .where((F.col("toxic") >= MIN_CONTEXTS) & (lift >= MIN_LIFT))
        .orderBy(lift.desc(), F.char_length("stem"), "stem")
        .limit(MAX_STEMS)
    )
    stems: list[str] = []
    for row in found.collect():
        if not any(row["stem"].startswith(stem) or stem.startswith(row["stem"]) for stem in stems):
            stems.append(row["stem"])
    return [stem for stem in stems if not any(word.startswith(stem) for word in INSULTS)]


class Lexicon:
    """Finds insults and stems in texts, and turns them into votes.

    Insults are dealt over some lexicons, and stems over others by how sure they
    are. A lexicon votes if a text has one of its entries; the patterns vote on
    how often and how varied entries occur.
    """

    def __init__(self, stems: list[str]):
        self.entries = [*((word, True) for word in INSULTS), *((stem, False) for stem in stems)]
        self.lexicon = [i % INSULT_LEXICONS for i in range(len(INSULTS))]
        self.lexicon += [INSULT_LEXICONS + i * STEM_LEXICONS // len(stems) for i in range(len(stems))]
        self.finder = ahocorasick.Automaton()
        for i, (entry, whole) in enumerate(self.entries):
            self.finder.add_word(entry, (i, len(entry), whole))
        self.finder.make_automaton()

    def hits(self, text: str) -> list[int]:
        """The entries found at word starts, in order, repeats included."""
        lower, found = text.lower(), []
        for end, (entry, size, whole) in self.finder.iter(lower):
            start = end + 1 - size
            if start and lower[start - 1].isalpha() or whole and lower[end + 1 : end + 2].isalpha():
                continue
            found.append(entry)
        return found

    def votes(self, hits: list[int], words: int) -> int:
        """One bit for each voter that fires."""
        if not hits:
            return 0
        dense = len(hits) * WORDS_PER_HIT >= words, len(hits) * WORDS_PER_HIT >= 3 * words
        signals = (len(hits) >= 2, len(set(hits)) >= 2, len(hits) >= 4, *dense)
        fired = {self.lexicon[hit] for hit in hits} | {LEXICONS + i for i, signal in enumerate(signals) if signal}
        return sum(1 << voter for voter in fired)


def vote_matrix(codes: np.ndarray) -> np.ndarray:
    """Vote bits with a row for each code and a column for each voter."""
    return (codes[:, None] >> np.arange(VOTERS) & 1).astype(float)
