"""Spark jobs that turn encyclopedia exports into lead-sentence tables.

The package reads page revisions or raw XML export chunks, keeps the current
revision of every article, strips wiki markup, cuts each article's first
sentence, lemmatizes it against lexicon tables, links the article to a
knowledge-base item and writes the result as a sentence table, search
postings or bulk-index files. Every step is a DataFrame transformation, so a
whole run is one lazy Spark plan.
"""

__version__ = "0.1.0"
