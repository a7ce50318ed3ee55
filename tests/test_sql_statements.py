import datetime as dt
import math

import duckdb
import pytest

from lede import jobs
from lede.operators import lemmas, linking, pages
from lede.plans import sentence_table
from lede.sources import tables

CASES = {
    "current_revisions": pages.CURRENT_REVISIONS_SQL,
    "drop_redirects": pages.DROP_REDIRECTS_SQL,
    "drop_internal_pages": pages.DROP_INTERNAL_PAGES_SQL,
    "valid_pages": pages.VALID_PAGES_SQL,
    "page_counts": pages.PAGE_COUNTS_SQL,
    "item_names": linking.ITEM_NAMES_SQL,
    "unique_sitelinks": linking.UNIQUE_SITELINKS_SQL,
    "ambiguous_sitelinks": linking.AMBIGUOUS_SITELINKS_SQL,
    "sentence_table_duplicates": sentence_table.SENTENCE_TABLE_DUPLICATES_SQL,
    "read_entities": tables.READ_ENTITIES_SQL,
    "validate_lexicons": lemmas.VALIDATE_LEXICONS_SQL,
}
TABLES = ["page_revisions", "kb_entities", "prior_sentences", "lemma_lexicon", "tag_lexicon"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_dir, name, scale):
    d = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want_rel = con.execute(CASES[name])
    cols = [c[0] for c in want_rel.description]
    want = sorted((tuple(norm(v) for v in row) for row in want_rel.fetchall()), key=repr)
    got_df = getattr(jobs, name)(spark, d).select(*cols)
    got = sorted((tuple(norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == want
