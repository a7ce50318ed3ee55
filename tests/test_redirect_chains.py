from lede.operators.redirects import resolve_redirect_chains


def test_long_chains_and_loops(spark):
    """A chain of 300 redirects, a loop of 200 with a tail of 5, and a dead end."""
    rows = [(i, f"C{i}", f"#REDIRECT [[C{i + 1}]]") for i in range(300)] + [(300, "C300", "text")]
    rows += [(1000 + i, f"L{i}", f"#REDIRECT [[L{(i + 1) % 200}]]") for i in range(200)]
    rows += [(2000 + i, f"T{i}", f"#REDIRECT [[{'L7' if i == 4 else f'T{i + 1}'}]]") for i in range(5)]
    rows += [(3000, "D", "#REDIRECT [[Nowhere]]")]
    pages = spark.createDataFrame(
        [("en", i, i, title, text) for i, title, text in rows], "lang string, page_id long, rev_id long, title string, text string"
    ).selectExpr("*", "0 as ns", "timestamp_ntz'2020-01-01 00:00:00' as rev_ts")
    found = {r.page_id: (r.final_page_id, r.hops, r.status) for r in resolve_redirect_chains(pages).collect()}
    assert found == {
        **{i: (300, 300 - i, "resolved") for i in range(300)},
        **{1000 + i: (None, 200, "cycle") for i in range(200)},
        **{2000 + i: (None, 205 - i, "cycle") for i in range(5)},
        3000: (None, 1, "missing"),
    }
