import re
import tracemalloc
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lede.functions.balanced import balanced_strip_text_udf, balanced_strip_udf, strip_all, strip_balanced


def naive(text: str, pattern: str, o: str, c: str) -> str:
    """Mark what each span covers from running sums of the brackets, then keep the rest."""
    sums = list(accumulate(((ch == o) - (ch == c) for ch in text), initial=0))
    kept, spans = [], [m.start() for m in re.finditer(f"(?={re.escape(pattern)})", text)]
    end = 0
    for start in spans:
        if start >= end:
            kept.append(text[end:start])
            end = next((i for i in range(start + 1, len(sums)) if sums[i] == sums[start]), len(text))
    return "".join([*kept, text[end:]])


def test_spans_end_where_their_bracket_closes():
    assert strip_balanced("Rot [[Bild:r.png|ein [[Kreis]] in [Rot]]], dann Blau", "[[Bild:", "[", "]") == "Rot , dann Blau"
    assert strip_balanced("{{Koord|50|{{#expr:3*{{N}}}}}}Der Fluss{{Quelle}}", "{{", "{", "}") == "Der Fluss"
    assert strip_balanced("f(x, g(y)) und (z", "(", "(", ")") == "f und "
    assert strip_balanced("zu) früh( zu", "(", "(", ")") == "zu) früh"


def test_only_the_pattern_starts_a_span():
    assert strip_balanced("{eins} {{zwei\n{drei}\n}} }}", "{{", "{", "}") == "{eins}  }}"
    assert strip_balanced("[[Fluss]] [[User:K|[[K]]]]", "[[User:", "[", "]") == "[[Fluss]] "
    assert strip_balanced("", "{{", "{", "}") == ""


def test_joined_text_is_not_searched_again():
    assert strip_balanced("{{weg}}{ {{auch}}{", "{{", "{", "}") == "{ {"
    assert strip_balanced("{{{drei}}vier}rest", "{{", "{", "}") == "rest"


def test_passes_in_order():
    passes = [("{{", "{", "}"), ("(", "(", ")"), ("[[File:", "[", "]")]
    assert strip_all("{{t (x}} a (b) [[File:y]]c", passes) == " a  c"


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab[](){}F:", max_size=30))
def test_matches_recursive_rule(text):
    for pattern, o, c in [("[[", "[", "]"), ("{{", "{", "}"), ("(", "(", ")"), ("[[F:", "[", "]")]:
        assert strip_balanced(text, pattern, o, c) == naive(text, pattern, o, c)


def test_a_batch_is_never_held_whole_as_python_strings():
    texts = pa.array(["{{weg}}日" * 1000, None, ""] * 1000)  # 20 MB as Python strings
    strip = balanced_strip_udf([("{{", "{", "}")]).func
    tracemalloc.start()
    try:
        stripped = strip(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert stripped.equals(pa.array(["日" * 1000, None, ""] * 1000)) and peak < 4_000_000
    assert len(strip(texts[:0])) == 0


def test_texts_pass_unchanged_through_both_functions(spark):
    texts = ["{{weg}}\U0001d11e\x00é\r\n\u2028", None, "", "x{{y"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for make in (balanced_strip_udf, balanced_strip_text_udf):
        found = df.select("i", make([("{{", "{", "}")])("t")).orderBy("i").collect()
        assert [r[1] for r in found] == ["\U0001d11e\x00é\r\n\u2028", None, "", "x"]
