"""A plain-Python statement of the lead-sentence rules, for comparison with Spark.

It walks every row in a loop, so it only suits the small test tables.
"""

from __future__ import annotations

import re

import regex

REDIRECT_PREFIXES = ("#Redirect", "#REDIRECT", "#redirect")
INTERNAL_TITLE_MARKERS = (
    "Category:", "Template:", "Portal:", "File:", "List_of", "List of", "Benutzer:", "Wikipedia:", "Help:", "Liste_von", "Liste von",
)
# What starts a span that is removed with all it encloses, in the order of removal.
SPANS = (
    "{{", "(", "[[File:", "[[Category:", "[[Image:", "[[Datei:", "[[Kategorie:", "[[Bild:", "[[image:", "[[:", "[[User:", "[[Template:",
)

_LINE = "[^\n\r\u0085\u2028\u2029]"
_DELETIONS = [r"(?s)<!--.*?-->", "<" + _LINE + "*?>", "==" + _LINE + "*?==", r"\{" + _LINE + r"*?\}",
              "http" + _LINE + r"*?[ \t\n\x0b\f\r]", "&ndash"]
_TOKEN = regex.compile(
    r"\[\[|\]\]|<<|>>|'+|(?:St|Dr|Mr|Mrs|bzw)\.|[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*|[^\p{White_Space}]"
)


def markup(s: str) -> str:
    for pattern in _DELETIONS:
        s = regex.sub(pattern, "", s)
    return s


def without_spans(s: str, start: str) -> str:
    """Character by character: a span opens at ``start`` and lasts until as many brackets close as open."""
    opening, closing = start[0], {"{": "}", "(": ")", "[": "]"}[start[0]]
    out, depth = [], 0
    for i, char in enumerate(s):
        if depth or s.startswith(start, i):
            depth += (char == opening) - (char == closing)
        else:
            out.append(char)
    return "".join(out)


def clean(s: str) -> str:
    for start in SPANS:
        s = without_spans(s, start)
    return markup(s)


def java_trim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 32:
        a += 1
    while b > a and ord(s[b - 1]) <= 32:
        b -= 1
    return s[a:b]


def first_sentence(text: str) -> str:
    out = []
    for tok in _TOKEN.findall(java_trim(text)):
        out.append(tok)
        if tok == ".":
            break
    return "".join(t + " " for t in out)


def space_quotes(s: str) -> str:
    s = re.sub(r"([^ '])'", r"\1 '", s)
    return java_trim(re.sub(r"'([^ '])", r"' \1", s))


def normalize(title: str) -> str:
    t = java_trim(title.split("|")[0]).replace(" ", "_")
    if t and len(t[0].upper()) == 1:
        t = t[0].upper() + t[1:]
    return t


def current(revisions):
    """{(lang, page_id): (title, rev_id, text)} of the latest revisions."""
    best = {}
    for lang, pid, rid, ts, title, text in revisions:
        if (lang, pid) not in best or (ts, rid) > best[(lang, pid)][0]:
            best[(lang, pid)] = ((ts, rid), title, rid, text)
    return {k: v[1:] for k, v in best.items()}


def sitelink_index(entities):
    links = {}
    for eid, typ, sitelinks in entities:
        if typ != "item" or not sitelinks:
            continue
        for lang, value in sitelinks.items():
            if value is not None and ((lang, value) not in links or eid < links[(lang, value)]):
                links[(lang, value)] = eid
    return links


def lead_sentences(revisions, entities):
    """{(lang, page_id): (title, entity_id, sentence)} by the job's rules."""
    links = sitelink_index(entities)
    out = {}
    for (lang, pid), (title, _rid, text) in current(revisions).items():
        if text is None or text.startswith(REDIRECT_PREFIXES) or any(m in title for m in INTERNAL_TITLE_MARKERS):
            continue
        fs = first_sentence(clean(text))
        if fs == "" or "may refer to" in fs:
            continue
        t = normalize(title)
        out[(lang, pid)] = (t, links.get((lang, t), ""), space_quotes(markup(fs)))
    return out


# --- lemmas ----------------------------------------------------------------

MARKS = ("[[", "]]", "'''")
BRACKETS = (("-lrb-", "("), ("-rrb-", ")"), ("-lcb-", "{"), ("-rcb-", "}"), ("-lsb-", "["), ("-rsb-", "]"))


def tokens(s: str) -> list[str]:
    return _TOKEN.findall(s)


def lexicon_maps(lemma_rows, tag_rows):
    en, de_tag, de_def, ctx, dflt = {}, {}, {}, {}, {}
    for lang, form, tag, lemma in lemma_rows:
        if lang == "en":
            if form not in en or tag is None:
                en[form] = lemma
        elif lang == "de":
            (de_def if tag is None else de_tag)[form if tag is None else (form, tag)] = lemma
    for form, prev, tag in tag_rows:
        if prev is None:
            dflt[form] = tag
        else:
            ctx[(form, prev)] = tag
    return en, de_tag, de_def, ctx, dflt


def lemma_tokens(lang, toks, maps):
    """[(token, tag, lemma, known)] of one sentence."""
    en, de_tag, de_def, ctx, dflt = maps
    out = []
    for i, t in enumerate(toks):
        if lang == "en":
            found = en.get(t, en.get(t.lower()))
            lem = found if found is not None else t
            for a, b in BRACKETS:
                lem = lem.replace(a, b)
            lem = lem.lower()
            tag = None
        else:
            tag = ctx.get((t, toks[i - 1])) if i > 0 else None
            tag = tag if tag is not None else dflt.get(t)
            found = de_tag.get((t, tag)) if tag is not None else None
            found = found if found is not None else de_def.get(t)
            lem = t if found == "--" else (found.lower() if found is not None else t.lower())
        if any(m in t for m in MARKS):
            lem = t
        out.append((t, tag, lem, found is not None))
    return out


def lem_sentence(lang, sentence, maps):
    if lang not in ("en", "de"):
        return ""
    return java_trim(" ".join(x[2] for x in lemma_tokens(lang, tokens(sentence), maps)))


# --- subjects, words, phrases ------------------------------------------------

_QUOTED = regex.compile("'+" + _LINE + "*?'+")


def subject_name(sentence: str) -> str:
    found = _QUOTED.findall(sentence)
    last = found[-1] if found else ""
    name = java_trim(last.replace("'", ""))
    return java_trim(name.replace("[[ ", "").replace(" ]]", ""))


_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def words(s):
    return _WORD.findall(s.lower()) if s is not None else []


def contains_phrase(doc, q):
    n = len(q)
    return n > 0 and any(doc[i : i + n] == q for i in range(len(doc) - n + 1))
