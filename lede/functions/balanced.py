"""Removal of bracket-balanced spans, the one step Spark cannot express natively.

Nested brackets are not a regular language, so no Java regular expression
removes them correctly at every depth. The scanner below runs inside an Arrow
UDF: Spark partitions the texts, each task cleans whole Arrow batches, and all
the passes of one cleaning run in a single call so a text crosses the JVM/Python
boundary once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf, udf

from lede.rules import NAMESPACE_LINK_PREFIXES

# Ship this module's code with the UDF, so executors need no installed copy
# of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One bracket pass: the literal that starts a span, its open and close chars.
Pass = tuple[str, str, str]

STEP = 64  # texts held as Python strings at a time; a long article takes up to four bytes for each character


def bracket_passes(link_prefixes: Sequence[str] = NAMESPACE_LINK_PREFIXES) -> tuple[Pass, ...]:
    """The passes of the main cleaning: templates, parentheses, then links."""
    return (("{{", "{", "}"), ("(", "(", ")")) + tuple((p, "[", "]") for p in link_prefixes)


def _bracket_re(open_ch: str, close_ch: str) -> re.Pattern[str]:
    # re keeps its own cache of compiled patterns.
    return re.compile("[" + re.escape(open_ch + close_ch) + "]")


def strip_balanced(text: str, pattern: str, open_ch: str, close_ch: str) -> str:
    """Delete every span that starts with ``pattern`` and is bracket-balanced.

    From the first character of the pattern each ``open_ch`` counts +1 and
    each ``close_ch`` -1; the span ends where the count returns to zero. The
    search resumes after the span, so text joined by a deletion is not
    searched again. An unbalanced span deletes everything to the end.
    """
    if not pattern.startswith(open_ch):
        raise ValueError(f"pattern {pattern!r} must start with {open_ch!r}")
    start = text.find(pattern)
    if start < 0:
        return text
    brackets = _bracket_re(open_ch, close_ch)
    pieces: list[str] = []
    pos = 0
    while start >= 0:
        pieces.append(text[pos:start])
        depth = 0
        end = -1
        for m in brackets.finditer(text, start):
            depth += 1 if m.group() == open_ch else -1
            if depth == 0:
                end = m.end()
                break
        if end < 0:
            return "".join(pieces)
        pos = end
        start = text.find(pattern, pos)
    pieces.append(text[pos:])
    return "".join(pieces)


def strip_all(text: str, passes: Sequence[Pass]) -> str:
    """Apply the passes in order, each to the previous result."""
    for pattern, open_ch, close_ch in passes:
        text = strip_balanced(text, pattern, open_ch, close_ch)
    return text


def strip_texts(texts: pa.Array, passes: Sequence[Pass], step: int = STEP) -> pa.Array:
    """``passes`` applied to every text, of which only ``step`` at a time are Python strings."""
    stripped = [
        pa.array([s if s is None else strip_all(s, passes) for s in texts.slice(start, step).to_pylist()], pa.string())
        for start in range(0, len(texts), step)
    ]
    return pa.concat_arrays(stripped or [pa.array([], pa.string())])


def _checked(passes: Sequence[Pass]) -> tuple[Pass, ...]:
    for pattern, open_ch, _ in passes:
        if not pattern.startswith(open_ch):
            raise ValueError(f"pattern {pattern!r} must start with {open_ch!r}")
    return tuple(tuple(p) for p in passes)


def balanced_strip_text_udf(passes: Sequence[Pass]):
    """Like balanced_strip_udf, for whole histories of long texts.

    Spark hands a plain UDF a hundred rows at a time, an Arrow UDF ten thousand,
    all of which each Python worker would hold.
    """
    frozen = _checked(passes)

    @udf("string", useArrow=False)
    def _strip(text: str | None) -> str | None:
        return text if text is None else strip_all(text, frozen)

    return _strip.asNondeterministic()


def balanced_strip_udf(passes: Sequence[Pass]):
    """An Arrow UDF applying ``passes`` to a string column (null stays null).

    It is marked non-deterministic so that Catalyst never copies it into a
    pushed-down filter: the scan of a long article runs exactly once.
    """
    frozen = _checked(passes)

    @arrow_udf("string")
    def _strip(texts: pa.Array) -> pa.Array:
        return strip_texts(texts, frozen)

    return _strip.asNondeterministic()
