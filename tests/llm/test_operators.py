"""The document operators against brute-force versions, on small made-up rows with odd cases."""

import os
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from lede.llm.bin_completion import complete_bins, lower_bound
from lede.llm.exact_copies import exact_duplicates, keep_one_copy
from lede.llm.format_automata import Automaton
from lede.llm.golay import codeword_keys
from lede.llm.pack_sequences import pack_documents
from lede.llm.quality_rules import clean_documents, judge_documents
from lede.llm.repeated_passages import remove_passages, repeated_passages
from lede.llm.secret_scan import find_secrets, redact_secrets
from lede.llm.shuffle_shards import row_at, shard_documents
from lede.llm.simhash import keep_one_variant, near_duplicates, text_fingerprint
from lede.llm.subword_pieces import decode_pieces, encode_texts, load_pieces

SCHEMA = "doc_id long, text string, rules string, row_number long, shard int"
PROSE = " ".join(f"word{i * i % 97}x{i}" for i in range(80))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, repeated, near copies, long ones and foreign scripts."""
    long = " ".join(f"w{i % 701}q{i % 13}" for i in range(40_000))
    return [
        None, "", " \n\t", PROSE, PROSE, PROSE.replace(" ", "  ", 3), PROSE + " tail", "a b", "A B", long, long + " end",
        "日本語 テキスト 🎉 é\x0bx", "De " * 90, "one ### two *** three $$$ " * 30, PROSE + "\nAll rights reserved.\n" + PROSE[:40],
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i + 10, text, "own", 5, 1) for i, text in enumerate(texts)]
    rows += [(None, PROSE, None, None, None), (10, None, "own", 5, 1), (13, PROSE, "own", 5, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (
        exact_duplicates(empty), near_duplicates(empty), judge_documents(empty), shard_documents(empty, 8),
        find_secrets(empty), repeated_passages(empty), pack_documents(empty, vocabulary),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text) % 3])
def test_exact_duplicates(docs, digest):
    """Also with a digest that puts different texts in one group."""
    found = (exact_duplicates(docs, digest) if digest else exact_duplicates(docs)).collect()
    rows = docs.collect()
    groups = {}
    for row in rows:
        groups.setdefault(normal(row.text), []).append(row.doc_id)
    expected = sorted((r.doc_id or 0, min(i for i in groups[normal(r.text)] if i), len(groups[normal(r.text)])) for r in rows)
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert keep_one_copy(docs).count() == len(groups)


def test_quality_rules(docs):
    for row in judge_documents(docs).where("rules.n_words >= 0").collect():
        text, rules = row.text or "", row.rules
        words = text.encode().split()
        triples = Counter(zip(words, words[1:], words[2:]))
        places = {i + n for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert rules.n_words == len(words) and rules.n_repeat_words == len(places)
        assert rules.word_chars == sum(len(word.decode()) for word in words)
        assert rules.n_symbols == sum(text.count(mark) for mark in "#*$%&|<>")
        assert rules.n_dup_lines == len(lines) - len(set(lines))
        assert rules.base_failed == (len(words) < 50 or 100 * len(places) > 50 * len(words))
        assert not (rules.base_failed and rules.kept)
    kept = {row.text for row in clean_documents(docs).collect()}
    assert PROSE in kept and PROSE + "\n" + PROSE[:40] in kept and not any("###" in text for text in kept)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    found = near_duplicates(docs).collect()
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    component = {i: i for i in range(len(rows))}
    for a, b in product(range(len(rows)), repeat=2):
        if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
            old, new = component[a], component[b]
            component = {i: new if c == old else c for i, c in component.items()}
    ids = {c: min(rows[i][0] for i in component if component[i] == c and rows[i][0]) for c in component.values()}
    expected = sorted((rows[i][0] or 0, rows[i][1], ids[c]) for i, c in component.items())
    assert sorted((r.doc_id or 0, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    assert {r.doc_id for r in keep_one_variant(docs).collect()} - {None} == set(ids.values())


def test_links_of_crowded_fingerprints(spark):
    """Many variants of one fingerprint are linked exactly, crowded under one key or not."""
    from lede.llm.components import connected_components
    from lede.llm.simhash import fingerprint_links

    random = np.random.default_rng(3)
    values = {int(random.integers(2**62))}
    for _ in range(120):
        values.add(int(random.choice(list(values))) ^ sum(1 << int(bit) for bit in random.integers(0, 62, random.integers(1, 4))))
    table = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    roots = {v: v for v in values}
    for a, b in product(values, repeat=2):
        if (a ^ b).bit_count() <= 2 and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {v: low if r == high else r for v, r in roots.items()}
    for crowd in (2, 1000):
        found = {r.node: r.root for r in connected_components(fingerprint_links(table, crowd)).collect()}
        assert {v: found.get(v, v) for v in values} == roots


def test_golay_keys_meet_within_two_bits():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2_000)
    flips = [0, *(1 << a | 1 << b for a in range(0, 23, 3) for b in range(23))]
    keys = codeword_keys(words)
    for flip in flips:
        assert (keys[:, :, None] == codeword_keys(words ^ flip)[:, None]).any((1, 2)).all()


def test_shards(docs):
    rows = shard_documents(docs, 8).collect()
    sizes = Counter(row.shard for row in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes[s] for s in range(8)) <= 1
    for row in rows:
        assert row_at(row.shard, row.slot, len(rows), 8) == row.row_number
        assert 0 <= row.slot < sizes[row.shard]


def test_packing(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marked = ["one <|endoftext|> two", "<|endoftext|>" * 3 + "  \n<|endoftext|", "a  <|endoftext|>\n" + "long text " * 120_000 + "<|endoftext|>b"]
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.union(docs.sparkSession.createDataFrame(list(enumerate(marked, 100)), "doc_id long, text string"))
    rows = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    pieces, texts = {}, {r.doc_id: r.text for r in docs.collect()}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own.sort(key=lambda row: row.piece)
        assert own[-1].start + own[-1].length == len(ids) and all(row.length == 1024 for row in own[1:])
        for row in own:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 1024


def test_bin_completion_is_optimal_on_small_cases():
    random = np.random.default_rng(5)
    for _ in range(60):
        items = random.integers(1, 21, random.integers(1, 8)).tolist()
        fewest = min(
            len(set(choice)) for choice in product(range(len(items)), repeat=len(items))
            if choice[0] == 0 and all(b <= max(choice[:i]) + 1 for i, b in enumerate(choice) if i)
            and all(sum(x for x, b in zip(items, choice) if b == bin_) <= 20 for bin_ in set(choice))
        ) if len(items) < 7 else lower_bound(Counter(items), 20)
        plan = complete_bins(Counter(items), 20)
        assert sorted(x for filling, times in plan for x in filling * times) == sorted(items)
        assert sum(times for _, times in plan) == fewest or len(items) >= 7


def test_pieces_match_the_reference_decoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = load_pieces(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # Unigram
    for piece, score in zip(model.pieces, pieces.scores):
        piece.score, piece.type = float(score), 1 if piece.type == 4 else piece.type
    unigram = SentencePieceProcessor(model_proto=model.SerializeToString())
    for row in decode_pieces(encode_texts(docs, pieces), pieces).collect():
        assert row.decoded == (row.text or "") and row.round_trip
        if len(row.text or "") < 5_000:
            assert row.ids == unigram.encode(row.text or "")


def test_secrets(spark):
    """All credentials here are made up."""
    hexes = [f"{xxhash.xxh3_128_hexdigest(str(i))}{i % 10}" for i in range(60)]
    rows = [(i, f"intro Token = \"{value}\" then 4111222233334444 end") for i, value in enumerate(hexes)]
    rows += [(100, "password:token:abcdefgh"), (101, "AKIA" + "Z9" * 8 + " x"), (102, None), (103, "see " + hexes[0].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found[0] == [("assign", 6, 48), ("hex", 15, 48)]
    assert found[100] == [] and found[102] == [] and found[101] == [("access", 0, 20)]
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] == "intro [secret]\" then 4111222233334444 end" and clean[102] is None


def test_long_secrets_without_a_label(spark):
    """All credentials here are made up; the long one has the format of the others but no known pattern."""
    random = np.random.default_rng(11)
    key = lambda n: "".join(random.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), n))
    long = key(300)
    rows = [(i, f"token = {key(40)} for order-number-{i}-of-the-year") for i in range(80)] + [(100, f"see {long} there")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found[100] == [("format", 4, 304)] and all(len(found[i]) == 1 for i in range(80))
    assert redact_secrets(docs).where("doc_id = 100").first().text == "see [secret] there"


def test_automata_merge_loops():
    automaton = Automaton(Counter({"ab" * n: 400 >> n for n in range(1, 8)}))
    assert len({id(step) for step in automaton.next}) and automaton.log_likelihood("ab" * 12) > automaton.log_likelihood("aa")


def test_repeated_passages(spark):
    passage = " ".join(f"shared{i}" for i in range(70))
    own = [" ".join(f"own{doc}x{i}" for i in range(90)) for doc in range(6)]
    rows = [(1, own[1] + " " + passage + " " + own[2]), (2, "x " + passage), (3, own[3]), (4, None), (5, own[5] + " " + own[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(1, 1), (2, 1)}
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert left[1] == rows[0][1] and left[3] == own[3] and len(left[2]) < len(rows[1][1]) / 2


def test_passages_stay_in_a_document_that_has_them(spark):
    """Made-up texts of common words; the earliest document shares all words but no passage."""
    random = np.random.default_rng(7)
    common = [f"{a}{b}" for a in ("the", "of", "and", "it", "so") for b in ("", "re", "n", "s")]
    prose = lambda n: " ".join(random.choice(common, n))
    passage = prose(50)
    rows = [(1, prose(3_000)), *((i, f"{prose(60)} before{i} {passage} after{i} {prose(60)}") for i in range(2, 6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(i, 2) for i in range(2, 6)}
    assert all(text.encode()[r.start : r.end].decode().strip() in passage for r in found.collect() for i, text in rows if i == r.doc_id)
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert [i for i, text in left.items() if passage in text] == [2] and left[1] == rows[0][1]


def test_one_other_document_has_the_whole_passage(spark):
    """Made-up texts: one is put together from short parts of others, one from two long parts that overlap."""
    words = [f"term{i * i % 8_999}" for i in range(900)]
    parts = [" ".join(words[i : i + 20]) for i in range(0, 400, 20)]
    rows = [(i, f"{' '.join(f'own{i}x{n}' for n in range(40))} {part} tail{i}") for i, part in enumerate(parts)]
    rows += [(50, " ".join(parts)), (60, " ".join(words[500:700])), (61, " ".join(words[500:620])), (62, " ".join(words[580:700]))]
    texts = dict(rows)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {60, 61, 62}
    for row in found:
        passage = texts[row.doc_id].encode()[row.start : row.end].decode().strip()
        assert len(passage.split()) == row.words and passage in texts[row.first_doc_id]
        assert any(passage in text for doc_id, text in rows if doc_id != row.doc_id)


def test_long_words_have_fingerprints():
    assert text_fingerprint("x" * 3_000_000, 3) % 2**64 == plain_fingerprint("x" * 3_000_000)
