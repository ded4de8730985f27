"""SentencePiece encoding, the filter audit and spelling variants against plain versions.

All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skygrid.llm import filter_audit, pieces, spelling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
# Nulls, empty and very long texts, copies, a repeated row, control strings, markers.
TEXTS = [None, "", " ", "\n", "a" * 5000, "word " * 4000, "</s> x <s>", " ▁ a▁b  c ", "é🙂\x00 naïve", "same text", "same text", "SAME $"]
ODD = [(i, x, "en" if i % 3 else None, "x") for i, x in enumerate(TEXTS)] + [(9, "same text", "en", "x"), (None, "same text", None, "x"), (None, None, "fr", "x")]
SCHEMA = "doc_id long, text string, lang string, {} string"


def test_ids_are_those_of_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame(ODD, SCHEMA.format("ids"))
    got = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    assert len(got) == len(ODD)
    for r in got:
        assert r["ids"] == library.encode(r["text"] or "", add_eos=True)
        assert r["decoded"] == library.decode(r["ids"])
    assert pieces.encode(docs.limit(0), MODEL).count() == 0


def test_words_from_the_table_and_new_ones_give_the_same_ids():
    own, r = pieces.Segmenter(open(MODEL, "rb").read()), random.Random(1)
    texts = ["".join(r.choices(["a", "b", " ", " ", "▁", "é", "\n", "hel", "lo", "🙂", "  "], k=r.randint(0, 12))) for _ in range(3000)]
    known = pa.array(["hello", "a", "▁a"])
    for end in (True, False):
        assert own.encode(pa.array(texts), known, own.words(known), end).to_pylist() == own.model.encode(texts, add_eos=end)


def test_audit_equals_applying_the_filters_in_turn(spark):
    r, letters = random.Random(2), "ABC"
    rows = [(i, r.choice(["en", "fr", ""]), "".join(x for x in letters if r.random() < 0.4), r.random() < 0.3, r.random() < 0.2) for i in range(200)]
    got = {tuple(x[:3]): tuple(x[3:]) for x in filter_audit.audit(spark.createDataFrame(rows, "row long, part string, fails string, good boolean, toxic boolean"), letters).collect()}
    want, total = {}, Counter()
    for part in ("en", "fr", ""):
        for order in map("".join, permutations(letters)):
            left = [x for x in rows if x[1] == part]
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[2]]
                failing = [x for x in rows if x[1] == part and f in x[2]]
                left = [x for x in left if f not in x[2]]
                total[part, f] += len(gone)
                want[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(x[2] == f for x in failing), sum(x[3] for x in gone), sum(x[4] for x in gone))
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_failures_of_odd_documents(spark):
    got = filter_audit.document_failures(spark.createDataFrame(ODD, SCHEMA.format("fails"))).collect()
    assert len(got) == len(ODD)
    want = []
    for doc_id, text, lang, _ in ODD:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (2 * len(set(words)) < len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        before = [d for d, t, *_ in ODD if (t or "") == text and (-1 if d is None else d) < (-1 if doc_id is None else doc_id)]
        want.append((doc_id, lang, fails + "E" * bool(before)))
    assert sorted(((r["doc_id"], r["lang"], r["fails"]) for r in got), key=str) == sorted(want, key=str)
    empty = filter_audit.document_failures(spark.createDataFrame([], SCHEMA.format("fails")))
    assert filter_audit.audit(empty.selectExpr("row", "lang part", "fails", "true good", "true toxic")).count() == 0


def _distance_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_comparing_all_pairs(spark):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.randint(4, 7))) for _ in range(400)} | {"x" * 300, "x" * 301, "x" * 299 + "y", "colour", "color", "colours"}
    counts = {w: r.choice([3, 5, 9, 40, 200]) for w in sorted(words)}
    got = {x["word"]: tuple(x)[1:] for x in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {w: [v for v in counts if _distance_one(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert got[w] == (form[w], root, n, len(near[w]), counts.get(form[w]))
    assert len(got) == len(counts)
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_lose_letters_by_their_checksum(spark):
    rows = [(i, f"Alpha ÉTÉ beta{i}gamma alpha", "n") for i in range(300)] + [(1, None, "n"), (None, "Alpha", "n"), (2, "", "n")]
    want = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            want[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string, n string")).collect()
    assert {r["word"]: r["n"] for r in got} == want and len(want) > 4


@pytest.mark.parametrize("places, cost, want", [([0, 1, 2], [1, 1, 9], (0, 2)), ([0, 2, 4, 5], [5, 1, 9, 2], (2, 5)), ([3, 4, 5, 9], [1, 1, 1, 1], (3, 5))])
def test_pivots_are_the_cheapest_disjoint_pair(places, cost, want):
    assert spelling.pivots(places, cost) == want
