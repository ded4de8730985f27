"""The corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from skygrid.llm import chat, contamination, language, likelihood, neighbours, passages, quality, simhash, tokens, warc
from skygrid.llm.components import components

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"en": ["the", "ing", "and", "th", "er", "ou"], "fr": ["eau", "les", "qu", "é", "oi", "ment"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, shared passages, nulls, empty and very long texts, repeated rows."""
    shared = prose(99, 60)
    rows = [(i, prose(i, 40 + i), "en", None) for i in range(20)]
    rows += [(100 + i, f"{prose(200 + i, 10)} {shared} {prose(300 + i, 10)}", "en", "x") for i in range(6)]
    rows += [(130 + i, prose(400 + i, 80, "fr"), "fr", None) for i in range(20)]
    rows += [(200, rows[3][1], "en", None), (201, rows[3][1] + "!", None, None), rows[5], rows[5], (202, None, None, None), (203, "", "en", None), (204, " \n", None, None)]
    rows += [(205, "a" * 3000, None, None), (206, prose(7, 20000), "en", None), (207, "é🙂 naïve A\x00B", "fr", None), (None, prose(8, 30), "en", None)]
    return spark.createDataFrame(rows, DOCS)


def test_language_held_out(spark, docs):
    model = language.train(docs)
    fresh = spark.createDataFrame([(i, prose(1000 + i, 30, x)) for i in range(20) for x in ("en", "fr")] + [(-1, None), (-2, "12 !")], "doc_id long, text string")
    got = language.predict(fresh, model).collect()
    assert Counter(r["lang_pred"] for r in got) == {"en": 20, "fr": 20, "und": 2}
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["lang_pred"] for r in language.predict(fresh, language.train(docs.limit(0))).collect()} == {"und"}


def test_tokens_round_trip(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)
    got = tokens.decode(tokens.encode(docs, ranks), ranks).collect()
    assert sorted(map(repr, tokens.round_trip(docs, ranks).collect())) == sorted(map(repr, got))
    assert len(got) == docs.count()
    plain = tokens.Encoder(open(ranks, "rb").read()).words
    for r in got:
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
        assert np.frombuffer(r["tokens"], "<u4").tolist() == plain.encode_ordinary(r["text"] or "")


def test_long_text_is_cut_only_at_safe_places():
    encoder = tokens.Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE), "rb").read())
    r = random.Random(1)
    for _ in range(500):
        text = "".join(r.choices("ab1 '\n\t  .\x1c\x85é ", k=60))
        parts = [i for p in tokens.pieces(text, 5) for i in encoder.words.encode_ordinary(p)]
        assert parts == encoder.words.encode_ordinary(text)
    assert encoder.decode(encoder.encode("x" + " " * 2_000_000 + "y")) == b"x" + b" " * 2_000_000 + b"y"


@pytest.mark.parametrize("broadcast_rows", [contamination.BROADCAST_ROWS, 0])
def test_contamination_equals_brute_force(spark, docs, broadcast_rows):
    texts = [docs.where("doc_id = 4").first()["text"], " ".join(prose(99, 60).split()[5:30]).upper(), prose(5, 3), None, "..."]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in enumerate(texts):
        w = split(text)
        for a in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[a : a + 10]), set()).add(i)
    want = []
    for r in docs.collect():
        w, hit, found = split(r["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[a : a + size])):
                    hit |= set(range(a, a + size))
                    found |= ids
        want.append((r["doc_id"], len(w), len(hit), sorted(found)))
    got = contamination.find(docs, items, broadcast_rows=broadcast_rows).withColumn("n_hit", contamination.covered(contamination.F.col("spans"))).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in got), key=str) == sorted(want, key=str)
    assert contamination.remove_contaminated(docs, items).count() == sum(not x[2] for x in want)
    assert contamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(docs):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    prints = {(r["doc_id"], r["fp"]) for r in got}
    for r in got:
        reached, queue = {(r["doc_id"], r["fp"])}, [r["fp"]]
        while queue:
            one = queue.pop()
            near = {x for x in prints - reached if ((x[1] ^ one) & (1 << 64) - 1).bit_count() <= 4}
            reached |= near
            queue += [x[1] for x in near]
        assert r["component_id"] == min(x[0] for x in reached if x[0] is not None or len(reached) == 1)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["component_id"] for r in got})


def test_different_texts_with_null_or_shared_ids_stay(spark):
    texts = [prose(700 + i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (2, texts[3]), (2, texts[4])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4])])


@pytest.mark.parametrize("part", [passages.SORT_ROWS, 3])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, part):
    """Small parts make most anchors of the shared passages frequent ones."""
    monkeypatch.setattr(passages, "SORT_ROWS", part)
    order = {True: -(1 << 63)}
    texts = [(order.get(r["doc_id"] is None, r["doc_id"]), (r["text"] or "").encode()) for r in docs.collect()]
    first = {}
    for doc, data in texts:
        for a in range(len(data) - 99):
            first[data[a : a + 100]] = min(first.get(data[a : a + 100], (doc, a)), (doc, a))
    want = []
    for doc, data in texts:
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if first[data[a : a + 100]] < (doc, a):
                gone[a : a + 100] = True
        want.append((doc, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = [(order.get(r["doc_id"] is None, r["doc_id"]), bytes(r["kept_bytes"])) for r in passages.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_likelihood_counts_and_sums(spark, docs):
    training = docs.where("doc_id % 2 = 0")
    counts = Counter()
    for r in training.collect():
        counts.update([*(r["text"] or "").encode().lower().split(), b""])
    total, kinds = sum(counts.values()), len(counts)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in likelihood.score(docs, training).collect():
        words = [*(texts[r["doc_id"]] or "").encode().lower().split(), b""]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert r["score"] < 0
    assert likelihood.score(docs.limit(0), training).count() == 0


def test_likelihood_learns_from_whole_texts(spark):
    """Few but long texts with a plain order of words: their beginnings alone teach too little."""
    rows = [(i, " ".join("abcdefgh"[(i + j) % 8] for j in range(6000))) for i in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for r in likelihood.score(texts, texts).collect():
        assert r["score"] > r["base_score"] / 4


def test_quality_held_out(spark):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{w}$$$" for w in prose(i, 60).split()), i % 2) for i in range(200)]
    net = quality.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    fresh = [(i, prose(5000 + i, 60), "k") for i in range(20)] + [(-i, " ".join(f"{w}$$$" for w in prose(6000 + i, 60).split()), "k") for i in range(1, 21)]
    got = quality.score(spark.createDataFrame([*fresh, (0, None, "k")], "doc_id long, text string, score string"), net).collect()
    assert len(got) == 41 and sum((r["score"] >= 0.7) == (r["doc_id"] >= 0) for r in got) >= 38


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "x" * 200
    rows = [(i, f"http://a.example.com/{i % 3}", long) for i in range(5)] + [(7, None, None), (8, "http://[bad", "short"), (9, "x\ny", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path)
    directory = warc.index(warc.write(pages, folder), folder)
    got = {r["page_id"]: r for r in warc.look_up(pages, directory, folder).collect()}
    assert len(got) == 8
    for i, _, html in rows:
        assert got[str(i)]["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        assert got[str(i)]["refers_to"] == ("0" if 0 < i < 5 else None)
    one = warc.look_up(pages.where("page_id = 1"), directory, folder).collect()
    assert {r["page_id"] for r in one} == {"1", "4"}


def test_reply_trees(spark):
    messages = [("t", "a", None, "user", "hi </s>", 0.0), ("t", "b", "a", "assistant", "<|end|>\n", 1.0), ("t", "c", "a", "assistant", "no", 0.5), ("t", "d", "c", "user", None, 0.9), ("t", "x", "y", "user", "ring", 0.0), ("t", "y", "x", "user", "ring", 0.0)]
    df = spark.createDataFrame(messages, "tree_id string, node_id string, parent_id string, role string, text string, score double")
    got = {r["rank"]: r for r in chat.format_trees(df, branches=2).collect()}
    assert chat.parse_turns(got[1]["formatted"]) == [("user", "hi </s>"), ("assistant", "<|end|>\n")]
    assert chat.parse_turns(got[2]["formatted"]) == [("user", "hi </s>"), ("assistant", "no"), ("user", "")]
    span = got[1]["loss_spans"][0]
    assert chat.unescape(got[1]["formatted"][span["start"] : span["end"]]) == "<|end|>\n"
    for text in ("[INST]", "<\\s>", "<<SYS>>\\", "a\\n[\\/INST]"):
        assert chat.unescape(chat.escape(text)) == text


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 16))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (0, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id % 50 = 0")).toPandas()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q, found in got.groupby("query_id"):
        near = unit @ unit[q]
        near[q] = -9
        hits += len(set(np.argsort(-near, kind="stable")[:5]) & set(found["vec_id"]))
    assert hits >= 0.9 * 5 * 60 and len(got) == 300
    assert got[got["query_id"] == 150]["vec_id"].tolist() == [100, 101, 102, 103, 104]
    assert neighbours.search(table.limit(0), table).count() == 0


def test_neighbours_of_every_vector_length(spark):
    x = [(i, [1.0, float(i)]) for i in range(8)] + [(10 + i, [1.0, float(i), 0.0]) for i in range(3)] + [(20, [1.0])]
    table = spark.createDataFrame(x, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id IN (0, 10, 20)"), k=2).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(0, 1, 1), (0, 2, 2), (10, 1, 11), (10, 2, 12)]


def test_neighbours_are_complete_where_leaves_are_small(spark):
    """Without a wanted recall one leaf is visited, and no leaf holds 200 vectors."""
    x = np.random.default_rng(1).normal(size=(3000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id % 100 = 0"), k=200, recall=0).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [200] * 30
