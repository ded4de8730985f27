"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts up to three bytes long holds the counts of the
bytes that followed.  A byte costs its code length under the longest known context; a byte
not seen there pays the escape probability and is looked up in the next shorter context,
down to a uniform choice among all byte values.  The counts are frozen after training, so
the code lengths of a text under every language are table look-ups that numpy does for
whole Arrow batches.  The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import column_bytes, id_remainder, share, shared, ship
from skygrid.sources.tables import load

ORDER = 3
UNKNOWN = "und"
# Training reads about this many texts of each language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 2_000
# Longest contexts kept in the look-up tables, the most frequent first.
MAX_CONTEXTS = 6_000
# Bytes scored at a time; bounds the memory of a task.
BLOCK = 1 << 20


def _contexts(data: np.ndarray, starts: np.ndarray, a: int, b: int) -> list[np.ndarray]:
    """The 1st, 2nd and 3rd byte before each of data[a:b]; 0 before a text's start."""
    out = []
    for k in range(1, ORDER + 1):
        prev = np.zeros(b - a, np.int64)
        lo = max(a, k)
        prev[lo - a :] = data[lo - k : b - k]
        near = starts[np.searchsorted(starts, a - k, "right") : np.searchsorted(starts, b)]
        for j in range(k):
            at = near + j
            prev[at[(at >= a) & (at < b)] - a] = 0
        out.append(prev)
    return out


def _count_grams(batches):
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            rows = batch.filter(pa.array([x == lang for x in langs]))
            data, offsets = column_bytes(rows.column("text"))
            starts = np.unique(offsets[:-1])
            for a in range(0, len(data), BLOCK):
                b = min(a + BLOCK, len(data))
                p1, p2, p3 = _contexts(data, starts, a, b)
                grams, n = np.unique(p3 << 24 | p2 << 16 | p1 << 8 | data[a:b], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(n, pa.int64())], ["lang", "gram", "n"])


class Model:
    """Frozen look-up tables: costs in bits by longest context, byte and language."""

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, max_contexts: int = MAX_CONTEXTS):
        self.languages = languages
        size = len(languages)
        byte = gram & 255
        seen = np.unique(byte)
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        symbol, width = self.symbol[byte], len(seen) + 1
        # Counts of every order: contexts as numbers, their last byte lowest.
        orders = []
        for k in range(ORDER + 1):
            ctx = (gram >> 8) & ((1 << 8 * k) - 1)
            keys, where = np.unique(ctx, return_inverse=True)
            orders.append((keys, where, np.bincount(where, n)))
        ranked = sorted(((-total, k, i) for k, (_, _, totals) in enumerate(orders) if k for i, total in enumerate(totals)))[:max_contexts]
        tables = [self._counts(orders[0][1], symbol, lang, n, 1, width, size)]
        probs = [self._probabilities(tables[0], np.full((1, width, size), 1 / 256))]
        row_of, rows = [{0: 0}], 1
        for k in range(1, ORDER + 1):
            keys, where, _ = orders[k]
            kept = np.array(sorted(i for _, o, i in ranked if o == k), np.int64)
            index = np.full(len(keys), -1, np.int64)
            index[kept] = np.arange(len(kept))
            use = index[where] >= 0
            counts = self._counts(index[where[use]], symbol[use], lang[use], n[use], len(kept), width, size)
            mask = (1 << 8 * (k - 1)) - 1
            base = rows - len(probs[-1])
            parents = np.array([row_of[k - 1][int(c) & mask] - base for c in keys[kept]], np.int64)
            probs.append(self._probabilities(counts, probs[-1][parents]))
            row_of.append({int(c): rows + i for i, c in enumerate(keys[kept])})
            rows += len(kept)
        self.cost = np.ascontiguousarray(-np.log2(np.concatenate(probs)).astype(np.float32).reshape(rows * width, size))
        self.width = width
        # pair: the two bytes before -> a row of `last`; last: that row and the third byte -> context.
        one = np.array([row_of[1].get(c, 0) for c in range(256)], np.int32)
        pairs = sorted(row_of[2])
        self.pair = np.repeat(np.arange(256, dtype=np.int32)[None], 256, 0).ravel()
        self.last = np.empty((256 + len(pairs), 256), np.int32)
        self.last[:256] = one[:, None]
        for i, c in enumerate(pairs):
            self.pair[c] = 256 + i
            self.last[256 + i] = row_of[2][c]
        for c, row in row_of[3].items():
            self.last[self.pair[c & 0xFFFF], c >> 16] = row

    @staticmethod
    def _counts(ctx, symbol, lang, n, contexts, width, size):
        flat = (ctx * width + symbol) * size + lang
        return np.bincount(flat, n, contexts * width * size).reshape(contexts, width, size)

    @staticmethod
    def _probabilities(counts, shorter):
        """Seen bytes share the mass with one escape per distinct byte; a context unknown
        to a language passes straight on to the shorter one."""
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / whole, 1.0)
        return np.where(counts > 0, counts / whole, escape * shorter)

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text under each language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        starts = offsets[full]
        for a in range(0, len(data), BLOCK):
            b = min(a + BLOCK, len(data))
            p1, p2, p3 = _contexts(data, starts, a, b)
            row = self.last[self.pair[p2 << 8 | p1], p3]
            cost = self.cost[row.astype(np.int64) * self.width + self.symbol[data[a:b]]]
            first, end = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
            cuts = np.maximum(starts[first:end] - a, 0)
            out[full[first:end]] += np.add.reduceat(cost.astype(np.float64), cuts, axis=0)
        return out


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit the context trees on rows of ``docs`` (doc_id, text, lang) with text and lang.

    Every language gives about ``sample_per_language`` texts at most.  Returns None when
    there is nothing to learn from."""
    ship(docs.sparkSession)
    known = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("text") != ""))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col("doc_id")), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < share[F.col("lang")]).select("text", "lang")
    grams = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if grams.empty:
        return None
    languages = sorted(set(grams["lang"]))
    where = {x: i for i, x in enumerate(languages)}
    return Model(languages, grams["lang"].map(where).to_numpy(), grams["gram"].to_numpy(), grams["n"].to_numpy())


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (doc_id, text).

    A null text, or one without any letter, is ``und`` with score 0, as is every text if
    ``model`` is None.  The score is the language's posterior probability if all languages
    are equally likely beforehand; equal codes go to the first language by name.  Repeated
    rows are scored separately, other columns of ``docs`` are ignored."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    spark = docs.sparkSession
    sent = share(spark, model)

    def score(batches):
        m = shared(sent)
        names = np.array(m.languages, object)
        for batch in batches:
            bits = m.bits(*column_bytes(batch.column("text")))
            best = bits.argmin(1)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), pa.array(np.where(letters, 1 / odds, 0.0))],
                ["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the documents.

    ``held_out`` marks the third that training never saw."""
    docs = load(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = train(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
