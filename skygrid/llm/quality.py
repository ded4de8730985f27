"""Text quality by a byte-level convolutional network in numpy.

Learned filters six bytes wide slide over the whole text.  Their responses are max-pooled
over chunks of 512 bytes that overlap by half, a small hidden layer reads each chunk, and
the mean and maximum over all chunks give one probability.  A filter's response is a sum of
table look-ups by byte pair, so scoring needs no one-hot matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import column_bytes, id_remainder, row_slices, share, shared
from skygrid.sources.tables import load

WIDTH = 6
BLOCK = 256
FILTERS = 20
HIDDEN = 16
KEEP_FROM = 0.7
# Training reads about this many whole texts of each label.
SAMPLE_PER_LABEL = 1_500
EPOCHS = 10
BATCH_BYTES = 1 << 16


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into blocks with the next bytes behind them (0 after a text's end), and
    each text's first block.  An empty text is one block of zeros."""
    count = np.maximum(1, -(-np.diff(offsets) // BLOCK))
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    start = offsets[text] + (np.arange(first[-1]) - first[text]) * BLOCK
    at = start[:, None] + np.arange(BLOCK + WIDTH)
    inside = at < offsets[text + 1][:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.where(inside, at, len(data))], 0).astype(np.int32), first


class Network:
    """Weights of the filters (by place and byte), the hidden layer and the output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.w = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "hidden": rng.normal(0, 0.3, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "out_bias": np.zeros(1),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}
        self.prior = 0.0

    def pairs(self) -> list[np.ndarray]:
        f = self.w["filters"]
        return [(f[i][:, None] + f[i + 1][None]).reshape(65536, FILTERS) for i in range(0, WIDTH, 2)]

    @staticmethod
    def responses(pairs: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        ids = blocks[:, :-1] << 8 | blocks[:, 1:]
        out = pairs[0][ids[:, :BLOCK]]
        for i, table in enumerate(pairs[1:], 1):
            out += table[ids[:, 2 * i : 2 * i + BLOCK]]
        return out

    def combine(self, pooled: np.ndarray, first: np.ndarray) -> dict:
        """From the blocks' maxima to each text's log-odds, with what training needs."""
        last = np.zeros(len(pooled), bool)
        last[first[1:] - 1] = True
        after = np.minimum(np.arange(len(pooled)) + 1, len(pooled) - 1)
        after[last] = np.flatnonzero(last)
        second = pooled[after] > pooled
        chunks = np.maximum(np.where(second, pooled[after], pooled), 0)
        # A text's last block ends the chunk before it and is a chunk only if it is the first.
        use = ~last
        use[first[:-1][np.diff(first) == 1]] = True
        index = np.flatnonzero(use)
        starts = np.searchsorted(index, first[:-1])
        hidden = np.tanh(chunks[index] @ self.w["hidden"] + self.w["hidden_bias"])
        n = np.diff(np.append(starts, len(index)))
        features = np.concatenate([np.add.reduceat(hidden, starts) / n[:, None], np.maximum.reduceat(hidden, starts)], 1)
        return {"odds": features @ self.w["out"] + self.w["out_bias"], "features": features, "hidden": hidden, "chunks": chunks, "index": index, "after": after, "second": second, "n": n}

    def probability(self, data: np.ndarray, offsets: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        blocks, first = _blocks(data, offsets)
        pooled = np.concatenate([self.responses(pairs, blocks[i : i + 64]).max(1) for i in range(0, len(blocks), 64)])
        return 1 / (1 + np.exp(-np.clip(self.combine(pooled, first)["odds"] + self.prior, -60, 60).astype(np.float64)))

    def gradients(self, blocks: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict:
        pairs, peaks, tops = self.pairs(), [], []
        for i in range(0, len(blocks), 512):
            responses = self.responses(pairs, blocks[i : i + 512])
            peaks.append(responses.argmax(1))
            tops.append(np.take_along_axis(responses, peaks[-1][:, None], 1)[:, 0])
        peak, pooled = np.concatenate(peaks), np.concatenate(tops)
        x = self.combine(pooled, first)
        odds = (1 / (1 + np.exp(-np.clip(x["odds"], -30, 30))) - label) / len(label)
        text = np.repeat(np.arange(len(label)), x["n"])
        mean, top = self.w["out"][:HIDDEN], self.w["out"][HIDDEN:]
        is_top = x["hidden"] == x["features"][text, HIDDEN:]
        hidden = odds[text, None] * (mean / x["n"][text, None] + top * is_top) * (1 - x["hidden"] ** 2)
        chunk = (hidden @ self.w["hidden"].T) * (x["chunks"][x["index"]] > 0)
        second = x["second"][x["index"]]
        block = np.zeros_like(pooled)
        block[x["index"]] += np.where(second, 0, chunk)
        np.add.at(block, x["after"][x["index"]], np.where(second, chunk, 0))
        filters = np.zeros_like(self.w["filters"])
        row, unit = np.nonzero(block)
        for i in range(WIDTH):
            np.add.at(filters[i], (blocks[row, peak[row, unit] + i], unit), block[row, unit])
        filters[:, 0] = 0
        return {"filters": filters, "hidden": x["chunks"][x["index"]].T @ hidden, "hidden_bias": hidden.sum(0), "out": x["features"].T @ odds, "out_bias": odds.sum(keepdims=True)}


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Train on texts of both labels in equal weight, with Adam in batches of 32 texts."""
    net, rng = Network(seed), np.random.default_rng(seed)
    net.w["filters"][:, 0] = 0
    first, second, step = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2)), None, 0
    first, second = first
    groups = [np.flatnonzero(labels == x) for x in (0, 1)]
    size = max(map(len, groups))
    for epoch in range(epochs):
        order = np.stack([np.resize(rng.permutation(g), size) for g in groups], 1).ravel()
        for i in range(0, len(order), 32):
            chosen = order[i : i + 32]
            parts = [texts[j] for j in chosen]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            blocks, starts = _blocks(np.frombuffer(b"".join(parts), np.uint8), offsets)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for k, g in net.gradients(blocks, starts, labels[chosen].astype(np.float32)).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net.w[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def train(labelled: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL, epochs: int = EPOCHS) -> Network | None:
    """Fit on rows of ``labelled`` (doc_id, text, label: 0 or 1); others are ignored.

    About ``sample_per_label`` texts of each label are drawn by a hash of their id.  The
    scores follow the labels' true shares.  Returns None unless both labels occur."""
    rows = labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit("quality"), F.col("doc_id")), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 0, sample_per_label / sizes[0]).otherwise(sample_per_label / sizes[1])
    # The larger share needs no label, so Spark applies it before the texts are joined to labels.
    drawn = rows.where(draw < sample_per_label / min(sizes.values())).where(draw < share)
    sample = drawn.select("doc_id", "text", "label").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return None
    net = fit([x.encode() for x in sample["text"]], labels, epochs)
    net.prior = float(np.log(sizes[1] / sizes[0]))
    return net


def score(docs: DataFrame, net: Network | None, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the probability that a text has label 1.

    A null text is scored as an empty one.  Without a network every score is 1, so that
    nothing is rejected unseen.  Texts of any length are scored whole, repeated rows alike.  A
    column already named so is replaced."""
    docs = docs.drop(name)
    if net is None:
        return docs.withColumn(name, F.lit(1.0))
    spark = docs.sparkSession
    sent = share(spark, net)

    def run(batches):
        own = shared(sent)
        pairs = own.pairs()
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            parts = [own.probability(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], pairs) for a, b in row_slices(offsets, BATCH_BYTES * 16)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts) if parts else np.zeros(0))], [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def labelled_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, label`` of documents with one undisputed quality label."""
    one = labels.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where(F.col("label") == F.col("most"))
    return docs.select("doc_id", "text").join(one.select("doc_id", "label"), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels.

    ``predicted`` is 1 from a score of 0.7; ``held_out`` marks rows kept from training."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 4) == 2
    labels = load(spark, tables_dir, "labels").where(~held_out)
    scored = score(docs, train(labelled_quality(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
