"""Document quality by gradient-boosted trees over text statistics.

Every text becomes a row of numbers (lengths, kinds of characters, repetition)
in one pass. Trees are grown on histograms of those numbers from a bounded
sample of labelled documents, flattened into arrays, and applied to whole Arrow
batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import keep_decided, python_ready, stored
from pricegrid.llm.word_hashes import SLICE_BYTES, mix, text_bytes, word_hashes

SAMPLE = 50_000  # labelled documents that the trees learn from, at most
THRESHOLD = 0.7

_KINDS = ("upper", "digit", "stop", "comma", "symbol", "bar", "newline", "other")
_KIND = np.full(256, len(_KINDS), np.uint8)
for _kind, _bytes in enumerate((range(65, 91), range(48, 58), b".!?", b",;:", b"#$%&*+-/<=>@\\^_~(){}[]\"'`", b"|", b"\n", range(128, 256))):
    _KIND[list(_bytes)] = _kind
FEATURES = ("bytes", "words", "word_length", "line_words", *_KINDS, "distinct_words", "distinct_pairs", "top_word", "repeats", "marks_per_word")


def _spread(values: np.ndarray) -> tuple[float, float]:
    """The share of distinct values, and that of the most frequent one."""
    if not len(values):
        return 1.0, 0.0
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return len(first) / len(values), np.diff(first, append=len(values)).max() / len(values)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A float row of ``FEATURES`` for each text; all zero shares for null and blank texts."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(data, offsets)
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for i, (a, b, u, v) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True)):
        kinds = sum(np.bincount(_KIND[data[at : min(at + SLICE_BYTES, b)]], minlength=len(_KINDS) + 1) for at in range(a, b, SLICE_BYTES))
        n, own = v - u, words[u:v]
        if not n:
            continue
        distinct, top = _spread(own)
        pairs = _spread(mix(own[:-1]) + own[1:])[0]
        marks = kinds[2] + kinds[3] + kinds[4] + kinds[5]
        out[i] = (np.log1p(b - a), np.log1p(n), (b - a) / n, n / (kinds[6] + 1), *(kinds[:-1] / (b - a)), distinct, pairs, top, np.mean(own[1:] == own[:-1]) if n > 1 else 0, marks / n)
    return out


class BoostedTrees:
    """Complete binary trees as arrays: ``feature`` and ``cut`` (trees, inner nodes), ``leaf`` (trees, leaves)."""

    def __init__(self, base: float, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray):
        self.base, self.feature, self.cut, self.leaf = base, feature, cut, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> BoostedTrees:
    """Logistic boosting on histograms. With one class or no rows the score is constant."""
    inner, n_features = 2**depth - 1, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(n_features)], axis=1)
    slot = binned + np.arange(n_features) * bins
    feature, cut, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total, rows = np.full(len(y), base), np.arange(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node, bin_cut = np.zeros(len(y), int), np.full(inner, bins)
        for level in range(depth):
            begin, width = 2**level - 1, 2**level
            where = ((node - begin)[:, None] * (n_features * bins) + slot).ravel()
            shape = (width, n_features, bins)
            g, h = (np.bincount(where, np.repeat(v, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2) for v in (gradient, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all**2 / (h_all + smooth)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            feature[t, begin : begin + width], bin_cut[begin : begin + width], cut[t, begin : begin + width] = f, b, edges[b, f]
            node = 2 * node + 1 + (binned[rows, feature[t, node]] > bin_cut[node])
        node -= inner
        leaf[t] = rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + smooth)
        total += leaf[t, node]
    return BoostedTrees(base, feature, cut, leaf)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = text_statistics(batch.column(2))
        ends = np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURES)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(ends, numbers.ravel())], names=["id", "text_key", "numbers"])


def _matrix(numbers: pa.Array) -> np.ndarray:
    return numbers.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _apply(model):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.value.score(_matrix(batch.column(2))))], names=["id", "text_key", "score"])

    return apply


def is_held_out(id_col: str = "doc_id"):
    """A quarter of all ids, by checksum, whose labels the trees never see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """One row per row of ``docs``: its id, held_out, score, predicted and text_key.

    ``score`` is the estimated probability of label 1 and depends on the text
    alone; null and blank texts get the score of an empty text. The trees learn
    from at most ``sample`` labelled documents, chosen by a hash of their ids; rows
    without a label or an id, and held-out ids, are not among them. Without labels
    the score is 0.5.
    """
    spark = docs.sparkSession
    texts = python_ready(docs).select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string"))
    numbers = stored(texts.mapInArrow(_measure, "id bigint, text_key bigint, numbers array<float>"), "text-statistics")
    chosen = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label")).filter(F.col("label").isNotNull() & F.col("id").isNotNull())
    chosen = chosen.filter(~is_held_out("id")).orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    learned = numbers.join(F.broadcast(chosen), "id").select("numbers", "label").orderBy(F.xxhash64("numbers"), "label").limit(sample).toArrow()
    x, y = _matrix(learned["numbers"].combine_chunks()), learned["label"].to_numpy().astype(float)
    model = spark.sparkContext.broadcast(fit_trees(x, y))
    scored = numbers.mapInArrow(_apply(model), "id bigint, text_key bigint, score double")
    return scored.select(
        F.col("id").alias(id_col), is_held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "text_key"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents predicted to be of low quality."""
    scored = score_quality(docs, labels, id_col=id_col, text_col=text_col)
    return keep_decided(docs, scored.withColumn("kept", F.col("predicted") == 1), id_col, text_col)
