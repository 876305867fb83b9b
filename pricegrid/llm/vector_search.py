"""Exact top-k search by inner product, with whole blocks of vectors pruned by bounds.

Vectors become integers, are laid out so that similar ones are neighbours, and
are read in blocks. For a query, a block's bound is the sum over dimensions of the
largest product that any of its vectors could have. Each query takes the blocks in
the order of their bounds and scores them whole, until the next bound is below its
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready, stored

BLOCK = 256  # vectors with common bounds
GROUP = 256  # blocks whose bounds are ordered together, and so held by a task
PANEL = 8192  # queries sent to the tasks at a time
SCALE = 1024
_NONE = np.iinfo(np.int64).max  # the id of a missing result, and the negative of its score


def integer_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, values): each component x as floor(1024 * x). Rows without an id or with a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col(vector_col).cast("array<double>")
    usable = table.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(values, finite))
    return usable.select(F.col(id_col).cast("bigint").alias("id"), F.transform(values, lambda x: F.floor(x * SCALE)).alias("values"))


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows of ``a`` and ``b``; floating point only where it can't round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


class _Best:
    """The k best (score, id) of each query so far; equal scores prefer the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -_NONE)
        self.ids = np.full((queries, k), _NONE)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate((self.scores[rows], scores), axis=1)
        ids = np.concatenate((self.ids[rows], ids), axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(panel, width: int, k: int):
    def scan(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: _Best) -> None:
        starts = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
        order = np.argsort(-bounds, axis=1, kind="stable")
        for step in range(len(starts)):
            block = order[:, step]
            open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best.scores[:, -1])
            if not len(open_):
                return
            for b in np.unique(block[open_]):
                rows = open_[block[open_] == b]
                part = slice(starts[b], starts[b] + BLOCK)
                scores, found = _products(queries[rows], vectors[part]), np.broadcast_to(ids[part], (len(rows), len(ids[part])))
                own = found == query_ids[rows, None]
                best.add(rows, np.where(own, -_NONE, scores), np.where(own, _NONE, found))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = panel.value
        best, ids, vectors = _Best(len(query_ids), k), [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            vectors.append(_matrix(batch.column(1), width))
            if sum(map(len, ids)) >= BLOCK * GROUP:
                scan(np.concatenate(ids), np.concatenate(vectors), query_ids, queries, best)
                ids, vectors = [], []
        if ids and sum(map(len, ids)):
            scan(np.concatenate(ids), np.concatenate(vectors), query_ids, queries, best)
        found = best.ids < _NONE
        of_query = np.broadcast_to(query_ids[:, None], found.shape)[found]
        yield pa.RecordBatch.from_arrays([pa.array(of_query), pa.array(best.ids[found]), pa.array(best.scores[found])], names=["query_id", "id", "score"])

    return search


def top_k(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` other vectors with the highest scores for each row that ``is_query`` picks.

    Equal scores are ranked by id. With fewer than ``k`` others all are
    returned. Shorter vectors count as filled with zeros. Repeated ids are
    ranked once for each row. Queries reach the tasks in panels of fixed size;
    each panel is one pass over the stored vectors.
    """
    spark = table.sparkSession
    vectors = integer_vectors(python_ready(table).filter(F.col(id_col).isNotNull()), id_col, vector_col)
    size = F.transform("values", F.abs)
    strongest = F.array_position(size, F.array_max(size))
    towards = F.when(F.size("values") > 0, strongest * F.signum(F.try_element_at("values", strongest.cast("int"))))
    laid = vectors.withColumn("near", towards).repartitionByRange("near", "id").sortWithinPartitions("near", "id").select("id", "values")
    laid = stored(laid, "vectors")
    width = laid.agg(F.max(F.size("values"))).first()[0] or 1
    queries = stored(integer_vectors(table.filter(is_query), id_col, vector_col).distinct(), "queries")
    found, after = None, None
    while True:
        rest = queries if after is None else queries.filter(F.col("id") > after)
        panel = rest.orderBy("id").limit(PANEL).toArrow().combine_chunks()
        if found is not None and not len(panel):
            break
        ids = panel["id"].to_numpy()
        values = panel["values"].combine_chunks() if len(ids) else pa.array([], pa.list_(pa.int64()))
        sent = spark.sparkContext.broadcast((ids, _matrix(values, width)))
        part = stored(laid.mapInArrow(_search(sent, width, k), "query_id bigint, id bigint, score bigint"), "scores")
        found = part if found is None else found.unionByName(part)
        if len(ids) < PANEL:
            break
        after = int(ids[-1])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
