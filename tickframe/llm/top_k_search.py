"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

Vectors become whole numbers and are lifted by one dimension so that the vectors
of largest inner product are the nearest ones. Every vector belongs to the
nearest of a few pivots. Small summaries of these cells bound how far any query
of a cell must look, so a vector is sent only to the groups of queries that it
may serve. There a task holds one group's queries and streams the vectors past
them.

Nothing is approximate: where the bounds rule out little, as with vectors spread
evenly over many dimensions, more vectors are sent.

Rows: a vector that is null or holds a null, NaN or infinite component takes no
part, nor does a row without an id. Shorter vectors are filled up with zeros.
Scaled components beyond 2**20 count as 2**20, so that sums stay exact. Of rows
that repeat an id, the one of largest vector counts. Only the id and the vector
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import mixed
from tickframe.session import store
from tickframe.sources.tables import read_table

ship_by_value(__name__)

SCALE = 64
LARGEST = 1 << 20
PIVOTS = 64                 # cells; the driver holds PIVOTS * k distances
GROUP_QUERIES = 50_000      # queries that a task holds at once
SLICE_VECTORS = 16_384      # vectors for each task that serves a group ...
MOST_SLICES = 64            # ... until a group has this many tasks; then they stream more
CHUNK_SCORES = 2_000_000    # scores computed at once
SLACK = 1e-6                # relative, for rounding in distances


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """floor(SCALE * x) of each vector's components, one row of ``width`` numbers per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.asarray(column.value_lengths())
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), width))
    out[row, place] = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST)
    return out


def extent(rows: DataFrame) -> tuple[int, int, float]:
    """Number of vectors, their greatest length and their greatest squared norm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = pc.max(batch.column("vector").value_lengths()).as_py() or 0
            norms = (whole_numbers(batch.column("vector"), width) ** 2).sum(1)
            yield pa.RecordBatch.from_pydict({"n": [len(norms)], "width": [width], "norm": [float(norms.max(initial=0))]})

    found = rows.mapInArrow(run, "n long, width long, norm double").agg(F.sum("n"), F.max("width"), F.max("norm")).first()
    return found[0] or 0, found[1] or 0, found[2] or 0.0


class Cells:
    """Pivots, and distances to them in the lifted space.

    A candidate x gets the further component sqrt(R - |x|^2), R being the largest
    squared norm, and a query q gets 0. Then |q - x|^2 = |q|^2 + R - 2 q.x, so
    order by distance is order by inner product.
    """

    def __init__(self, pivots: np.ndarray, largest: float) -> None:
        self.pivots, self.largest = pivots, largest
        self.norms = (pivots ** 2).sum(1)
        self.lifts = np.sqrt(largest - self.norms)

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        norms = (vectors ** 2).sum(1)
        lifts = np.zeros(len(vectors)) if queries else np.sqrt(self.largest - norms)
        flat = norms[:, None] + self.norms - 2 * vectors @ self.pivots.T
        return np.sqrt(flat + (lifts[:, None] - self.lifts) ** 2)


def cell_summaries(rows: DataFrame, cells: Cells, width: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of queries and largest query distance of each cell; cell and distance
    of the ``k + 1`` vectors of each cell that are nearest to its pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), width)
            asked = batch.column("asked").to_numpy(zero_copy_only=False).astype(bool)
            for queries, far in ((True, cells.distances(vectors[asked], True)), (False, cells.distances(vectors))):
                yield pa.RecordBatch.from_pydict({"asked": np.full(len(far), queries), "cell": np.argmin(far, axis=1),
                                                  "distance": far.min(axis=1)})

    placed = store(rows.mapInArrow(run, "asked boolean, cell long, distance double"), "cells")
    queries, reach = np.zeros(len(cells.pivots), np.int64), np.zeros(len(cells.pivots))
    for r in placed.where("asked").groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect():
        queries[r.cell], reach[r.cell] = r.n, r.far
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    near = placed.where("not asked").withColumn("rank", rank).where(F.col("rank") <= k + 1).toPandas()
    return queries, reach, near["cell"].to_numpy(), near["distance"].to_numpy()


def search_radii(cells: Cells, reach: np.ndarray, cell: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """How far from its pivot the ``k`` best vectors of a cell's queries may lie."""
    if len(cell) <= k:
        return np.full(len(reach), np.inf)
    lifted = np.c_[cells.pivots, cells.lifts]
    apart = np.sqrt(((lifted[:, None] - lifted[None]) ** 2).sum(2))
    # From the pivot over another pivot to its near vectors; one of these may be the query itself.
    enough = np.sort(apart[:, cell] + distance, axis=1)[:, k]
    return (2 * reach + enough) * (1 + SLACK)


def query_groups(cells: Cells, queries: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    """Neighbouring cells joined to groups of up to ``most`` queries, and each group's number of parts.

    A cell of more queries is a group in several parts.
    """
    groups: list[tuple[list[int], int]] = []
    left = set(np.flatnonzero(queries).tolist())
    while left:
        start, members, size = min(left), [], 0
        for cell in np.argsort(((cells.pivots - cells.pivots[start]) ** 2).sum(1), kind="stable").tolist():
            if cell in left and (not members or size + queries[cell] <= most):
                members.append(cell)
                size += int(queries[cell])
        left -= set(members)
        groups.append((members, -(-size // most)))
    return groups


class Search:
    """The ``k`` best vectors for each query of one group; vectors stream past by ascending id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.reach = np.sqrt((queries ** 2).sum(1).max())
        self.floor = np.full(len(ids), -np.inf)
        self.query = self.vector = self.score = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(4 * self.k, CHUNK_SCORES // len(self.ids))
        for first in range(0, len(ids), step):
            self.add_chunk(ids[first:first + step], vectors[first:first + step])

    def add_chunk(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Single precision holds whole numbers up to 2**24 exactly.
        exact = self.reach * np.sqrt((vectors ** 2).sum(1).max()) < 1 << 24
        kind = np.float32 if exact else np.float64
        scores = self.queries.astype(kind) @ vectors.astype(kind).T
        place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        same = np.flatnonzero(self.ids[place] == ids)
        scores[place[same], same] = -np.inf
        # Ids ascend, so a later vector needs a higher score than the k-th best so far.
        better = scores > self.floor[:, None]
        if len(ids) > self.k and np.count_nonzero(better) > 4 * self.k * len(self.ids):
            better &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        query, at = np.nonzero(better)
        query, vector, score = (np.r_[old, new] for old, new in (
            (self.query, query), (self.vector, ids[at]), (self.score, scores[query, at].astype(np.int64))))
        order = np.lexsort((vector, -score, query))
        query = query[order]
        kept = np.arange(len(order)) - np.searchsorted(query, query) < self.k
        self.query, self.vector, self.score = query[kept], vector[order][kept], score[order][kept]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.ids)) == self.k)
        self.floor[full] = self.score[np.searchsorted(self.query, full, "right") - 1]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"query_id": self.ids[self.query], "vec_id": self.vector, "score": self.score})


def decoded(codes: pa.Array, width: int) -> np.ndarray:
    """Vectors from their bytes; the length of a code tells the size of its numbers."""
    out = np.empty((len(codes), width))
    lengths = pc.binary_length(codes).to_numpy()
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        joined = b"".join(codes.take(pa.array(own)).to_pylist())
        out[own] = np.frombuffer(joined, f"i{length // width}").reshape(-1, width)
    return out


def top_k(df: DataFrame, k: int, is_query: Column, id: str = "vec_id", vector: str = "embedding",
          group_queries: int = GROUP_QUERIES) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. A query with fewer candidates gets them all.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asked")).where("id is not null")
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        best = rows.where(usable(F.col("vector"))).groupBy("id").agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
        rows = store(best, "vectors")
    rows = rows.where(usable(F.col("vector")))
    n, width, norm = extent(rows)
    width = max(width, 1)
    # Pivots spread like the vectors do; their number does not grow with the data.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow().column("vector").combine_chunks()
    cells = Cells(np.unique(np.r_[np.zeros((1, width)), whole_numbers(chosen, width)], axis=0), norm)
    queries, reach, *near = cell_summaries(rows, cells, width, k)
    radii = search_radii(cells, reach, *near, k)
    groups = query_groups(cells, queries, group_queries)
    slices = max(1, min(MOST_SLICES, -(-n // SLICE_VECTORS)))
    sizes = [parts * slices for _, parts in groups]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query to all tasks of its part of a group; each vector to one task of every part that may need it."""
        for batch in batches:
            ids = batch.column("id").to_numpy()
            spread = mixed(ids.astype(np.uint64))
            vectors = whole_numbers(batch.column("vector"), width)
            asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
            home = np.argmin(cells.distances(vectors[asked], True), axis=1)
            needed = cells.distances(vectors) <= radii
            coded = vectors.astype(np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1))
            codes = pa.array([v.tobytes() for v in coded], pa.binary())

            def to(task: np.ndarray, own: np.ndarray, candidate: bool) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(task, pa.int32()), pa.array(np.full(len(own), candidate)), pa.array(ids[own]),
                     codes.take(pa.array(own))], names=["task", "candidate", "id", "code"])

            for (members, parts), first in zip(groups, np.cumsum(sizes) - sizes):
                own = asked[np.isin(home, members)]
                part = (spread[own] // np.uint64(slices) % np.uint64(parts)).astype(np.int64)
                tasks = first + part[:, None] * slices + np.arange(slices)
                yield to(tasks.ravel(), np.repeat(own, slices), False)
                served = np.flatnonzero(needed[:, members].any(axis=1))
                tasks = first + (spread[served] % np.uint64(slices)).astype(np.int64)[:, None] + np.arange(parts) * slices
                yield to(tasks.ravel(), np.repeat(served, parts), True)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One task's queries, then its vectors by ascending id."""
        held, search = [], None
        for batch in batches:
            candidate = batch.column("candidate").to_numpy(zero_copy_only=False).astype(bool)
            ids, vectors = batch.column("id").to_numpy(), decoded(batch.column("code"), width)
            if not candidate.all():
                held.append((ids[~candidate], vectors[~candidate]))
            if candidate.any() and (held or search):
                search = search or Search(*map(np.concatenate, zip(*held)), k)
                search.add(ids[candidate], vectors[candidate])
        if search:
            yield search.found()

    sent = rows.mapInArrow(send, "task int, candidate boolean, id long, code binary")
    solved = (sent.repartitionById(max(sum(sizes), 1), F.col("task")).sortWithinPartitions("candidate", "id")
              .mapInArrow(solve, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors for every vector whose id is divisible by 20."""
    return top_k(read_table(spark, data_dir, "embeddings"), 20, F.col("vec_id") % 20 == 0)
