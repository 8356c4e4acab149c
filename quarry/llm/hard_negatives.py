"""Find vectors that are almost, but not quite, as close to an anchor as its positives.

An anchor's positives are the vectors of its own label with the highest inner product. Its hard
negatives have another label and a score within a given share of a positive's. Two searches do
this: one for positives, one for negatives once the positives' scores are known.

Vectors travel in blocks, and a block's rows are sorted into windows of similar direction. Each
vector keeps its angles to a few reference directions. By the triangle inequality for angles these
limit the angle between an anchor and everything in a window; with the lengths of the vectors that
gives bounds of the score. Only windows whose bounds overlap the scores still wanted are scored,
in whole numbers. The bounds leave room for rounding, so they never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored

#: Vectors in a block, anchors in a block of anchors, and vectors in a window.
BLOCK, ANCHORS, WINDOW = 8192, 4096, 512
#: Reference directions, taken from the vectors.
REFERENCES = 8
#: Radians by which two stored angles may be off.
_ROUNDING = 1e-5
_MOST = np.iinfo(np.int64).max

_BLOCK_TYPE = "ids array<long>, labels array<long>, values array<double>, angles array<float>"


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def angles_to(references: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference; a zero vector counts as at a right angle."""
    width = min(references.shape[1], vectors.shape[1])
    size = lambda m: np.linalg.norm(m, axis=1)
    both = size(vectors)[:, None] * size(references)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(both > 0, vectors[:, :width] @ references[:, :width].T / both, 0)
    return np.arccos(np.clip(cosine, -1, 1))


def score_bounds(angles: np.ndarray, sizes: np.ndarray, near: np.ndarray, far: np.ndarray,
                 short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor with the vectors of each window.

    ``angles`` and ``sizes`` (lengths) belong to the anchors. A window's vectors have angles from
    ``near`` to ``far`` to each reference and lengths from ``short`` to ``long``.
    """
    least = np.zeros((len(angles), len(near)))
    most = np.full_like(least, np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        least = np.maximum(least, np.maximum(near[:, k] - own, own - far[:, k]))
        total = np.clip(np.pi, own + near[:, k], own + far[:, k])
        most = np.minimum(most, np.minimum(total, 2 * np.pi - total))
    high, low = np.cos(np.maximum(least - _ROUNDING, 0)), np.cos(np.minimum(most + _ROUNDING, np.pi))
    high = sizes[:, None] * np.where(high > 0, long, short) * high
    low = sizes[:, None] * np.where(low < 0, long, short) * low
    return low - np.abs(low) * 1e-9 - 1, high + np.abs(high) * 1e-9 + 1


def exact_scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers. ``largest`` bounds them and all their partial sums, so
    floats are exact up to the size of their fraction; beyond 64 bits scores stay at the limit."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if largest < 1 << 23:
        return a.astype(np.float32) @ b.astype(np.float32).T
    if largest < 1 << 52:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).astype(object) @ whole(b).astype(object).T, -_MOST, _MOST).astype(np.int64)


class Best:
    """The first ``k`` vectors for every list: highest score first, ties by smaller id."""

    def __init__(self, lists: int, k: int):
        self.scores = np.full((lists, k), -_MOST)
        self.ids = np.full((lists, k), _MOST)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched, k = np.unique(at), self.scores.shape[1]
        at = np.concatenate((np.repeat(touched, k), at))
        scores = np.concatenate((self.scores[touched].ravel(), scores))
        ids = np.concatenate((self.ids[touched].ravel(), ids))
        order = np.lexsort((ids, -scores, at))
        first = np.searchsorted(at[order], touched)
        kept = order[(first[:, None] + np.arange(k)).ravel()]
        self.scores[touched] = scores[kept].reshape(-1, k)
        self.ids[touched] = ids[kept].reshape(-1, k)


def _packed(references: np.ndarray, scale: int, size: int, limits: tuple[str, ...] = ()):
    """Rows with ``vec_id, label, embedding`` (and lists named in ``limits``) as blocks."""
    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: rows[name].combine_chunks() if rows[name].num_chunks != 1 else rows[name].chunk(0)
        vectors = np.floor(_matrix(column("embedding"), references.shape[1]) * scale)
        angles = angles_to(references, vectors)
        nearest = angles.argmin(1) if angles.shape[1] else np.zeros(len(angles), int)
        order = np.lexsort((angles.min(1, initial=np.pi), nearest))
        lists = [column("vec_id").to_numpy()[order], column("label").to_numpy()[order],
                 vectors[order].ravel(), angles[order].astype(np.float32).ravel()]
        lists += [_matrix_of_longs(column(name))[order].ravel() for name in limits]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists],
            ["ids", "labels", "values", "angles", *limits])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - n)
                held.append(part)
                n += part.num_rows
                batch = batch.slice(part.num_rows)
                if n == size:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)
    return run


def _matrix_of_longs(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search(k: int, same_label: bool):
    """The first ``k`` vectors for every anchor and score range, among the blocks of this task."""
    def scored(q: dict[str, np.ndarray], x: dict[str, np.ndarray], best: Best) -> None:
        slots = q["low"].shape[1]
        start = np.arange(0, len(x["ids"]), WINDOW)
        sizes, lengths = np.linalg.norm(q["values"], axis=1), np.linalg.norm(x["values"], axis=1)
        low, high = score_bounds(
            q["angles"], sizes, np.minimum.reduceat(x["angles"], start), np.maximum.reduceat(x["angles"], start),
            np.minimum.reduceat(lengths, start), np.maximum.reduceat(lengths, start))
        for w, a in enumerate(start):
            window = slice(a, a + WINDOW)
            least = np.maximum(q["low"], best.scores[:, -1].reshape(-1, slots))
            near = np.flatnonzero(((high[:, w, None] >= least) & (low[:, w, None] <= q["high"])).any(1))
            if not len(near):
                continue
            scores = exact_scores(q["values"][near], x["values"][window], float(sizes.max() * lengths[window].max()))
            ids = x["ids"][window]
            fits = (q["labels"][near, None] == x["labels"][window]) == same_label
            fits &= q["ids"][near, None] != ids
            for slot in range(slots):
                lists = near * slots + slot
                last, last_id = best.scores[lists, -1, None], best.ids[lists, -1, None]
                wanted = fits & (scores >= q["low"][near, slot, None]) & (scores <= q["high"][near, slot, None])
                wanted &= (scores > last) | ((scores == last) & (ids < last_id))
                row, column = np.nonzero(wanted)
                if len(row):
                    best.add(lists[row], scores[row, column].astype(np.int64), ids[column])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, int, Best]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                q, x = ({c: batch[mark + c][i].values.to_numpy() for c in names} for mark, names in (
                    ("anchor_", ("ids", "labels", "values", "angles", "low", "high")), ("", ("ids", "labels", "values", "angles"))))
                for side in (q, x):
                    for c in set(side) - {"ids", "labels"}:
                        side[c] = side[c].reshape(len(side["ids"]), -1)
                slots = q["low"].shape[1]
                first = int(q["ids"][0])
                if first not in found:
                    found[first] = q["ids"].copy(), slots, Best(len(q["ids"]) * slots, k)
                scored(q, x, found[first][2])
        for ids, slots, best in found.values():
            at, column = np.nonzero(best.ids < _MOST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at // slots]), pa.array((at % slots + 1).astype(np.int32)),
                 pa.array(best.ids[at, column]), pa.array(best.scores[at, column])],
                ["anchor_id", "slot", "found_id", "score"])
    return run


def _first(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Every block of anchors meets every block of vectors; no pair of single rows is ever a row."""
    anchors = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
    pairs = blocks.crossJoin(anchors.hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(_search(k, same_label), "anchor_id long, slot int, found_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
    low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """The first ``n_negatives`` hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; ``anchors`` says which
    rows to search for. Components count as ``floor(scale * component)`` and a score is the inner
    product of these. A negative's score is from ``low`` to ``high`` percent of the positive's.
    Higher scores come first, ties by smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; a
    positive without such negatives has no row. Rows with a null id, label or vector or with a
    component that is null, not finite or too large to scale take no part. Of rows that share an
    id, the one with the lowest label, then vector, counts. Short vectors count as if they went on
    with zeros. Other columns are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(anchors, F.lit(False)).alias("asked"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("embedding").toArrow()
    references = _matrix(sample["embedding"].combine_chunks())

    one = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asked")).alias("row")).select("vec_id", "row.*"))
    blocks = stored(one.drop("asked").mapInArrow(_packed(references, scale, BLOCK), _BLOCK_TYPE))
    asked = one.where("asked").drop("asked")
    parts = max(1, -(-asked.count() // ANCHORS))

    def packed(queries: DataFrame) -> DataFrame:
        return stored(queries.repartition(parts).mapInArrow(  # evenly filled blocks
            _packed(references, scale, ANCHORS, ("low", "high")), _BLOCK_TYPE + ", low array<long>, high array<long>"))

    limit = F.lit(int(_MOST))
    everything = asked.withColumns({"low": F.array(-limit), "high": F.array(limit)})
    positives = stored(_first(blocks, packed(everything), n_positives, True).select(
        "anchor_id", F.col("rank").alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))

    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * F.lit(percent) / F.lit(100)
    ranges = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(*[
        F.coalesce(F.max(F.when(F.col("slot") == slot, value)), otherwise).alias(f"{name}{slot}")
        for slot in range(1, n_positives + 1)
        for name, value, otherwise in (("low", F.ceil(share(low)).cast("long"), limit), ("high", F.floor(share(high)).cast("long"), -limit))])
    queries = asked.join(ranges, "vec_id").select("vec_id", "label", "embedding", *[
        F.array(*[f"{name}{slot}" for slot in range(1, n_positives + 1)]).alias(name) for name in ("low", "high")])
    negatives = _first(blocks, packed(queries), n_negatives, False)
    return negatives.join(positives, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
