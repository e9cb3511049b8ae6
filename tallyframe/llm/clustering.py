"""Exact k-means over vectors of whole numbers, with few distance computations.

Every vector remembers its nearest and second-nearest centroid, how far the nearest is at most, and how far all others are at least.
While the centroids have moved less than the gap between the two, nothing is computed. Otherwise the search starts at
the closer of the two remembered centroids and visits that centroid's neighbours from near to far. It ends where
no farther neighbour can beat the second-best distance found so far. Bounds are floating-point with a margin;
the distances that decide are whole numbers, so ties and results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import shared_dir, ship_package
from tallyframe.sources.tables import table_path

#: After so many rounds the remembered centroids and bounds are written anew.
RENEW = 4
_FAR = np.iinfo(np.int64).max


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def whole_vectors(embeddings: DataFrame, dims: int, scale: int = 1024) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component, for vectors with exactly `dims` finite components.

    Components are held within the range in which squared distances fit 64 bits (about 2^28 for 64 dimensions).
    """
    limit = int((2.0**60 / dims) ** 0.5)
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    held = F.transform(x, lambda c: F.greatest(F.least(c.cast("double"), F.lit(limit / scale)), F.lit(-limit / scale)))
    whole = F.transform(held, lambda c: F.floor(c * scale).cast("int"))
    return embeddings.filter((F.size(x) == dims) & finite).select("vec_id", whole.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded hashes of vec_id are smallest; fewer if there are fewer vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.orderBy(digest, "v").limit(k).select("v").collect()], np.int64)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """One round's centroids with their distances to each other and their neighbours from near to far."""

    def __init__(self, places: np.ndarray):
        self.places = places
        apart = places[:, None] - places[None]
        self.apart = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart).astype(float))
        self.near = np.argsort(self.apart, axis=1, kind="stable")
        # A centroid is its own first neighbour even if another has the same place.
        for i, row in enumerate(self.near):
            self.near[i] = [i, *row[row != i]]

    def search(self, v: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(nearest, second, squared distances to both) for vectors that remember centroids `one` and `two`."""
        d1, d2 = _squared(v, self.places[one]), _squared(v, self.places[two])
        d2[one == two] = _FAR
        swap = (d2 < d1) | (d2 == d1) & (two < one)
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
        pivot, reach, other = one.copy(), np.sqrt(d1.astype(float)), two.copy()
        left = np.arange(len(v))
        for step in range(1, len(self.places)):
            # A centroid that is nearer than the second must lie within this ball around the pivot; it shrinks as the second gets nearer.
            ball = (reach[left] + np.sqrt(d2[left].astype(float))) * (1 + 1e-9)
            c = self.near[pivot[left], step]
            inside = self.apart[pivot[left], c] <= ball
            left, c = left[inside], c[inside]
            if not len(left):
                break
            new = c != other[left]
            rows, c = left[new], c[new]
            d = _squared(v[rows], self.places[c])
            best = (d < d1[rows]) | (d == d1[rows]) & (c < one[rows])
            second = ~best & ((d < d2[rows]) | (d == d2[rows]) & (c < two[rows]))
            two[rows], d2[rows] = np.where(best, one[rows], np.where(second, c, two[rows])), np.where(best, d1[rows], np.where(second, d, d2[rows]))
            one[rows], d1[rows] = np.where(best, c, one[rows]), np.where(best, d, d1[rows])
        return one, two, d1, d2

    def assign(self, v: np.ndarray, known: tuple[np.ndarray, ...] | None, then: Centroids | None) -> tuple[np.ndarray, ...]:
        """(nearest, second, upper, lower) of each vector; `known` holds the same, from the time of the centroids `then`."""
        if known is None:
            nobody = np.zeros(len(v), np.int64)
            one, two, d1, d2 = self.search(v, nobody, np.full(len(v), min(1, len(self.places) - 1)))
            return one, two, np.sqrt(d1.astype(float)), np.sqrt(d2.astype(float))
        one, two, upper, lower = (a.copy() for a in known)
        moved = np.sqrt(np.einsum("ij,ij->i", self.places - then.places, self.places - then.places).astype(float))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        upper, lower = upper + moved[one], lower - others[one]
        open_ = np.flatnonzero(upper * (1 + 1e-9) + 1e-6 >= lower)
        one[open_], two[open_], d1, d2 = self.search(v[open_], one[open_], two[open_])
        upper[open_], lower[open_] = np.sqrt(d1.astype(float)), np.sqrt(d2.astype(float))
        return one, two, upper, lower


def _state(batch: pa.RecordBatch) -> tuple[np.ndarray, ...] | None:
    return tuple(batch.column(i).to_numpy() for i in range(2, 6)) if batch.num_columns > 2 else None


def _remember(vectors: DataFrame, now: Centroids, then: Centroids | None) -> DataFrame:
    """The vectors with their nearest and second-nearest centroid and both bounds."""
    dims = now.places.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = now.assign(_vectors(batch.column(1), dims), _state(batch), then)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, found)], names=["vec_id", "v", "nearest", "second", "upper", "lower"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {kind}, v array<int>, nearest bigint, second bigint, upper double, lower double")


def _moved(vectors: DataFrame, now: Centroids, then: Centroids) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays. Tasks send one row per centroid."""
    k, dims = now.places.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            v = _vectors(batch.column(1), dims)
            nearest = now.assign(v, _state(batch), then)[0]
            count += np.bincount(nearest, minlength=k)
            for c in np.unique(nearest):
                total[c] += v[nearest == c].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["c", "n", "total"])

    sums = vectors.mapInArrow(add, "c bigint, n bigint, total array<bigint>")
    sums = sums.groupBy("c").agg(F.sum("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dims)])
    places = now.places.copy()
    for c, n, *total in sums.collect():
        places[c] = [int(t) // n for t in total]
    return places


def cluster(embeddings: DataFrame, k: int = 8, dims: int = 64, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """k-means over `embeddings` (vec_id, embedding): one row per vector with its cluster.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256); distances are squared. Vectors of another
    length and those with null or non-finite components are left out. Repeated rows count each. With fewer than k vectors
    there are as many clusters as vectors; without any there are no rows. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    ship_package(spark)
    vectors = whole_vectors(embeddings, dims, scale)
    places = first_centroids(vectors, k, seed)
    if not len(places):
        return spark.createDataFrame([], f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    then = None
    for step in range(rounds):
        now = Centroids(places)
        if step % RENEW == 0:
            vectors, then = _remember(vectors, now, then).checkpoint(), now
        places = _moved(vectors, now, then)
    last = Centroids(places)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _vectors(batch.column(1), dims)
            nearest = last.assign(v, _state(batch), then)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.cast(pa.array(nearest), pa.int32()), pa.array(_squared(v, places[nearest]))], names=["vec_id", "cluster", "distance"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    labelled = vectors.mapInArrow(label, f"vec_id {kind}, cluster int, distance bigint").checkpoint()
    inertia = {r[0]: r[1] for r in labelled.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    totals = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in eight clusters."""
    return cluster(spark.read.parquet(table_path(data_dir, "embeddings")))
