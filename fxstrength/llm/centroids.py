"""Clustering vectors around centroids in whole numbers, so that every run gives the same clusters.

Components are scaled and floored.  A vector's squared distance to each centroid
comes from array functions over the centroid as a literal, and the least pair of
distance and cluster number wins.  A round moves each centroid to the floored
mean of its vectors, from one sum per component and cluster: only those sums,
a few hundred numbers however large the table, reach the driver.

Vectors of another size, or with a null or non-finite component, are left out.
Repeated rows each count.  Components are held within ``LIMIT`` so that no
distance overflows; a sum of distances beyond a long is null.  Fewer vectors than
clusters give as many clusters as vectors; no vector gives no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.session import cut_lineage

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
LIMIT = 1 << 27
LARGEST = (1 << 63) - 1


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Usable vectors as whole numbers, with the sum of their squares."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") == components) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x * scale))).cast("long"))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole")).withColumn(
        "squares", F.aggregate(F.transform("whole", lambda x: x * x), F.lit(0).cast("long"), lambda total, x: total + x))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors whose hash of seed and id comes first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(r.whole) for r in vectors.orderBy(order.asc_nulls_last(), "whole").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; the smaller number of equally near ones."""
    zero = F.lit(0).cast("long")

    def distance(centroid: list[int]) -> Column:
        products = F.zip_with("whole", F.array(*[F.lit(x).cast("long") for x in centroid]), lambda x, c: x * c)
        return F.col("squares") + sum(c * c for c in centroid) - 2 * F.aggregate(products, zero, lambda total, x: total + x)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("whole")[i]) for i in range(len(centroids[0]))]
    nearby = vectors.select("whole", nearest(centroids)["cluster"].alias("cluster"))
    found = {r[0]: [total // r[1] for total in r[2:]] for r in nearby.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect()}
    return [found.get(i, c) for i, c in enumerate(centroids)]


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Each usable vector's cluster and distance, with the totals and centroid digest of the cluster."""
    vectors = cut_lineage(whole_vectors(embeddings), "whole-vectors")
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    centroids = centroids or [[0] * COMPONENTS]  # of an empty table
    assigned = cut_lineage(vectors.select("vec_id", nearest(centroids).alias("near")), "assigned-vectors")
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("near.cluster").agg(F.sum(F.col("near.distance").cast("decimal(38,0)"))).collect()}
    fits = lambda total: F.lit(total if total <= LARGEST else None).cast("long")
    of_cluster = lambda values: F.array(*values)[F.col("near.cluster")]
    return assigned.select(
        "vec_id", "near.cluster", "near.distance",
        of_cluster([fits(inertia.get(i, 0)) for i in range(len(centroids))]).alias("cluster_inertia"),
        fits(sum(inertia.values())).alias("inertia"),
        of_cluster([F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids]).alias("centroid_sha256"))
