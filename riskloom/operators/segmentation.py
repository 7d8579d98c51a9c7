"""RFM segmentation: z-scored k-means over customers and the high-risk segment.

Customers are scaled with population statistics (one aggregation), assembled
into vectors and persisted once; MLlib k-means then runs ``n_init`` times
from different seeds and the fit with the lowest training cost is kept.
Clusters are renumbered by centroid so the numbering does not depend on the
seed that won.  Only centroids and scalars reach the driver.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.aggregates import validate_rfm
from riskloom.operators.quantiles import exact_quantiles, unpivot_numeric

log = logging.getLogger(__name__)

RFM = ["Recency", "Frequency", "Monetary"]


class RFMSegmenter:
    """Fitted scaler + centroids; assigns each customer to its nearest centroid."""

    def __init__(self, n_clusters: int = 3, n_init: int = 10, max_iter: int = 300, seed: int = 42,
                 allow_zero_frequency: bool = True, parallelism: int = 4):
        self.n_clusters, self.n_init, self.max_iter, self.seed = n_clusters, n_init, max_iter, seed
        self.parallelism = parallelism
        self.allow_zero_frequency = allow_zero_frequency
        self.zero_frequency_customers = 0
        self.means: list[float] = []
        self.stds: list[float] = []
        self.centroids: list[list[float]] = []
        self.training_cost: float | None = None
        self.high_risk_cluster: int | None = None

    def state(self) -> dict:
        """The fitted scaler and centroids as plain values, for ``from_state``."""
        return {"means": self.means, "stds": self.stds, "centroids": self.centroids,
                "training_cost": self.training_cost, "high_risk_cluster": self.high_risk_cluster}

    @classmethod
    def from_state(cls, state: dict) -> "RFMSegmenter":
        """A fitted segmenter again; it assigns customers as the saved one did."""
        segmenter = cls(n_clusters=len(state["centroids"]))
        segmenter.means, segmenter.stds = state["means"], state["stds"]
        segmenter.centroids, segmenter.training_cost = state["centroids"], state["training_cost"]
        segmenter.high_risk_cluster = state.get("high_risk_cluster")
        return segmenter

    def _scaled(self, rfm: DataFrame) -> DataFrame:
        cols = {}
        for c, m, s in zip(RFM, self.means, self.stds):
            x = F.col(c).cast("double")
            cols[f"_z_{c}"] = (x - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        return rfm.withColumns(cols)

    def fit(self, rfm: DataFrame) -> "RFMSegmenter":
        # customers whose every value is missing have Frequency 0: a real, if
        # extreme, point of the RFM space; negative values always fail
        self.zero_frequency_customers = validate_rfm(rfm, self.allow_zero_frequency)
        if self.zero_frequency_customers:
            log.warning("%d customers have no usable value (Frequency 0)", self.zero_frequency_customers)
        stats = rfm.agg(*[F.avg(c).alias(f"m_{c}") for c in RFM],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in RFM]).first()
        self.means = [float(stats[f"m_{c}"]) for c in RFM]
        self.stds = [float(stats[f"s_{c}"] or 0.0) for c in RFM]
        z_cols = [f"_z_{c}" for c in RFM]
        scaled = self._scaled(rfm).select(*z_cols).persist(StorageLevel.MEMORY_AND_DISK)
        points = VectorAssembler(inputCols=z_cols, outputCol="features").transform(scaled).select("features")

        def start(i: int):
            km = KMeans(k=self.n_clusters, maxIter=self.max_iter, seed=self.seed + i, tol=1e-4,
                        featuresCol="features")
            model = km.fit(points)
            return model.summary.trainingCost, i, model

        try:
            # restarts are independent Spark jobs: submit them concurrently from the driver
            # each thread gets its own copy of Spark's thread-local job properties
            with ThreadPoolExecutor(max_workers=min(self.n_init, self.parallelism)) as pool:
                fits = list(pool.map(inheritable_thread_target(rfm.sparkSession)(start), range(self.n_init)))
            best = min(fits, key=lambda f: (f[0], f[1]))
            self.training_cost = best[0]
            self.centroids = self._polish([list(map(float, c)) for c in best[2].clusterCenters()], scaled)
        finally:
            scaled.unpersist()
        return self

    def _distances(self, centers: list[list[float]]) -> list:
        return [F.struct(sum(F.pow(F.col(f"_z_{c}") - F.lit(v), 2) for c, v in zip(RFM, center)).alias("d"),
                          F.lit(k).alias("k")) for k, center in enumerate(centers)]

    def _nearest(self, centers: list[list[float]]):
        dists = self._distances(centers)
        return (F.least(*dists) if len(dists) > 1 else dists[0])["k"]

    def _polish(self, centers: list[list[float]], scaled: DataFrame) -> list[list[float]]:
        """Lloyd steps until the members of every cluster are nearest to their own mean.

        MLlib stops once centers move less than its tolerance; a few exact
        steps (one aggregation over the customers each) make the centroids the
        member means and every customer nearest its own cluster's mean.  Every
        step lowers the total distance, so the loop ends.  A cluster without
        members restarts at the customer farthest from its center.
        """
        while True:
            assigned = scaled.withColumn("_k", self._nearest(centers))
            rows = assigned.groupBy("_k").agg(*[F.avg(f"_z_{c}").alias(c) for c in RFM]).collect()
            means: list = [None] * len(centers)
            for r in rows:
                means[r["_k"]] = [float(r[c]) for c in RFM]
            if None in means:
                gap = F.least(*self._distances(centers)) if len(centers) > 1 else self._distances(centers)[0]
                far = scaled.select(F.max(F.struct(gap["d"].alias("d"), *[f"_z_{c}" for c in RFM])).alias("far")).first().far
                if not far["d"]:  # fewer distinct customers than clusters
                    return sorted(centers)
                centers = [m or c for m, c in zip(means, centers)]
                centers[means.index(None)] = [float(far[f"_z_{c}"]) for c in RFM]
                continue
            moved = assigned.where(self._nearest(means) != F.col("_k")).limit(1).count()
            centers = means
            if not moved:
                break
        return sorted(centers)

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Adds ``Cluster`` (int): the nearest centroid, ties to the lowest number."""
        scaled = self._scaled(rfm)
        return scaled.withColumn("Cluster", self._nearest(self.centroids).cast("int")) \
            .drop(*[f"_z_{c}" for c in RFM])


def cluster_profiles(seg: DataFrame) -> DataFrame:
    """Per cluster: size, share and mean / exact median / sample std of R, F, M, rounded half-even."""
    stats = seg.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("Size"),
        *[F.avg(c).alias(f"{c}_mean") for c in RFM],
        *[F.stddev_samp(c).alias(f"{c}_std") for c in RFM])
    med = exact_quantiles(unpivot_numeric(seg, RFM, keys=["Cluster"]), ["Cluster", "column_name"], "x", [0.5])
    med = med.groupBy("Cluster").agg(*[F.max(F.when(F.col("column_name") == c, F.col("q0"))).alias(f"{c}_median")
                                       for c in RFM])
    # one row per cluster: the share window runs over k rows
    share = F.lit(100.0) * F.col("Size") / F.sum("Size").over(Window.partitionBy())
    out = stats.join(med, "Cluster", "left").withColumn("Percentage", share)
    cols = []
    for c in RFM:
        cols += [F.bround(f"{c}_mean", 2).alias(f"{c}_mean"), F.bround(f"{c}_median", 2).alias(f"{c}_median"),
                 F.bround(f"{c}_std", 2).alias(f"{c}_std")]
    return out.select(F.col("Cluster").cast("int").alias("Cluster"), *cols, "Size",
                      F.bround("Percentage", 2).alias("Percentage"))


def high_risk_scores(profiles: DataFrame) -> DataFrame:
    """Disengagement score per cluster from min-max scaled rounded means; one cluster flagged."""
    w = Window.partitionBy()

    def scaled(c):
        return (F.col(c) - F.min(c).over(w)) / (F.max(c).over(w) - F.min(c).over(w) + F.lit(1e-10))

    scored = profiles.select("Cluster", (scaled("Recency_mean") - scaled("Frequency_mean")
                                         - scaled("Monetary_mean")).alias("risk_score"))
    scored = scored.withColumn("risk_score", F.when(~F.isnan("risk_score"), F.col("risk_score")))
    # k rows: the ordering window is tiny
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("risk_score"), "Cluster"))
    any_defined = F.max(F.col("risk_score").isNotNull().cast("int")).over(w) == 1
    flag = F.when(any_defined, best == 1).otherwise(F.col("Cluster") == 0)
    return scored.withColumn("is_high_risk_cluster", flag).select("Cluster", "risk_score", "is_high_risk_cluster")


def label_customers(seg: DataFrame, scores: DataFrame) -> DataFrame:
    """``is_high_risk`` = 1 for members of the flagged cluster (k-row table, broadcast)."""
    flagged = scores.where("is_high_risk_cluster").select(F.col("Cluster").alias("_hr"))
    out = seg.crossJoin(F.broadcast(flagged.limit(1)))
    return out.withColumn("is_high_risk", (F.col("Cluster") == F.col("_hr")).cast("int")).drop("_hr")


def cluster_summary(profiles: DataFrame, scores: DataFrame, reference_time: DataFrame,
                    n_clusters: int) -> DataFrame:
    """Profiles with the cluster count, the high-risk cluster and the reference date."""
    hr = scores.where("is_high_risk_cluster").select(F.col("Cluster").alias("high_risk_cluster")).limit(1)
    ref = reference_time.select(F.date_format("reference_time", "yyyy-MM-dd").alias("reference_date"))
    out = profiles.crossJoin(F.broadcast(hr)).crossJoin(F.broadcast(ref))
    return out.select("Cluster", F.lit(n_clusters).cast("int").alias("n_clusters"),
                      F.col("high_risk_cluster").cast("int").alias("high_risk_cluster"), "reference_date",
                      "Size", "Percentage", *[f"{c}_{s}" for c in RFM for s in ("mean", "median", "std")])
