"""K-means clustering for device driving styles and emergency crew standby sites."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, VEHICLE
from kerbflow.functions.domains import is_moving
from kerbflow.plans.incidents import locate_incidents
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

N_DRIVING_STYLES = 3
STYLE_MIN_READINGS = 20
FAST_THRESHOLD_KMH = 40
N_STANDBY_SITES = 8
SERVICE_AREA = {"lat": (15.0, 16.0), "lon": (107.0, 108.5)}

# Clustering has converged when at most this fraction of rows is closer to another cluster's centroid.
_REASSIGNMENT_TOLERANCE = 0.002
_MAX_ITERATIONS = 200
_EPSILON = 1e-9

Centroid = list[float]


def k_means(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add each row's `cluster` and its centroid, `centre`. Scans `df` many times.

    Produces min(k, distinct feature vectors) non-empty clusters, numbered in ascending centroid order.
    MLlib fits the initial centroids but may leave a cluster empty, so its result is validated and refined here.
    """
    k = df.select(*features).distinct().limit(k).count()
    centroids = [[0.0] * len(features)]
    if k > 1:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(df)
        model = KMeans(k=k, seed=0, maxIter=100, tol=1e-5).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(features, centroids)
        assigned = df.withColumn("cluster", nearest["cluster"])
        means = dict(
            assigned.groupBy("cluster").agg(F.array(*map(F.avg, features))).collect()
        )
        centroids = sorted(means.values())
        if len(centroids) < k:
            farthest_point = F.max_by(
                F.array(*features), _nearest_centroid(features, centroids)["distance"]
            )
            centroids.append(df.agg(farthest_point).first()[0])
            continue

        new_ids = [
            centroids.index(means[cluster]) if cluster in means else -1
            for cluster in range(max(k, 1))
        ]
        relabelled = assigned.withColumn("cluster", F.lit(new_ids)[F.col("cluster")])
        if (
            k < 2
            or _compute_reassignment_rate(relabelled, features, centroids)
            <= _REASSIGNMENT_TOLERANCE
        ):
            return relabelled.withColumn(
                "centre",
                F.get(F.lit(centroids).cast("array<array<double>>"), "cluster"),
            )
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    def build_candidate(cluster: int, centroid: Centroid) -> Column:
        squared_distance = sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(features, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(cluster).alias("cluster")
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(cluster, centroid)
                for cluster, centroid in enumerate(centroids)
            )
        )
    )


def _compute_reassignment_rate(
    clustered: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> float:
    needs_reassignment = _nearest_centroid(features, centroids)["cluster"] != F.col(
        "cluster"
    )
    return clustered.agg(F.avg(needs_reassignment.cast("int"))).first()[0]


def assign_driving_styles(
    vehicles: DataFrame, n_styles: int = N_DRIVING_STYLES
) -> DataFrame:
    """Return speed statistics and a `style` cluster (0 is slowest) for each device with enough readings."""
    features = ["mean_speed", "speed_stddev", "fast_share"]
    profiles = (
        vehicles.filter(F.isnotnull("device_id") & is_moving())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.stddev_pop("speed").alias("speed_stddev"),
            F.avg((F.col("speed") > FAST_THRESHOLD_KMH).cast("int")).alias(
                "fast_share"
            ),
        )
    )
    devices = materialize(
        profiles.filter(F.col("readings") >= STYLE_MIN_READINGS), "driving-profiles"
    )
    feature_stats = devices.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    z_scores = {
        f"{name}_z": (
            (F.col(name) - mean) / stddev if (stddev or 0) > _EPSILON else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(features, feature_stats)
    }
    clustered = k_means(devices.withColumns(z_scores), list(z_scores), n_styles)
    return clustered.select("device_id", *features, F.col("cluster").alias("style"))


def assign_standby_sites(
    incidents: DataFrame, n_sites: int = N_STANDBY_SITES
) -> DataFrame:
    """Return the assigned standby site and its coordinates for each geolocated incident in the service area."""
    in_area = incidents.filter(
        F.col("lat").between(*SERVICE_AREA["lat"])
        & F.col("lon").between(*SERVICE_AREA["lon"])
    )
    positions = materialize(
        in_area.select("incident_id", "lat", "lon"), "served-incidents"
    )
    return k_means(positions, ["lat", "lon"], n_sites).select(
        *positions.columns,
        F.col("cluster").alias("site"),
        F.col("centre")[0].alias("site_lat"),
        F.col("centre")[1].alias("site_lon"),
    )


def cluster_driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into three driving styles by speed and speed variability."""
    return assign_driving_styles(read_history(spark, data_dir, VEHICLE))


def place_standby_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight standby sites for emergency crews by clustering incident locations."""
    return assign_standby_sites(
        locate_incidents(read_history(spark, data_dir, EMERGENCY))
    )
