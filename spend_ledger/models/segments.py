"""Customer segments, found by k-means on the mix of services that each customer pays for."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, row_number
from pyspark.sql.types import StructType

from spend_ledger.functions.money import exact_sum
from spend_ledger.operators.costs import filter_project_lines
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.workspace import materialize

NUM_SEGMENTS = 5


@dataclass(frozen=True)
class Segmentation:
    """`customers` has one row per customer; `profiles` has each segment's size and mean share per service."""

    customers: DataFrame
    profiles: DataFrame


def compute_service_shares(lines: DataFrame) -> DataFrame:
    """Each service's `share` of what a customer was charged for projects."""
    return (
        filter_project_lines(lines)
        .filter("cost > 0 AND service_name IS NOT NULL")
        .groupBy("sub_account_id", "service_name")
        .agg(exact_sum().alias("cost"))
        .withColumn("total", F.sum("cost").over(Window.partitionBy("sub_account_id")))
        # Whole millionths are exact as doubles, so equal mixes get equal shares at any size.
        .withColumn("share", expr("double(cost * 1000000) / double(total * 1000000)"))
        .drop("total")
    )


def segment_customers(lines: DataFrame, segments: int = NUM_SEGMENTS) -> Segmentation:
    """Cluster customers by `service_shares`. Means and distances are exact over all services."""
    shares = materialize(compute_service_shares(lines))
    members = _assign_clusters(shares, segments)
    labelled = shares.join(members, "sub_account_id")
    sizes = members.groupBy("segment").agg(expr("count(*) AS customers"))
    profiles = materialize(
        labelled.groupBy("segment", "service_name")
        .agg(expr("sum(share) AS share"))
        .join(sizes, "segment")
        .selectExpr(
            "segment", "customers", "service_name", "share / customers AS mean_share"
        )
    )
    means = profiles.withColumn(
        "squared_norm", expr("sum(mean_share * mean_share) OVER (PARTITION BY segment)")
    )
    # A service that the customer does not use adds its squared mean, which is what the norm has left over.
    unused = "greatest(max(squared_norm) - sum(mean_share * mean_share), 0)"
    customers = (
        lookup_join(labelled, means, ["segment", "service_name"])
        .groupBy("sub_account_id", "segment")
        .agg(
            expr("min(struct(-cost, service_name)).service_name AS top_service"),
            expr("max(share) AS top_share"),
            expr(
                f"sqrt(sum(pow(share - mean_share, 2)) + round({unused}, 15)) AS distance"
            ),
        )
        .select("sub_account_id", "top_service", "top_share", "segment", "distance")
    )
    return Segmentation(customers, profiles)


def _assign_clusters(shares: DataFrame, segments: int) -> DataFrame:
    """Each customer's `segment`, from a sparse vector with an axis for every service there is."""
    # One task numbers the distinct services. They are as many as one cluster centre has coordinates.
    axis = row_number().over(Window.orderBy("service_name")) - 1
    axes = materialize(
        shares.select("service_name").distinct().withColumn("axis", axis)
    )
    mixes = materialize(
        lookup_join(shares, axes, ["service_name"])
        .groupBy("sub_account_id")
        .agg(expr("sort_array(collect_list(struct(axis, share))) AS mix"))
    )
    # K-means cannot start without two different profiles, and there is nothing to learn then.
    if not mixes.selectExpr("min(xxhash64(mix)) < max(xxhash64(mix))").first()[0]:
        return mixes.selectExpr("sub_account_id", "0 AS segment")
    # SQL has no constructor for sparse vectors, but the JSON reader builds one from its stored form.
    stored = f"named_struct('type', 0, 'size', {axes.count()}, 'indices', mix.axis, 'values', mix.share)"
    vector = from_json(
        expr(f"to_json(struct({stored} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    points = materialize(
        mixes.select("sub_account_id", vector["features"].alias("features"))
    )
    model = KMeans(
        k=segments, seed=1, maxIter=20, tol=1e-3, predictionCol="segment"
    ).fit(points)
    return model.transform(points).select("sub_account_id", "segment")
