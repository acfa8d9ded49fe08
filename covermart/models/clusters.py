"""Client segmentation by recency, frequency, monetary value (RFM) and digital purchase share."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from covermart.functions.money import total
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

CLUSTER_FEATURES = (
    "ln(purchases)",
    "ln(1 + greatest(premium, 0))",
    "ln(1 + recency_days)",
    "digital_share",
)

_CELLS_PER_DEVIATION = 10
_CELLS_PER_TASK = 20_000


def build_purchase_features(book: Book, run_date: date) -> DataFrame:
    """Aggregate purchase count, premium, recency and digital share per client as of the run date."""
    return (
        build_purchases(book, up_to=run_date)
        .groupBy("cli_num")
        .agg(
            expr("count(*) AS purchases"),
            total("premium").alias("premium"),
            expr(f"datediff(DATE '{run_date}', max(issue_date)) AS recency_days"),
            expr("count_if(is_digital) / count(*) AS digital_share"),
        )
    )


def with_clusters(df: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``cluster_id`` from k-means over the standardized ``CLUSTER_FEATURES``.

    Centroids are fitted to a fine grid of cells, each weighted by its client count. Every client
    contributes, but k-means iterates over a table whose size levels off as the book grows.
    """
    df = materialize(df)
    moments = df.selectExpr(
        *[f"array(avg({c}), stddev_pop({c}))" for c in CLUSTER_FEATURES]
    ).first()
    if moments[0][0] is None:
        return df.withColumn("cluster_id", lit(0))
    scaled = [
        f"({feature} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        for feature, (mean, stddev) in zip(CLUSTER_FEATURES, moments, strict=True)
    ]
    points = df.withColumn("point", expr(f"array({', '.join(scaled)})"))
    coords = [f"point[{index}]" for index in range(len(CLUSTER_FEATURES))]
    cell_key = ", ".join(f"floor({coord} * {_CELLS_PER_DEVIATION})" for coord in coords)
    centroid = array([expr(f"avg({coord})") for coord in coords])
    cells = materialize(
        points.groupBy(expr(f"xxhash64({cell_key}) AS cell")).agg(
            array_to_vector(centroid).alias("features"), expr("count(*) AS clients")
        )
    )
    num_partitions = cells.count() // _CELLS_PER_TASK + 1
    # Seeded initialization depends on row order, so sort to make reruns deterministic.
    cells = (
        cells.repartition(num_partitions, "cell").sortWithinPartitions("cell").persist()
    )
    # The row solver, unlike the block solver, handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=k, seed=seed, weightCol="clients", solver="row", maxIter=50, tol=0.01
    )
    model = kmeans.fit(cells).setPredictionCol("cluster_id")
    cells.unpersist()
    features_df = points.withColumn("features", array_to_vector("point"))
    return model.transform(features_df).drop("point", "features")


def customer_clusters(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Cluster the clients in ``data_dir`` into five segments to compare with the fixed VIP tiers."""
    return with_clusters(
        build_purchase_features(Book.from_folder(spark, data_dir), run_date)
    )
