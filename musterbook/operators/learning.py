"""Fit and apply the models used by the imputation and suggestion jobs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from musterbook.functions.columns import array_literal
from musterbook.operators.joins import lookup_join, materialize_if_small
from musterbook.operators.rows import create_small_df, union_by_name
from musterbook.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

EXTRA_CENTERS = 8
# Every iteration lowers the error, so only rounding could prevent convergence within this limit.
MAX_REFINEMENTS = 2000
# Centers have converged once they move by less than this fraction of their standard deviation.
CONVERGENCE_TOLERANCE = 0.01

Centers = Sequence[Sequence[float]]
Cluster = tuple[int, np.ndarray]


def _relative_distances(features: Sequence[str], centers: Centers) -> Column:
    """Return an array of the row's squared distance to each center, minus its squared norm."""

    def distance_sql(center: Sequence[float]) -> str:
        products = "".join(
            f" + {-2 * coord:.17e} * {name}" for name, coord in zip(features, center)
        )
        return f"{np.dot(center, center):.17e}{products}"

    return expr(
        f"CAST(array({', '.join(map(distance_sql, centers))}) AS ARRAY<DOUBLE>)"
    )


def with_cluster(df: DataFrame, features: Sequence[str], centers: Centers) -> DataFrame:
    """Add ``cluster``, the index of the center nearest to the row's features."""
    nearest = (array_position("cluster", array_min("cluster")) - 1).cast("int")
    return df.withColumn("cluster", _relative_distances(features, centers)).withColumn(
        "cluster", nearest
    )


def _summarize_clusters(
    clustered_df: DataFrame, features: Sequence[str]
) -> list[Cluster]:
    """Return the size and mean of each non-empty cluster."""
    means = array(
        *(expr(f"sum(weight * double({name})) / sum(weight)") for name in features)
    )
    cluster_stats = (
        clustered_df.groupBy("cluster").agg(F.sum("weight"), means).collect()
    )
    return [(size, np.array(mean)) for _, size, mean in sorted(cluster_stats)]


def _merge_clusters(clusters: list[Cluster], num_clusters: int) -> list[Cluster]:
    """Merge the pair that adds the least error (Ward linkage) until ``num_clusters`` remain."""

    def merge_cost(pair: tuple[int, int]) -> float:
        (size, mean), (other_size, other_mean) = (clusters[index] for index in pair)
        return (
            size * other_size / (size + other_size) * ((mean - other_mean) ** 2).sum()
        )

    while len(clusters) > num_clusters:
        first, second = min(combinations(range(len(clusters)), 2), key=merge_cost)
        sizes, means = zip(clusters.pop(second), clusters.pop(first))
        clusters.append((sum(sizes), np.average(means, axis=0, weights=sizes)))
    return clusters


def fit_kmeans(
    df: DataFrame, features: Sequence[str], num_clusters: int, seed: int = 1
) -> Centers:
    """Return ``num_clusters`` sorted k-means centers; fewer only if there are fewer distinct rows.

    With random initialization, k-means often puts two centers in one cluster and misses another.
    To avoid this, fit several times too many centers, merge them down, and refine them until they
    converge. Raises ``RuntimeError`` if they do not converge.
    """
    points_df = materialize(df.groupBy(*features).agg(count("*").alias("weight")))
    if (
        len(head := points_df.select(*features).take(EXTRA_CENTERS * num_clusters))
        <= num_clusters
    ):
        return sorted([float(value) for value in point] for point in head)
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(points_df)
    # KMeans fails if it starts with fewer than k centers. Sampling k distinct points prevents that.
    kmeans = KMeans(k=len(head), initMode="random", maxIter=2, seed=seed)
    kmeans.setParams(weightCol="weight", predictionCol="cluster")
    clusters = _merge_clusters(
        _summarize_clusters(kmeans.fit(vectors_df).transform(vectors_df), features),
        num_clusters,
    )

    for _ in range(MAX_REFINEMENTS):
        centers = [mean for _, mean in clusters]
        if len(centers) < num_clusters:
            # Reinitialize an empty cluster at the point farthest from its nearest center.
            squared_norm = sum(F.pow(name, 2) for name in features)
            farthest_first = (
                array_min(_relative_distances(features, centers)) + squared_norm
            ).desc()
            farthest_point = (
                points_df.orderBy(farthest_first, *features).select(*features).first()
            )
            centers.append(np.array(farthest_point, dtype=float))
        clusters = _summarize_clusters(
            with_cluster(points_df, features, centers), features
        )
        means = np.array([mean for _, mean in clusters])
        tolerance = CONVERGENCE_TOLERANCE * means.std(axis=0).max()
        if len(means) == num_clusters and np.abs(means - centers).max() <= tolerance:
            return sorted(center.tolist() for center in centers)
    raise RuntimeError(
        f"the cluster centers still move after {MAX_REFINEMENTS} refinements"
    )


def fit_least_squares(
    df: DataFrame, group_col: str, features: Sequence[str], target_col: str
) -> DataFrame:
    """Fit ordinary least squares with an intercept for each of a few groups, in a single pass.

    Rows with a null target are ignored. Returns ``group_col``, intercept, a ``<feature>_weight``
    per feature, and training_rows. If the fit is not unique, the minimum-norm solution is used.
    """
    variables = [*features, target_col]
    covariances = [array(*(covar_pop(x, y) for y in variables)) for x in features]
    moments_df = (
        df.filter(col(target_col).isNotNull())
        .groupBy(group_col)
        .agg(count("*"), array(*map(avg, variables)), array(*covariances))
    )
    fits = []
    for group, row_count, means, covariance in moments_df.collect():
        matrix = np.array(covariance)
        weights = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=None)[0]
        fits.append(
            (
                group,
                means[-1] - float(weights @ means[:-1]),
                *weights.tolist(),
                row_count,
            )
        )
    weight_columns = "".join(f"{feature}_weight double, " for feature in features)
    schema = (
        f"{group_col} string, intercept double, {weight_columns}training_rows bigint"
    )
    return create_small_df(df.sparkSession, fits, schema)


def predict_least_squares(features: Sequence[str]) -> Column:
    """Return the prediction for a row that has been joined to its fitted coefficients."""
    return sum(
        (col(name) * col(f"{name}_weight") for name in features), col("intercept")
    )


def fit_classifier(
    train_df: DataFrame, featurizers: Sequence[Transformer], classifier: Estimator
) -> PipelineModel:
    """Fit a pipeline that predicts the string label ``actual``.

    The model adds a ``predicted`` column and does not need the label at inference time.
    """
    indexer = StringIndexer(inputCol="actual", outputCol="label").fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return Pipeline(stages=[*featurizers, classifier, label_decoder]).fit(
        indexer.transform(train_df)
    )


def holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with test_rows, model accuracy and the majority-class baseline accuracy.

    The baseline always predicts the most frequent label in the training split.
    """
    # Select the splits separately so that predictions are computed only for the test rows.
    train_df = predictions_df.filter(col("split") == TRAIN).select("split", "actual")
    test_df = predictions_df.filter(col("split") == TEST).select(
        "split", "actual", "predicted"
    )
    per_label = union_by_name([train_df, test_df]).groupBy("actual")
    per_label = per_label.agg(
        count_if(col("split") == TRAIN).alias("trained"),
        count_if(col("split") == TEST).alias("tested"),
        count_if(col("predicted") == col("actual")).alias("right"),
    )
    test_count = coalesce(F.sum("tested"), lit(0))
    baseline_correct = min_by("tested", struct(-col("trained"), "actual"))
    return per_label.agg(
        test_count.alias("test_rows"),
        try_divide(F.sum("right"), test_count).alias("accuracy"),
        try_divide(baseline_correct, test_count).alias("baseline_accuracy"),
    )


def item_affinities(baskets_df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return ``pull`` for each basket item: an array of its co-occurrence scores with ``items``.

    ``baskets_df`` has one row per distinct ``basket`` of items, with its number of ``holders``.
    Each holder contributes one unit of weight per item, split evenly across the basket's other
    items, so that large baskets do not dominate small ones.
    """
    weight = col("holders") / greatest(F.size("basket") - 1, lit(1))
    affinities = [
        F.sum(when(array_contains("basket", item), weight).otherwise(0))
        / F.sum("holders")
        for item in items
    ]
    return (
        baskets_df.withColumn("item", explode("basket"))
        .groupBy("item")
        .agg(array(*affinities).cast("array<double>").alias("pull"))
    )


def recommend_items(
    baskets_df: DataFrame, items: Sequence[str], top_n: int
) -> DataFrame:
    """Return each ``basket`` with the ``top_n`` new items by total affinity, as ``suggested``.

    ``items`` is the full catalog; its order breaks ties.
    """
    affinities_df = materialize_if_small(item_affinities(baskets_df, items))
    basket_items_df = baskets_df.select("basket", explode("basket").alias("item"))
    scores = array(*(F.sum(col("pull")[index]) for index in range(len(items))))
    ranking = sort_array(
        transform("scores", lambda score, index: struct(-score, index.alias("index")))
    )
    item_names = array_literal(items)
    new_items = array_except(
        transform(ranking, lambda entry: item_names[entry["index"]]), "basket"
    )
    return (
        lookup_join(basket_items_df, affinities_df, "item")
        .groupBy("basket")
        .agg(scores.cast("array<double>").alias("scores"))
        .select("basket", F.slice(new_items, 1, top_n).alias("suggested"))
    )
