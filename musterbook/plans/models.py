"""Machine learning jobs that impute missing values and find similar characters.

Training jobs save their model to ``target``, along with an ``evaluation`` table of holdout metrics
where a holdout set applies.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from musterbook.datasets import ADULT_GROWTHS, ADULT_STARTS, POLL_ENTRY_KEY, STATS
from musterbook.functions.columns import all_not_null, array_literal
from musterbook.operators import learning
from musterbook.operators.joins import lookup_join
from musterbook.operators.membership import LINK_KEY
from musterbook.operators.neighbors import PROBES, nearest_neighbors
from musterbook.operators.rows import (
    first_per_key,
    create_small_df,
    union_by_name,
    unpivot,
)
from musterbook.plans.inputs import (
    GROWTH_COLUMNS,
    MALE,
    characters,
    read_gender_entries,
    read_growth_rates,
    single_gender,
)
from musterbook.sources.database import Draft, publish_table
from musterbook.sources.tables import read_declared, read_table
from musterbook.workspace import materialize, resolve_output_folder

MODEL_NAME = "model"
EVALUATION_TABLE = "evaluation"
# Hold out one in every N rows, selected by row_id so that the split is deterministic.
HOLDOUT_MODULUS = 5

_BASE_STAT_COLUMNS = [f"base_{stat}" for stat in STATS]
_STAT_FEATURES = ["class_base", "promoted", "expected_gains"]

# Extract character 4-grams from the name, padded with spaces to mark its start and end.
_NAME_NGRAMS_QUERY = """
    SELECT *, regexp_extract_all(concat(' ', lower(char_id), ' '), '(?s)(?=(.{4}))') AS fragments
    FROM __THIS__
"""

log = logging.getLogger(__name__)


def similar_characters(
    spark: SparkSession, data_dir: str, count: int = 5, probes: int = PROBES
) -> DataFrame:
    """Find substitutes for each character: its nearest neighbors by the eight growth rates.

    Each query searches ``probes`` cells of a k-d tree. Pass 0 for an exact search.
    """
    rates = read_growth_rates(spark, data_dir)
    return nearest_neighbors(rates, "char_id", GROWTH_COLUMNS, count, probes=probes)


def growth_archetypes(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster characters by growth rates and save the centroids as ``archetype_centers``."""
    rates = materialize(read_growth_rates(spark, data_dir))
    centers = learning.fit_kmeans(rates, GROWTH_COLUMNS, count)
    clustered = learning.with_cluster(rates, GROWTH_COLUMNS, centers)
    assignments = clustered.select("char_id", col("cluster").alias("archetype"))
    cluster_sizes = dict(assignments.groupBy("archetype").count().collect())
    centers_df = create_small_df(
        spark,
        [
            (index, cluster_sizes[index], *center)
            for index, center in enumerate(centers)
        ],
        ", ".join(
            [
                "archetype int",
                "archetype_size bigint",
                *(f"{g} double" for g in GROWTH_COLUMNS),
            ]
        ),
    )
    publish_table(
        centers_df,
        resolve_output_folder(spark, target, "archetypes"),
        "archetype_centers",
    )
    with_sizes = lookup_join(assignments, centers_df, "archetype")
    return with_sizes.select("char_id", "archetype", "archetype_size")


def _build_stat_features(
    starts: DataFrame, growths: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per start and stat with non-null features and a nullable ``entered`` label."""
    class_stats = struct("is_promoted", *GROWTH_COLUMNS, *_BASE_STAT_COLUMNS).alias(
        "job"
    )
    joined = lookup_join(starts, growths.select("char_id", *GROWTH_COLUMNS), "char_id")
    joined = lookup_join(
        joined, catalog.select("class_name", class_stats), "class_name"
    )

    def build_feature_columns(stat: str) -> dict[str, Column]:
        rate = col(f"job.growth_{stat}").cast("double") + col(f"growth_{stat}")
        return {
            "class_base": col(f"job.base_{stat}"),
            "promoted": col("job.is_promoted").cast("int"),
            "expected_gains": rate * (col("base_level") - 1.0) / 100,
            "entered": col(f"base_{stat}"),
        }

    features = unpivot(
        joined,
        ["start_id", "char_id"],
        "stat",
        {s: build_feature_columns(s) for s in STATS},
    )
    return features.filter(all_not_null(_STAT_FEATURES))


def start_stat_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute missing adult starting stats with one linear regression per stat.

    The features are the class's base value, whether the class is promoted, and the expected gains
    up to the starting level. The coefficients are saved as ``stat_coefficients``.
    """
    starts = read_declared(spark, data_dir, ADULT_STARTS).withColumnRenamed(
        "row_id", "start_id"
    )
    growths = first_per_key(read_declared(spark, data_dir, ADULT_GROWTHS), ["char_id"])
    catalog = read_table(spark, data_dir, "class_catalog")
    features = _build_stat_features(starts, growths, catalog)
    coefficients = learning.fit_least_squares(
        features, "stat", _STAT_FEATURES, "entered"
    )
    publish_table(
        coefficients,
        resolve_output_folder(spark, target, "stat-fits"),
        "stat_coefficients",
    )

    incomplete = _build_stat_features(
        starts.filter(~all_not_null(_BASE_STAT_COLUMNS)), growths, catalog
    )
    estimate = learning.predict_least_squares(_STAT_FEATURES).alias("estimate")
    return (
        lookup_join(
            incomplete.filter(col("entered").isNull()), coefficients, "stat", "left"
        )
        .select("start_id", "stat", "char_id", estimate, "training_rows")
        .fillna({"training_rows": 0})
    )


def _is_held_out(row_id: Column) -> Column:
    return row_id % HOLDOUT_MODULUS == 0


def _train_and_evaluate_classifier(
    examples: DataFrame,
    featurizers: Sequence[Transformer],
    estimator: Estimator,
    target: str,
) -> DataFrame:
    """Train a classifier on ``actual``, splitting by ``row_id``, and save it with its evaluation.

    Return ``examples`` with ``split`` and ``predicted`` columns added.
    """
    split = (
        when(col("actual").isNull(), learning.UNLABELED)
        .when(_is_held_out(col("row_id")), learning.TEST)
        .otherwise(learning.TRAIN)
    )
    examples = materialize(examples.withColumn("split", split))
    train_df = examples.filter(col("split") == learning.TRAIN)
    draft = Draft(examples.sparkSession, target)
    if train_df.isEmpty():
        predictions = examples.withColumn("predicted", lit(None).cast("string"))
    else:
        model = learning.fit_classifier(train_df, featurizers, estimator)
        model.save(draft.reserve(MODEL_NAME))
        predictions = model.transform(examples)
    evaluation = draft.write(EVALUATION_TABLE, learning.holdout_accuracy(predictions))
    draft.publish()
    log.info("model in %s: %s", target, evaluation.first().asDict())
    return predictions


def starting_class_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each character's starting class from its growth rates using Gaussian naive Bayes.

    The main use is to fill in the 'unlabeled' rows, whose class is missing or not in the catalog.
    """
    catalog = read_table(spark, data_dir, "class_catalog")
    labels = catalog.select("class_name", col("class_name").alias("actual"))
    roster = characters(spark, data_dir, "row_id", "class_name")
    with_rates = roster.join(read_growth_rates(spark, data_dir), "char_id")
    predictions = _train_and_evaluate_classifier(
        lookup_join(with_rates, labels, "class_name", "left"),
        [VectorAssembler(inputCols=GROWTH_COLUMNS, outputCol="features")],
        NaiveBayes(modelType="gaussian"),
        resolve_output_folder(spark, target, "class-model"),
    )
    result = predictions.select("char_id", "split", "actual", "predicted")
    return result.toDF("char_id", "split", "actual_class", "predicted_class")


def poll_cohort_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each fictional poll entry's cohort from its name's n-grams using naive Bayes.

    The prediction allows entries without usable gender flags to be included in the pairing.
    """
    votes = read_table(spark, data_dir, "poll_votes")
    entries = (
        votes.select(*POLL_ENTRY_KEY).filter(all_not_null(POLL_ENTRY_KEY)).distinct()
    )
    labels = read_gender_entries(spark, data_dir).withColumn("actual", single_gender())
    predictions = _train_and_evaluate_classifier(
        entries.join(labels, list(POLL_ENTRY_KEY), "left"),
        [
            SQLTransformer(statement=_NAME_NGRAMS_QUERY),
            HashingTF(inputCol="fragments", outputCol="features", numFeatures=1 << 17),
        ],
        NaiveBayes(modelType="multinomial", smoothing=0.3),
        resolve_output_folder(spark, target, "cohort-model"),
    )
    # Without training data, fall back to the male cohort, which is usually the majority class.
    result = predictions.select(
        *POLL_ENTRY_KEY, "split", "actual", coalesce("predicted", lit(MALE))
    )
    return result.toDF(*POLL_ENTRY_KEY, "split", "actual_cohort", "predicted_cohort")


def _build_training_baskets(links: DataFrame, base_classes: DataFrame) -> DataFrame:
    """Build each character's sorted base class ``basket``, minus any held-out ``hidden_class``."""
    unique_links = first_per_key(
        lookup_join(links, base_classes, "base_class", "left_semi"), LINK_KEY
    )
    hold_out_last = (F.count("*") > 1) & _is_held_out(F.max("row_id"))
    baskets = unique_links.groupBy("char_id").agg(
        sort_array(collect_list("base_class")).alias("basket"),
        when(hold_out_last, max_by("base_class", "row_id")).alias("hidden_class"),
    )
    return baskets.withColumn("basket", array_except("basket", array("hidden_class")))


def _sort_classes_by_popularity(
    base_classes: DataFrame, baskets: DataFrame
) -> list[str]:
    """Return the catalog's base classes in descending order of holder count."""
    exploded = baskets.select(explode("basket").alias("base_class"), "holders")
    holder_counts = dict(
        union_by_name([base_classes, exploded])
        .groupBy("base_class")
        .sum("holders")
        .collect()
    )
    return sorted(holder_counts, key=lambda name: (-(holder_counts[name] or 0), name))


def reclass_recommendations(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 3
) -> DataFrame:
    """Recommend additional base classes for each character based on class co-occurrence.

    The last reclass link of some characters is held out from training. The saved ``evaluation``
    reports the hit rate on those links for the recommendations and for a popularity baseline.
    """
    catalog = read_table(spark, data_dir, "class_catalog")
    base_classes = catalog.filter(~col("is_promoted")).selectExpr(
        "class_name AS base_class"
    )
    char_baskets = materialize(
        _build_training_baskets(read_table(spark, data_dir, "reclasses"), base_classes)
    )
    basket_counts = materialize(
        char_baskets.groupBy("basket").agg(F.count("*").alias("holders"))
    )
    ranked_classes = _sort_classes_by_popularity(base_classes, basket_counts)
    recommendations = lookup_join(
        char_baskets,
        learning.recommend_items(basket_counts, ranked_classes, count),
        "basket",
    )
    baseline = array_except(array_literal(ranked_classes), "basket")

    def hit_rate(suggested: Column) -> Column:
        return avg(array_contains(suggested, col("hidden_class")).cast("int"))

    evaluation = recommendations.filter(col("hidden_class").isNotNull()).agg(
        F.count("*").alias("hidden_links"),
        hit_rate(col("suggested")).alias("hit_rate"),
        hit_rate(F.slice(baseline, 1, count)).alias("baseline_hit_rate"),
    )
    published = publish_table(
        evaluation,
        resolve_output_folder(spark, target, "recommender"),
        EVALUATION_TABLE,
    )
    log.info("recommendations: %s", published.first().asDict())
    exploded = recommendations.select(
        "*", posexplode("suggested").alias("index", "suggested_class")
    )
    return exploded.select(
        "char_id", (col("index") + 1).alias("place"), "suggested_class", "hidden_class"
    )
