"""Batch jobs that compute level-up probabilities for a table of player requests.

A request asks for ``target_gains`` stat gains over ``levels1`` unpromoted level-ups at ``rate1``
percent and ``levels2`` promoted ones at ``rate2`` percent. Requests are deduplicated, and each
distinct combination of parameters is computed only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, least, lit, sequence

from musterbook.functions import odds
from musterbook.functions.columns import all_not_null
from musterbook.functions.projection import from_hundredths
from musterbook.operators.joins import compute_per_distinct
from musterbook.plans.inputs import characters
from musterbook.sources.tables import read_table
from musterbook.workspace import repartition_for_compute

STAGE_COLUMNS = ("levels1", "levels2", "rate1", "rate2")
REQUEST_PARAM_COLUMNS = ("target_gains", *STAGE_COLUMNS)
# Probability of reaching at least each quantile: pessimistic, median and optimistic.
GAIN_TAIL_PROBABILITIES = {"safe_gains": 0.9, "usual_gains": 0.5, "lucky_gains": 0.1}
GAINS_PER_BLOCK = 1024

_SCORING_QUERY = """
    SELECT *,
           exact_factorial(levels1) AS orderings,
           combinations(levels2, target_gains) AS ways,
           levelup_chance(target_gains, levels1, levels2, rate1, rate2) AS probability
    FROM {questions}
"""


def stage_is_valid(stage: int) -> Column:
    return expr(odds.is_valid_stage(f"levels{stage}", f"rate{stage}"))


def with_probability(requests: DataFrame, like: DataFrame) -> DataFrame:
    """Add the probability of meeting the target, or null if a parameter is null or out of range.

    The distinct parameter combinations are read from ``like``, e.g. the requests' source table.
    """
    probability_exprs = {
        "probability": expr(odds.two_stage_probability(*REQUEST_PARAM_COLUMNS))
    }
    return compute_per_distinct(
        requests, REQUEST_PARAM_COLUMNS, probability_exprs, like
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "levelup_requests")


def distinct_requests(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return request_id and ``columns`` for all requests, deduplicated."""
    return _read_requests(spark, data_dir).select("request_id", *columns).distinct()


def _count_requests_by(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Count distinct requests per non-null combination of ``columns``, as ``requests``."""
    non_null_requests = distinct_requests(spark, data_dir, *columns).filter(
        all_not_null(columns)
    )
    return repartition_for_compute(
        non_null_requests.groupBy(*columns).agg(count("*").alias("requests")), *columns
    )


def levelup_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's probability of at least ``target_gains`` gains over both stages."""
    requests = distinct_requests(spark, data_dir, *REQUEST_PARAM_COLUMNS)
    scored = with_probability(requests, _read_requests(spark, data_dir))
    return scored.select("request_id", "probability")


def levelup_stage_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's probability of meeting its target in each stage separately."""
    requests = distinct_requests(spark, data_dir, *REQUEST_PARAM_COLUMNS)
    for stage in (1, 2):
        param_columns = ("target_gains", f"levels{stage}", f"rate{stage}")
        tail_exprs = {
            f"tail{stage}": expr(odds.probability_of_at_least(*param_columns))
        }
        requests = compute_per_distinct(
            requests, param_columns, tail_exprs, _read_requests(spark, data_dir)
        )
    return requests.select("request_id", "tail1", "tail2")


def levelup_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permutations of each request's level-ups and the combinations of its target gains.

    Both counts are exact up to 38 digits and null beyond that.
    """
    levels = (col("levels1").cast("long") + col("levels2")).alias("levels")
    requests = _read_requests(spark, data_dir).select(
        "request_id", levels, "target_gains"
    )
    combination_exprs = {
        "ways": expr(odds.exact_combinations("levels", "target_gains"))
    }
    return compute_per_distinct(
        requests.distinct(), ["levels", "target_gains"], combination_exprs, requests
    ).select(
        "request_id",
        "levels",
        expr(odds.factorial("levels")).alias("orderings"),
        "ways",
    )


def levelup_gain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of first-stage gains for each request with a valid first stage."""
    requests = distinct_requests(spark, data_dir, "levels1", "rate1").filter(
        stage_is_valid(1)
    )
    # Split the gain range into blocks so a request with many levels is spread across tasks.
    block_start = explode(sequence(lit(0), "levels1", lit(GAINS_PER_BLOCK)))
    blocks = repartition_for_compute(
        requests.withColumn("first", block_start), "request_id", "first"
    )
    block_end = col("first") + least(
        col("levels1") - col("first"), lit(GAINS_PER_BLOCK - 1)
    )
    probability = expr(odds.probability_of_exactly("gains", "levels1", "rate1"))
    outcomes = blocks.withColumn("gains", explode(sequence("first", block_end)))
    return outcomes.select("request_id", "gains", probability.alias("probability"))


def levelup_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain quantiles and expected gains for each valid pair of stages requested."""
    request_counts = _count_requests_by(spark, data_dir, STAGE_COLUMNS).filter(
        stage_is_valid(1) & stage_is_valid(2)
    )
    quantiles = {
        name: expr(odds.gains_at_confidence(confidence, *STAGE_COLUMNS))
        for name, confidence in GAIN_TAIL_PROBABILITIES.items()
    }
    expected = sum(col(f"levels{s}").cast("long") * col(f"rate{s}") for s in (1, 2))
    return request_counts.withColumns(
        {**quantiles, "expected_gains": from_hundredths(expected)}
    )


def levelup_odds_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and mean success probability per roster character."""
    requests = distinct_requests(spark, data_dir, "char_id", *REQUEST_PARAM_COLUMNS)
    summary = (
        with_probability(requests, _read_requests(spark, data_dir))
        .groupBy("char_id")
        .agg(
            count("*").alias("requests"),
            count("probability").alias("valid_requests"),
            avg("probability").alias("mean_probability"),
        )
    )
    return characters(spark, data_dir, "class_name").join(summary, "char_id")


def levelup_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and use them to score each distinct parameter combination."""
    odds.register_sql_functions(spark)
    return spark.sql(
        _SCORING_QUERY,
        questions=_count_requests_by(spark, data_dir, REQUEST_PARAM_COLUMNS),
    )
