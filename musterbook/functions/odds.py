"""Factorials, combinations and binomial probabilities as SQL expressions.

Each function takes its arguments as SQL strings, usually column names, and returns a SQL string,
so the same definition backs both ``F.expr`` and the registered SQL functions. Counts are
integers and rates are percentages from 0 to 100.

Binomial terms are computed in log space, so thousands of trials cause neither overflow nor NaN.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import SparkSession

# Probabilities below this are reported as zero.
MIN_PROBABILITY = 1e-250
# A probability within this tolerance of a confidence level counts as meeting it.
CONFIDENCE_TOLERANCE = 1e-9

# 33! is the largest factorial that fits in 38 digits; C(2k, k) exceeds 38 digits for k > 65.
_MAX_EXACT_FACTORIAL = 33
_MAX_EXACT_K = 65
# C(2k, k) exceeds the largest count reported as a double before k reaches 512.
_MAX_DOUBLE_COUNT = 1e300
_MAX_DOUBLE_K = 512


def factorial(n: str) -> str:
    """Return n! as an exact decimal(38,0): 1 if n <= 0, null on overflow."""
    values = ", ".join(
        f"{math.factorial(i)}BD" for i in range(_MAX_EXACT_FACTORIAL + 1)
    )
    lookup_table = f"CAST(array({values}) AS ARRAY<DECIMAL(38, 0)>)"
    return f"get({lookup_table}, try_cast(IF({n} < 0, 0, {n}) AS INT))"


def _binomial_coefficient(
    n: str, k: str, max_k: int, start: str, step: str, finish: str
) -> str:
    """Fold the recurrence C(n, i) = C(n, i - 1) * (n - i + 1) / i over i = 1..min(k, n - k)."""
    num_terms = f"least({k}, {n} - {k})"
    return f"""CASE
        WHEN {n} IS NULL OR {k} IS NULL OR {n} < 0 THEN NULL
        WHEN {k} < 0 OR {k} > {n} THEN 0
        WHEN {num_terms} = 0 THEN 1
        WHEN {num_terms} <= {max_k} THEN aggregate(
            sequence(1, int({num_terms})), {start}, (so_far, pick) -> {step}, so_far -> {finish})
    END"""


def exact_combinations(n: str, k: str) -> str:
    """Return n choose k as an exact decimal(38,0).

    The result is 0 if k is outside 0..n, and null if n is negative or the count overflows.
    """
    # Spark gives decimal quotients a scale of 6, so the count is stored in millionths to keep all
    # 38 digits. Dividing before multiplying avoids overflow in intermediate results.
    factor = f"({n} - pick + 1)"
    remainder = "CAST(so_far % (pick * 0.000001BD) AS DECIMAL(6, 6))"
    quotient_term = f"try_multiply((so_far - {remainder}) / pick, {factor})"
    step = f"try_add({quotient_term}, CAST({remainder} * {factor} / pick AS DECIMAL(38, 6)))"
    return _binomial_coefficient(
        n,
        k,
        _MAX_EXACT_K,
        start="CAST(0.000001BD AS DECIMAL(38, 6))",
        step=step,
        finish="CAST(replace(string(so_far), '.', '') AS DECIMAL(38, 0))",
    )


def combinations(n: str, k: str) -> str:
    """Return n choose k as a double: 0 if k is outside 0..n, null if n < 0 or the count > 1e300."""
    return _binomial_coefficient(
        n,
        k,
        _MAX_DOUBLE_K,
        start="1D",
        step=f"so_far * ({n} - pick + 1) / pick",
        finish=f"IF(so_far <= {_MAX_DOUBLE_COUNT}, so_far, NULL)",
    )


def is_valid_stage(levels: str, rate: str) -> str:
    """Check that a level-up count and a rate are valid binomial parameters."""
    return f"({levels} >= 0 AND {rate} >= 0 AND {rate} <= 100)"


def _log_factorial(n: str) -> str:
    """Return ln(n!) by lookup up to 63, then by Stirling's formula as a continued fraction."""
    lookup_table = ", ".join(f"{math.lgamma(i + 1)!r}D" for i in range(64))
    x = f"double({n})"
    stirling_approx = (
        f"({x} + 0.5D) * ln({x}) - {x} + {math.log(2 * math.pi) / 2!r}D"
        f" + 1 / (12 * {x} + 0.4D / ({x} + {53 / 210!r}D / {x}))"
    )
    return f"coalesce(get(array({lookup_table}), int({n})), {stirling_approx})"


def _binomial_pmf(trials: str, successes: str, rate: str) -> str:
    """Return the binomial PMF at any integer ``successes``, assuming valid parameters."""
    failures = f"({trials} - {successes})"
    return f"""CASE
        WHEN {successes} < 0 OR {successes} > {trials} THEN 0D
        WHEN {rate} = 0 THEN IF({successes} = 0, 1D, 0D)
        WHEN {rate} = 100 THEN IF({failures} = 0, 1D, 0D)
        ELSE exp({_log_factorial(trials)} - {_log_factorial(successes)} - {_log_factorial(failures)}
            + {successes} * ln({rate} / 100) + {failures} * ln((100 - {rate}) / 100))
    END"""


def _hoeffding_bounds(trials: str, rate: str) -> tuple[str, str]:
    """Return Hoeffding bounds outside which the success count has a probability below 1e-300.

    Summing only within these bounds keeps the cost for n trials at O(sqrt(n)).
    """
    mean = f"{rate} / 100 * {trials}"
    margin = f"sqrt(350D * {trials})"
    return (
        f"greatest(0L, floor({mean} - {margin}))",
        f"least({trials}, ceil({mean} + {margin}))",
    )


def _clamp_probability(probability: str) -> str:
    return f"IF({probability} < {MIN_PROBABILITY}, 0D, least({probability}, 1D))"


def probability_of_exactly(gains: str, levels: str, rate: str) -> str:
    """Return the probability of exactly ``gains`` in one stage; null for an invalid stage."""
    is_valid = f"{is_valid_stage(levels, rate)} AND {gains} IS NOT NULL"
    return f"IF({is_valid}, {_clamp_probability(_binomial_pmf(levels, gains, rate))}, NULL)"


def probability_of_at_least(target: str, levels: str, rate: str) -> str:
    """Return the probability of at least ``target`` gains in one stage; null if it is invalid."""
    lower, upper = _hoeffding_bounds(levels, rate)
    return f"""IF({is_valid_stage(levels, rate)}, CASE
        WHEN {target} <= {lower} THEN 1D
        WHEN {target} > {upper} THEN 0D
        ELSE aggregate(
            sequence({upper}, bigint({target})), 0D,
            (so_far, won) -> so_far + {_binomial_pmf(levels, "won", rate)},
            so_far -> {_clamp_probability("so_far")})
    END, NULL)"""


def two_stage_probability(
    target: str, levels1: str, levels2: str, rate1: str, rate2: str
) -> str:
    """Return the probability of at least ``target`` gains over two independent stages.

    Computes the convolution sum of P(stage 1 = target - k) * P(stage 2 >= k). Iterating k in
    descending order accumulates the tail one term per step. Null if either stage is invalid.
    """
    lower1, upper1 = _hoeffding_bounds(levels1, rate1)
    lower2, upper2 = _hoeffding_bounds(levels2, rate2)
    total = "(sums.total + sums.exact * sums.tail)"
    return f"""IF({is_valid_stage(levels1, rate1)} AND {is_valid_stage(levels2, rate2)}, CASE
        WHEN {target} <= {lower1} + {lower2} THEN 1D
        WHEN {target} > {upper1} + {upper2} THEN 0D
        ELSE aggregate(
            sequence({upper2}, {target} - {upper1}),
            named_struct('total', 0D, 'exact', 0D, 'tail', 0D),
            (sums, owed) -> named_struct(
                'total', {total},
                'exact', {_binomial_pmf(levels1, f"({target} - owed)", rate1)},
                'tail', sums.tail + {_binomial_pmf(levels2, "owed", rate2)}),
            sums -> {_clamp_probability(total)})
    END, NULL)"""


def gains_at_confidence(
    confidence: float, levels1: str, levels2: str, rate1: str, rate2: str
) -> str:
    """Return the maximum gains two valid stages reach with probability at least ``confidence``.

    The search narrows an interval by probing the point nearest to the normal approximation, and
    usually converges in two probes. Cantelli's inequality bounds the number of iterations.
    """
    mean = f"({rate1} / 100 * {levels1} + {rate2} / 100 * {levels2})"
    stddev = (
        f"sqrt({rate1} * (100 - {rate1}) / 10000 * {levels1}"
        f" + {rate2} * (100 - {rate2}) / 10000 * {levels2})"
    )
    z = NormalDist().inv_cdf(1 - confidence)
    max_stddevs = abs(z) + math.sqrt(1 / min(confidence, 1 - confidence))
    initial_guess = f"floor({mean} + {z!r}D * {stddev} + 0.5D)"
    probe = "least(greatest(span.guess, span.low + 1), span.high)"
    probability = two_stage_probability("tested", levels1, levels2, rate1, rate2)
    return f"""aggregate(
        sequence(0, int({max_stddevs!r}D * {stddev}) + 4),
        named_struct('low', 0L, 'high', bigint({levels1}) + {levels2}, 'guess', {initial_guess}),
        (span, attempt) -> CASE
            WHEN span.low = span.high THEN span
            WHEN exists(array({probe}), tested -> {probability} > {confidence - CONFIDENCE_TOLERANCE!r}D)
                THEN named_struct('low', {probe}, 'high', span.high, 'guess', span.guess)
            ELSE named_struct('low', span.low, 'high', {probe} - 1, 'guess', span.guess)
        END,
        span -> int(span.low))"""


def register_sql_functions(spark: SparkSession) -> None:
    """Create or replace the session's temporary SQL functions.

    Registers ``exact_factorial(n)``, ``combinations(n, k)`` and
    ``levelup_chance(target, levels1, levels2, rate1, rate2)``.
    """
    definitions = {
        "exact_factorial(n BIGINT) RETURNS DECIMAL(38, 0)": factorial("n"),
        "combinations(n BIGINT, k BIGINT) RETURNS DOUBLE": combinations("n", "k"),
        "levelup_chance(target BIGINT, levels1 INT, levels2 INT, rate1 DOUBLE, rate2 DOUBLE)"
        " RETURNS DOUBLE": two_stage_probability(
            "target", "levels1", "levels2", "rate1", "rate2"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
