"""Test that approximate reports stay within error bounds and models beat their baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from musterbook.datasets import STATS
from musterbook.plans import (
    classes,
    inputs_sql,
    models,
    pairings,
    pairings_sql,
    standings,
)
from musterbook.plans.inputs import GROWTH_COLUMNS
from musterbook.sources.database import Database
from tests import made_up
from tests.support import duckdb_rows, sort_rows, rows_of


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in sorted(pairs):
        groups[key].append(value)
    return groups


def test_weapon_coverage_estimates_are_close_to_exact_union_counts(
    spark, data_dir, tmp_path
):
    users_sql = f"SELECT weapon_type, char_id FROM {inputs_sql.WEAPON_USERS}"
    users_by_weapon = group_by_key(duckdb_rows(data_dir, users_sql))
    estimates = rows_of(classes.approx_weapon_coverage(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in estimates] == list(
        combinations_with_replacement(users_by_weapon, 2)
    )
    for weapon_a, weapon_b, estimate in estimates:
        assert estimate == pytest.approx(
            len({*users_by_weapon[weapon_a], *users_by_weapon[weapon_b]}), rel=0.03
        )
    sketches = rows_of(Database(spark, tmp_path).read("weapon_summaries"))
    assert [name for name, sketch in sketches if len(sketch) < 17_000] == list(
        users_by_weapon
    )


def test_vote_quantiles_are_within_rank_error_bounds(spark, data_dir):
    votes_sql = (
        f"SELECT game, votes FROM {inputs_sql.VOTE_ENTRIES} WHERE votes IS NOT NULL"
    )
    votes_by_game = group_by_key(duckdb_rows(data_dir, votes_sql))
    if votes_by_game:
        votes_by_game[None] = sorted(
            vote for votes in votes_by_game.values() for vote in votes
        )
    rows = rows_of(standings.approx_vote_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        game: len(votes) for game, votes in votes_by_game.items()
    }
    for game, count, *values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in votes_by_game[game]
            assert (
                bisect_left(votes_by_game[game], value)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect_right(votes_by_game[game], value)
                >= (quantile - 0.002) * count - 1
            )


def test_cohort_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    rankings_sql = f"SELECT char_id, game, cohort, overall_ranking FROM ({pairings_sql.COHORT_RANKING})"
    rows = rows_of(pairings.approx_cohort_percentile(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(duckdb_rows(data_dir, rankings_sql))
    for cohort_rows in group_by_key((row[2], row[3:]) for row in rows).values():
        rankings, percentiles = zip(*cohort_rows)
        expected = [
            bisect_left(rankings, ranking) / len(rankings) for ranking in rankings
        ]
        assert percentiles == pytest.approx(expected, abs=0.005)
        assert list(percentiles) == sorted(percentiles)
        assert len(set(cohort_rows)) == len(set(rankings))


def compute_archetype_metrics(
    spark, data_dir: str, output_dir
) -> tuple[int, float, float]:
    """Return cluster count, fraction assigned to the nearest centroid, and unexplained variance ratio."""
    growth_rates_sql = f"""FROM (SELECT char_id, {", ".join(GROWTH_COLUMNS)} FROM {inputs_sql.FIRST_GROWTHS})
        WHERE COLUMNS(*) IS NOT NULL"""
    expected_ids, *feature_columns = zip(
        *sorted(duckdb_rows(data_dir, growth_rates_sql))
    )
    actual_ids, labels, sizes = zip(
        *rows_of(models.growth_archetypes(spark, data_dir, str(output_dir)))
    )
    assert actual_ids == expected_ids
    assert dict(zip(labels, sizes)) == Counter(labels)
    points, labels = np.array(feature_columns, float).T, np.array(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    assert Database(spark, output_dir).read("archetype_centers").count() == len(
        centroids
    )
    sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[np.arange(len(points)), labels]
    return (
        len(centroids),
        (assigned_sq_dists <= sq_dists.min(axis=1)).mean(),
        assigned_sq_dists.mean() / points.var(axis=0).sum(),
    )


def test_archetypes_converge_and_explain_most_variance(spark, medium_data, tmp_path):
    num_clusters, nearest_fraction, unexplained_variance = compute_archetype_metrics(
        spark, medium_data, tmp_path
    )
    assert num_clusters == 6 and nearest_fraction > 0.99 and unexplained_variance < 0.35


def test_unconverged_archetypes_are_not_saved(spark, monkeypatch, small_data, tmp_path):
    monkeypatch.setattr("musterbook.operators.learning.MAX_REFINEMENTS", 0)
    with pytest.raises(RuntimeError, match="still move"):
        models.growth_archetypes(spark, small_data, str(tmp_path))
    assert Database(spark, tmp_path).names == []


@pytest.mark.parametrize("profiles", [2, 6, 7, 60])
def test_archetypes_have_no_empty_clusters_despite_duplicate_points(
    spark, tmp_path, profiles
):
    rates = [0] * 300 + list(range(1, profiles))
    growths = [
        made_up.make_growth_row(f"c{n}", growth_hp=rate) for n, rate in enumerate(rates)
    ]
    data_dir = made_up.write_tables(tmp_path / "data", character_growths=growths)
    assert compute_archetype_metrics(spark, data_dir, tmp_path / "out")[:2] == (
        min(profiles, 6),
        1,
    )


def test_imputed_stats_match_least_squares_predictions(spark, data_dir, tmp_path):
    expected = []
    for stat in STATS:
        samples = duckdb_rows(
            data_dir,
            f"""SELECT s.row_id, char_id, s.base_{stat}, 1, c.base_{stat}, is_promoted::INT,
                       (c.growth_{stat} + g.growth_{stat}) * (base_level - 1) / 100 AS gains
                FROM character_starts s JOIN {inputs_sql.ADULT_GROWTHS} g USING (char_id)
                JOIN class_catalog c USING (class_name)
                WHERE NOT s.child_file AND gains IS NOT NULL""",
        )
        train_data = np.array(
            [sample[2:] for sample in samples if sample[2] is not None]
        ).reshape(-1, 5)
        coefficients = np.linalg.lstsq(train_data[:, 1:], train_data[:, 0])[0]
        expected += [
            (
                start_id,
                stat,
                char_id,
                pytest.approx(coefficients @ features),
                len(train_data),
            )
            for start_id, char_id, observed, *features in samples
            if observed is None
        ]
    assert rows_of(
        models.start_stat_imputation(spark, data_dir, str(tmp_path))
    ) == sorted(expected)
    assert Database(spark, tmp_path).read("stat_coefficients").count() == (
        8 if expected else 0
    )


def compute_accuracy_metrics(rows: list[tuple]) -> tuple[int, float, float]:
    """Return test size, accuracy and majority-class baseline for (..., split, actual, predicted) rows."""
    majority_label = Counter(row[-2] for row in rows if row[-3] == "train").most_common(
        1
    )[0][0]
    test_rows = [row[-2:] for row in rows if row[-3] == "test"]
    accuracies = np.mean(
        [
            (actual == predicted, actual == majority_label)
            for actual, predicted in test_rows
        ],
        axis=0,
    )
    return len(test_rows), *accuracies


@pytest.mark.parametrize(
    "job, lead", [(models.starting_class_model, 0.4), (models.poll_cohort_model, 0.2)]
)
def test_classifiers_beat_majority_class_baseline(
    spark, medium_data, tmp_path, job, lead
):
    test_size, accuracy, baseline = compute_accuracy_metrics(
        rows_of(job(spark, medium_data, str(tmp_path)))
    )
    assert test_size > 300 and accuracy > baseline + lead
    saved_metrics = Database(spark, tmp_path).read("evaluation").first()
    assert tuple(saved_metrics) == pytest.approx((test_size, accuracy, baseline))


def train_test_split_sql(label_expr: str) -> str:
    return f"""CASE WHEN {label_expr} IS NULL THEN 'unlabeled'
        WHEN l.row_id % 5 = 0 THEN 'test' ELSE 'train' END"""


def test_class_predictions_cover_all_characters_with_growth_rates(spark, awkward_data):
    expected_sql = f"""
        SELECT char_id, {train_test_split_sql("c.class_name")}, c.class_name
        FROM {inputs_sql.CHARACTERS} l JOIN {inputs_sql.FIRST_GROWTHS} g USING (char_id)
        LEFT JOIN class_catalog c ON c.class_name = l.class_name
        WHERE {" + ".join(f"g.{name}" for name in GROWTH_COLUMNS)} IS NOT NULL"""
    rows = rows_of(models.starting_class_model(spark, awkward_data))
    assert [row[:3] for row in rows] == sort_rows(
        duckdb_rows(awkward_data, expected_sql)
    )
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}


def test_saved_cohort_model_predicts_from_name_only(spark, awkward_data, tmp_path):
    expected_sql = f"""
        SELECT char_id, game, {train_test_split_sql(inputs_sql.SINGLE_GENDER)}, {inputs_sql.SINGLE_GENDER}
        FROM {inputs_sql.VOTE_ENTRIES}
        LEFT JOIN {inputs_sql.GENDER_ENTRIES} l USING (char_id, game)"""
    result_df = models.poll_cohort_model(spark, awkward_data, str(tmp_path))
    assert [row[:4] for row in rows_of(result_df)] == sort_rows(
        duckdb_rows(awkward_data, expected_sql)
    )
    model = PipelineModel.load(*Database(spark, tmp_path).folders("model"))
    predictions_df = model.transform(result_df.select("char_id")).select(
        "char_id", "predicted"
    )
    assert rows_of(predictions_df) == rows_of(
        result_df.select("char_id", "predicted_cohort")
    )


def test_class_model_fits_on_single_training_row(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        class_catalog=[made_up.make_class_row("Scout")],
        character_roster=[
            made_up.make_character_row("Ann", "Scout"),
            made_up.make_character_row("Bo", "Nowhere"),
        ],
        character_growths=[
            made_up.make_growth_row("Ann"),
            made_up.make_growth_row("Bo", growth_hp=50),
        ],
    )
    assert rows_of(models.starting_class_model(spark, data_dir)) == [
        ("Ann", "train", "Scout", "Scout"),
        ("Bo", "unlabeled", None, "Scout"),
    ]


@pytest.mark.parametrize(
    "job",
    [models.growth_archetypes, models.starting_class_model, models.poll_cohort_model],
)
def test_models_accept_empty_tables(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_recommendations_exclude_known_classes_and_recover_held_out_links(
    spark, data_dir, tmp_path
):
    unpromoted_sql = "SELECT class_name FROM class_catalog WHERE NOT is_promoted"
    eligible_classes = {name for (name,) in duckdb_rows(data_dir, unpromoted_sql)}
    links_sql = f"""SELECT char_id, min(row_id), base_class FROM reclasses
        WHERE char_id IS NOT NULL AND base_class IN ({unpromoted_sql}) GROUP BY ALL"""
    links_by_char = group_by_key(
        (row[0], row[1:]) for row in duckdb_rows(data_dir, links_sql)
    )
    rows = rows_of(models.reclass_recommendations(spark, data_dir, str(tmp_path)))
    recs_by_char = group_by_key((row[0], row[1:]) for row in rows)
    hits = []
    for char_id, links in links_by_char.items():
        held_out = links.pop()[1] if len(links) > 1 and links[-1][0] % 5 == 0 else None
        candidates = eligible_classes - {base_class for _, base_class in links}
        ranks = range(1, min(3, len(candidates)) + 1)
        assert [(rank, label) for rank, _, label in recs_by_char[char_id]] == [
            (r, held_out) for r in ranks
        ]
        recommended = {base_class for _, base_class, _ in recs_by_char[char_id]}
        assert recommended <= candidates and len(recommended) == len(ranks)
        hits += [held_out in recommended] if held_out else []
    evaluation = Database(spark, tmp_path).read("evaluation").first()
    assert evaluation.hidden_links == len(hits)
    if len(hits) > 250:
        assert evaluation.hit_rate == pytest.approx(np.mean(hits))
        assert evaluation.hit_rate > evaluation.baseline_hit_rate + 0.2
