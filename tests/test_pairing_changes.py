"""Pairing the original and corrected polls from shared rows matches pairing each separately."""

import pytest

from musterbook.operators import pairing
from musterbook.plans import pairings, pairings_sql
from musterbook.session import temporary_settings
from tests import made_up
from tests.support import assert_matches_sql, rows_of

MALE, FEMALE = (True, False), (False, True)


def write_poll(output_dir, entries: dict) -> str:
    """Write a single-game poll from each name's rankings and gender flags, in report order."""
    votes, gender = [], []
    for name, (rankings, flags) in entries.items():
        entry = {"char_id": name, "game": "G"}
        votes += [{**entry, "ranking": ranking} for ranking in rankings]
        gender += [
            {**entry, "is_male": male, "is_female": female} for male, female in flags
        ]
    return made_up.write_tables(output_dir, poll_votes=votes, poll_gender=gender)


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_uncorrected_entry_is_shuffled_once_for_ranking_and_once_for_pairing(
    spark, tmp_path
):
    entries = {f"N{n}": ([n], [MALE if n % 2 else FEMALE]) for n in range(4000)}
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changes_df = pairings.pairing_changes(spark, write_poll(tmp_path, entries))
        assert changes_df.collect() == []
    assert (
        2
        <= count_shuffled_rows(changes_df._jdf.queryExecution().executedPlan())
        / len(entries)
        < 2.2
    )


@pytest.mark.parametrize("stretches", ["one", "one per rank"])
def test_pairing_changes_match_hand_computed_result(
    spark, monkeypatch, tmp_path, stretches
):
    if stretches == "one":
        monkeypatch.setattr(pairing, "STRETCHES_PER_TASK", 1)
        monkeypatch.setattr(pairing, "task_count", lambda session: 1)
    entries = {
        "Al": ([1, 1], [MALE, MALE]),
        "Bo": ([2, 3], [MALE]),
        "Cy": ([4, None], [MALE]),
        "Dee": ([5], [MALE, FEMALE]),
        "Ed": ([6], [MALE]),
        "": ([None, 7], [(None, False), MALE]),
        "Gus": ([8], [MALE, (True, True)]),
        "Hal": ([9], [MALE]),
        "Ann": ([1], [FEMALE]),
        "Bea": ([1], [FEMALE]),
        "No flags": ([0], []),
        "No votes": ([], [MALE]),
        None: ([0], [MALE]),
    }
    assert rows_of(pairings.pairing_changes(spark, write_poll(tmp_path, entries))) == [
        ("", "G", "added", None, None, None, 4, None, None),
        ("Cy", "G", "removed", 3, None, None, None, None, None),
        ("Dee", "G", "removed", 4, None, None, None, None, None),
        ("Ed", "G", "new_partner", 5, None, None, 3, "Dee", "G"),
        ("Gus", "G", "removed", 6, None, None, None, None, None),
    ]


def test_pair_moving_to_another_rank_bucket_is_not_reported_as_change(spark, tmp_path):
    # Corrections insert the second half at the top, shifting every existing pair down 100 ranks.
    entries = {
        f"N{n}": ([n] if n < 200 else [None, -n], [MALE if n % 2 else FEMALE])
        for n in range(400)
    }
    data_dir = write_poll(tmp_path, entries)
    changes_df = pairings.pairing_changes(spark, data_dir)
    assert rows_of(changes_df.groupBy("change_kind").count()) == [("added", 100)]
    assert_matches_sql(changes_df, data_dir, pairings_sql.PAIRING_CHANGES)
