"""Assign a distinct member to each slot of a team, maximising the total score."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from musterbook.operators.rows import top_n_per_group
from musterbook.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


def _max_weight_matching(scores: dict[str, dict[str, int]]) -> dict[str, str]:
    """Map members to slots in the highest-scoring maximum matching, using best augmenting paths."""
    slot_by_member: dict[str, str] = {}
    while True:
        member_by_slot = {slot: member for member, slot in slot_by_member.items()}
        queue = deque((slot, 0) for slot in scores if slot not in member_by_slot)
        gain: dict[str, int] = {}
        parent_slot: dict[str, str] = {}
        while queue:
            slot, path_gain = queue.popleft()
            for member, score in scores[slot].items():
                if member not in gain or path_gain + score > gain[member]:
                    gain[member], parent_slot[member] = path_gain + score, slot
                    if member in slot_by_member:
                        current_slot = slot_by_member[member]
                        queue.append(
                            (current_slot, gain[member] - scores[current_slot][member])
                        )
        member = max(
            (name for name in gain if name not in slot_by_member),
            key=gain.get,
            default=None,
        )
        if member is None:
            return slot_by_member
        while member is not None:
            slot_by_member[member] = parent_slot[member]
            member = member_by_slot.get(parent_slot[member])


def assign_slots(
    candidates: DataFrame,
    team_col: str,
    slot_col: str,
    member_col: str,
    score_col: str,
    slot_count: int,
) -> DataFrame:
    """Select the rows that fill as many of each team's slots as possible at the highest total score.

    ``candidates`` has one row per team, slot and member, with an integer score. With at most
    ``slot_count`` slots, the other slots can take only ``slot_count - 1`` of a slot's top members.
    Its top ``slot_count`` therefore contain an optimal choice, and only those go to the solver.
    """
    top_candidates = top_n_per_group(
        candidates, [team_col, slot_col], [desc(score_col), member_col], slot_count
    )

    def solve_assignment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([slot_col, "place"]).drop(columns="place")
        scores = {
            slot: dict(zip(group[member_col], group[score_col]))
            for slot, group in pdf.groupby(slot_col)
        }
        return pdf[pdf[member_col].map(_max_weight_matching(scores)) == pdf[slot_col]]

    return top_candidates.groupBy(team_col).applyInPandas(
        solve_assignment, candidates.schema
    )
