"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form a completion, with a loss mask that marks the tokens to train on.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from musterbook.llm.frames import read_tokenizer_file, with_batch_columns
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordering import nulls_last_sort_keys, with_row_number
from musterbook.workspace import store_sized

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
TURNS_PER_ROW = 4096
UNKNOWN_ROLE = "unknown"

# Pre-tokenization regex for this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN overflows the tokenizer's stack on very long whitespace runs, so those are chunked.
_LONG_WHITESPACE_RE = re.compile(r"(\s{2000})")
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, newline, text, ``turn_end``, newline."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            prefix = lit(self.turn_start)
            suffix = lit(f"{self.turn_end}\n")
            return concat(prefix, turn["role"], lit("\n"), turn["text"], suffix)

        return array_join(transform(turns, render_turn), "")


class TurnEncoder:
    """Tokenizes conversation turns using a BPE rank file.

    The id after the last rank is reserved for the end-of-text token, and the template's two special
    tokens get the next ids. Special token strings inside a message are encoded as ordinary text,
    which prevents turn injection.
    """

    def __init__(self, rank_file: bytes, template: ChatTemplate):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._start = len(ranks) + 1
        self._end = len(ranks) + 2
        self._trained_role = template.trained_role
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={
                template.turn_start: self._start,
                template.turn_end: self._end,
            },
        )
        self._line_break = self._ordinary("\n")

    def encode(
        self, turns: Sequence[Mapping[str, str]]
    ) -> tuple[list[int], list[bool]]:
        """Return token ids and a loss mask covering the trained role's text and end tokens."""
        ids, mask = [], []
        for turn in turns:
            header = [self._start, *self._ordinary(turn["role"]), *self._line_break]
            body = [*self._ordinary(turn["text"]), self._end]
            is_trained = turn["role"] == self._trained_role
            for segment, in_loss in (
                (header, False),
                (body, is_trained),
                (self._line_break, False),
            ):
                ids += segment
                mask += [in_loss] * len(segment)
        return ids, mask

    def encode_pairs(self, pairs: pa.StructArray) -> list[Sequence]:
        """Return the columns: prompt ids, chosen ids, chosen mask, rejected ids, rejected mask."""
        prompt, chosen, rejected = (
            list(zip(*map(self.encode, field.to_pylist()))) for field in pairs.flatten()
        )
        return [prompt[0], *chosen, *rejected]

    def _ordinary(self, text: str) -> list[int]:
        ids = []
        for chunk in _LONG_WHITESPACE_RE.split(text):
            ids += self.encoding.encode_ordinary(chunk)
        return ids


def group_conversations(
    turns_df: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into (conv_id, part, turns), sorted by turn number.

    Ties are broken by role and text, null turn numbers sort last, and duplicate rows are dropped.
    Null ids form one conversation, and other columns are ignored. ``part`` is 0 unless a
    conversation has more than ``turns_per_row`` turns, in which case it is split across multiple
    rows so that no single row or task has to hold all of it.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(struct("conv_id").alias("key"), "turn", "role", "text")
    sort_keys = [*nulls_last_sort_keys(col("turn")), "role", "text"]
    counts_df = keyed_df.groupBy("key").count()
    oversized_keys = store_sized(
        counts_df.filter(col("count") > turns_per_row).select("key")
    )
    parts_df = lookup_join(keyed_df, oversized_keys, "key", "left_anti").withColumn(
        "part", lit(0)
    )
    if not oversized_keys.isEmpty():
        oversized_df = lookup_join(
            keyed_df, oversized_keys, "key", "left_semi"
        ).distinct()
        part = floor((col("part") - 1) / turns_per_row).cast("int")
        parts_df = parts_df.unionByName(
            with_row_number(oversized_df, ["key"], sort_keys, "part").withColumn(
                "part", part
            )
        )
    sorted_turns = transform(
        sort_array(collect_set(struct(*sort_keys))),
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    grouped_df = parts_df.groupBy("key", "part").agg(sorted_turns.alias("turns"))
    return grouped_df.select("key.conv_id", "part", "turns")


def _fill_turn_nulls(turns_col: str) -> Column:
    non_null_turns = coalesce(array_compact(turns_col), array())
    return transform(
        non_null_turns,
        lambda turn: struct(
            coalesce(turn["role"], lit(UNKNOWN_ROLE)).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
        ),
    )


def format_preferences(
    pairs_df: DataFrame,
    rank_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Convert ``chosen`` and ``rejected``, two arrays of (role, text), into training examples.

    All rows and other columns are preserved. The following columns are added or overwritten:

    - ``prompt_turns``: the number of leading turns with the same role and text on both sides
    - ``prompt``, ``chosen``, ``rejected``: the rendered prompt and completions
    - ``prompt_ids``, ``chosen_ids``, ``rejected_ids``: their token ids
    - ``chosen_mask``, ``rejected_mask``: loss masks, true for the tokens to train on
    - ``status``: ``identical`` if the sides are equal, ``no_reply`` if a completion has no turn
      from the trained role, and otherwise ``ok``

    Null conversations and null text are treated as empty, null turns are skipped, and a null role
    becomes ``unknown``. Sequences are not truncated, and no shuffle is required.
    """
    ranks = read_tokenizer_file(rank_file, DEFAULT_RANK_FILE)
    sides = ("chosen", "rejected")
    turn_matches = zip_with(*sides, lambda left, right: left.eqNullSafe(right))
    prefix_length = (array_position(array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    chosen_has_reply, rejected_has_reply = (
        exists(side, lambda turn: turn["role"] == template.trained_role)
        for side in sides
    )
    status = (
        when(size("chosen") + size("rejected") == 0, "identical")
        .when(chosen_has_reply & rejected_has_reply, "ok")
        .otherwise("no_reply")
    )
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in sides
    }
    split_df = (
        pairs_df.withColumns({side: _fill_turn_nulls(side) for side in sides})
        .withColumn("prompt_turns", prefix_length)
        .withColumns(
            {"prompt": F.slice("chosen", 1, col("prompt_turns")), **completions}
        )
        .withColumn("status", status)
    )
    encoded_df = with_batch_columns(
        split_df,
        struct("prompt", *sides),
        "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
        "rejected_ids array<int>, rejected_mask array<boolean>",
        lambda: TurnEncoder(ranks, template).encode_pairs,
        _BATCH_BYTES,
    )
    return encoded_df.withColumns(
        {name: template.render(col(name)) for name in ("prompt", *sides)}
    )
