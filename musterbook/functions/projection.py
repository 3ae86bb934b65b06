"""Project the expected value of a stat along a two-stage class path."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

# By default, level-ups are counted up to level 19 before promotion, and 19 more follow it.
LAST_UNPROMOTED_LEVEL = 19
PROMOTED_LEVELUPS = 19


def expected_hundredths(base: Column, rate: Column, levelups: Column) -> Column:
    """Return the expected value, in hundredths, after ``levelups`` level-ups at ``rate`` percent.

    Fixed-point integers keep sums and comparisons exact and cheap.
    """
    return base.cast("long") * 100 + rate.cast("long") * levelups


def from_hundredths(hundredths: Column) -> Column:
    """Convert a value in hundredths to an exact decimal(18,4)."""
    return (hundredths.cast("decimal(16,0)") * lit(Decimal("0.01"))).cast(
        "decimal(18,4)"
    )


@dataclass(frozen=True)
class StatProjection:
    """Column expressions for one stat, over rows that join a starting point to a class path.

    Stage 1 uses the path's base class and stage 2 its promoted class. Input columns come from
    ``operators.growth.build_starting_points`` and ``build_class_paths``. Level-ups are counted
    up to ``promotion_level`` in stage 1, and stage 2 has ``promoted_levelups``.
    """

    stat: str
    promotion_level: int = LAST_UNPROMOTED_LEVEL
    promoted_levelups: int = PROMOTED_LEVELUPS

    def _of_class(self, stage: int, metric: str) -> Column:
        return col(f"class{stage}_{metric}_{self.stat}").cast("long")

    def steps(self, stage: int) -> Column:
        """Return the stage's level-up count; negative if joining above ``promotion_level``."""
        if stage == 1:
            return self.promotion_level - col("base_level").cast("long")
        return lit(self.promoted_levelups).cast("long")

    def cap(self, stage: int) -> Column:
        return self._of_class(stage, "max") + col(f"mod_{self.stat}")

    def base(self, stage: int) -> Column:
        """Return the starting value as if the character had joined in the stage's class."""
        return self._of_class(stage, "base") + col(f"personal_{self.stat}")

    def rate(self, stage: int) -> Column:
        return self._of_class(stage, "growth") + col(f"growth_{self.stat}")

    def hundredths(self, stage: int) -> Column:
        """Return the uncapped projected value at the end of the stage, in hundredths.

        Stage 2 adds its full base to the stage 1 result, so the starting value is counted
        twice. The result is a score for ranking paths, not the in-game value.
        """
        stage_value = expected_hundredths(
            self.base(stage), self.rate(stage), self.steps(stage)
        )
        return stage_value if stage == 1 else self.hundredths(1) + stage_value

    def playable_hundredths(self) -> Column:
        """Return the final in-game value, in hundredths.

        The base is counted once, negative level-up counts are clamped to 0 in stage 1, and the
        final cap is applied.
        """
        stage1_gains = self.rate(1) * when(self.steps(1) < 0, 0).otherwise(
            self.steps(1)
        )
        uncapped = stage1_gains + expected_hundredths(
            self.base(2), self.rate(2), self.steps(2)
        )
        return least(uncapped, self.cap(2) * 100)

    def average(self, stage: int) -> Column:
        return from_hundredths(self.hundredths(stage))

    def sheet(self) -> dict[str, Column]:
        """Return all projection expressions, keyed by output column name."""
        columns = {
            "start_value": col(f"base_{self.stat}"),
            "start_level": col("base_level"),
        }
        for stage in (1, 2):
            columns[f"steps{stage}"] = self.steps(stage)
            columns[f"cap{stage}"] = self.cap(stage)
            columns[f"base{stage}"] = self.base(stage)
            columns[f"rate{stage}"] = self.rate(stage)
            columns[f"avg{stage}"] = self.average(stage)
        return columns
