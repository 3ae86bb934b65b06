"""Load, validate and analyse a tactics game's roster, poll and level-up data with Spark."""

__version__ = "0.1.0"
