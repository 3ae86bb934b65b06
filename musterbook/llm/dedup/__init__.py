"""Find and drop near-duplicate documents."""

from musterbook.llm.dedup.groups import drop_near_duplicates, find_near_duplicates
from musterbook.llm.dedup.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
