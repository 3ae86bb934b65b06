"""Extract the main text of web pages."""

from musterbook.llm.extraction.main_text import extract_main_text, train_block_labeller
from musterbook.llm.extraction.network import BlockLabeller

__all__ = ["BlockLabeller", "extract_main_text", "train_block_labeller"]
