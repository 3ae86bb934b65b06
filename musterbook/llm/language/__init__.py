"""Document-level and word-level language identification."""

from musterbook.llm.language.crf import WordLabeller
from musterbook.llm.language.identify import (
    UNDETERMINED,
    identify_languages,
    label_words,
    train_labeller,
)

__all__ = [
    "UNDETERMINED",
    "WordLabeller",
    "identify_languages",
    "label_words",
    "train_labeller",
]
