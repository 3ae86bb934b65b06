"""Prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value,
so executors need only the third-party packages that an operator uses.
"""

from musterbook.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
