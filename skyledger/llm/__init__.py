"""Preparation of text corpora for training language models: cleaning, scoring, deduplication, search and mixing.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are
ignored or passed through regardless of name; an output column overwrites an input column with the same name.
Input text is never truncated, and an empty input produces an empty result.
"""

from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
