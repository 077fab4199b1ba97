"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Extra columns may have any
name: reports ignore them, and filters pass them through unchanged. Empty input produces empty
output. Each operator documents how it handles nulls, ties and duplicate rows.
"""

from ledgerline.functions.arrays import register_module_by_value

register_module_by_value(__name__)
