"""Operators that turn a table of documents into training data for language models.

Operators read the ``doc_id`` (integer) and ``text`` columns; mixing also reads ``source``. Other columns may have
any name: they are ignored, or passed through unchanged by the functions that return documents.
"""

from assayer.session import register_module_by_value

register_module_by_value(__name__)
