"""Operators that prepare a text corpus for training language models.

Operators read only ``doc_id`` and ``text`` unless documented otherwise. Other columns are ignored, regardless of
their names. Null text is treated as empty, texts are never truncated, and empty input produces empty output. Null
and duplicate ids are allowed: per-document results have one row per input row.
"""
