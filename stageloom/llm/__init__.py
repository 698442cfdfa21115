"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators treat null text as empty, process
texts without truncation, and overwrite input columns that share a name with an output column.
Operators that decode characters replace invalid UTF-8 with U+FFFD; the others preserve raw bytes.
"""
