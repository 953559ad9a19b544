"""Operators that turn a web corpus into training data for language models.

Each operator reads only its documented columns, usually ``doc_id`` and ``text``. Null text is
treated as empty, and each text is processed in full by a single task, regardless of length. Ids may
be null or duplicated. Every input row is accounted for in the result, and empty input produces
empty output. Nothing else in the library depends on this package.
"""
