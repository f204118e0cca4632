"""Text corpus preprocessing for language-model training. The rest of the library does not depend on it.

Operators select only the columns they need, so extra columns never cause name collisions, and
empty input produces empty output. Row-level operators return one row per input row.
Operators that compare rows require ids and deduplicate their input with ``corpus.deduplicate_by_id``.
"""
