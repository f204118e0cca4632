"""Detect credentials in text using known patterns and Shannon entropy.

For entropy detection, every long run of a single character class is a candidate. Entropy is computed
over a sliding window and updated incrementally from the counts of the incoming and outgoing
characters. A candidate is reported as a secret if any window reaches its class's threshold and the
candidate does not match the allowlist.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudlens.llm.corpus import spread, utf8_bytes_or_empty
from fraudlens.llm.execution import map_batches


class SecretPattern(NamedTuple):
    """A regex whose matches are secrets if capture group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


class CharacterClass(NamedTuple):
    """An alphabet with its sliding window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    threshold: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


class Span(NamedTuple):
    """A finding's kind and code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# A random 20-character window has an entropy of about 3.4 bits per character in hex and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
)

# Candidates that fully match one of these patterns are ignored, regardless of their entropy.
ALLOWLIST_PATTERNS = (
    r"[0-9+/_-]+",  # numbers and dates
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|(?<![A-Za-z0-9])(?:v?[0-9]++|[a-z])(?![A-Za-z0-9])|[+/_-])++",  # words
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r"(?i:.*(?:example|placeholder|changeme|abcdefgh|01234567).*)",  # placeholders and sequential characters
)


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, in O(1) time per step."""
    n_log_n = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts = Counter(candidate[:window_size])
    total = sum(n_log_n[count] for count in counts.values())
    yield (n_log_n[window_size] - total) / window_size
    for outgoing, incoming in zip(candidate, candidate[window_size:]):
        counts[outgoing] -= 1
        total += n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] + 1]
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        yield (n_log_n[window_size] - total) / window_size


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. The allowlist suppresses only entropy findings, never known-pattern matches.

    Patterns and alphabets must be ASCII and use regex syntax supported by both Python and RE2.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS

    @cached_property
    def any_candidate(self) -> str:
        """A prefilter regex that matches every text containing a finding."""
        return "|".join(f"(?:{rule.pattern})" for rule in (*self.shapes, *self.classes))

    def scan(self, text: str) -> list[Span]:
        """Return findings sorted by start offset, then rule order. Findings of the same kind never overlap."""
        pattern_spans = [
            Span(rule.kind, *match.span())
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        entropy_spans = [
            Span(char_class.kind, *match.span())
            for char_class in self.classes
            for match in re.finditer(char_class.pattern, text, re.ASCII)
            if any(
                entropy >= char_class.threshold
                for entropy in window_entropies(match[0], char_class.window)
            )
            and not any(
                re.fullmatch(pattern, match[0], re.ASCII) for pattern in self.allowed
            )
        ]
        return sorted(pattern_spans + entropy_spans, key=lambda span: span.start)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Scan the full ``text`` of every row and return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``).

    Secret values are not returned. A null or empty text has no spans, and spans with the same start
    offset follow rule order. Duplicate rows and rows with a null id each produce their own output
    row. Other columns are ignored, and empty input produces an empty result.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        # Prefilter with a single RE2 pass to skip the many texts that contain no candidate.
        candidate_mask = pc.match_substring_regex(
            batch["text"], scanner.any_candidate
        ).to_pylist()
        spans = [
            scanner.scan(text.as_py().decode(errors="replace")) if has_candidate else []
            for text, has_candidate in zip(batch["text"], candidate_mask)
        ]
        return {"doc_id": batch["doc_id"], "spans": spans}

    texts = spread(
        docs.select(
            col("doc_id").cast("long"), utf8_bytes_or_empty("text").alias("text")
        ),
        "doc_id",
    )
    return map_batches(
        texts,
        scan_batch,
        "doc_id long, spans array<struct<kind string, start long, end long>>",
        "text",
    )
