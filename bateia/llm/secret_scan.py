"""Credential detection and masking. All rules compile into one automaton that scans the input in a single pass."""

import re
from base64 import urlsafe_b64decode
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from bateia.functions.columns import ColumnOrName
from bateia.llm.automaton import Scanner
from bateia.llm.batches import Packed, apply_text_udf


class Rule(NamedTuple):
    """A pattern whose last group, or whole match if it has none, is a secret of at least `min_length` bytes."""

    kind: str
    pattern: bytes
    min_length: int = 1
    confirm: Callable[[bytes], bool] = bool
    """Extra validation of the secret, for checks that would cause a state explosion in the automaton."""


def _is_jwt(secret: bytes) -> bool:
    """Check for 3+ parts with JSON claims or an `alg` header. Truncated tokens also match if `alg` comes first."""
    header, *rest = secret.split(b".")
    has_algorithm = b'"alg"' in urlsafe_b64decode(header[: len(header) // 4 * 4])
    has_claims = any(part.startswith(b"eyJ") for part in rest[:-1])
    return has_claims or (has_algorithm and len(rest) >= 2) or b"eyJhbGci" in secret


GENERIC_RULES = (
    Rule(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}"),
)

# Published formats of service tokens, key files and URLs with a password.
FORMAT_RULES = (
    Rule(
        "service_token",
        rb"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        26,
    ),
    Rule("web_token", rb"eyJ[A-Za-z0-9_.-]+", 40, _is_jwt),
    Rule(
        "private_key",
        rb"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END",
        40,
    ),
    Rule("url_password", rb"://[A-Za-z0-9._%-]+:([^\s:/@]+)@", 6),
)


class SecretScanner:
    """Column functions that locate and mask secrets. Null text is treated as empty and has no matches.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those whose secret is too
    short or fails validation. Matches of different rules may overlap. Rows are scanned independently.
    """

    def __init__(self, rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES):
        self._rules = tuple(rules)
        self._scanner = _compile_scanner(self._rules)

    def spans(self, text: ColumnOrName) -> Column:
        """Return each match's `kind`, `start` and exclusive `end` in code points, sorted by start, then rule order."""
        return apply_text_udf(
            text, self._spans, "array<struct<kind: string, start: long, end: long>>"
        )

    def masked(self, text: ColumnOrName, mask: str = "<SECRET>") -> Column:
        """Replace every secret with `mask`. Overlapping secrets are merged into a single mask."""
        return apply_text_udf(
            text, lambda texts: self._masked(texts, mask.encode()), "string"
        )

    def _findings(self, texts: Packed) -> list[tuple[int, int, int, tuple[int, int]]]:
        """Return sorted (start, rule index, end, secret span) tuples, using byte offsets into the batch."""
        findings = []
        for start, rule_index, end in self._scanner.matches(texts.data):
            rule = self._rules[rule_index]
            pattern = re.compile(rule.pattern)
            low, high = pattern.fullmatch(texts.data, start, end).span(pattern.groups)
            if high - low >= rule.min_length and rule.confirm(
                texts.data[low:high].tobytes()
            ):
                findings.append((start, rule_index, end, (low, high)))
        return sorted(findings)

    def _spans(self, column: pa.Array) -> list[list[tuple]]:
        texts = Packed.marked(column)
        spans = [[] for _ in range(len(column))]
        continuation_offsets = np.flatnonzero(texts.data >> 6 == 0b10)
        for start, rule_index, end, _ in self._findings(texts):
            row = texts.offsets.searchsorted(start, "right") - 1
            byte_offsets = np.array([texts.offsets[row], start, end])
            row_start, start, end = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            spans[row].append(
                (self._rules[rule_index].kind, start - row_start, end - row_start)
            )
        return spans

    def _masked(self, column: pa.Array, mask: bytes) -> list[bytes]:
        texts = Packed.marked(column)
        content = texts.data.tobytes()
        unmasked_parts = []
        cursor = 0
        for start, end in sorted(
            secret_span for *_, secret_span in self._findings(texts)
        ):
            if start >= cursor:
                unmasked_parts.append(content[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, content[cursor:-1]]).split(content[-1:])


@cache
def _compile_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner([rule.pattern for rule in rules])
