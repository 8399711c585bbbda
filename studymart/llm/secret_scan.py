"""Secret detection and redaction using keyword prefiltering, regexes and checksum validation.

Aho-Corasick automata find the keywords of all detectors at once. Each detector's regex is then
evaluated only at its keyword positions, and the value is validated if the detector has a checksum.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from studymart.llm import checksums
from studymart.llm.batches import (
    Kernel,
    apply_text_kernel,
    temp_column_name,
    with_struct_fields,
)

# Translation tables (`Detector.view`) that normalize text before the keyword search. HEX_AS_ZEROS
# maps every lowercase hex digit to 0, so a run of hex digits can be matched as a keyword.
LOWER_CASE = bytes(range(256)).lower()
HEX_AS_ZEROS = bytes.maketrans(b"123456789abcdef", b"0" * 15)
# Collect keyword hits one window at a time to bound memory: in a hex dump, every position is a hit.
WINDOW_CHARACTERS = 2**16

_SECRETS_SCHEMA = """secrets array<struct<
    kind: string, start: long, end: long, value_start: long, checksummed: boolean>>"""


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of `pattern` must start with one of the `keywords` (after translation by `view`)
    and end with the named group `value`. A match whose value is too short or fails the checksum is
    discarded, but still prevents matches of the same kind from starting inside it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None
    view: bytes = LOWER_CASE


PLAIN_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Detector("access", ("akia",), r"(?P<value>AKIA[A-Z0-9]+)", min_length=20),
    Detector(
        "hex", ("0" * 24,), r"(?P<value>[0-9a-f]+)", min_length=24, view=HEX_AS_ZEROS
    ),
)
CHECKSUMMED_DETECTORS = (
    Detector(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?P<value>(?:gh[pousr]|npm)_[A-Za-z0-9]{36})\b",
        checksum=checksums.has_crc32_tail,
    ),
    Detector(
        "payment_card",
        ("card", "visa", "amex"),
        r"(?i:card|visa|amex)[^0-9\n]{0,16}"
        r"(?P<value>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        checksum=checksums.passes_luhn,
    ),
    Detector(
        "bank_account",
        ("iban",),
        r"(?i:iban)\W{0,4}"
        r"(?P<value>[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))\b",
        checksum=checksums.passes_mod_97,
    ),
)
DETECTORS = PLAIN_DETECTORS + CHECKSUMMED_DETECTORS


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    value_start: int
    checksummed: bool


class Scanner:
    """Per-task secret scanner that holds the keyword automata and compiled regexes."""

    def __init__(
        self, detectors: Sequence[Detector] = DETECTORS, window: int = WINDOW_CHARACTERS
    ):
        self._detectors, self._window = detectors, window
        self._overlap = max(
            (len(keyword) for d in detectors for keyword in d.keywords), default=0
        )
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._automata = defaultdict(ahocorasick.Automaton)
        for index, detector in enumerate(detectors):
            automaton = self._automata[detector.view]
            for keyword in detector.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), index)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def find(self, text: str) -> list[Secret]:
        """Return the secrets in `text`, sorted by start offset and then by detector order."""
        secrets = []
        for detector, match in self._matches(text):
            value = match["value"]
            checksum = detector.checksum
            if len(value) >= detector.min_length and (
                checksum is None or checksum(value)
            ):
                offsets = (*match.span(), match.start("value"))
                secrets.append(
                    Secret(detector.kind, *offsets, checksummed=checksum is not None)
                )
        return secrets

    def redacted(self, text: str, marker: str) -> str | None:
        """Replace secret values with `marker`, merging overlaps. Return None if there are none."""
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in self.find(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None

    def _matches(self, text: str) -> Iterator[tuple[Detector, re.Match]]:
        """Yield each detector's leftmost non-overlapping matches, in the same order as `find`."""
        cursors = [0] * len(self._detectors)
        for window_start in range(0, len(text), self._window):
            window_end = window_start + self._window
            views = {
                d.view
                for d, cursor in zip(self._detectors, cursors)
                if cursor < window_end
            }
            for start, index in sorted(self._keyword_hits(text, window_start, views)):
                if start >= cursors[index] and (
                    match := self._patterns[index].match(text, start)
                ):
                    cursors[index] = match.end()
                    yield self._detectors[index], match

    def _keyword_hits(
        self, text: str, start: int, views: set[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield (offset, detector index) for each keyword that begins in the window at `start`."""
        window = text[start : start + self._window + self._overlap].encode(
            "ascii", "replace"
        )
        for view in views & self._automata.keys():
            for last, entries in self._automata[view].iter(
                window.translate(view).decode("ascii")
            ):
                for length, detector_index in entries:
                    if (offset := last + 1 - length) < self._window:
                        yield start + offset, detector_index


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, text: str = "text"
) -> DataFrame:
    """Add or replace a `secrets` column listing every `Secret` found in the full text.

    Null and empty texts have no secrets. Secrets of different kinds may overlap, and those with
    the same start offset follow detector order. Each row, including duplicates, is scanned
    independently in time linear in its length. Empty input produces empty output.
    """

    def make_kernel() -> Kernel:
        scanner = Scanner(detectors)
        return lambda texts: [[scanner.find(content) for content in texts.to_pylist()]]

    return with_struct_fields(
        docs, apply_text_kernel(make_kernel, _SECRETS_SCHEMA, text)
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    marker: str = "[REDACTED]",
    text: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of each secret with `marker`, and set `length_column` to the new length.

    Rows without secrets (including null texts) and all other columns are left unchanged.
    """

    def make_kernel() -> Kernel:
        scanner = Scanner(detectors)
        return lambda texts: [
            [scanner.redacted(content, marker) for content in texts.to_pylist()]
        ]

    temp_column = temp_column_name()
    updates = {text: coalesce(temp_column, text)}
    if length_column:
        updates[length_column] = coalesce(F.length(temp_column), length_column)
    redacted = apply_text_kernel(make_kernel, "redacted string", text)["redacted"]
    return docs.withColumn(temp_column, redacted).withColumns(updates).drop(temp_column)
