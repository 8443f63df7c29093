"""Detect and redact secrets.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Each rule's regex runs only
at its keyword hits, anchored there, and checksums are validated only for regex matches. The cost of
scanning clean text is therefore independent of the number of rules. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfledger.llm.batches import prepare_session
from shelfledger.llm.secret_rules import RULES, Rule

MARKER = "[REDACTED]"

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# A hex dump has a keyword hit at every character, so hits are sorted one text chunk at a time.
_STRETCH_CHARS = 1 << 14


def find_secret_spans(
    spark: SparkSession, text_col: Column, rules: Sequence[Rule] = RULES
) -> Column:
    """Return all secrets in the text as an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based, in code points, and ``end`` is exclusive. Spans are sorted by start,
    then by rule order. Within a kind, matches are leftmost and non-overlapping, and those that fail
    validation are dropped. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    prepare_session(spark)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _SPANS_TYPE
            )

    return scan(text_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = MARKER
) -> DataFrame:
    """Replace every secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping secrets share one marker. Nulls and texts without secrets are unchanged.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            redacted = [
                text and scanner.redact(text, marker) for text in texts.to_pylist()
            ]
            yield pa.array(redacted, texts.type)

    return docs.withColumn("text", redact("text"))


class Scanner:
    """Applies rules to one text at a time, with one automaton per view."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (len(keyword), rule_index))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()
        self._longest = max(
            (len(keyword) for rule in rules for keyword in rule.keywords), default=0
        )

    def spans(self, text: str) -> list[Span]:
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in self._hits_in_order(text):
            rule = self._rules[rule_index]
            if start >= last_match_ends[rule_index] and (
                match := rule.pattern.match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if rule.confirm(match):
                    spans.append((rule.kind, start, match.end()))
        return spans

    def redact(self, text: str, marker: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += text[cursor:start], marker
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _hits_in_order(self, text: str) -> Iterator[tuple[int, int]]:
        for chunk_start in range(0, len(text), _STRETCH_CHARS):
            chunk = text[chunk_start : chunk_start + _STRETCH_CHARS + self._longest]
            for start, rule_index in sorted(self._keyword_hits(chunk)):
                if start < _STRETCH_CHARS:
                    yield chunk_start + start, rule_index

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Use one byte per code point so that offsets in a view match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for view, automaton in self._automata.items():
            for end_index, keywords in automaton.iter(
                ascii_bytes.translate(view).decode()
            ):
                for length, rule_index in keywords:
                    yield end_index + 1 - length, rule_index
