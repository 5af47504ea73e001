"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

For independent rules, ordering by rejection rate per unit of cost minimises the expected work. Both
rate and cost are profiled on a sample of the input corpus. The order affects performance and which
rule a rejection is attributed to, but never which texts are kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.llm.batches import map_text_batches, to_utf8_bytes
from driftboard.llm.frames import bounded_sample

SAMPLE_SIZE = 1_000
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Metrics for a single text, each computed lazily on first access."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, alphabet: bytes) -> int:
        """Count the bytes of the text that are in ``alphabet``."""
        return len(self.data) - len(self.data.translate(None, alphabet))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count(
            string.whitespace.encode() + _UTF8_CONTINUATIONS
        )

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are common in markup and spam but rare in prose."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated word 5-gram."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        return REPEAT_WINDOW + sum(
            min(REPEAT_WINDOW, b - a) for a, b in pairwise(starts)
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    return 2 * text.count(string.ascii_uppercase.encode()) > text.word_chars


def _has_few_letters(text: TextMetrics) -> bool:
    return (
        2 * text.count((string.digits + string.punctuation).encode()) > text.word_chars
    )


def _has_excessive_word_repeats(text: TextMetrics) -> bool:
    return 3 * sum(map(bytes.__eq__, text.words, text.words[1:])) > text.n_words


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

RULES = (
    QualityRule("too_short", lambda text: text.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words,
    ),
    QualityRule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    QualityRule("repeated_words", _has_excessive_word_repeats),
    QualityRule("many_symbols", lambda text: 4 * text.n_symbols > text.n_words),
    QualityRule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words,
    ),
    QualityRule("shouted", _is_mostly_uppercase),
    QualityRule("few_letters", _has_few_letters),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Run each ``rule`` alone on a sample and return its ``rejected_share`` and mean ``cost_ns``."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for rule in rules:
                start_ns = time.thread_time_ns()
                n_rejected = sum(
                    bool(rule.rejects(TextMetrics(data))) for data in texts
                )
                elapsed_ns = max(1, time.thread_time_ns() - start_ns)
                stats = {
                    "rule": rule.name,
                    "texts": len(texts),
                    "rejected": n_rejected,
                    "ns": elapsed_ns,
                }
                yield pa.RecordBatch.from_pylist([stats])

    sample = bounded_sample(docs, sample_size, "doc_id", "text").select(
        to_utf8_bytes("text").alias("text")
    )
    return (
        sample.mapInArrow(
            profile_batches, "rule string, texts long, rejected long, ns long"
        )
        .groupBy("rule")
        .agg(
            (F.sum("rejected") / F.sum("texts")).alias("rejected_share"),
            (F.sum("ns") / F.sum("texts")).alias("cost_ns"),
        )
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[QualityRule]:
    """Sort rules by descending rejection rate per cost, then by cost; empty input keeps the order."""
    sort_keys = {
        row.rule: (-row.rejected_share / row.cost_ns, row.cost_ns)
        for row in profile_rules(docs, rules, sample_size).collect()
    }
    return sorted(rules, key=lambda rule: sort_keys.get(rule.name, ()))


def evaluate_rules(
    text: Column | str, cascade: Sequence[QualityRule], metric_names: Sequence[str] = ()
) -> Column:
    """Return a struct of ``rejected_by`` (the first rejecting rule, or null) and the given metrics.

    ``metric_names`` are count attributes of :class:`TextMetrics`, and are reported even if the
    cascade didn't need them. A null text is treated as empty.
    """
    result_type = pa.struct(
        {"rejected_by": pa.string()} | dict.fromkeys(metric_names, pa.int64())
    )

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
        return rejected_by, *(getattr(text, name) for name in metric_names)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(data)) for data in texts.to_pylist()],
            result_type,
        )

    ddl_fields = ["rejected_by: string", *(f"{name}: long" for name in metric_names)]
    return map_text_batches(evaluate_batch, text, f"struct<{', '.join(ddl_fields)}>")


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the documents that pass every rule, with all columns and without shuffling them.

    Only the text is evaluated, so null ids and duplicate rows get no special handling. The default
    rules reject null and empty texts as too short.
    """
    cascade = plan_cascade(docs, rules, sample_size)
    return docs.filter(evaluate_rules("text", cascade)["rejected_by"].isNull())
