"""Rule-based quality filter: cheap, selective rules run first and settle most documents."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import BLANKS, map_texts, read_table

SYMBOLS = b"#*$%&|<>"
NOT_LETTERS = b"0123456789.,;:!?-_/=+()[]{}'\""
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text, judged from its UTF-8 bytes and its words."""

    name: str
    rejects: Callable[[bytes, list[bytes]], bool]


def _symbol_heavy(text: bytes, words: list[bytes]) -> bool:
    return count_of(text, SYMBOLS) > 0.1 * len(words)


def _shouting(text: bytes, words: list[bytes]) -> bool:
    capitals = count_of(text, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return capitals > count_of(text, b"abcdefghijklmnopqrstuvwxyz")


def _exclaiming(text: bytes, words: list[bytes]) -> bool:
    return text.count(b"!") > 0.2 * len(words)


def _repeated_lines(text: bytes, words: list[bytes]) -> bool:
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def _odd_word_length(text: bytes, words: list[bytes]) -> bool:
    return not 2 * len(words) <= sum(map(len, words)) <= 20 * len(words)


def _few_distinct_words(text: bytes, words: list[bytes]) -> bool:
    # Vocabulary grows about with the square root of the length; from 1,000 words on that bound is the lower one.
    distinct = len(set(words))
    return 10 * distinct < len(words) and distinct**2 < 10 * len(words)


def _few_alphabetic_words(text: bytes, words: list[bytes]) -> bool:
    alphabetic = sum(w.strip(NOT_LETTERS) != b"" for w in words)
    return 10 * alphabetic < 7 * len(words)


RULES = (
    Rule("symbol_heavy", _symbol_heavy),
    Rule("shouting", _shouting),
    Rule("exclaiming", _exclaiming),
    Rule("repeated_lines", _repeated_lines),
    Rule("odd_word_length", _odd_word_length),
    Rule("few_distinct_words", _few_distinct_words),
    Rule("few_alphabetic_words", _few_alphabetic_words),
)


def count_of(text: bytes, characters: bytes) -> int:
    """How many bytes of ``text`` are among ``characters``."""
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first time included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measured_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, fraction: float = 0.02) -> list[tuple[Rule, float, float]]:
    """Each rule with its mean seconds and its rejection rate on a random sample of ``docs``.

    The sample holds about ``fraction`` of the rows. Executors time the rules and send back
    one row of sums per rule. Rules are ordered by rejections per second, best first, which
    minimises the expected cost of a cascade of independent rules. Without a sampled text
    the given order stays.
    """
    sums = [f"{kind}{i}" for i in range(len(rules)) for kind in ("seconds", "rejected")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, totals = 0, [0.0] * len(sums)
        for batch in batches:
            for value in batch.column(0):
                data = value.as_py().encode()
                words = data.split()
                seen += 1
                for i, rule in enumerate(rules):
                    began = time.thread_time()
                    totals[2 * i + 1] += rule.rejects(data, words)
                    totals[2 * i] += time.thread_time() - began
        yield pa.RecordBatch.from_pylist([{"seen": float(seen), **dict(zip(sums, totals))}])

    sample = docs.select(text).where(F.col(text).isNotNull()).sample(fraction=fraction, seed=17)
    schema = ", ".join(f"{c} double" for c in ("seen", *sums))
    total = sample.mapInArrow(run, schema).agg(*(F.sum(c).alias(c) for c in ("seen", *sums))).first()
    if not total["seen"]:
        return [(rule, 0.0, 0.0) for rule in rules]
    measured = [(r, total[f"seconds{i}"] / total["seen"], total[f"rejected{i}"] / total["seen"]) for i, r in enumerate(rules)]
    return sorted(measured, key=lambda x: -x[2] / (x[1] + 1e-9))


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    sample_fraction: float = 0.02,
) -> DataFrame:
    """Word statistics and a verdict for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short, or mostly repeated three-word windows),
    ``kept`` and ``rejected_by``, the first rule that rejected the text. The rules form a
    cascade ordered by :func:`measured_rules`; a text leaves it at its first rejection, so
    the order changes the cost and ``rejected_by`` but never ``kept``.

    A null text counts as empty, so it fails the length check. Repeated rows and null ids
    are judged row by row. An empty table gives an empty result. Other columns are ignored.
    """
    cascade = [rule for rule, _, _ in measured_rules(docs, text, rules, sample_fraction)]

    def judge(value: str | None) -> tuple:
        data = (value or "").encode()
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip(BLANKS)]
        n, repeats = len(words), repeated_words(words)
        failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
        rejected = "base" if failed else next((r.name for r in cascade if r.rejects(data, words)), None)
        return (n, len(value or "") - count_of(data, BLANKS), count_of(data, SYMBOLS), len(lines) - len(set(lines)),
                repeats, failed, rejected is None, rejected)

    outputs = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    outputs |= {"base_failed": "boolean", "kept": "boolean", "rejected_by": "string"}
    frame = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(frame, "text", outputs, lambda texts: [judge(x) for x in texts])


def quality_rules_query(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics and the keep verdict of every document."""
    return judge_quality(read_table(spark, base, "documents")).drop("rejected_by")
