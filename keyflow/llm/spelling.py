"""Groups rare spellings of a word with its usual one.

Two words are near if one edit of one letter turns one into the other. Such an edit leaves
the first or the second half of a word as it is, so near words meet in a block of words that
share a half. A block keeps, for each position and letter, the set of its words with that
letter there, as the bits of one number. A word then finds all its near words at once: letter
by letter, one number keeps the words that agree so far and another those one edit away.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import MAX_BROADCAST_ROWS, saved
from keyflow.operators.joins import broadcast_if_small

MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least this many times as frequent as its variants.
TIMES = 5

#: In Latin-1 each character is one byte: letters stay, A to Z in lower case, the rest becomes spaces.
_LETTERS = bytes(b | 32 if 65 <= b & ~32 <= 90 else b if b >= 0xC0 else 32 for b in range(256))

#: A task counts this many different words before it passes their counts on.
WORDS_AT_ONCE = 300_000
#: Blocks with more words than this are split over several tasks.
LISTED_AT_ONCE = 50_000


def latin_words(text: str) -> list[bytes]:
    """The runs of letters A to Z and U+00C0 to U+00FF of ``text``, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with enough letters and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            long = [w for w in counts if len(w) >= min_length]
            batch = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in long], pa.string()), pa.array([counts[w] for w in long], pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for content in batch.column(0):
                counts.update(latin_words(content.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    counted = docs.select(text).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_sets(words: list[str]) -> list[dict[str, int]]:
    """For each position, by letter: the words that have it there, as bits."""
    sets: list[dict[str, int]] = [{} for _ in words[0]]
    for i, word in enumerate(words):
        for at, letter in zip(sets, word, strict=True):
            at[letter] = at.get(letter, 0) | 1 << i
    return sets


def near_words(word: str, sets: list[dict[str, int]], every: int, half: int = -1) -> int:
    """The words of ``sets``, all of one length, that one edit of ``word`` gives, as bits.

    ``every`` has the bits of all words. With ``half``, those that share that many first
    letters with ``word`` are left out.
    """
    longer = len(sets) - len(word)
    same, one, shared = every, every if longer == 1 else 0, 0
    for i, letter in enumerate(word):
        if i == half:
            shared = same
        here = sets[i].get(letter, 0) if i < len(sets) else 0
        if longer == 0:  # a replaced letter
            one = one & here | same & ~here
            same &= here
        elif longer == 1:  # a letter that only they have: compare with the next position
            same &= here
            one = one & sets[i + 1].get(letter, 0) | same
        else:  # a letter that only the word has: compare with the position before
            one = (one & sets[i - 1].get(letter, 0) if i else 0) | same
            same &= here
    return one & ~shared


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word looked up in a block its near words there: how many, and the most frequent one.

    Rows come sorted by block; a block's listed words come first, by falling count and then by name.
    """
    columns = ("block", "part", "listed", "word", "n", "half")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
    found: list[tuple] = []

    def flush() -> pa.RecordBatch:
        values = list(zip(*found, strict=True)) or [()] * 4
        found.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(values, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=["word", "n_near", "near_n", "near"])

    for _, block in groupby(rows, key=lambda row: row[:2]):
        words: list[tuple[str, int]] = []
        sets: list[dict[str, int]] = []
        for _, _, listed, word, n, half in block:
            if listed:
                words.append((word, n))
            elif words:
                sets = sets or letter_sets([w for w, _ in words])
                near = near_words(word, sets, (1 << len(words)) - 1, half)
                if near:
                    found.append((word, near.bit_count(), *words[(near & -near).bit_length() - 1][::-1]))
        if len(found) > 10_000:
            yield flush()
    yield flush()


def nearest_forms(words: DataFrame, min_length: int = MIN_LENGTH, listed_at_once: int = LISTED_AT_ONCE) -> DataFrame:
    """For each ``word`` with near words: their number ``n_near`` and the most frequent one, ``near`` with ``near_n``.

    ``words`` has unique words with their counts ``n``. Every word is listed in two blocks, by
    its length and either half, and looked up in those of its own and the two next lengths.
    """
    length, word = F.length("word"), F.col("word")

    def blocks(size):
        half = F.floor(size / 2).cast("int")
        name = lambda side, part: F.concat(size.cast("string"), F.lit(side), part)
        # Words that also share the first half are found there, so the second block skips them.
        return (F.struct(name("<", F.substring(word, F.lit(1), half)).alias("block"), F.lit(-1).alias("half")),
                F.struct(name(">", F.right(word, size - half)).alias("block"), half.alias("half")))

    listed = words.select("word", "n", F.inline(F.array(*blocks(length))))
    sizes = F.filter(F.array(length - 1, length, length + 1), lambda n: n >= min_length)
    asking = words.select("word", "n", F.inline(F.flatten(F.transform(sizes, lambda n: F.array(*blocks(n))))))

    crowded = listed.groupBy("block").agg(F.ceil(F.count("*") / listed_at_once).cast("int").alias("parts")).where("parts > 1")
    crowded = saved(crowded, "crowded-blocks")
    crowded, _ = broadcast_if_small(crowded, MAX_BROADCAST_ROWS)
    parts = F.coalesce("parts", F.lit(1))
    listed = listed.join(crowded, "block", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    asking = asking.join(crowded, "block", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = listed.withColumn("listed", F.lit(True)).unionByName(asking.withColumn("listed", F.lit(False))).drop("parts")
    found = rows.repartition("block", "part").sortWithinPartitions("block", "part", F.desc("listed"), F.desc("n"), "word").mapInArrow(
        _search, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """The usual form of each word of ``docs``, if it looks like a rarer spelling of another.

    Words are runs of the letters A to Z, in lower case, and U+00C0 to U+00FF, with at least
    ``min_length`` letters and ``min_count`` occurrences. Returns ``word``, ``n`` (occurrences),
    ``n_near`` (words that one inserted, deleted or replaced letter away), ``form`` (the most
    frequent of these, the first in code-point order among equals, if it is at least ``times``
    as frequent), ``form_n`` and ``root`` (where forms of forms lead; the word itself without one).

    Null texts have no words. Repeated rows count each time. An empty table gives an empty
    result; other columns are ignored. ``times`` must be at least 2.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = saved(word_counts(docs, text, min_length, min_count), "words")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = saved(words.join(nearest_forms(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")

    # Counts grow with every step to a form, which bounds the steps; each join doubles them.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most, reached = forms.agg(F.max("form_n")).first()[0] or 0, 1
    while min_count * times ** (reached + 1) <= most:
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reached *= 2
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
