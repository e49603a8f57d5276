"""How far the sources of a language differ in their words.

Each source of a language gives every common word a probability. Two sources are compared by
adding up, over all words, how far their probabilities lie apart. Most words are as rare in
one source as in another, so the counts of a source are kept in a segment tree over the words
in which equal subtrees are one node. Two trees are walked together, and a pair of nodes met
many times is walked and priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import MAX_BROADCAST_ROWS, read_table, saved
from keyflow.operators.joins import broadcast_if_small

#: A kept word stands in at least this many documents of its language.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000
TOP_TERMS = 200

#: ASCII letters in lower case and all bytes beyond ASCII stay, other bytes become spaces.
_LETTERS = bytes(b | 32 if 65 <= b & ~32 <= 90 else b if b > 127 else 32 for b in range(256))

#: A task counts this many different words before it passes their counts on.
WORDS_AT_ONCE = 200_000
#: Words compared in one task, fewer if a language has so many sources that their counts exceed ``CELLS_AT_ONCE``.
TERMS_AT_ONCE, CELLS_AT_ONCE = 1024, 1 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word per language and source, added up within the task."""
    total: dict = {}
    held: dict = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in total.items():
            docs = held[lang, source]
            terms = [t.decode() for t in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.string()),
                 pa.array(list(counts.values()), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        total.clear()
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            key, terms = (lang.as_py(), source.as_py()), text.as_py().encode().translate(_LETTERS).split()
            total.setdefault(key, Counter()).update(terms)
            held.setdefault(key, Counter()).update(set(terms))
            if sum(map(len, total.values())) > WORDS_AT_ONCE:
                yield from flush()
    yield from flush()


def probability(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / size)``, exact for sizes up to 9e15: a long division in thousands."""
    whole, rest = np.divmod(count + 1, size)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + more
    return 1 + whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class CountTrees:
    """Segment trees over the columns of ``counts``, one per row, that share equal subtrees.

    ``nodes[0]`` lists the different counts and ``nodes[k]`` the different pairs of nodes of
    the level below; ``roots`` has each row's node on the last level. Missing columns up to
    the next power of two hold -1.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        leaves, ids = np.unique(padded, return_inverse=True)
        self.nodes, ids = [leaves], ids.reshape(padded.shape)
        while ids.shape[1] > 1:
            below = self.nodes[-1].shape[-1]
            pairs, flat = np.unique(ids[:, ::2] * below + ids[:, 1::2], return_inverse=True)
            self.nodes.append(np.stack(np.divmod(pairs, below)))
            ids = flat.reshape(len(counts), -1)
        self.roots = ids[:, 0]

    def distances(self, one: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The distance of row ``one`` from each of the rows ``others``, added up over all columns.

        All pairs of trees go down together, level by level. Pairs of nodes that meet again are
        merged and only their number is kept.
        """
        other, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for level in range(len(self.nodes) - 1, 0, -1):
            pairs, below = self.nodes[level], self.nodes[level - 1].shape[-1]
            key = np.concatenate([(other * below + pairs[side, a]) * below + pairs[side, b] for side in (0, 1)])
            key, at = np.unique(key, return_inverse=True)
            merged = np.zeros(len(key), np.int64)
            np.add.at(merged, at, np.concatenate([times, times]))
            times, (rest, b) = merged, np.divmod(key, below)
            other, a = np.divmod(rest, below)
        known = self.nodes[0][a] >= 0
        other, a, b, times = other[known], self.nodes[0][a[known]], self.nodes[0][b[known]], times[known]
        out = np.zeros(len(others), np.int64)
        np.add.at(out, other, times * distance(probability(a, sizes[one]), probability(b, sizes[others[other]])))
        return out


def _compare(key: tuple, cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources over some of a language's words, and each source's leading ones of these words."""
    groups = groups.sort_values("source", ignore_index=True)
    sources, sizes = groups["source"].to_numpy(object), groups["size"].to_numpy(np.int64)
    # Words with equal totals stand side by side, so that equal subtrees are frequent.
    terms = cells[["term", "total"]].drop_duplicates().sort_values(["total", "term"], ignore_index=True)
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[pd.Index(sources).get_indexer(cells["source"]), pd.Index(terms["term"]).get_indexer(cells["term"])] = cells["n"]
    out = []

    def add(one: int, part: str, items: np.ndarray, values: np.ndarray) -> None:
        out.append(pd.DataFrame({"lang": key[0], "source": sources[one], "part": part, "item": items, "value": values}))

    trees = CountTrees(counts) if len(terms) else None
    if len(terms):
        usual = probability(terms["total"].to_numpy(np.int64), groups["lang_size"].to_numpy(np.int64)[:1])
        names = terms["term"].to_numpy(object)
    for one in range(len(sources)):
        others = np.delete(np.arange(len(sources)), one)
        add(one, "pair", sources[others], trees.distances(one, others, sizes) if trees else np.zeros(len(others), np.int64))
        if trees:
            own = probability(counts[one], sizes[one : one + 1])
            at = np.flatnonzero((counts[one] > 0) & (own > usual))
            value = distance(own[at], usual[at])
            best = sorted(zip(-value, names[at]))[:TOP_TERMS]
            add(one, "term", np.array([t for _, t in best], object), np.array([-v for v, _ in best], np.int64))
    return pd.concat(out, ignore_index=True)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Compare the words of the sources of each language with each other and with the whole language.

    Words are runs of letters, with A to Z in lower case; characters beyond ASCII count as
    letters. Those in at least ``LEAST_DOCUMENTS`` documents of a language are kept. With one
    added to every count, each source and each language gives every kept word a probability p
    in billionths. Two probabilities are ``(p - q)^2 / q`` apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``
    the items are all other sources of the language, the farthest first. In part ``term`` they
    are up to ``TOP_TERMS`` words that the source uses more than its language does.

    Null texts, languages and sources count as empty. Repeated rows count as documents of
    their own. A source without words is compared like any other; an empty table gives an
    empty result; other columns are ignored. There is a row for each pair of sources, so
    ``source`` should name collections, not single sites.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # The list of a word has an entry per source at most.
    kept = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    kept = saved(kept.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "kept-terms")
    cells = kept.select("lang", "term", "total", F.inline("by_source"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total"))
    words = cells.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    in_lang = F.count("*").over(Window.partitionBy("lang"))
    at_once = F.least(F.lit(TERMS_AT_ONCE), F.greatest(F.lit(16), F.floor(F.lit(CELLS_AT_ONCE) / in_lang)))
    groups = saved(groups.select(
        "lang", "source", (F.col("words") + F.col("terms")).alias("size"), (F.col("total") + F.col("terms")).alias("lang_size"),
        F.greatest(F.lit(1), F.ceil(F.col("terms") / at_once)).cast("int").alias("blocks")), "term-groups")

    blocks, _ = broadcast_if_small(groups.select("lang", "blocks").distinct(), MAX_BROADCAST_ROWS)
    cells = cells.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).drop("blocks")
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    compared = saved(cells.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, part string, item string, value bigint"), "compared-terms")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).unionByName(terms)


def source_divergence_query(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of all documents differ in their words, per language."""
    return source_divergence(read_table(spark, base, "documents"))
