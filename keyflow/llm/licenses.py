"""Finds license notices in texts: fixed phrases, and passages much like a known notice.

A notice counts as a set of word pairs. It is found in a block of text if the block holds
most of them. Few blocks are ever compared: with pairs in order of their frequency in all
texts, a block that holds enough of a notice holds one of its first, rarest pairs, and from
the places of that pair in both orders follows how much they can have in common at most.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, read_table

#: Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by label, as projects and publishers write them.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "This project is released under the MIT License",
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License",
    ),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-sa": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",),
    "cc-by-nc": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",),
}
#: A block holds a notice if it has at least this share of its word pairs.
CONTAINMENT = 0.8

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; other bytes become spaces.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def notice_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def phrase_places(joined: bytes, phrase: str) -> list[int]:
    """The numbers of the words at which ``phrase`` begins; ``joined`` has a space before and after each word."""
    wanted = f" {phrase} ".encode()
    places, before, number, at = [], 0, 0, joined.find(wanted)
    while at >= 0:
        number += joined.count(b" ", before, at)
        places.append(number)
        before, at = at, joined.find(wanted, at + 1)
    return places


class Notice(NamedTuple):
    """A notice: the ranks of its word pairs, its number of words, and how many pairs a block must share."""

    label: str
    pairs: list[int]
    size: int
    least: int


def order_notices(notices: Mapping[str, tuple[str, ...]], frequency: Mapping[tuple[bytes, bytes], int], containment: float) -> tuple[dict, list[Notice]]:
    """The rank of every word pair of the notices, rarest first, and the notices in these ranks."""
    split = [(label, notice_words(text)) for label, texts in notices.items() for text in texts]
    pairs = {pair for _, words in split for pair in zip(words, words[1:])}
    ranks = {pair: i for i, pair in enumerate(sorted(pairs, key=lambda p: (frequency.get(p, 0), p)))}
    ordered = [(label, sorted({ranks[p] for p in zip(words, words[1:])}), len(words)) for label, words in split]
    return ranks, [Notice(label, own, size, ceil(containment * len(own))) for label, own, size in ordered if own]


def find_notices(words: list[bytes], ranks: dict, notices: list[Notice], first_pairs: dict[int, list[tuple[int, int]]]) -> list[tuple[int, int, float]]:
    """All blocks that hold enough of a notice, as (notice, first word of the block, share of its pairs).

    The blocks for a notice are twice as long as it and start at every multiple of its length,
    so a passage of that length lies whole in one of them. ``first_pairs`` gives, for a rank,
    the notices that have it among their first pairs, and at which place.
    """
    places = [(i, ranks[pair]) for i, pair in enumerate(zip(words, words[1:])) if pair in ranks]
    candidates: dict[tuple[int, int], int] = {}
    for at, rank in places:
        for k, place in first_pairs.get(rank, ()):
            size = notices[k].size
            last = at // size
            for b in range(max(last - (at % size < size - 1), 0), last + 1):
                candidates[k, b] = min(place, candidates.get((k, b), place))
    found, positions = [], [at for at, _ in places]
    for (k, b), place in sorted(candidates.items()):
        notice, start = notices[k], b * notices[k].size
        low, high = bisect_left(positions, start), bisect_left(positions, start + 2 * notice.size - 1)
        held = sorted({rank for _, rank in places[low:high]})
        if len(held) < notice.least:
            continue
        # From the rarest pair in common on, both orders must still have enough pairs.
        left = len(held) - bisect_left(held, notice.pairs[place])
        if min(left, len(notice.pairs) - place) < notice.least:
            continue
        common = len(set(held).intersection(notice.pairs))
        if common >= notice.least:
            found.append((k, start, common / len(notice.pairs)))
    return found


def _pair_counts(docs: DataFrame, text: str, pairs: set[tuple[bytes, bytes]]) -> dict[tuple[bytes, bytes], int]:
    """Occurrences of the given word pairs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for content in batch.column(0):
                words = notice_words(content.as_py())
                counts.update(pair for pair in zip(words, words[1:]) if pair in pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array([b" ".join(p).decode() for p in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["pair", "n"])

    counted = docs.select(text).mapInArrow(count, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return {tuple(r.pair.encode().split(b" ")): r.n for r in counted.collect()}


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT,
) -> DataFrame:
    """Where each text names a license or holds a license notice.

    Words are runs of digits, letters (A to Z in lower case) and characters beyond ASCII.
    Returns, per row of ``docs``: ``doc_id``; ``n_words``; ``phrase_labels`` and ``phrase_at``,
    the label and first word of every place where the words of a phrase stand in a row; and
    ``notice_labels``, ``notice_at`` and ``notice_shares`` for every block of text that holds at
    least ``containment`` of a notice's different word pairs. Words are counted from 0.

    A null text has no words. Null ids and repeated rows stay. An empty table gives an empty
    result; other columns are ignored. The counts of the notices' word pairs pass through the
    driver, so give thousands of notices, not millions.
    """
    split = [notice_words(t) for texts in notices.values() for t in texts]
    frequency = _pair_counts(docs, text, {pair for words in split for pair in zip(words, words[1:])})
    ranks, known = order_notices(notices, frequency, containment)
    first_pairs = defaultdict(list)
    for k, notice in enumerate(known):
        for place, rank in enumerate(notice.pairs[: len(notice.pairs) - notice.least + 1]):
            first_pairs[rank].append((k, place))
    first_pairs = dict(first_pairs)

    def scan(texts: list[str | None]) -> list[tuple]:
        rows = []
        for content in texts:
            words = notice_words(content)
            joined = b" " + b" ".join(words) + b" "
            named = sorted((at, label) for phrase, label in phrases.items() for at in phrase_places(joined, phrase))
            held = find_notices(words, ranks, known, first_pairs)
            rows.append((len(words), [x for _, x in named], [x for x, _ in named],
                         [known[k].label for k, _, _ in held], [at for _, at, _ in held], [share for _, _, share in held]))
        return rows

    outputs = {"n_words": "bigint", "phrase_labels": "array<string>", "phrase_at": "array<bigint>",
               "notice_labels": "array<string>", "notice_at": "array<bigint>", "notice_shares": "array<double>"}
    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", outputs, scan)


def license_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that each document names or quotes; the score is 1 for a phrase, else the largest share of a notice."""
    found = scan_licenses(read_table(spark, base, "documents"))
    listed = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrase_at").cast("bigint").alias("n_base"),
        F.array_min("phrase_at").alias("first_word"), F.array_max("phrase_at").alias("last_word"),
        listed("phrase_labels").alias("base_labels"), listed("phrase_labels", "notice_labels").alias("labels"),
        F.when(F.size("phrase_at") > 0, 1.0).otherwise(F.coalesce(F.array_max("notice_shares"), F.lit(0.0))).alias("score"))
