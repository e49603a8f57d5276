"""Source divergence, spelling variants and license scans against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from keyflow.llm import divergence, licenses, spelling


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def text_rows(seed: int = 5) -> list[tuple]:
    """Invented texts of uneven sources; one source holds most, some values are null, some rows repeat."""
    rnd = random.Random(seed)
    stems = ["sea", "Wind", "été", "harbour", "Straße", "x", "ко"]
    rows = []
    for i in range(160):
        words = [rnd.choice(stems[: 3 + i % 5]) + rnd.choice(["", "s", "ing", "-1-", "É"]) for _ in range(rnd.randrange(60))]
        rows.append((i, " ".join(words), rnd.choice(["en", "en", "de", None]), rnd.choice(["a", "a", "a", "b", "ä", None])))
    return rows + rows[:4] + [(900, None, "en", "only null"), (901, "12 !", "xx", "no words"), (902, "unique", "xx", "a"), (None, "sea", None, None)]


def test_divergence_equals_brute_force(spark):
    rows = text_rows()
    frame = spark.createDataFrame([(*r, 1, "t") for r in rows], "doc_id bigint, text string, lang string, source string, n int, term string").repartition(4)
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs: dict = defaultdict(Counter)
    counts: dict = defaultdict(Counter)
    for _, text, lang, source in rows:
        words = term.findall(lower(text))
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    want = {}
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}
        p = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        f = lambda a, b, t: (p(a, t) - p(b, t)) ** 2 // p(b, t)
        for s, c in groups.items():
            pairs = [(-sum(f(c, other, t) for t in kept), o) for o, other in groups.items() if o != s]
            terms = [(-f(c, whole, t), t) for t in kept if c[t] and p(c, t) > p(whole, t)]
            for part, items, most in (("pair", pairs, None), ("term", terms, 200)):
                for rank, (value, item) in enumerate(sorted(items)[:most], 1):
                    want[lang, s, part, rank] = (item, -value)
    got = {(r.lang, r.source, r.part, r["rank"]): (r["item"], r.value) for r in divergence.source_divergence(frame).collect()}
    assert got == want and len([k for k in got if k[2] == "term"]) > 20
    assert divergence.source_divergence(frame.where("false")).count() == 0


def test_trees_give_the_sum_over_all_columns():
    rng = np.random.default_rng(3)
    for width in (1, 2, 37, 300):
        counts = rng.integers(0, 4, (6, width)) * rng.integers(0, 2, (6, 1))
        sizes = counts.sum(1) + width
        trees = divergence.CountTrees(counts)
        for one in range(6):
            p, q = (divergence.probability(counts[i], sizes[i]) for i in (one, 3))
            assert trees.distances(one, np.array([3, 5]), sizes)[0] == divergence.distance(p, q).sum()
    assert len(divergence.CountTrees(np.zeros((50, 1024), np.int64)).nodes[3][0]) == 1  # equal subtrees are one node


def test_probabilities_are_exact_for_large_counts():
    for count, size in ((10**15 - 7, 3 * 10**15 + 1), (0, 7), (6, 7), (10**9, 10**12 + 3)):
        assert divergence.probability(np.array([count]), np.array([size]))[0] == 1 + 10**9 * (count + 1) // size


def variants_by_hand(words: dict[str, int], times: int = 5) -> dict[str, tuple]:
    letters = sorted({c for w in words for c in w})

    def near(w):
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        return (edits | {w[:i] + c + w[i + 1 :] for i in range(len(w)) for c in letters}) & words.keys() - {w}

    forms = {}
    for w, n in words.items():
        best = min(near(w), key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= times * n else None
    out = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near(w)), words.get(forms[w]))
    return out


def test_variants_equal_brute_force(spark):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("aabé", k=rnd.randrange(5, 9))) for _ in range(150)] + ["harbour", "harbours", "harbor", "aaaaaa", "aaaaaaa", "×÷×÷×÷"]
    texts = [" ".join(w.title() if i % 3 else w for _ in range(1 + rnd.randrange(7) ** 3)) for i, w in enumerate(words)]
    texts += ["harbour " * 3000 + "harbours, " * 500 + "harboursx " * 90 + "harbouršxx", None, "", "ab1cd", texts[0]]
    frame = spark.createDataFrame([(None, t, "x", 5) for t in texts], "doc_id bigint, text string, word string, n int").repartition(3)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    want = variants_by_hand({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(frame).collect()}
    assert got == want and sum(f is not None for f, *_ in got.values()) > 8
    assert got["harboursx"][:2] == ("harbours", "harbour")
    assert spelling.spelling_variants(frame.where("false")).count() == 0


def test_crowded_blocks_are_split_without_losing_words(spark):
    rnd = random.Random(2)
    words = {"abc" + "".join(rnd.choices("abcd", k=rnd.randrange(3, 5))): rnd.randrange(5, 900) for _ in range(200)}
    frame = spark.createDataFrame(list(words.items()), "word string, n bigint")
    whole, split = (sorted(map(tuple, spelling.nearest_forms(frame, listed_at_once=most).collect())) for most in (1000, 7))
    assert whole == split and len(whole) > 100


#: Sentences made up for the test around well-known license notices.
LICENSED = [
    "Released under the MIT License. Under the MIT-license, again under the mit license",
    "See the Apache License, Version 2.0 and CC BY-NC 4.0",
    "word " * 900 + licenses.NOTICES["mit"][0].replace("free of charge", "gratis") + " tail" * 70,
    licenses.NOTICES["gpl"][0].upper(), "under the mit", "", None, "the license of the software is hereby " * 50,
    "this work is licensed under the gnu lesser public license", licenses.NOTICES["bsd"][0] + " x " + licenses.NOTICES["apache-2"][0],
]


def test_licenses_are_found_in_every_block_that_holds_enough_of_a_notice(spark):
    frame = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(LICENSED + LICENSED[:2])] + [(None, None, "a", 1)], "doc_id bigint, text string, label string, n_words int")
    got = {r.doc_id: r for r in licenses.scan_licenses(frame.repartition(3)).collect()}
    assert len(got) == 13
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for i, text in enumerate(LICENSED):
        words = split(text)
        named = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        held = Counter()
        for label, notices in licenses.NOTICES.items():
            for notice in map(split, notices):
                pairs = set(zip(notice, notice[1:]))
                for start in range(0, len(words), len(notice)):
                    block = words[start : start + 2 * len(notice)]
                    share = len(pairs & set(zip(block, block[1:]))) / len(pairs)
                    if share >= 0.8:
                        held[label, start, round(share, 9)] += 1
        r = got[i]
        assert (r.n_words, list(zip(r.phrase_at, r.phrase_labels))) == (len(words), named)
        assert Counter(zip(r.notice_labels, r.notice_at, (round(s, 9) for s in r.notice_shares))) == held
    assert [set(got[i].notice_labels) for i in (2, 3, 4, 7, 8)] == [{"mit"}, {"gpl"}, set(), set(), set()] and len(got[0].phrase_at) == 3
    assert licenses.scan_licenses(frame.where("false")).count() == 0


def test_license_query_names_and_scores(spark, tmp_path):
    spark.createDataFrame(list(enumerate(LICENSED)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in licenses.license_scan_query(spark, str(tmp_path)).collect()}
    assert tuple(got[0])[2:] == (3, 1, 10, "mit", "mit", 1.0)
    assert tuple(got[1])[2:] == (2, 2, 8, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)
    assert tuple(got[6])[1:] == (0, 0, None, None, "", "", 0.0) and got[2].labels == "mit" and 0.8 <= got[2].score < 1
