"""Repeated passages, phrases and source divergence, against plain Python over small made-up rows and delivered tables."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmarts.llm import phrases, repeated_passages, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, keys string, doc string, term string"
PASSAGE = " ".join(f"word{k}" for k in range(40))
# Made-up texts: copies, a passage inside others, repeats inside one text, missing values and odd white space.
TEXTS = [
    (5, f"before {PASSAGE} after", "en", "a"), (3, PASSAGE, "en", "b"), (9, PASSAGE.upper(), "en", None), (7, f"{PASSAGE} {PASSAGE}", None, "a"),
    (7, PASSAGE + " other end", None, "a"), (None, f"{PASSAGE} last", "en", "a"), (None, f"{PASSAGE} last", "en", "a"), (11, None, "fr", None),
    (12, "", "fr", ""), (13, " \n\t ", None, None), (14, "short text", "de", "c"), (15, "same " * 3000, "de", "c"), (16, "same " * 20, "de", "c"),
    (17, "é ü. Ça, là; " * 30, "fr", "d"), (18, "é ü. Ça, là; " * 30, "fr", "e"), (20, "x" * 300_000 + " y", "de", "d"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def expected_cuts(rows, least):
    """Plain search: every window of ``least`` words and the lowest document that has it."""
    texts = [(float("inf") if doc_id is None else doc_id, doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    lowest = {}
    for place, _, words in texts:
        for at in range(len(words) - least + 1):
            window = tuple(words[at:at + least])
            lowest[window] = min(place, lowest.get(window, place))
    cuts = Counter()
    for place, doc_id, words in texts:
        gone = {at + k for at in range(len(words) - least + 1) if lowest[tuple(words[at:at + least])] < place for k in range(least)}
        cuts[(doc_id, len(words), len(gone), " ".join(word for at, word in enumerate(words) if at not in gone))] += 1
    return cuts


@pytest.mark.parametrize("least", [13, 3])
def test_repeats_match_a_plain_search(odd, delivered, none, least):
    for documents in (odd, delivered):
        cut = repeated_passages.cut_repeats(documents, least).collect()
        assert Counter(tuple(row)[:4] for row in cut) == expected_cuts([(r.doc_id, r.text) for r in documents.collect()], least)
        assert all(sum(end - start for start, end in row.repeats) == row.n_removed for row in cut)
    assert repeated_passages.cut_repeats(none).count() == 0


def test_repeats_found_across_tasks(delivered):
    documents = delivered.limit(60).repartition(60)
    cut = repeated_passages.cut_repeats(documents).collect()
    assert Counter(tuple(row)[:4] for row in cut) == expected_cuts([(r.doc_id, r.text) for r in documents.collect()], 13)


def expected_phrases(rows, least):
    """Plain counts of all phrases of one to three words, then the stated rules."""
    counts, sizes, found = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for width in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at:at + width]) for at in range(len(words) - width + 1))
    inside = set()
    for lang, count in counts.items():
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= least:
                score, _, l, r = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                found.add((lang, " ".join(phrase), a, l, r, sizes[lang], score))
                inside |= {(lang, " ".join(part)) for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 and 2 * a >= count[part]}
    return {row for row in found if row[:2] not in inside}


def test_phrases_match_plain_counts(odd, delivered, none):
    for documents, least in ((odd, 2), (odd, 10), (delivered, 10)):
        expected = expected_phrases([(r.lang, r.text) for r in documents.collect()], least)
        got = phrases.mine_phrases(documents, least).collect()
        assert {tuple(row) for row in got} == expected and len(got) == len(expected) > 0
    assert phrases.mine_phrases(none).count() == 0


def test_first_phrases_of_each_language(spark, odd):
    every = sorted(((r.lang, -r.score, -r.a, r.phrase.encode()) for r in phrases.mine_phrases(odd, 2).collect()))
    first = phrases.first_per_group(phrases.mine_phrases(odd, 2), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], "phrase", 3)
    expected = [row for at, row in enumerate(every) if at < 3 or every[at - 3][0] != row[0]]
    assert sorted((r.lang, r["rank"], r.phrase.encode()) for r in first.collect()) == sorted(
        (lang, 1 + [row for row in expected if row[0] == lang].index((lang, score, a, phrase)), phrase) for lang, score, a, phrase in expected)


def test_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    monkeypatch.setattr(phrases, "FILLED", 50)
    draw = np.random.default_rng(4)
    first, second = (draw.geometric(0.1, 3000) - 1 for _ in range(2))
    a, b, n = phrases.count_pairs(first, second)
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(first.tolist(), second.tolist()))


def expected_divergence(rows, least=3, first=200):
    """Dense shares of every kept term in every source and language, compared one by one."""
    docs, counts, found = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= least]
        own = {source: [count[term] for term in kept] for (other, source), count in counts.items() if other == lang}

        def shares(numbers):
            return [1 + 10**9 * (n + 1) // (sum(numbers) + len(kept)) for n in numbers]
        whole, each = shares([sum(column) for column in zip(*own.values())]), {source: shares(numbers) for source, numbers in own.items()}
        for source, p in each.items():
            pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p, q)), other.encode()) for other, q in each.items() if other != source]
            terms = [(-((x - y) ** 2 // y), term.encode()) for term, x, y, n in zip(kept, p, whole, own[source]) if n and x > y]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:first])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergence_matches_dense_shares(odd, delivered, none):
    for documents in (odd, delivered):
        got = source_divergence.audit_sources(documents).collect()
        assert {tuple(row) for row in got} == expected_divergence([(r.lang, r.source, r.text) for r in documents.collect()])
        assert len(got) == len(set(got))
    assert source_divergence.audit_sources(none).count() == 0


def test_divergence_over_many_blocks(delivered, monkeypatch):
    documents = delivered.where("lang = 'en'")
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 500)
    got = source_divergence.audit_sources(documents, first=5).collect()
    assert {tuple(row) for row in got} == expected_divergence([(r.lang, r.source, r.text) for r in documents.collect()], first=5)
