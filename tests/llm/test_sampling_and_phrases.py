"""Fingerprints, phrases and target-like draws on small rows made up for these tests, against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from aerolake.llm.phrase_mining import ROW_IDS, count_pairs, from_rows, in_rows, mine_phrases
from aerolake.llm.target_resampling import CrcShifts, resample_towards
from aerolake.llm.weighted_fingerprints import WeightedSampler, fingerprint_documents, likeness

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, rank string, n long, part string, key string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = ["the", "The", "of", "and", "é", "日本", "a", "x9", "don't", "<b>"]
    texts = [None, "", " \t\n", "!", "one", "one two", "a " * 4000, "word" * 9000, "no spaces\x0bbut a\x00 zero. End"]
    texts += [" ".join(rng.choices(common, k=rng.randint(1, 80))) + rng.choice(["", ".", "\n", ", more"]) for _ in range(150)]
    texts += ["New York is a city. New York is big; new york, is"] * 12
    return [(i * 3, t, rng.choice(["en", "de", None]), "r", 1, "p", "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def bag(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    return Counter(zip(found, found[1:])) if len(found) > 1 else Counter(found)


def jaccard(one, other):
    return sum((one & other).values()) / sum((one | other).values()) if one or other else 1.0


def test_fingerprints_estimate_the_weighted_likeness_of_neighbours(docs, rows):
    got = {r.doc_id: r for r in fingerprint_documents(docs, samples=512).collect()}
    assert len(got) == len(rows)
    for (doc, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", got[doc]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - jaccard(bag(text), bag(edited))) < 0.12
        assert abs(row.near_next - jaccard(bag(text), bag(following))) < 0.12
    by_text = defaultdict(set)
    for doc, text, *_ in rows:
        by_text[text or ""].add(got[doc].fingerprint)
    assert all(len(x) == 1 for x in by_text.values())


def test_fingerprints_of_repeated_and_missing_ids_and_of_no_rows(spark, docs):
    odd = spark.createDataFrame([(None, "a b c"), (None, None), (7, "a b c"), (7, "a b c"), (7, "d e")], "doc_id long, text string")
    assert fingerprint_documents(odd).count() == 5
    assert fingerprint_documents(odd.limit(1)).first().near_next == 1.0
    assert fingerprint_documents(docs.where("false")).count() == 0


def test_sample_agreement_is_the_generalised_jaccard_similarity():
    sampler = WeightedSampler(20_000)
    terms = np.random.default_rng(1).integers(0, 2**63, 60).astype(np.uint64)
    one, other = np.arange(1, 61), np.arange(60, 0, -1)
    other[:20] = one[:20]
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs(likeness(sampler.draw(terms, one), sampler.draw(terms, other)) - want) < 0.015


def phrases_of(rows, least, longest, top, percent):
    """Every phrase counted in a dictionary, every cut and every longer phrase tried."""
    found, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:i + size] for p, a in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if 100 * a >= percent * f[p[i:i + size]]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"most_numbers": 5}, {"percent": 60, "longest": 4, "top": 7}])
def test_phrases_equal_a_count_of_everything(docs, rows, options):
    options = {"least": 4, "longest": 5, "top": 2000, "percent": 100} | options
    got = sorted(map(tuple, mine_phrases(docs, **options).collect()))
    options.pop("most_numbers", None)
    assert got == phrases_of(rows, **options) and len(got) > 10


def test_ids_are_stored_in_short_rows_that_tear_no_run():
    runs = [np.r_[-1, np.arange(n)] for n in np.random.default_rng(3).integers(2, 60, 5000)]
    ids = np.concatenate(runs)
    rows = in_rows(ids)
    sizes = [len(r.as_py()) // 8 for r in rows]
    assert max(sizes) < ROW_IDS + 120 and all(np.frombuffer(r.as_py(), np.int64)[0] == -1 for r in rows)
    assert (np.concatenate([*from_rows(rows[:7]), *from_rows(rows[7:])]) == ids).all()
    assert len(in_rows(ids[:0])) == 0


def test_no_phrases(docs):
    assert mine_phrases(docs.where("false")).count() == 0
    assert mine_phrases(docs, least=10**6).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 5000, 5000), np.array([1 << 62, 1 << 62, 7])])
    right = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 5000, 5000), np.array([3, 3, (1 << 62) + 9])])
    got = Counter()
    for a, b, n in count_pairs(left, right):
        got.update(dict(zip(zip(a.tolist(), b.tolist()), n.tolist())))
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_crc_of_a_part_follows_from_two_prefixes():
    text, shifts = random.Random(4).randbytes(300_000), CrcShifts()
    for start, end in [(0, 0), (5, 5), (3, 66), (100, 164), (7, 300_000), (0, 299_999)]:
        before = np.array([crc32(text[:start])], np.uint32)
        assert crc32(text[:end]) ^ int(shifts(before, np.array([end - start]))[0]) == crc32(text[start:end])


def runs(text):
    w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(w), [crc32(" ".join(w[i:i + k]).encode()) % 1000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]


def test_draw_towards_a_target_equals_the_plain_one(spark, docs, rows):
    target = ["don't and don't x9", None, "日本 é"]
    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(runs(text)[1])
    for text in target:
        t.update(runs(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 1000) / ((s[b] + 1) * (t.total() + 1000)))) for b in range(1000)}
    want = {}
    for doc, text, *_ in rows:
        n_words, found = runs(text)
        h = int(hashlib.sha256(f"9:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want[doc] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-score, doc) for doc, (n_words, _, _, score, _) in want.items() if n_words >= 20)
    for place, (_, doc) in enumerate(able[:30 * len(able) // 100], 1):
        want[doc][4] = place
    out = resample_towards(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, buckets=1000, seed=9).collect()
    assert sorted(map(tuple, out)) == sorted((doc, *x[1:]) for doc, x in want.items())


def test_draw_with_missing_ids_no_rows_and_no_target(spark, docs):
    odd = spark.createDataFrame([(None, "w " * 40), (None, "w " * 40), (1, None)], "doc_id long, text string")
    none = docs.where("false")
    assert sorted(r.rank or 0 for r in resample_towards(odd, none, percent=100).collect()) == [0, 1, 2]
    assert resample_towards(none, odd).count() == 0
