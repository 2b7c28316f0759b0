"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from basketlake.llm.exact_dedup import exact_duplicates
from basketlake.llm.line_dedup import drop_repeated_lines
from basketlake.llm.near_dedup import link_sets, near_duplicates
from basketlake.llm import language_id, lm_scoring, quality

SPACE = " \t\n\x0b\x0c\r"
EMPTY = "doc_id long, text string, score string, lang string"


def table(spark, texts):
    """Documents with columns that operators also add, to see that they do not clash."""
    return spark.createDataFrame([(k, t, "own", "en") for k, t in enumerate(texts)], EMPTY)


@pytest.mark.parametrize("bucket_bits", [56, 58])
def test_exact_duplicates(spark, bucket_bits):
    long = "é" * 9000
    texts = [None, "", "a", "a", long, long + "x", long, "x" * 4096, "x" * 4096 + "y", "x" * 4096, long[:5000], "b"]
    rows = table(spark, texts).union(spark.createDataFrame([(None, "b", "own", "en"), (2, "a", "own", "en")], EMPTY))
    got = exact_duplicates(rows, bucket_bits=bucket_bits).collect()
    whole = [(r.doc_id, r.text or "") for r in rows.collect()]
    assert len(got) == len(whole) and sum(r.kept for r in got) == len({t for _, t in whole})
    for r in got:
        own = [i for i, t in whole if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(own) and r.keep_id == max((i for i in own if i is not None), default=None)
    assert exact_duplicates(table(spark, [])).count() == 0


def test_crowded_buckets_still_get_different_names(spark):
    texts = [f"text {k % 150}" for k in range(300)]
    got = exact_duplicates(table(spark, texts), bucket_bits=2).collect()
    assert {r.group_size for r in got} == {2} and sum(r.kept for r in got) == 150


def test_repeated_lines(spark):
    draw = random.Random(3)
    pool = ["Licence A", " licence a\t", "É x", "é x", "", "  ", "ZZ", *map(str, range(40))]
    texts = [None, "", "\n\n"] + ["\n".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(80)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 10]
        assert (got[k].text, got[k].n_lines, got[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[k].score == "own"
    assert drop_repeated_lines(table(spark, [])).count() == 0


def _groups(sets, percent):
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    return label


@pytest.mark.parametrize("limits", [{}, {"max_documents": 25}])
def test_near_duplicates(spark, limits):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  Two"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(120)] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[k:k + 3]) for k in range(max(1, len(own) - 2))} if own else set())
    got = sorted(near_duplicates(table(spark, texts), words=3, percent=85, **limits).collect())
    assert [r.component_id for r in got] == _groups(sets, 85)
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert near_duplicates(table(spark, [])).count() == 0


def test_variants_of_one_text_stay_together_in_crowded_regions(spark):
    draw = random.Random(11)
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join(base)]
    for k in range(150):  # each is near the first text only
        copy = list(base)
        for at in draw.sample(range(200), 14):
            copy[at] = f"x{k}-{at}"
        texts.append(" ".join(copy))
    got = near_duplicates(table(spark, texts), words=1, percent=85, max_documents=8).collect()
    assert {r.component_id for r in got} == {0}


def test_pairs_with_equal_sums_of_short_id_hashes_are_both_compared(spark):
    # The upper 40 bits of these ids' hashes have the same sum in both pairs.
    pairs = [(4649, 5480), (986, 3270)]
    rows = [(i, " ".join([f"{pair}-{k}" for k in range(100)] + [f"own {i}"])) for pair in pairs for i in pair]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {4649: 4649, 5480: 4649, 986: 986, 3270: 986}


def test_linked_sets_are_those_of_all_pairs():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 10_000, 80)
    sets = [np.unique(np.where(draw.random(80) < 0.12, draw.integers(0, 10_000, 80), base)).astype(np.uint64) for _ in range(60)]
    want = _groups([set(s.tolist()) for s in sets], 80)
    got = list(range(60))
    for member, first in link_sets(sets, 80):
        got[member] = first
    assert [got.index(x) for x in got] == [want.index(x) for x in want]


def _sentences(letters, n, seed):
    """Made-up prose over a set of letters."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(draw.randint(5, 60))) + "." for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    letters = {"xa": "abcdeeilmnort", "xb": "äöühzkswgeinrt", "xc": "ñóíaaosrcdue"}
    model = language_id.train([(t, lang) for lang, own in letters.items() for t in _sentences(own, 120, 1)])
    unseen = [(lang, t) for lang, own in letters.items() for t in _sentences(own, 40, 2)]
    odd = [None, "", "123 !?", "\n"]
    got = sorted(language_id.identify_languages(table(spark, [t for _, t in unseen] + odd), model).collect())
    assert np.mean([r.lang_pred == lang for r, (lang, _) in zip(got, unseen)]) > 0.95
    assert all(r.lang_pred == "und" and r.score == 0 and r.rejected for r in got[len(unseen):])
    assert {r.lang for r in got} == {"en"} and all(0 <= r.score <= 1 for r in got)


def test_languages_with_only_long_texts_are_learnt(spark):
    docs = spark.createDataFrame([(k, "é" * 70_000 + "x" * 70_000, "xl") for k in range(5)] + [(9, "short", "xs"), (10, None, "xn"), (11, "", "xn")],
                                 "doc_id long, text string, lang string")
    sample = language_id.labelled_sample(docs, per_language=3)
    assert sorted((lang, len(t)) for t, lang in sample) == [("xl", language_id.SAMPLE_CHARS)] * 3 + [("xs", 5)]


def test_quality_of_unseen_texts(spark):
    good, bad = _sentences("abcdeeilmnort", 200, 3), [re.sub(" ", "### ", t) for t in _sentences("abcdeeilmnort", 60, 4)]
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(260)] + [(0, 0), (None, 1), (5, None)], "doc_id long, quality int")
    known = quality.labelled_features(table(spark, good + bad), labels)
    assert known.count() == 259  # one id has contradicting labels
    model = quality.train(known)
    unseen = _sentences("abcdeeilmnort", 50, 5) + [re.sub(" ", "$$$ ", t) for t in _sentences("abcdeeilmnort", 50, 6)] + [None, ""]
    got = sorted(quality.score_quality(table(spark, unseen), model).collect())
    assert np.mean([r.predicted == (k < 50) for k, r in enumerate(got[:100])]) > 0.95
    assert got[100].score == got[101].score and all(0 <= r.score <= 1 for r in got)


def test_quality_learns_from_every_label(spark):
    good, bad = _sentences("abcdeeilmnort", 3300, 11), _sentences("abcdeeilmnort", 40, 12)
    labels = spark.createDataFrame([(k, int(k < 3300)) for k in range(3340)], "doc_id long, quality int")
    known = quality.labelled_features(table(spark, good + bad), labels)
    assert {r.quality: r["count"] for r in known.groupBy("quality").count().collect()} == {0: 40, 1: 3300}


def test_quality_threshold_follows_all_labels_not_the_sample(spark):
    draw = random.Random(9)
    texts = [re.sub(" ", lambda m: draw.choice([" ", " ", "# "] if k < 240 else [" ", "# "]), t)
             for k, t in enumerate(_sentences("abcdeeilmnort", 280, 10))]
    docs, labels = table(spark, texts), spark.createDataFrame([(k, int(k < 240)) for k in range(280)], "doc_id long, quality int")
    for per_label in (1000, 40):
        scored = quality.score_quality(docs, quality.learn(docs, labels, per_label)).collect()
        assert 0.07 < np.mean([r.predicted == 0 for r in scored]) < 0.25


def test_language_model_prefers_texts_like_the_target(spark):
    like, unlike = _sentences("abcde", 60, 7), _sentences("vwxyz", 60, 8)
    docs = table(spark, like + unlike + [None, "..."]).selectExpr("doc_id", "text", "doc_id < 40 as target")
    got = sorted(lm_scoring.score_documents(docs).collect())
    assert np.mean([r.score for r in got[40:60]]) < np.mean([r.score for r in got[60:120]])
    assert got[120].n_words == 0 and got[120].score is None and got[121].n_words == 1
    counts = lm_scoring.count_ngrams(docs).collect()
    n = sum(len((t or "").split()) for t in like + unlike) + 1
    assert sum(r.background for r in counts if r.length == 1) == n


def test_every_word_and_pair_has_its_own_count(spark):
    texts = [" ".join(f"w{k}" for k in range(start, start + 50_000)) for start in range(0, 400_000, 50_000)] + ["w1 w2 w1 w2", "w2 w1"]
    docs = table(spark, texts).selectExpr("doc_id", "text", "doc_id = 8 as target")
    counts = lm_scoring.count_ngrams(docs)
    assert counts.filter("length = 1").count() == 400_000
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    total = 400_006
    chance = lambda n: (n + 0.1 * total / 400_000) / (1.1 * total)
    # w1 and w2 occur four times each; "w1 w2" three times, "w2 w1" twice.
    want = -np.log([chance(4), 0.6 * 2 / 4 + 0.4 * chance(4)]).mean()
    assert got[9].background_loss == pytest.approx(want, abs=1e-8)
