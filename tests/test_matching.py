"""Returning customers are recognised despite typos; new people are left alone.

All people here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketlake.plans.matching import (DIFFERENT, EQUAL, ONE_TYPO, agreement, candidate_pairs, match_probabilities,
                                       match_quality, match_registrations)

SCHEMA = "customer_id string, first_name string, last_name string, email string, country string"


def people(n: int, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)

    def name():
        return "".join(draw.choice(["ba", "ko", "ri", "le", "mu", "ta"]) for _ in range(4))

    rows = []
    for k in range(n):
        first, last = name(), name()
        rows.append((f"C{k:06d}", first, last, f"{first}.{last}{k}@example.com", draw.choice(["France", "Belgium"])))
    return rows


def registered(spark, rows):
    return spark.createDataFrame(rows, SCHEMA.replace("customer_id", "registration_id"))


def test_agreement_allows_one_typo(spark):
    pairs = [("anna", "anna", EQUAL), ("anna", "ana", ONE_TYPO), ("anna", "nana", ONE_TYPO), ("anna", "annas", ONE_TYPO),
             ("anna", "anka", ONE_TYPO), ("anna", "bert", DIFFERENT), ("a", "b", ONE_TYPO), (None, "b", None)]
    df = spark.createDataFrame(pairs, "a string, b string, want int")
    assert [r.got for r in df.select(agreement(F.col("a"), F.col("b")).alias("got")).collect()] == [p[2] for p in pairs]


def test_misspelt_customers_are_found_and_new_ones_are_not(spark):
    rows = people(400)
    again = [(f"R{k}", f[0] + f[2:], f"{n[1]}{n[0]}{n[2:]}", e[1] + e[0] + e[2:], c)
             for k, (_, f, n, e, c) in enumerate(rows[:100])]
    new = [(f"N{k}", *person[1:]) for k, person in enumerate(people(100, seed=2))]
    odd = [("X1", None, None, None, None), ("X2", "", "", "", "")]
    got = match_registrations(spark.createDataFrame(rows, SCHEMA), registered(spark, again + new + odd))
    truth = [(f"R{k}", rows[k][0]) for k in range(100)] + [(n[0], None) for n in new + odd]
    quality = match_quality(got, spark.createDataFrame(truth, "registration_id string, customer_id string")).first()
    assert got.count() == 202
    assert quality.precision >= 0.98 and quality.recall >= 0.98


def test_a_mailbox_shared_by_many_still_tells_its_people_apart(spark):
    rows = people(300)
    shared = [(i, f, n, "office@example.com", c) for i, f, n, _, c in rows[:200]] + rows[200:]
    again = [(f"R{k}", f[0] + f[2:], n, "ofice@example.com" if k < 50 else e, c)
             for k, (_, f, n, e, c) in enumerate(shared) if k < 50 or k >= 200]
    got = {r.registration_id: r.customer_id for r in
           match_registrations(spark.createDataFrame(shared, SCHEMA), registered(spark, again)).collect()}
    assert sum(got[r[0]] == f"C{int(r[0][1:]):06d}" for r in again) >= 0.97 * len(again)


def test_candidates_are_found_without_copying_texts_per_variant(spark):
    rows = people(60) + [("C1", None, "ko", "ab@x.example", None), ("C1", "ko", None, "ab@x.example", None)]
    again = [(f"R{k}", f, n, e[1:], c) for k, (_, f, n, e, c) in enumerate(rows)]

    def side(who, prefix):
        return spark.createDataFrame(who, ", ".join(f"{prefix}{c} string" for c in ("id", "first_name", "last_name", "email", "country")))

    pairs = candidate_pairs(side(rows, "c_"), side(again, "r_"))
    want = {(*r, *c) for r in again for c in rows if r[3] == c[3][1:]}
    found = [tuple(p) for p in pairs.collect()]
    assert len(found) == len(set(found)) and want <= set(found)
    copied = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate explode" in line]
    assert copied and not any("country" in line for line in copied)


def test_no_customers_or_no_registrations(spark):
    some, none = people(3), []
    assert match_registrations(spark.createDataFrame(some, SCHEMA), registered(spark, none)).count() == 0
    got = match_registrations(spark.createDataFrame(none, SCHEMA), registered(spark, some)).collect()
    assert [r.customer_id for r in got] == [None] * 3


def test_weights_are_learnt_from_pattern_counts():
    chance = match_probabilities({(2, 2, 2): 900, (1, 1, 2): 80, (0, 0, 0): 40, (0, 0, 2): 20},
                                 {(0, 0, 0): 700, (0, 0, 2): 290, (2, 0, 0): 5, (0, 2, 2): 5})
    assert chance[(2, 2, 2)] > 0.99 and chance[(1, 1, 2)] > 0.99 and chance[(0, 0, 0)] < 0.1
