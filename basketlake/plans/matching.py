"""Recognise people who are already customers although their names and e-mail
address are misspelt.

Only pairs whose addresses are at most one typo apart are compared (a letter
missing, added, changed or swapped with its neighbour).  Two such texts always
share a *variant*: the text itself or the text without one of its letters.  So
the pairs come from an equi-join on variants, never from all pairs.  A variant
that many customers share (a placeholder address, a shop's own mailbox) is
joined together with the variants of both names, which keeps every pair that
could still be one person and spreads the rest over many keys.

How much each agreement counts is learnt, not set: expectation-maximisation
over the counts of comparison patterns tells matches from chance, given how
often two people picked at random agree.  There are at most a few dozen
patterns, whatever the number of customers.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.cleansing import blank_to_null
from basketlake.operators.sampling import pick_parents
from basketlake.sources.tables import publish_and_read, warehouse

PERSON = ["first_name", "last_name", "email", "country"]
COMPARED = ["first_name", "last_name", "country"]

# Levels of agreement; a comparison with a missing value says nothing (null).
EQUAL, ONE_TYPO, DIFFERENT = 2, 1, 0

# A variant held by more customers than this is joined together with the names.
CROWDED = 100


def typo_variants(text: Column) -> Column:
    """Hashes of a text and of the text without each one of its letters."""
    shorter = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.xxhash64(
        F.when(i == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))
    return F.array_distinct(shorter)


def agreement(a: Column, b: Column) -> Column:
    """EQUAL, ONE_TYPO or DIFFERENT; null when either text is missing."""
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("int")).when(a == b, EQUAL)
            .when(F.arrays_overlap(typo_variants(a), typo_variants(b)), ONE_TYPO).otherwise(DIFFERENT))


def _people(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Names, address and country in lower case, with columns prefixed."""
    return df.select(F.col(key).alias(f"{prefix}id"), *[F.lower(blank_to_null(c)).alias(f"{prefix}{c}") for c in PERSON])


def _by_variant(people: DataFrame, prefix: str) -> DataFrame:
    return people.filter(F.col(f"{prefix}email").isNotNull()).withColumn(
        "variant", F.explode(typo_variants(F.col(f"{prefix}email"))))


def _by_names(keyed: DataFrame, prefix: str) -> DataFrame:
    """Add the variants of both names to the key; a missing name has one variant."""
    for name in ("first_name", "last_name"):
        text = F.coalesce(f"{prefix}{name}", F.lit(""))
        keyed = (keyed.withColumn("name", F.explode(typo_variants(text)))
                 .withColumn("variant", F.xxhash64("variant", "name")).drop("name"))
    return keyed


def _numbered(people: DataFrame, prefix: str) -> DataFrame:
    """People with a number that stands for all their texts."""
    return people.withColumn(f"{prefix}row", F.xxhash64(*people.columns, *[F.col(c).isNull() for c in people.columns]))


def candidate_pairs(customers: DataFrame, registrations: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs of a customer (``c_``) and a registration (``r_``) with nearly equal addresses.

    An address has as many variants as letters, so they travel with a number only;
    the people's texts are looked up for the pairs that are found.
    """
    people_r, people_c = _numbered(registrations, "r_"), _numbered(customers, "c_")
    r = _by_variant(people_r, "r_").select("variant", "r_row")
    c = _by_variant(people_c, "c_").select("variant", "c_row").join(r.select("variant").distinct(), "variant", "left_semi")
    many = c.groupBy("variant").count().filter(F.col("count") > crowded).select("variant")
    plain = r.join(many, "variant", "left_anti").join(c.join(many, "variant", "left_anti"), "variant")
    named = (_by_names(r.join(many, "variant", "left_semi").join(people_r, "r_row"), "r_").select("variant", "r_row")
             .join(_by_names(c.join(many, "variant", "left_semi").join(people_c, "c_row"), "c_").select("variant", "c_row"), "variant"))
    pairs = plain.unionByName(named).select("r_row", "c_row").distinct()
    return (pairs.join(people_r, "r_row").join(people_c, "c_row")
            .select(*registrations.columns, *customers.columns).distinct())


def _patterns(pairs: DataFrame) -> DataFrame:
    return pairs.select("*", *[agreement(F.col(f"r_{c}"), F.col(f"c_{c}")).alias(c) for c in COMPARED])


def _counts(patterns: DataFrame) -> dict[tuple, int]:
    """Pairs per pattern: at most four levels to the power of the compared fields."""
    return {tuple(row[c] for c in COMPARED): row["count"] for row in patterns.groupBy(*COMPARED).count().collect()}


def _level_shares(weighted: dict[tuple, float]) -> list[dict[int, float]]:
    """Share of each level per field, with a small count added so that none is zero."""
    shares = []
    for field in range(len(COMPARED)):
        total = {level: 0.5 for level in (DIFFERENT, ONE_TYPO, EQUAL)}
        for pattern, weight in weighted.items():
            if pattern[field] is not None:
                total[pattern[field]] += weight
        shares.append({level: n / sum(total.values()) for level, n in total.items()})
    return shares


def match_probabilities(candidates: dict[tuple, int], random_pairs: dict[tuple, int],
                        rounds: int = 100) -> dict[tuple, float]:
    """Probability that a pair with a given pattern is one person.

    The levels of different people are taken from random pairs; those of one
    person, and the share of such pairs, are learnt from the candidates.
    """
    def likelihood(pattern, shares):
        return prod(share[level] for share, level in zip(shares, pattern) if level is not None)

    apart = _level_shares(random_pairs)
    same = [{DIFFERENT: 0.05, ONE_TYPO: 0.25, EQUAL: 0.7} for _ in COMPARED]
    share, chance = 0.5, {}
    for _ in range(rounds):
        for pattern in candidates:
            yes, no = share * likelihood(pattern, same), (1 - share) * likelihood(pattern, apart)
            chance[pattern] = yes / (yes + no)
        matched = {pattern: n * chance[pattern] for pattern, n in candidates.items()}
        share = (sum(matched.values()) + 0.5) / (sum(candidates.values()) + 1)
        same = _level_shares(matched)
    return chance


def match_registrations(customers: DataFrame, registrations: DataFrame, least: float = 0.9) -> DataFrame:
    """The customer behind every registration, or null when it is a new person.

    ``customers`` has customer_id, ``registrations`` registration_id; both have
    first_name, last_name, email and country.  Of several customers the likeliest
    is taken, then one with exactly the same address, then the smallest id.  A
    registration without an address is never recognised.
    """
    spark = registrations.sparkSession
    c, r = _people(customers, "customer_id", "c_"), _people(registrations, "registration_id", "r_")
    pairs = publish_and_read(_patterns(candidate_pairs(c, r)), warehouse(spark), "match_candidates")
    at_random = pick_parents(r.withColumn("draw", F.xxhash64("r_id")), "draw", c, "c_id", [f"c_{x}" for x in PERSON])
    chance = match_probabilities(_counts(pairs), _counts(_patterns(at_random)))
    learnt = spark.createDataFrame([(*p, v) for p, v in chance.items()],
                                   ", ".join(f"p_{x} int" for x in COMPARED) + ", chance double")
    same_pattern = [F.col(x).eqNullSafe(F.col(f"p_{x}")) for x in COMPARED]
    best = (pairs.join(F.broadcast(learnt), same_pattern).filter(F.col("chance") >= least)
            .groupBy(F.col("r_id").alias("registration_id"))
            .agg(F.min(F.struct(-F.col("chance"), F.col("r_email") != F.col("c_email"), F.col("c_id").alias("customer_id")))
                 .alias("best")))
    return (registrations.select("registration_id").join(best, "registration_id", "left")
            .select("registration_id", F.col("best.customer_id").alias("customer_id")))


def match_quality(matches: DataFrame, truth: DataFrame) -> DataFrame:
    """Share of recognised registrations that are right, and of known customers that are found.

    ``truth`` has one row per registration to judge: its registration_id and the
    customer_id that it belongs to, null for a new person.
    """
    judged = truth.withColumnRenamed("customer_id", "expected").join(matches, "registration_id")
    right = F.count_if(F.col("customer_id") == F.col("expected"))
    return judged.agg(F.count("customer_id").alias("recognised"), F.count("expected").alias("returning"), right.alias("right"),
                      F.try_divide(right, F.count("customer_id")).alias("precision"),
                      F.try_divide(right, F.count("expected")).alias("recall"))
