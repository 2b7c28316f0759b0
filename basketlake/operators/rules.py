"""Row-level data-quality rules.

A rule is a name and a boolean column that is true when the row *fails*.
A rule whose inputs are missing must say so itself (use ``fails_unless``);
every rule is evaluated on every row, so a row lists all its failures.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "failed_rules"


def fails_unless(ok: Column) -> Column:
    """A failure flag that also fails when ``ok`` is null (missing input)."""
    return ~F.coalesce(ok, F.lit(False))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Sorted array of the names of failing rules (empty when valid)."""
    flags = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*flags)))


def with_failed_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return df.withColumn(FAILED, failed_rules(rules))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no failed rule, and the rest (keeping ``failed_rules``)."""
    valid = df.filter(F.size(F.col(FAILED)) == 0).drop(FAILED)
    rejected = df.filter(F.size(F.col(FAILED)) > 0)
    return valid, rejected


def rule_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """checked, failed and failure_rate per rule in one aggregation pass.

    One ``count_if`` per rule is computed in a single global aggregate
    (partial counts per task, one tiny final merge) and unpivoted.
    """
    names = sorted(rules)
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [F.count_if(F.coalesce(rules[n], F.lit(True))).alias(f"f_{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"f_{i}").alias("failed")) for i, n in enumerate(names)
    ]))
    return (wide.select(F.col("checked"), stacked.alias("r"))
            .select(F.col("r.rule").alias("rule"), F.col("checked").cast("bigint").alias("checked"),
                    F.col("r.failed").cast("bigint").alias("failed"))
            .withColumn("failure_rate",
                        F.round(F.try_divide(F.col("failed").cast("double"), F.col("checked").cast("double")), 6)))
