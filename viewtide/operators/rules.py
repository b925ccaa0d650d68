"""Apply rule tables, such as keywords, that must be compiled into expressions, one group of rules per query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from viewtide.workspace import new_scratch_path, materialize_to_scratch

GROUP_SIZE_CONF_KEY = "spark.viewtide.rulesPerGroup"
DEFAULT_GROUP_SIZE = 2000

RuleApplier = Callable[[DataFrame, list[Row]], DataFrame]


def collect_if_single_group(rules: DataFrame) -> list[Row] | None:
    """Collect the rules to the driver if they fit in one group; otherwise return None without fetching any."""
    group_size = _get_group_size(rules)
    return (
        rules.limit(group_size + 1)
        .agg(F.when(F.count("*") <= group_size, F.collect_list(F.struct("*"))))
        .first()[0]
    )


def apply_rules(df: DataFrame, rules: DataFrame, apply_fn: RuleApplier) -> DataFrame:
    """Split the distinct rules into groups and return the union of ``apply_fn(df, group)`` over all groups.

    Up to ``spark.viewtide.rulesPerGroup`` rules form a single group, and the result is lazy. Otherwise the input is
    written to the shared scratch directory and read once per group, and each group's result is written before the next
    group is fetched. This keeps plan size and per-process memory bounded regardless of the number of rules.
    """
    if (group := collect_if_single_group(rules)) is not None:
        return apply_fn(df, sorted(set(group)))
    spark = df.sparkSession
    df = materialize_to_scratch(df)
    output_path = new_scratch_path(spark)
    for group in _iter_rule_groups(rules.distinct()):
        apply_fn(df, group).write.mode("append").parquet(output_path)
    return spark.read.parquet(output_path)


def _iter_rule_groups(rules: DataFrame) -> Iterator[list[Row]]:
    group_size = _get_group_size(rules)
    rule_iterator = rules.repartition(
        rules.count() // group_size + 1, *rules.columns
    ).toLocalIterator()
    while group := sorted(islice(rule_iterator, group_size)):
        yield group


def _get_group_size(rules: DataFrame) -> int:
    return max(
        1,
        int(rules.sparkSession.conf.get(GROUP_SIZE_CONF_KEY, str(DEFAULT_GROUP_SIZE))),
    )
