"""Test keyword and genre rules spanning multiple groups against pure-Python references. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import rows, video
from viewtide.functions import text
from viewtide.operators.genres import UNCLASSIFIED
from viewtide.operators.rules import (
    GROUP_SIZE_CONF_KEY,
    DEFAULT_GROUP_SIZE,
    apply_rules,
)
from viewtide.plans import videos
from viewtide.session import session_setting
from viewtide.sources.tables import read_table

EDGE_CASE_PATTERNS = [
    r"(a)\1",
    "^b",
    "it's",
    r"\$\{x\}",
    r"\\",
    "歌+声",
    "A|B",
    r"\d{3}$",
]


def make_keyword_rules(patterns):
    return [
        {"entry_no": n, "preset": "p", "kind": "keyword", "term": term}
        for n, term in enumerate(patterns)
    ]


def test_every_rule_is_in_exactly_one_bounded_group(spark):
    groups = []

    def apply_group(df, group):
        groups.append([row.rule for row in group])
        return df.withColumn("rule", F.explode(F.lit(groups[-1])))

    with session_setting(spark, GROUP_SIZE_CONF_KEY, "10"):
        result_df = apply_rules(
            spark.range(2),
            spark.range(70).select((F.col("id") % 35).alias("rule")),
            apply_group,
        )
    assert list(map(len, groups)) == [10, 10, 10, 5]
    assert rows(result_df) == [(row, rule) for row in range(2) for rule in range(35)]


@pytest.mark.parametrize(
    ("n_rules", "group_size"),
    [(12, 100), (12, 5), (DEFAULT_GROUP_SIZE + 1, DEFAULT_GROUP_SIZE)],
)
def test_first_matching_rule_takes_precedence_across_groups(
    spark, tables, n_rules, group_size
):
    rng = random.Random(2)
    rule_numbers = rng.sample(range(-5, 10**6), n_rules)
    rules = [
        {
            "rule_no": rule_no,
            "genre": f"g{n}",
            "patterns": [rf"\bw{n}\b", None, f"é{n}!"],
        }
        for n, rule_no in enumerate(rule_numbers)
    ]
    words = [
        template.format(n) for template in ("W{}", "É{}!") for n in range(2 * n_rules)
    ]
    titles = [" ".join(rng.choices(words, k=3)) for _ in range(99)]
    titles += [None, "", titles[0]]
    compiled = [
        re.compile("|".join(rule["patterns"][::2]), re.IGNORECASE) for rule in rules
    ]

    def find_first_matching_rule(title):
        matching_rules = (
            rule
            for rule, pattern in zip(rules, compiled)
            if pattern.search(title or "")
        )
        return min(
            ((rule["rule_no"], rule["genre"]) for rule in matching_rules),
            default=(None, UNCLASSIFIED),
        )

    data_dir = tables(
        videos=[video(f"{n:03d}", title=title) for n, title in enumerate(titles)],
        genre_rules=rules,
    )
    with session_setting(spark, GROUP_SIZE_CONF_KEY, str(group_size)):
        actual = rows(
            videos.video_genres(spark, data_dir), "video_id", "rule_no", "genre"
        )
    assert [row[1:] for row in actual] == list(map(find_first_matching_rule, titles))


@pytest.mark.parametrize("ignore_case", [False, True])
def test_overlapping_and_nested_keywords_all_match_in_one_scan(spark, ignore_case):
    rng, letters = random.Random(3), "aAbiIsk 歌-'#😀😁"

    def make_random_word(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    patterns = [
        "|".join(
            make_random_word(letters, 4) + rng.choice(letters) for _ in range(1 + n % 3)
        )
        for n in range(300)
    ]
    patterns += ["é", "İb", "a+b", "ab" * 40, *("a" * n for n in range(1, 70))]
    rng.shuffle(patterns)
    patterns += ["", "zz|"]
    texts = [
        None,
        "",
        "ab" * 5000,
        "a" * 100,
        *(make_random_word(letters + "éÉİıſ\N{KELVIN SIGN}\n", 30) for _ in range(400)),
    ]
    compiled = [
        re.compile(pattern, re.IGNORECASE if ignore_case else 0) for pattern in patterns
    ]
    expected = [
        [
            n
            for n, regex in enumerate(compiled)
            if value is not None and regex.search(value)
        ]
        for value in texts
    ]

    matches_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, said string"
    ).select(
        "id",
        F.sort_array(text.mentions("said", patterns, ignore_case)).alias("all"),
        text.first_matching_pattern("said", patterns, ignore_case).alias("first"),
    )
    assert [(list(hits), first) for _, hits, first in rows(matches_df)] == [
        (e, min(e, default=None)) for e in expected
    ]


def test_literal_patterns_share_one_regex_scan(spark):
    patterns = [*(f"w{n}|歌{n}" for n in range(500)), "a+b"]
    matches_df = (
        spark.range(1)
        .selectExpr("string(id) AS said")
        .select(text.mentions("said", patterns).alias("found"))
    )
    plan = matches_df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert (
        plan.count("regexp_extract_all("),
        plan.count("rlike("),
        plan.count("from_json("),
    ) == (1, 1, 0)
