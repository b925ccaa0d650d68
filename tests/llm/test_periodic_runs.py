"""Compare periodic run detection with a brute-force search over all periods. All texts are synthetic."""

import random
from hashlib import sha256
from itertools import groupby, permutations, product
from os.path import commonprefix

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.builders import prose, texts
from viewtide.llm.periodic_runs import find_runs, summarize_runs
from viewtide.llm.suffix_trees import END, RangeMinimumQuery, SuffixTrees


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(words, min_length=6, min_repeats=4):
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        for is_repeat, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            positions = list(positions)
            if is_repeat and len(positions) + period >= max(
                min_length, min_repeats * period
            ):
                period_by_span.setdefault(
                    (positions[0], len(positions) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_summary(words):
    runs = reference_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (lines, reference_collapse(words, runs))
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4),
        *digests,
    )


def make_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(["a", "b", "A", "é\xa0"], k=rng.randint(1, 2))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (2, 2)])
def test_runs_match_brute_force_search(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    values = [
        None,
        "",
        " \n",
        prose(1),
        *(" ".join(letters) for letters in product("ab", repeat=10)),
    ]
    values += [
        rng.choice([" ", "\n", " \t\x0b"]).join(make_nested_repeats(rng, 3)) + " "
        for _ in range(300)
    ]
    for row in find_runs(
        texts(spark, enumerate(values)), min_length, min_repeats
    ).collect():
        words = split_words(values[row.doc_id])
        runs = reference_runs(words, min_length, min_repeats)
        assert [tuple(run) for run in row.runs] == runs
        assert (row.collapsed, row.n_words) == (
            reference_collapse(words, runs),
            len(words),
        )
        assert row.n_dropped == len(words) - len(split_words(row.collapsed))


def test_suffix_trees_compute_longest_common_extensions_and_suffix_ranks():
    rng = random.Random(0)
    for alphabet_size in (1, 2, 3, 20):
        first, second = (
            [*rng.choices(range(1, alphabet_size + 1), k=length), END]
            for length in (9, 70)
        )
        trees = SuffixTrees(np.array(first + second))
        left, right = np.array(list(permutations(range(len(second)), 2))).T
        expected = [
            len(commonprefix([second[a:], second[b:]])) for a, b in zip(left, right)
        ]
        assert (
            trees.common_lengths(left + len(first), right + len(first)).tolist()
            == expected
        )
        assert not trees.common_lengths(left % len(first), right + len(first)).any()
        assert trees.ranks[len(first) :].argsort().tolist() == sorted(
            range(len(second)), key=lambda i: second[i:]
        )


@pytest.mark.parametrize("size", [1, 2, 16, 33, 64, 211])
def test_range_minimum_query_matches_linear_scan(size):
    values = np.random.default_rng(size).permutation(size)
    starts, ends = np.triu_indices(size + 1, 1)
    assert RangeMinimumQuery(values).between(starts, ends).tolist() == [
        values[a:b].min() for a, b in zip(starts, ends)
    ]


def test_finds_short_and_long_periods_in_very_long_texts(spark):
    passage = " ".join(map(str, range(30_000)))
    runs_df = find_runs(
        texts(spark, [(1, "x " + "ha " * 200_000), (2, f"{passage} " * 4 + "0 1 end")])
    )
    (_, short_runs, short_text), (_, long_runs, long_text) = (
        runs_df.select("doc_id", "runs", "collapsed").orderBy("doc_id").collect()
    )
    assert (short_runs, short_text) == ([(1, 200_000, 1)], "x ha")
    assert (long_runs, long_text) == ([(0, 120_002, 30_000)], f"{passage} end")


def test_summary_breaks_ties_and_keeps_null_and_duplicate_rows(spark):
    tied_text = "x " + "a b " * 4 + "a " + "c " * 9
    input_rows = [
        (None, tied_text),
        (1, tied_text),
        (1, tied_text),
        (2, None),
        (3, "no run here"),
    ]
    summary = rows(summarize_runs(find_runs(texts(spark, input_rows))))
    assert [row[:8] for row in summary] == [
        (doc_id, *reference_summary(split_words(text))) for doc_id, text in input_rows
    ]
    assert summary[0][1:6] == (2, 1, 9, 2, 4500)
    assert summarize_runs(find_runs(texts(spark, []))).isEmpty()
