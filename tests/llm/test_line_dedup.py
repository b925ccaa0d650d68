import random
from collections import Counter

import pytest

from tests.builders import rows
from tests.llm.builders import collect_with_task_ids, texts
from viewtide.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(corpus, window_lines):
    seen = set()
    for doc_id, text in sorted(corpus):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_lines + 1):
            line_nos, window = zip(*non_blank_lines[start : start + window_lines])
            if window in seen:
                removed.update(range(line_nos[0], line_nos[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), len(removed)


@pytest.mark.parametrize("window_lines", [1, 3])
def test_matches_sequential_reference(spark, window_lines):
    rng = random.Random(0)
    lines = ["", " ", "a\r", "\ta", *"abcdefgh"]
    corpus = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in rng.sample(range(999), 150)
    ]
    corpus.append(
        (1000, "\n".join(f"line {n % 30_000 if n % 5 else -n}" for n in range(60_000)))
    )
    result_df = remove_repeated_lines(texts(spark, corpus), window_lines)
    assert rows(result_df, "doc_id", "text", "n_removed_lines") == list(
        reference_line_dedup(corpus, window_lines)
    )


def test_merges_overlapping_windows_and_preserves_edge_case_rows(spark):
    passage = "a\nb\nc\nd"
    corpus = [
        (1, passage),
        (1, passage),
        (2, f"x\n{passage}\na\n\nb\nc\ny\nb\nc\nd"),
        (None, passage),
    ]
    documents_df = texts(
        spark, [*corpus, (3, "a\nb"), (4, ""), (5, None)]
    ).withColumnRenamed("epoch", "removed_spans")
    result_df = remove_repeated_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_removed_lines"]
    assert rows(
        result_df,
        "doc_id",
        "text",
        "removed_spans.first",
        "removed_spans.last",
        "spans",
    ) == [
        (None, "", (0,), (3,), "extra"),
        *[(1, passage, (), (), "extra")] * 2,
        (2, "x\ny", (1, 10), (8, 12), "extra"),
        (3, "a\nb", (), (), "extra"),
        (4, "", (), (), "extra"),
        (5, None, (), (), "extra"),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_heavily_duplicated_row_is_distributed_across_tasks(spark):
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "least(id, 9) AS doc_id", "'a\nb\nc\n' AS text", "id AS copy"
    )
    actual = collect_with_task_ids(remove_repeated_lines(skewed_df))
    assert Counter(row.n_removed_lines for row in actual) == {0: 1, 3: 19_999}
    assert max(Counter(row.task for row in actual).values()) < 12_000


def test_empty_input(spark):
    assert remove_repeated_lines(texts(spark, [])).collect() == []
