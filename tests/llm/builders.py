"""Builders for small test corpora. All texts, addresses and vectors here are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import ExitStack
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.support.tables import CORPUS_COLUMNS
from viewtide.session import session_setting

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "ni",
    "pa",
    "gül",
    "es",
]
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row key spans size words length copies offset member bucket tile vector content root score kept host "
    "path rule fingerprint rank_no measures draw target scan finding toxic epoch runs query_id floor "
    "n_bytes n_tokens collapsed groups pairs block doc_no"
).split()

# Spark settings that make a small table get the same query plan as a large one.
_LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, k=n_words)
    sentences = (
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


def make_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate texts mixing tokenizer edge cases: whitespace, combining marks, casing, scripts and special tokens."""
    fragments = [
        *(
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\r\n",
            "\x0b",
            "\x1c",
            "\x00",
            "\x85",
            "\xa0",
            "\u2003",
            "\u3000",
        ),
        *(
            "the",
            "The",
            "cat",
            "unbelievable",
            "'s",
            "'LL",
            "'",
            "12",
            "٣",
            "!?",
            "...",
            "</w>",
            "<0x41>",
            "<s>",
        ),
        *(
            "e\u0301",
            "\u0301",
            "é",
            "İ",
            "ΣΑΣ",
            "ß",
            "ﬁ",
            "歌",
            "です",
            "한글",
            "😊",
            "©",
            "—",
            "\ufeff",
            "\u200b",
        ),
        *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end"),
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def write_corpus_dir(data_dir: Path, **tables: DataFrame) -> str:
    """Write the given corpus tables to a data directory, filling missing columns with nulls."""
    for name, df in tables.items():
        missing_columns = dict.fromkeys(
            set(CORPUS_COLUMNS[name]) - set(df.columns), F.lit(None).cast("string")
        )
        df.withColumns(missing_columns).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    """Build an embeddings DataFrame from ``(vec_id, embedding)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def collect_with_task_ids(df: DataFrame) -> list[Row]:
    """Collect a DataFrame under the large-input settings, adding each row's partition ID as ``task``."""
    with ExitStack() as stack:
        for key, value in _LARGE_INPUT_CONF.items():
            stack.enter_context(session_setting(df.sparkSession, key, value))
        return df.withColumn("task", F.spark_partition_id()).collect()


def count_unpacked_documents(batches_df: DataFrame) -> Counter:
    """Count each ``(doc_id, token ids)`` in the batches. Only one distinct text per ID may span multiple chunks."""
    chunks = [
        (start, doc_id, copy_no, tuple(token_ids[:length]))
        for batch in batches_df.toArrow().to_pylist()
        for start, doc_id, copy_no, token_ids, length in zip(
            *(
                batch[name]
                for name in (
                    "token_starts",
                    "doc_ids",
                    "copy_nos",
                    "input_ids",
                    "lengths",
                )
            )
        )
    ]
    reassembled = defaultdict(list)
    for start, doc_id, copy_no, token_ids in sorted(
        chunks, key=lambda chunk: (chunk[0], len(chunk[3]))
    ):
        prefix = reassembled[doc_id, copy_no].pop() if start else ()
        assert len(prefix) == start
        reassembled[doc_id, copy_no].append(prefix + token_ids)
    return Counter(
        (doc_id, token_ids)
        for (doc_id, _), sequences in reassembled.items()
        for token_ids in sequences
    )


def connected_components(nodes: Iterable, links: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in links:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
