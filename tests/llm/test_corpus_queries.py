"""Test the queries and pipeline on the sample tables against labels, reference SQL and brute-force results."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.builders import rows
from tests.llm.builders import connected_components, write_corpus_dir, embeddings, prose
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_groups, reference_fingerprint
from viewtide.llm import queries
from viewtide.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, Tokenizer

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
requires_vocabulary = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ, reason="needs the published vocabularies"
)


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


def collect_labels_and_predictions(
    spark, data_dir, result_df, label_col, prediction_col
):
    labelled_df = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return np.array(rows(labelled_df, label_col, prediction_col), bool).T


def test_quality_filter_matches_unseen_labels(spark, data_dir):
    is_good, is_kept = collect_labels_and_predictions(
        spark, data_dir, queries.quality_scores(spark, data_dir), "quality", "kept"
    )
    assert is_kept[is_good].mean() >= 0.99 and is_kept[~is_good].mean() <= 0.05


def test_toxicity_predictions_match_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    is_toxic, predicted = collect_labels_and_predictions(
        spark, data_dir, held_out_df, "toxic", "predicted"
    )
    assert predicted[is_toxic].mean() >= 0.9 and predicted[~is_toxic].mean() <= 0.02


def test_embedding_neighbours_meet_target_recall(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    top_k = (
        (query_id, ids[row.argsort()[-20:]])
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
    )
    expected = {
        (query_id, neighbour_id)
        for query_id, neighbour_ids in top_k
        for neighbour_id in neighbour_ids
    }
    actual = rows(queries.embedding_neighbours(spark, data_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


@pytest.fixture(scope="module")
def documents(data_dir):
    return sorted(
        pq.read_table(f"{data_dir}/documents.parquet").to_pylist(),
        key=lambda doc: doc["doc_id"],
    )


def test_simhash_components_and_hex_fingerprints_match_brute_force(
    spark, data_dir, documents
):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in documents
    }
    components = reference_groups(set(fingerprints.values()))
    min_doc_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert (
        rows(
            queries.simhash_duplicates(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplicated_lines_match_sequential_reference(spark, data_dir, documents):
    expected = list(
        reference_line_dedup([(doc["doc_id"], doc["text"]) for doc in documents], 3)
    )
    assert (
        rows(
            queries.deduplicated_lines(spark, data_dir),
            "doc_id",
            "text",
            "n_removed_lines",
        )
        == expected
    )


def test_source_mix_meets_reference_targets(spark, data_dir, documents):
    sizes, sampled_words = Counter(), Counter()
    for doc in documents:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = reference_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    )
    for doc, row in zip(
        documents, sorted(queries.source_mix(spark, data_dir).collect()), strict=True
    ):
        source, size = doc["source"], len(doc["text"].encode().split())
        assert row[:4] == (
            doc["doc_id"],
            size,
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert row.taken <= 3 * size
        sampled_words[source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_embedding_duplicates_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 32)).repeat(6, axis=0) + 0.24 * rng.normal(
        size=(180, 32)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T - np.eye(180) >= 0.95
    components = connected_components(range(180), np.argwhere(adjacency).tolist())
    corpus_dir = write_corpus_dir(
        tmp_path, embeddings=embeddings(spark, enumerate(vectors.tolist()))
    )
    actual = rows(
        queries.embedding_duplicates(spark, corpus_dir),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert (
        actual
        == [
            (n, adjacency[n].sum(), min(components[n]), n == min(components[n]))
            for n in range(180)
        ]
        and adjacency.any()
    )


def test_base_license_notices_match_sql(spark, data_dir):
    expected = duckdb.sql(rf"""
        WITH split AS (
            SELECT doc_id, regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
            FROM '{data_dir}/documents.parquet'
        ), places AS (
            SELECT doc_id, len(w) AS n_words, place - 1 AS word, CASE
                WHEN w[place:place + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN w[place:place + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN w[place:place + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
            FROM split, unnest([1] || [i FOR i IN range(2, len(w)) IF w[i] IN ('under', 'apache', 'cc')]) AS t(place)
        )
        SELECT doc_id, n_words, count(label), min(word) FILTER (label NOTNULL), max(word) FILTER (label NOTNULL),
            coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '')
        FROM places GROUP BY ALL ORDER BY doc_id
    """).fetchall()
    actual = rows(queries.license_report(spark, data_dir))
    assert [row[:6] for row in actual] == expected and any(row[2] for row in actual)
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _, _ in actual
    )
