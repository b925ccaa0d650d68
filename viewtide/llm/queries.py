"""Queries that run the corpus operators on the full tables of a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.embedding_dedup import group_similar_embeddings
from viewtide.llm.licenses import distinct_labels, scan_licenses
from viewtide.llm.line_dedup import remove_repeated_lines
from viewtide.llm.mixing import cycle_weights, mix_sources
from viewtide.llm.neighbours import find_nearest_neighbours
from viewtide.llm.packing import pack_batches
from viewtide.llm.pair_index import build_pair_index
from viewtide.llm.periodic_runs import find_runs
from viewtide.llm.quality import fit_quality_model
from viewtide.llm.simhash import group_by_simhash
from viewtide.llm.subwords import TokenizerFile
from viewtide.llm.support.tables import read_corpus
from viewtide.llm.token_alignment import align_tokens
from viewtide.llm.token_counts import count_tokens
from viewtide.llm.tokenizer import Tokenizer
from viewtide.llm.toxicity import fit_toxicity
from viewtide.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Phrases whose counts and positions the licence report lists separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = cycle_weights(1, 2, 3)
QUERY_STRIDE = 20
N_FOLDS = 5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``, falling back to host reputation."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and keep the smallest id in each group."""
    return group_similar_embeddings(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group, using a maximum Hamming distance of 3."""
    groups = group_by_simhash(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), k=20
    )


def length_bucket_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into padded batches of similar-length sequences."""
    return pack_batches(
        read_corpus(spark, data_dir, "documents"), Tokenizer.from_file(vocabulary)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document, with the count and positions of ``BASE_PHRASES`` matches."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document's text, and report what was removed."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for one fifth of the ids are ``held_out`` from training."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = fit_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    ).score(documents)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), *scored.drop("doc_id").columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the corpus itself, and flag the ones to keep."""
    documents = read_corpus(spark, data_dir, "documents")
    return fit_quality_model(documents).score(documents)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a corpus-sized mix with source weights cycling over 1, 2, 3."""
    return mix_sources(
        read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document, and flag those that exceed the context length ``limit`` as ``over_limit``."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), TokenizerFile.read(tokenizer)
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that repeat at least four times in a row in each document, and collapse each to one occurrence."""
    return find_runs(read_corpus(spark, data_dir, "documents"))


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    first: str = "byte_bpe_50k.json",
    second: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenizers' output for each document, and score how frequent its linked pairs are in the corpus."""
    aligned = align_tokens(
        read_corpus(spark, data_dir, "documents"),
        *map(TokenizerFile.read, (first, second)),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scores = build_pair_index(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).scores()
    return scores.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
