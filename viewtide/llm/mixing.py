"""Weighted mixing of data sources in fixed-size blocks of words.

Each source's documents are randomly ordered, concatenated and split into blocks. A schedule assigns a source and
block to every slot of every output shard, and a join on the block index fills the slots. Only ids and numeric
metadata are shuffled until a caller requests the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import bind_once, total
from viewtide.llm.shard_schedule import schedule_slots
from viewtide.llm.support.copies import (
    explode_duplicates,
    join_with_skew_handling,
    compress_duplicates,
)
from viewtide.llm.support.offsets import add_shuffled_offsets
from viewtide.llm.support.text import WHITE_SPACE, WORD, document_key, word_count
from viewtide.operators.ranking import number_rows, collect_ordered_list, top_n
from viewtide.operators.skew import join_lookup
from viewtide.workspace import materialize_to_scratch

# A source-to-weight mapping, a DataFrame of ``source`` and ``weight``, or a function from source number to weight.
Weights = Mapping[str | None, float] | DataFrame | Callable[[Column], Column]

_WORD_AND_SPACE = f"{WORD}[{WHITE_SPACE}]*"


@dataclass(frozen=True)
class SourceMix:
    """The result of ``mix_sources``, available as usage statistics, documents or blocks.

    ``spans`` has one row per document span: ``n_words`` words starting at ``first_word``, placed at ``position`` in
    the block for a ``shard`` and ``slot``. Each row also has the source's ``epoch`` and the document's ``copy_no``.
    """

    corpus: DataFrame
    sized: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_counts = self.spans.groupBy("key", "copy_no").agg(
            F.sum("n_words").alias("taken")
        )
        rows = explode_duplicates(self.sized.repartition("key", "first_copy"))
        joined = rows.join(sampled_counts, ["key", "copy_no"], "left").fillna(
            0, ["taken"]
        )
        return joined.select(
            "key.doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with ``text`` limited to the sampled words.

        Fully sampled documents are unchanged. Partially sampled documents keep the sampled words in original order.
        """
        word_ranges = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        samples = self.spans.groupBy("key", "copy_no", "epoch", "size").agg(
            F.when(F.sum("n_words") < F.col("size"), word_ranges).alias("runs")
        )
        text = F.col("row.text")
        sampled_words = bind_once(
            _split_words(text),
            lambda words: F.flatten(
                F.transform("runs", lambda span: _slice_words(words, span))
            ),
        )
        sampled_text = F.when(F.isnull("runs"), text).otherwise(
            F.array_join(sampled_words, "")
        )
        joined = self._join_texts(samples, self._rows())
        return joined.select(
            F.col("row").withField("text", sampled_text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its ``source``, ``n_words``, ``doc_ids`` and ``texts``."""
        tokenized = self._rows().select(
            "key",
            "key.doc_id",
            "key.source",
            _split_words(F.col("row.text")).alias("words"),
        )
        span_words = _slice_words(F.col("words"), F.struct("first_word", "n_words"))
        span_texts = self._join_texts(self.spans, tokenized).withColumn(
            "text", F.array_join(span_words, "")
        )
        return span_texts.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            collect_ordered_list("doc_id", "position").alias("doc_ids"),
            collect_ordered_list("text", "position").alias("texts"),
        )

    def _rows(self) -> DataFrame:
        keyed = self.corpus.select(_source_document_key(), F.struct("*").alias("row"))
        return top_n(keyed, 1, [F.to_json(F.col("row").dropFields("text"))], ["key"])

    def _join_texts(self, samples: DataFrame, texts: DataFrame) -> DataFrame:
        return join_with_skew_handling(
            samples,
            texts,
            "key",
            much_repeated=self.sized.filter(F.col("first_copy") > 0),
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> SourceMix:
    """Sample ``budget`` times the word count of ``documents`` (``doc_id``, ``text``, ``source``) by source weight.

    Sources are numbered from 0 in code point order, with null last. They stay in a DataFrame, so their number is not
    limited. A source without a positive weight is not sampled, and a source with several weights uses the maximum. No
    source is read more than ``max_epochs`` times; any shortfall is redistributed to the others. Each source meets its
    target to the nearest word, and the result is deterministic regardless of partitioning.

    A null source is treated like any other. Null and blank texts have no words and are never sampled; a long text
    spans multiple blocks. Duplicate rows count separately, and null or duplicate ids are disambiguated by text. Other
    column names cannot collide, and empty input produces an empty result.
    """
    doc_sizes = materialize_to_scratch(
        compress_duplicates(
            documents.select(_source_document_key(), word_count("text").alias("size"))
        )
    )
    doc_sizes = doc_sizes.withColumns(
        {"words": F.col("size") * F.col("copies"), "name": F.struct("key.source")}
    )
    sources = _add_source_weights(
        doc_sizes.groupBy("name").agg(F.sum("words").alias("source_size")), weights
    )
    sources = compute_capped_targets(
        materialize_to_scratch(sources), budget, max_epochs
    )
    doc_sizes = join_lookup(doc_sizes, sources, ["name"])

    quotas = sources.withColumn("quota", F.rint("target").cast("bigint"))
    slots = schedule_slots(quotas, block_words, shard_blocks, seed)
    # Force a sort-merge join: slots grow with the corpus, but Spark would estimate their size from a few input rows.
    spans = _split_into_block_spans(doc_sizes, block_words, seed).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    spans = spans.withColumn(
        "n_words", F.least("n_words", F.col("length") - F.col("position"))
    )
    return SourceMix(
        documents, doc_sizes, spans.filter(F.col("n_words") > 0).drop("length")
    )


def cycle_weights(*weights: float) -> Weights:
    """Assign ``weights`` to sources round-robin by source number."""
    return lambda source_no: F.lit(list(map(float, weights)))[
        (source_no % len(weights)).cast("int")
    ]


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Replace each source's ``weight`` with a ``target``: its share of ``budget`` times the total ``source_size``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed until no further
    source reaches its cap. Each iteration runs one aggregation over the sources. Weights are summed as decimals, so
    the result does not depend on row order.
    """
    weight = F.col("weight").cast("decimal(28,15)")
    capacity = F.col("source_size") * max_epochs
    total_target = budget * sources.agg(total("source_size")).first()[0]
    allocation, prev_capped_words = F.lit(0.0), -1
    while True:
        is_capped = (weight > 0) & (allocation >= capacity)
        capped_words, uncapped_weight = sources.agg(
            total(F.when(is_capped, capacity)), total(F.when(~is_capped, weight))
        ).first()
        if capped_words <= prev_capped_words or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(allocation, capacity.cast("double"))
            ).drop("weight")
        allocation = (
            weight.cast("double")
            * float(total_target - capped_words)
            / float(uncapped_weight)
        )
        prev_capped_words = capped_words


def _add_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add ``source_no`` and ``weight`` to each source. The join key ``name`` is a struct so that null sources match."""
    numbered = number_rows(
        source_sizes, [F.asc_nulls_last("name.source")], [], "source_no"
    )
    sources = numbered.withColumn("source_no", F.col("source_no") - 1)
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = source_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    if isinstance(weights, DataFrame):
        max_weights = weights.groupBy(F.struct("source").alias("name")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(max_weights, "name", "left")
    else:
        sources = sources.withColumn("weight", weights(F.col("source_no")))
    return sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _source_document_key() -> Column:
    return document_key().withField("source", F.col("source")).alias("key")


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE), 0)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, (span.first_word + 1).cast("int"), span.n_words.cast("int"))


def _split_into_block_spans(
    doc_sizes: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's concatenated documents into blocks, returning one row per document span in a ``block``."""
    non_empty = doc_sizes.filter(F.col("size") > 0).select(
        "key", "source_no", "size", "first_copy", "copies", "words"
    )
    copies = explode_duplicates(
        add_shuffled_offsets(
            non_empty, "source_no", ["key", "first_copy"], "words", seed
        )
    )
    doc_start = F.col("offset") + (F.col("copy_no") - F.col("first_copy")) * F.col(
        "size"
    )
    doc_end = doc_start + F.col("size")
    block_start = F.col("block") * block_words
    first_block, last_block = (
        F.call_function("div", offset, F.lit(block_words))
        for offset in (doc_start, doc_end - 1)
    )
    span_start = F.greatest(doc_start, block_start)
    return copies.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).select(
        *("key", "copy_no", "size", "source_no", "block"),
        (span_start - block_start).alias("position"),
        (span_start - doc_start).alias("first_word"),
        (F.least(doc_end, block_start + block_words) - span_start).alias("n_words"),
    )
