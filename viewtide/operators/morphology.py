"""Japanese tokenisation and part-of-speech tagging using a dictionary of surface forms and connection costs.

Each position in a text is joined with the dictionary to find the candidate words that start there. Unknown words are
inferred from their script, or from dictionary words with the same ending. Each candidate is paired with the classes
of the words that end where it starts. These pairs are the steps of a lattice, and are joined with the connection
costs in ``links``. The result is the lowest-cost path through the lattice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import bind_once, fill_null, total
from viewtide.operators.sizing import estimate_num_tasks
from viewtide.operators.skew import (
    TEXT_KEY,
    join_lookup,
    analyse_distinct_texts,
    get_shuffle_partitions,
)
from viewtide.tasks import select_rows_per_group

NOUN = "名詞"
SYMBOL = "補助記号"
UNKNOWN_WORD = "未知語"

# Connection classes reserved in the links table for unknown words and phrase boundaries.
UNKNOWN, EDGE = "unknown", "edge"
_DEFAULT_LINK_COST = 1500

_CHARACTER_PATTERN = "(?s)."
_KANJI_PATTERN = "[一-鿿々]"
RUN_COST = 1100
_KANJI_COSTS = {1: 1150, 2: 1250, 3: 1450}
# Unknown-word rules as (pattern, part of speech, class, cost). Every character starts at least one candidate.
# A run yields a candidate from each of its positions to its end, with no length limit.
_RUN_RULES = (
    (
        r"[ァ-ヺ][ァ-ヺー]*+|[ｦ-ﾟ]++|\p{IsLatin}[\p{IsLatin}\p{N}]*+|\p{N}++",
        NOUN,
        UNKNOWN,
        RUN_COST,
    ),
    (r"[wｗ]{2,}+", SYMBOL, EDGE, 0),
)
_SHORT_UNKNOWN_WORD_RULES = (
    (r"[^\p{L}\p{N}]", SYMBOL, EDGE, 0),
    *(
        (f"{_KANJI_PATTERN}{{{length}}}", NOUN, UNKNOWN, cost)
        for length, cost in _KANJI_COSTS.items()
    ),
    (r"[\p{L}\p{N}&&[^一-鿿ァ-ヺ\p{IsLatin}]]", UNKNOWN_WORD, UNKNOWN, 2000),
)

# A kanji with a hiragana ending can match any dictionary entry with another kanji and the same ending, such as a verb
# stem. These patterns are added to the forms with the kanji for "a certain" as a wildcard stem. They cost at least
# _ANALOGY_COST, and always more than any dictionary form.
_STEM = f"^{_KANJI_PATTERN}(?=[ぁ-ゖ])"
_ANY_STEM = "某"
_ANALOGY_COST = 1450

_WORD_COLUMNS = ("length", "pos", "link_class", "cost")
_STEP_COLUMNS = ("start", "length", "left_class", "end_class", "cost")
_WORDS_PER_CHARACTER = 2


def add_morphemes(df: DataFrame, forms: DataFrame, links: DataFrame) -> DataFrame:
    """Split each ``text`` into ordered ``morphemes`` with a ``surface`` and ``pos``. The surfaces concatenate to it.

    ``forms`` and ``links`` follow the ``word_forms`` and ``word_links`` schemas and can be of any size. Duplicate
    entries resolve to the lowest cost. If forms have an ``end_class``, it is used instead of ``link_class`` to connect
    to the next word.

    Each distinct text is analysed once, in time linear in its length. Cost ties are broken in favour of the analysis
    with the shorter last word.
    """

    def build_morphemes(characters: Column) -> Column:
        def build_morpheme(step: Column) -> Column:
            surface = F.array_join(F.slice(characters, step.start + 1, step.length), "")
            return F.struct(surface.alias("surface"), step.pos.alias("pos"))

        return F.transform("_steps", build_morpheme)

    estimated_words = _WORDS_PER_CHARACTER * df.agg(total(F.length("text"))).first()[0]
    tasks = max(
        get_shuffle_partitions(df.sparkSession),
        estimate_num_tasks(df.sparkSession, estimated_words),
    )
    analysed = analyse_distinct_texts(
        df, partial(_find_best_paths, forms=forms, links=links, tasks=tasks), tasks
    )
    characters = F.regexp_extract_all(
        fill_null("text", ""), F.lit(_CHARACTER_PATTERN), 0
    )
    return analysed.withColumn(
        "morphemes", bind_once(characters, build_morphemes)
    ).drop("_steps")


def add_words(
    df: DataFrame, forms: DataFrame, links: DataFrame, pos_tags: Sequence[str] = (NOUN,)
) -> DataFrame:
    """Add ``tokens``, the words of each ``text`` whose part of speech is in ``pos_tags``, in their original order."""
    matching_morphemes = F.filter(
        "morphemes", lambda morpheme: morpheme.pos.isin(list(pos_tags))
    )
    return (
        add_morphemes(df, forms, links)
        .withColumn("tokens", matching_morphemes.surface)
        .drop("morphemes")
    )


def _find_best_paths(
    texts: DataFrame, forms: DataFrame, links: DataFrame, tasks: int
) -> DataFrame:
    """Find the lowest-cost path for each text. A newline is appended to terminate its last phrase."""
    words = _candidate_words(
        texts.withColumn("text", F.concat("text", F.lit("\n"))), forms
    )
    # Spark skips these shuffles unless a lookup was too large to broadcast and its join changed the partitioning.
    steps = _steps(words.repartition(tasks, TEXT_KEY), links).repartition(
        tasks, TEXT_KEY
    )
    paths = select_rows_per_group(
        steps.select(TEXT_KEY, *_STEP_COLUMNS, "pos"),
        TEXT_KEY,
        "_steps",
        _viterbi,
        _STEP_COLUMNS,
    )
    projected_steps = F.transform(
        "_steps", lambda step: step.dropFields("left_class", "end_class", "cost")
    )
    return paths.withColumn("_steps", projected_steps)


def _candidate_words(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return every candidate word in each text, with its ``start`` position and ``length``."""
    max_length, max_cost = (
        forms.agg(F.max(F.length("surface")), F.max("cost")).fillna(0).first()
    )
    lookahead_length = max(*_KANJI_COSTS, max_length)
    lookahead = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{lookahead_length}}}))."), 1
    ).alias("ahead")
    run_lengths = {
        f"rest_{index}": _remaining_run_lengths(pattern)
        for index, (pattern, *_) in enumerate(_RUN_RULES)
    }
    by_position = F.arrays_zip(
        lookahead, *(column.alias(name) for name, column in run_lengths.items())
    )
    positions = texts.select(
        TEXT_KEY, F.posexplode(by_position).alias("start", "at")
    ).select(TEXT_KEY, "start", "at.*")

    lengths = [
        *run_lengths,
        *(
            F.length(F.regexp_extract("ahead", f"^{pattern}", 0))
            for pattern, *_ in _SHORT_UNKNOWN_WORD_RULES
        ),
    ]
    unknown_word_structs = (
        F.struct(
            *(
                value.alias(name)
                for name, value in zip(
                    _WORD_COLUMNS, [fill_null(length, 0), *map(F.lit, entry)]
                )
            )
        )
        for length, (_, *entry) in zip(lengths, _RUN_RULES + _SHORT_UNKNOWN_WORD_RULES)
    )
    unknown_words = positions.select(
        TEXT_KEY, "start", F.inline(F.array(*unknown_word_structs))
    ).filter(F.col("length") > 0)
    lookup_variants = positions.withColumn(
        "ahead", F.explode(F.array_distinct(F.array("ahead", _mask_stem("ahead"))))
    )
    dictionary_words = _lookup_dictionary_words(
        lookup_variants,
        _add_inflection_patterns(
            _with_end_class(forms), max(_ANALOGY_COST, max_cost + 1)
        ),
    )
    return _with_end_class(unknown_words).unionByName(dictionary_words.drop("surface"))


def _with_end_class(words: DataFrame) -> DataFrame:
    return (
        words
        if "end_class" in words.columns
        else words.withColumn("end_class", F.col("link_class"))
    )


def _mask_stem(text: str) -> Column:
    return F.regexp_replace(text, _STEM, _ANY_STEM)


def _add_inflection_patterns(forms: DataFrame, cost: int) -> DataFrame:
    inflected = forms.filter(F.col("surface").rlike(rf"{_STEM}[ぁ-ゖ]+\z"))
    return forms.union(
        inflected.withColumns({"surface": _mask_stem("surface"), "cost": F.lit(cost)})
    )


def _remaining_run_lengths(pattern: str) -> Column:
    """Return the remaining run length at each character of ``text``, including that character; 0 outside a run."""

    def count_down(run: Column) -> Column:
        return F.sequence(F.length(run), F.least(F.length(run), F.lit(1)))

    runs = F.regexp_extract_all("text", F.lit(f"({pattern})|{_CHARACTER_PATTERN}"), 1)
    return F.flatten(F.transform(runs, count_down))


def _lookup_dictionary_words(positions: DataFrame, forms: DataFrame) -> DataFrame:
    """Find the dictionary words that start at each position.

    The first two characters determine which lengths to look up, which avoids joining a position to every form with
    the same prefix.
    """
    entries = forms.groupBy("surface", "pos", "link_class", "end_class").agg(
        F.min("cost").alias("cost")
    )
    entries = entries.filter(~F.col("surface").endswith("\n"))
    by_prefix = forms.groupBy(F.left("surface", F.lit(2)).alias("head"))
    lengths = by_prefix.agg(F.collect_set(F.length("surface")).alias("lengths"))
    prefix = F.explode(
        F.array_distinct(F.array(F.left("ahead", F.lit(1)), F.left("ahead", F.lit(2))))
    )
    prefix_matches = join_lookup(
        positions.select(TEXT_KEY, "start", "ahead", prefix.alias("head")),
        lengths,
        ["head"],
    )
    spans = prefix_matches.withColumn("length", F.explode("lengths")).filter(
        F.col("length") <= F.length("ahead")
    )
    surfaces = spans.select(
        TEXT_KEY, "start", "length", F.left("ahead", "length").alias("surface")
    )
    return join_lookup(surfaces, entries, ["surface"])


def _steps(words: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each word with every ``left_class`` that ends at its start, adding the connection cost to its ``cost``."""
    start, position = F.col("start"), F.col("place")
    endpoints = words.withColumn(
        "place", F.explode(F.array(start, start + F.col("length")))
    )
    incoming_classes = F.collect_set(F.when(position > start, F.col("end_class"))).over(
        Window.partitionBy(TEXT_KEY, "place")
    )
    outgoing_words = (
        endpoints.withColumn("arriving", incoming_classes)
        .filter(position == start)
        .withColumnRenamed("link_class", "right_class")
    )
    left_class = F.explode(
        F.when(start == 0, F.lit([EDGE])).otherwise(F.col("arriving"))
    )
    steps = outgoing_words.withColumn("left_class", left_class).drop(
        "arriving", "place"
    )
    min_link_costs = links.groupBy("left_class", "right_class").agg(
        F.min("cost").alias("link_cost")
    )
    with_link_cost = join_lookup(
        steps, min_link_costs, ["left_class", "right_class"], "left"
    )
    return with_link_cost.withColumn(
        "cost",
        F.col("cost").cast("bigint") + fill_null("link_cost", _DEFAULT_LINK_COST),
    )


def _viterbi(steps: list[tuple[int, int, str, str, int]]) -> list[int]:
    """Return the step indices of the lowest-cost path, excluding the trailing newline.

    ``steps`` must be sorted by start position. ``best`` maps each (position, class) to the minimum cost of reaching
    it and a backpointer to the step that achieved it.
    """
    best = {(0, EDGE): (0, None)}
    for index, (start, length, left_class, end_class, cost) in enumerate(steps):
        if predecessor := best.get((start, left_class)):
            path_cost = predecessor[0] + cost
            current_best = best.get((start + length, end_class))
            if current_best is None or path_cost <= current_best[0]:
                best[start + length, end_class] = path_cost, index
    path, (_, index) = [], best[steps[-1][0] + 1, EDGE]
    while index is not None:
        path.append(index)
        start, _, left_class, *_ = steps[index]
        _, index = best[start, left_class]
    return path[:0:-1]
