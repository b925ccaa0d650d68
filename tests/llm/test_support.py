import random
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.builders import connected_components
from viewtide.llm.support.copies import (
    MAX_COPIES_PER_RUN,
    explode_duplicates,
    compress_duplicates,
)
from viewtide.llm.support.forest import UnionFind
from viewtide.llm.support.offsets import add_shuffled_offsets
from viewtide.llm.support.tasks import map_texts
from viewtide.llm.support.tiles import join_in_tiles
from viewtide.session import session_setting


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_find_root_is_smallest_member_of_component(edges):
    union_find = UnionFind(np.arange(31) * 7 - 50)
    for edge_batch in np.array_split(np.array(edges), 3):
        union_find.link(*edge_batch.T)
    expected = connected_components(range(31), edges)
    assert union_find.roots().tolist() == [
        min(expected[node]) * 7 - 50 for node in range(31)
    ]


def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(spark):
    rng = random.Random(0)
    roles = [(True, True), (True, False), (False, True)]
    members = [(0 if n < 200 else n % 40, n, *rng.choice(roles)) for n in range(400)]

    def list_pairs(batch, tiles):
        ids = batch["member"].to_numpy()
        pairs = [
            (ids[a], ids[b], max(map(len, tile)))
            for tile in tiles
            for a in tile.askers
            for b in tile.answerers
        ]
        return dict(zip(["asker", "answerer", "side"], map(list, zip(*pairs))))

    members_df = spark.createDataFrame(
        members, "bucket long, member long, asks boolean, answers boolean"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = rows(
            join_in_tiles(
                members_df,
                list_pairs,
                "asker long, answerer long, side long",
                tile_size=16,
            )
        )
    expected = [
        (a[1], b[1])
        for a in members
        for b in members
        if a[0] == b[0] and a[2] and b[3] and a != b
    ]
    assert Counter(pair[:2] for pair in actual if pair[0] != pair[1]) == Counter(
        expected
    )
    assert max(side_length for *_, side_length in actual) <= 32


def test_offsets_are_contiguous_per_group_and_independent_of_partitioning(spark):
    items_df = spark.range(20_000).selectExpr(
        "id", "CAST(id % 7 = 0 AS INT) AS team", "id % 5 + 1 AS length"
    )
    offset_rows = rows(
        add_shuffled_offsets(items_df, "team", ["id"], "length", seed=1),
        "team",
        "offset",
        "length",
        "id",
    )
    for team in (0, 1):
        _, offsets, lengths, ids = zip(*(row for row in offset_rows if row[0] == team))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert list(ids) != sorted(ids)
    repartitioned_df = add_shuffled_offsets(
        items_df.repartition(3), "team", ["id"], "length", seed=1
    )
    assert rows(repartitioned_df, "team", "offset", "length", "id") == offset_rows


def test_compress_and_explode_numbers_each_duplicate_once(spark):
    counts = {"single": 1, "full": MAX_COPIES_PER_RUN, None: 2 * MAX_COPIES_PER_RUN + 1}
    counts_df = spark.createDataFrame(list(counts.items()), "name string, n int")
    runs_df = compress_duplicates(
        counts_df.select(F.explode(F.array_repeat("name", "n")).alias("name"))
    )
    assert Counter(rows(runs_df, "copies")) == {(1,): 2, (MAX_COPIES_PER_RUN,): 3}
    actual = Counter(
        (row.name, row.copy_no) for row in explode_duplicates(runs_df).collect()
    )
    assert actual == Counter(
        (name, copy_no) for name, count in counts.items() for copy_no in range(count)
    )


def test_map_texts_passes_null_and_invalid_utf8_as_strings(spark):
    # The invalid UTF-8 byte is synthetic test data.
    edge_cases_df = spark.sql(
        "SELECT explode(array(NULL, CAST(X'61FF' AS STRING))) AS text"
    )
    assert rows(edge_cases_df.select(map_texts("text", ascii, "string"))) == [
        ("''",),
        ("'a\\ufffd'",),
    ]
