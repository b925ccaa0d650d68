import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.builders import rows
from tests.llm.builders import connected_components, prose, texts
from viewtide.llm.simhash import (
    BitCountGrid,
    drop_near_duplicates,
    link_fingerprints,
    group_by_simhash,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    return connected_components(
        fingerprints,
        ((a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3),
    )


def flip_bits(fingerprint, n_bits, rng, bit_positions=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_distance_equals_bit_count_l1_distance_and_is_at_most_hamming_distance(
    segment_bits,
):
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    bit_counts = [
        np.unpackbits(side.view(np.uint8)).reshape(500, -1, segment_bits).sum(2, int)
        for side in (left, right)
    ]
    grid = BitCountGrid(segment_bits, 3)
    distances = np.bitwise_count(grid.embed(left) ^ grid.embed(right))
    assert (distances == np.abs(bit_counts[0] - bit_counts[1]).sum(axis=1)).all()
    assert (distances <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize("segment_bits", [2, 4, 32])
@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_fingerprints_within_max_distance_share_a_cell(segment_bits, max_distance):
    rng = random.Random(0)
    grid = BitCountGrid(segment_bits, max_distance)
    left = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    right = [flip_bits(fingerprint, max_distance, rng) for fingerprint in left]
    probed_cells, indexed_cells = {}, {}
    for assignments in grid.visits(
        [pa.record_batch({"fingerprint": to_signed_int64(left + right)})]
    ):
        for cell, member, is_indexed in zip(
            *(column.tolist() for column in assignments.values())
        ):
            probed_cells.setdefault(member, set()).add(cell)
            indexed_cells.setdefault(member, set()).update([cell] * is_indexed)
    for a, b in zip(to_signed_int64(left), to_signed_int64(right)):
        assert probed_cells[a] & indexed_cells[b] or probed_cells[b] & indexed_cells[a]


def test_fingerprint_groups_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    base_fingerprints = [rng.getrandbits(64) for _ in range(100)]
    chain = [base_fingerprints[0]]
    for _ in range(10):
        chain.append(flip_bits(chain[-1], 3, rng))
    dense_cluster = [
        flip_bits(base_fingerprints[1], rng.randrange(8), rng, range(0, 64, 3))
        for _ in range(250)
    ]
    fingerprints = {
        *base_fingerprints,
        *chain,
        *dense_cluster,
        *(flip_bits(fp, 3 + n % 2, rng) for n, fp in enumerate(base_fingerprints)),
    }
    groups = reference_groups(fingerprints)
    expected = {
        (fp, int(to_signed_int64(list(groups[fp % 2**64])).min()))
        for fp in to_signed_int64(list(fingerprints)).tolist()
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp, _ in expected], "fingerprint bigint"
    )
    actual = rows(link_fingerprints(fingerprints_df, BitCountGrid(2, 3), tile_size=8))
    assert actual == sorted(pair for pair in expected if pair[0] != pair[1])


@pytest.fixture(scope="module")
def corpus():
    long_text = prose(1, 3000)
    return [
        *enumerate(
            [
                None,
                "",
                " \t\n\x0b\x0c\r",
                "One",
                "one  TWO",
                "ONE\ntwo",
                "Été a\u00a0b\x1c c d",
                "été a b c d",
            ]
        ),
        (20, long_text),
        (19, long_text + " and three more"),
        (21, "lead " + "again " * 70_000),
        (22, prose(2)),
        (22, prose(2)),
        (22, prose(3)),
        (None, prose(3)),
        (None, prose(4)),
    ]


def test_assigns_fingerprint_and_min_doc_id_of_group(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = reference_groups(distinct_fingerprints)
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in doc_fingerprints
                    if i is not None and other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    actual = [
        (doc_id, fp % 2**64, min_doc_id)
        for doc_id, fp, min_doc_id, _ in rows(group_by_simhash(texts(spark, corpus)))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {doc_id: min_doc_id for doc_id, _, min_doc_id in actual}.items() >= {
        (2, 0),
        (5, 4),
        (7, 7),
        (20, 19),
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark, corpus):
    documents_df = texts(spark, corpus)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        6,
        7,
        19,
        21,
        22,
        22,
    ]


def test_handles_empty_input(spark):
    assert group_by_simhash(texts(spark, [])).collect() == []
