from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.simhash import (
    _build_block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.helpers import assert_same_rows, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, make_prose, with_clashing_columns


def collect_simhash_links(spark, fingerprints, max_distance, tile_size):
    signed = pa.array(sorted(fingerprints), pa.uint64()).view(pa.int64())
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"value": signed})), max_distance, tile_size
    )
    return [(a % 2**64, b % 2**64) for a, b in table_to_rows(edges_df)]


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_connected_components_match_brute_force_with_small_tiles(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )

    labels = {fingerprint: fingerprint for fingerprint in fingerprints}
    for a, b in collect_simhash_links(spark, fingerprints, max_distance, tile_size=8):
        low, high = sorted((labels[a], labels[b]))
        labels = {
            fingerprint: low if label == high else label
            for fingerprint, label in labels.items()
        }
    assert labels == brute_force.label_connected_components(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_near_duplicate_cluster_is_not_expanded_into_all_pairs(spark):
    cluster = {1 << a | 1 << b for a in range(64) for b in range(64)}
    assert len(
        collect_simhash_links(spark, cluster, max_distance=4, tile_size=128)
    ) < 5 * len(cluster)


@given(st.sampled_from([1, 10**9, 10**11]), st.sets(st.integers(0, 63), max_size=3))
def test_near_duplicates_match_under_at_least_one_mask_at_any_corpus_size(
    n_fingerprints, flipped_bits
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in _build_block_masks(n_fingerprints, 3, 3000)
    )


def test_mask_count_grows_with_corpus_size():
    assert [
        len(_build_block_masks(n, 3, 3000)) for n in (10**6, 10**10, 10**12)
    ] == [4, 10, 20]


def test_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (make_prose(seed, 100) for seed in range(3))
    docs = make_dataframe(
        spark,
        [
            (None, text_a),
            (4, text_a),
            (4, text_a),
            (5, text_a.replace("the", "THE")),
            (None, text_b),
            (6, text_c),
            (6, None),
        ],
    )
    docs = with_clashing_columns(docs)
    groups_df = find_near_duplicate_groups(docs).drop("fingerprint")
    assert_same_rows(
        groups_df, [(None, 4), (4, 4), (4, 4), (5, 4), (None, None), (6, 6), (6, 6)]
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(None, text_a), (4, text_a), (None, text_b), (6, text_c)],
    )
