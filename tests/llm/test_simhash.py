"""Tests that SimHash bucketing misses no near-duplicates, regardless of distance or bucket skew."""

from random import Random

import pytest

from tallygrove.llm import simhash
from tallygrove.operators.components import lowest_reachable
from tests.llm.brute_force import group_near_duplicates


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_connected_components_match_all_pairs_comparison(
    spark, monkeypatch, max_distance
):
    rng = Random(max_distance)

    def flip_bits(value: int, n_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    values = {
        *centres,
        *(flip_bits(centre, max_distance + centre % 2) for centre in centres),
    }
    values |= {flip_bits(0, rng.randint(0, 7), range(0, 64, 3)) for _ in range(500)}
    signed = [value - (value >> 63 << 64) for value in values]
    monkeypatch.setattr(simhash, "ROWS_PER_PART", 40)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )

    edges = simhash.spanning_links(fingerprints_df, max_distance).toArrow()
    nodes, roots = lowest_reachable(edges["a"].to_numpy(), edges["b"].to_numpy())
    groups = group_near_duplicates(signed, max_distance)
    expected = {value: min(group) for value, group in groups.items() if len(group) > 1}
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected
