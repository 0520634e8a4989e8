"""Test the generic operators against reference implementations, with skew and lowered limits."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lit,
    median,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tallygrove.functions.geo import chord_length, to_cartesian
from tallygrove.operators import (
    cooccurrence,
    grouping,
    joins,
    ordering,
    proximity,
    ranking,
    records,
)
from tallygrove.operators.components import connected_components
from tallygrove.operators.cooccurrence import shared_row_sums
from tallygrove.operators.factorization import factorize
from tallygrove.operators.group_fits import fit_groups
from tallygrove.operators.matrix import SparseMatrix
from tallygrove.operators.solvers import conjugate_gradient, leading_eigenvector
from tallygrove.operators.vectors import sparse_vectors
from tallygrove.plans.trees.heights import SigmaClipping
from tests.brute_force import clip, find_connected_components
from tests.helpers import assert_rows_equal, settings


@pytest.fixture
def skewed(spark, as_if_huge):
    """A skewed DataFrame with 50% of rows on one key, 10% null keys and many tied values."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(0, 1_000, 1, 16).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 53 END AS key",
            "double(nullif(pmod(hash(id), 40), 0)) AS value",
        )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("size", ["count", None])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_matches_left_join_and_reduces_skew(skewed, size, null_safe):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key % 4 != 0")
    if null_safe:
        expected = joins.join_null_safe(skewed, lookup_df, ["key"], "left")
    else:
        expected = skewed.join(lookup_df, "key", "left")
    actual = joins.lookup(skewed, lookup_df, ["key"], size, null_safe)
    assert_rows_equal(actual, expected.select(actual.columns))
    assert max_partition_share(actual) < 0.45 and max_partition_share(expected) > 0.5


def test_lookup_distributes_unmatched_hot_key(skewed):
    lookup_df = skewed.groupBy("key").count().filter("key != 7")
    actual = joins.lookup(skewed, lookup_df, ["key"])
    assert (
        actual.filter("key = 7 AND count IS NULL").count()
        == skewed.filter("key = 7").count()
    )
    assert max_partition_share(actual) < 0.45


def test_lookup_distributes_many_hot_keys(spark, skewed):
    df = spark.range(0, 60_000, 1, 20).selectExpr("int(id % 3000) AS key")
    lookup_df = spark.range(3_000).selectExpr("id AS key", "20 AS n")
    actual = joins.lookup(df, lookup_df, ["key"], "n").withColumn(
        "task", spark_partition_id()
    )
    row_counts = Counter(actual.collect())
    assert row_counts.total() == 60_000 and {row.n for row in row_counts} == {20}
    assert sum(count == 20 for count in row_counts.values()) < 100


def test_broadcasts_only_tables_within_row_limit(spark, as_if_huge, capsys):
    for num_rows, expected in ((1, True), (2, False)):
        spark.range(9).join(
            joins.broadcast_if_small(spark.range(num_rows)), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expected


def test_row_numbers_are_consecutive_across_partitions(skewed):
    order = [desc("value"), "id"]
    numbered = ordering.number_rows(skewed, order, "number")
    assert_rows_equal(
        numbered, skewed.withColumn("number", row_number().over(Window.orderBy(*order)))
    )
    assert [row.number for row in numbered.collect()] == list(range(1, 1_001))
    assert max_partition_share(numbered) < 0.4


def test_running_aggregates_match_window_functions(skewed):
    preceding = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        ordering.sum_before(skewed, ["key"], ["id"], "value", "total"),
        skewed.withColumn("total", zeroifnull(F.sum("value").over(preceding))),
    )
    assert_rows_equal(
        ordering.max_before(skewed, ["key"], ["id"], "value", "record"),
        skewed.withColumn("record", F.max("value").over(preceding)),
    )


def test_median_is_exact(skewed):
    expected = skewed.groupBy("key").agg(median("value"))
    assert_rows_equal(ordering.median_by(skewed, ["key"], "value", "median"), expected)


def test_group_maximum_keeps_all_ties(skewed):
    group_max = F.max("value").over(Window.partitionBy("key"))
    expected = skewed.withColumn("highest", group_max).filter(
        "key IS NOT NULL AND value = highest"
    )
    actual = ranking.rows_at_group_max(skewed, ["key"], "value")
    assert_rows_equal(actual.select(skewed.columns), expected.drop("highest"))


def test_centering_drops_null_keys(skewed):
    centered = grouping.center_by_group(skewed, "key", "value", "mean", "residual")
    sums = centered.groupBy("key").agg(F.sum("residual"))
    assert_rows_equal(
        sums, skewed.dropna(subset="key").select("key", lit(0.0)).distinct()
    )


def test_argmax_breaks_ties_and_is_empty_for_all_null_values(skewed):
    expected_id = skewed.filter("value = 39").agg(F.min("id")).first()[0]
    assert [row.id for row in ranking.argmax_row(skewed, "value", "id").collect()] == [
        expected_id
    ]
    assert ranking.argmax_row(skewed.filter("value IS NULL"), "value", "id").isEmpty()


def test_ragged_records(spark):
    lines = spark.createDataFrame(
        [("a; 1 ",), ("b;x",), (" ;2;",), ("c",)], "line string"
    )
    records_df = records.require_width(records.split_records(lines, ";"), 2)
    parsed_df = records.select_fields(records_df, {"name": 0, "size": 1, "rest": 2})
    valid_df = records.keep_numeric(records.drop_blank(parsed_df, "name"), "size")
    assert_rows_equal(
        parsed_df.select("name", "rest"), [("a", None), ("b", None), ("", "")]
    )
    assert_rows_equal(valid_df.select("name", "size"), [("a", 1.0)])


def test_connected_components_with_long_chain_hub_and_isolated_node(spark, as_if_huge):
    edges = [(node, node + 1) for node in range(3_000)]
    edges += [(2**62, leaf) for leaf in range(5_000, 5_600)] + [(-5, -5)] * 2
    rng = Random(1)
    edges += [tuple(rng.sample(range(9_000, 10_000), 2)) for _ in range(600)]
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    min_node = F.min("node").over(Window.partitionBy("component"))
    assert_rows_equal(
        labels.select("node", min_node), find_connected_components(edges).items()
    )


@pytest.mark.parametrize("heavy", [4, 50])
def test_shared_row_sums_with_long_rows_and_hot_columns(spark, as_if_huge, heavy):
    rng = Random(2)
    columns = [range(80)] * heavy + [
        {0, 1, *rng.sample(range(80), 3)} for _ in range(9_000)
    ]
    rows = [{column: rng.random() for column in sorted(row)} for row in columns]
    sums = {}
    for row in rows:
        for (a, x), (b, y) in combinations(row.items(), 2):
            sums[a, b] = sums.get((a, b), 0) + np.array([1, x, y, x * x, y * y, x * y])
    cells = [(row_id, *cell) for row_id, row in enumerate(rows) for cell in row.items()]
    cells = spark.createDataFrame(cells, "user bigint, item bigint, value double")
    expected = [(*pair, int(n), *rest) for pair, (n, *rest) in sums.items() if n >= 12]
    assert_rows_equal(shared_row_sums(cells, "user", "item", "value", 12), expected)


def test_heavy_row_expansion_is_split_across_tasks(spark, as_if_huge):
    cells = spark.range(50 * 80).selectExpr(
        "id div 80 r", "id % 80 c", "r AS v", "80L count"
    )
    stripes = cooccurrence._build_stripes(
        cooccurrence._pieces(cells, 1), 1, tasks=8, min_shared=1
    )
    products = Counter()
    for stripe in stripes.withColumn("task", spark_partition_id()).collect():
        products[stripe.x[0], stripe.task] += len(stripe.a) * len(stripe.b)
    assert max(products.values()) < 80**2 / 3 and products.total() == 50 * 80**2


def test_sparse_vectors_assign_unique_index_per_feature(spark):
    entries = spark.range(1_001).selectExpr(
        "id", "nullif(999 - id, -1) AS feature", "0.5D value"
    )
    vectors = dict(sparse_vectors(entries, "id", "feature", "value").collect())
    assert vectors.pop(1_000) == SparseVector(1_000, {})
    assert vectors == {
        key: SparseVector(1_000, {999 - key: 0.5}) for key in range(1_000)
    }


def test_radius_counts_are_exact_for_dense_points(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 5)
    rng = Random(3)
    trees = [(rng.gauss(46, 1e-4), rng.gauss(3, 1e-4), tree % 3) for tree in range(400)]
    trees = spark.createDataFrame(
        trees + trees[:1] * 200, "lat double, lon double, label int"
    )
    points = trees.select(*to_cartesian("lat", "lon"), "label")
    rows = points.collect()
    expected = Counter(
        (*site, other.label)
        for site in set(rows)
        for other in rows
        if math.dist(site[:3], other[:3]) <= chord_length(10)
    )
    assert_rows_equal(
        proximity.count_within_radius(points, 10),
        [(*key, n) for key, n in expected.items()],
    )


def test_matrix_distributes_duplicate_entries_and_unpersists_on_exit(spark, as_if_huge):
    entries = spark.range(0, 20_000, 1, 40).selectExpr(
        "if(id % 2 = 0, 1, id) AS user", f"if(id % 2 = 0, 1, id % 9 + {2**40}) AS item"
    )
    with SparseMatrix(entries, "user", "item") as matrix:
        for key in entries.columns:
            vector = entries.groupBy(key).count()
            joined = matrix.join(vector, key).select("user", "item", "count")
            assert_rows_equal(joined, entries.join(vector, key).select(joined.columns))
            assert max_partition_share(joined) < 0.45
    assert not matrix.entries.storageLevel.useMemory


@pytest.fixture
def gram(spark):
    """A small positive semi-definite matrix and its DataFrame matrix-vector product function."""
    factor = np.random.default_rng(6).normal(size=(6, 4))
    matrix = factor @ factor.T
    cells = [(*index, float(cell)) for index, cell in np.ndenumerate(matrix)]
    cells = spark.createDataFrame(cells, "row int, id int, cell double")
    return matrix, lambda vector: cells.join(vector, "id").selectExpr(
        "row id", "cell * value term"
    )


def test_conjugate_gradient_converges_or_raises(spark, gram):
    matrix, matvec = gram
    system = spark.range(6).selectExpr(
        "id", "50D + id AS diagonal", "double(id) AS target"
    )
    expected = np.linalg.solve(np.diag(50 + np.arange(6)) - matrix, np.arange(6))
    assert_rows_equal(conjugate_gradient(system, "id", matvec), enumerate(expected))
    with pytest.raises(ArithmeticError):
        conjugate_gradient(system, "id", matvec, max_iterations=1)


def test_leading_eigenvector_has_unit_norm_and_deterministic_sign(spark, gram):
    matrix, matvec = gram
    expected = np.linalg.eigh(matrix)[1][:, -1]
    expected *= np.sign(expected[np.abs(expected).argmax()])
    actual = leading_eigenvector(spark.range(6), "id", matvec, tolerance=1e-7)
    assert_rows_equal(actual, enumerate(expected))


def test_leading_eigenvector_restarts_until_convergence(spark):
    def diagonal_matvec(vector):
        return vector.selectExpr("id", "pow(0.6, id) * value AS term")

    actual = leading_eigenvector(
        spark.range(200), "id", diagonal_matvec, steps_per_run=3
    )
    assert actual.filter("id = 0").first().value == pytest.approx(1, abs=1e-6)


def test_leading_eigenvector_of_zero_matrix_has_unit_norm(spark):
    actual = leading_eigenvector(
        spark.range(3), "id", lambda v: v.selectExpr("id", "0D AS term")
    )
    assert_rows_equal(actual.selectExpr("sum(value * value)"), [(1.0,)])


def test_factorization_solves_ridge_regression_per_row(spark):
    rng = Random(4)
    entries = [(user, item, rng.random() * 5) for user in range(9) for item in range(7)]
    df = spark.createDataFrame(entries, "user int, item int, stars double")
    model = factorize(df, "user", "item", "stars", rank=2, penalty=0.5, sweeps=1)
    items = np.array(model.columns.orderBy("item").select("c0", "c1", "c2").collect())
    features = np.column_stack([np.ones(7), items[:, 1:]])
    targets = np.array(entries)[:, 2].reshape(9, 7) - model.mean - items[:, 0]
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(3), features.T @ targets.T
    ).T
    assert np.allclose(
        model.rows.orderBy("user").select("r0", "r1", "r2").collect(), expected
    )


def test_group_fits_match_reference_for_split_and_unsplit_groups(spark, as_if_huge):
    rng = np.random.default_rng(5)
    groups = {
        "split": rng.lognormal(0, 0.6, 500),
        "many cuts": np.r_[rng.normal(9, 1, 30), 10.0 ** np.arange(2, 30)],
        "vast outlier": np.r_[[0.1] * 30, 0.2, 1e150],
        "on the boundary": np.r_[[5.1] * 17, 4.1, 6.1],
        "equal": np.full(1_000, 0.1),
        "lone": np.array([3.0]),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    counts = (
        spark.createDataFrame(rows, "name string, x double")
        .groupBy("name", "x")
        .count()
    )
    fitted = fit_groups(counts, ["name"], "x", SigmaClipping(3))
    clipped = {name: clip(values) for name, values in groups.items()}
    expected = [
        (name, len(inliers), inliers.mean(), cuts)
        for name, (inliers, cuts) in clipped.items()
    ]
    assert_rows_equal(
        fitted.selectExpr("name", "int(n_kept)", "mean", "int(cuts)"), expected
    )
