"""Weighted source mixing, by computing how many copies of each document to sample.

Upsampling a source to 1.4 times its size needs 1.4 copies of every document. Rounding each one
independently at random would miss the target through sampling variance. Pivotal sampling instead
moves fractional mass between two documents until one has an integer count, which preserves their
expected copies and their total words (Deville and Tillé, Biometrika 1998). No Python runs on
executors.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallygrove.llm.corpus import (
    join_annotations,
    unique_column_name,
    with_sampling_hash,
)
from tallygrove.llm.spans import word_count
from tallygrove.operators.joins import join_null_safe, lookup
from tallygrove.operators.ordering import number_rows
from tallygrove.sources.workspace import materialize

# Each node of the reduction tree processes about 2**FAN_IN_BITS documents.
FAN_IN_BITS = 7
# Identical rows are sampled as one unit, unless they make up more than one in this many rows.
_MIN_HOT_KEY_ROWS = 100_000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources, ordered by code point, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its `source_size` and `target`, and its `copies`.

    A budget of `share` times the total word count is split among sources by their `weight` in
    `weights`. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources by weight. The sampled word count differs from a target by
    at most half a document, or half a small group of identical rows. The result depends on `seed`
    and the data, but not on row order or partitioning.

    Null is treated as a regular source, and ids may be null. Sources without a positive weight and
    texts without words get no copies. Duplicate rows each count. Existing columns with the output
    names are replaced.
    """
    hash_col = unique_column_name(docs, "ticket")
    docs = with_sampling_hash(
        docs, hash_col, [col("source"), lit(seed)], _MIN_HOT_KEY_ROWS
    )
    key = struct(col(hash_col).alias("ticket"), "doc_id", "source")
    sized = docs.select(
        key.alias("key"), "source", word_count(col("text")).alias("size")
    )
    units = materialize(
        sized.groupBy("key", "source", "size").agg(F.sum("size").alias("words"))
    )

    sources = _allocate_targets(units, weights, share, max_copies)
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    unit_rates = lookup(units, sources, ["source"], size="units", null_safe=True)
    unit_rates = materialize(unit_rates.withColumn("rate", rate))

    fractional_units = unit_rates.withColumn("mass", expr("rate % 1 * words")).filter(
        "mass > 0"
    )
    rounded_up = _pivotal_sample(fractional_units, units.count()).withColumn(
        "extra", lit(1)
    )
    copy_counts = unit_rates.join(rounded_up, "key", "left").selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        "int(rate) + zeroifnull(extra) AS copies",
    )
    return join_annotations(docs, copy_counts, key).drop(hash_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, and drop that column."""
    return mixed.withColumn("copies", explode(array_repeat(lit(0), "copies"))).drop(
        "copies"
    )


def _allocate_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words-per-weight level as sources are capped."""
    sizes = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), count("*").alias("units")
    )
    # Decimal sums are exact, so the level doesn't depend on the order of the sources.
    weight = F.max("weight").cast("decimal(28, 12)").alias("weight")
    source_weights = weights.filter("weight > 0").groupBy("source").agg(weight)
    sources = materialize(join_null_safe(sizes, source_weights, ["source"], "left"))

    def allocate(level: float) -> Column:
        return zeroifnull("weight").cast("double") * level

    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = allocate(level) >= cap
        remaining_words = F.sum("source_size") * share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources.agg(try_divide(remaining_words, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(allocate(level), cap)).drop(
                "weight"
            )
        level = float(next_level)


def _pivotal_sample(fractional_units: DataFrame, n_units: int) -> DataFrame:
    """Return the `key` of each unit whose `mass` rounds up to its `words`; the rest round to 0.

    A source's units are grouped into tree nodes by the leading bits of their sampling hash. Each
    node rounds all but one of its units and passes that one to its parent. The last unit of a
    source is rounded to nearest.
    """
    pending = fractional_units.select(
        "source", struct("key", "words", "mass").alias("open")
    )
    selected = []
    for bits in reversed(range(0, max(1, n_units.bit_length()), FAN_IN_BITS)):
        node = shiftrightunsigned("open.key.ticket", 64 - bits) if bits else lit(0)
        members = sort_array(collect_list("open")).alias("members")
        nodes = pending.groupBy("source", node.alias("node")).agg(members)
        pending = materialize(
            nodes.select("source", inline(array(_sample_within_node(col("members")))))
        )
        selected.append(pending.select(explode("winners").alias("key")))
    selected.append(pending.filter("2 * open.mass >= open.words").select("open.key"))
    return reduce(DataFrame.union, selected)


def _sample_within_node(members: Column) -> Column:
    """Reduce a node's units pairwise to selected keys (`winners`) and one pending unit (`open`)."""

    def pivot(acc: Column, second: Column) -> Column:
        first = acc["open"]
        mass = first["mass"] + second["mass"]

        def shift_mass(recipient: Column, donor: Column) -> Column:
            if_selected = struct(
                donor.withField("mass", mass - recipient["words"]).alias("open"),
                array_append(acc["winners"], recipient["key"]).alias("winners"),
            )
            if_pending = acc.withField("open", recipient.withField("mass", mass))
            return when(mass >= recipient["words"], if_selected).otherwise(if_pending)

        # Move the first unit's mass to its upper or lower bound, preserving its expected value.
        upper = least(first["words"], mass)
        lower = greatest(mass - second["words"], lit(0))
        draw = shiftrightunsigned(xxhash64(first["key"], second["key"]), 11) / 2.0**53
        first_gains = lower + draw * (upper - lower) < first["mass"]
        return when(first_gains, shift_mass(first, second)).otherwise(
            shift_mass(second, first)
        )

    initial = struct(
        members[0].alias("open"), F.slice(members["key"], 1, 0).alias("winners")
    )
    return aggregate(F.slice(members, 2, size(members)), initial, pivot)
