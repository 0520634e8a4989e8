"""Outlier detection, correction and imputation for tree heights."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    grouping,
    least,
    lit,
    ln,
    lower,
    percentile_approx,
    regr_avgx,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from tallygrove.functions.numbers import EPSILON
from tallygrove.operators.group_fits import GroupFit, fit_groups
from tallygrove.operators.grouping import count_by
from tallygrove.operators.joins import lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.trees.inventory import parse_valid_visits
from tallygrove.sources.workspace import checkpoint, checkpoint_with_metrics

_PRIOR_VISITS = 2
_SPECIES_KEYS = ["genus", "species"]


@dataclass(frozen=True)
class SigmaClipping(GroupFit):
    """Iteratively drop values more than `deviations` standard deviations from the inlier mean."""

    deviations: float

    state = ("low", "high", "n_kept", "mean", "lowest", "highest", "cuts", "done")
    terms = {
        "kept": "sum",
        "offsets": "sum",
        "squares": "sum",
        "least": "min",
        "most": "max",
    }

    def start(self, n, mean, variance):
        initial_stats = dict(n_kept=n, lowest=mean, highest=mean)
        return dict(
            low=-np.inf, high=np.inf, mean=mean, cuts=0, done=False, **initial_stats
        )

    def measure(self, state, group, x, count):
        is_inlier = (x >= state["low"][group]) & (x <= state["high"][group])
        # Centre on the previous mean to keep very small variances numerically accurate.
        offset = np.where(is_inlier, x - state["mean"][group], 0)
        return dict(
            kept=count * is_inlier,
            offsets=count * offset,
            squares=count * offset**2,
            least=np.where(is_inlier, x, np.inf),
            most=np.where(is_inlier, x, -np.inf),
        )

    def advance(self, state, totals):
        n = totals["kept"]
        shift = totals["offsets"] / totals["kept"]
        variance = np.maximum(totals["squares"] - n * shift**2, 0) / (n - 1)
        mean = np.clip(state["mean"] + shift, totals["least"], totals["most"])
        # Just after dropping an extreme outlier, the old mean is too far off for a stable variance.
        is_stable = ~(np.abs(shift) > 10 * (totals["most"] - totals["least"]))
        threshold = np.where(
            is_stable, self.deviations * np.sqrt(variance) + EPSILON, np.inf
        )
        has_outliers = (totals["least"] < mean - threshold) | (
            totals["most"] > mean + threshold
        )
        return dict(
            low=np.fmax(state["low"], mean - threshold),
            high=np.fmin(state["high"], mean + threshold),
            n_kept=n,
            mean=mean,
            lowest=totals["least"],
            highest=totals["most"],
            cuts=state["cuts"] + has_outliers,
            done=is_stable & ~has_outliers,
        )


def _get_species_heights(lines: DataFrame) -> DataFrame:
    measured_visits = parse_valid_visits(lines).filter(
        all_present(*_SPECIES_KEYS) & (col("height_m") > 0)
    )
    return measured_visits.select("line_id", *_SPECIES_KEYS, "height_m")


def _fit_sigma_clipping(heights: DataFrame, deviations: float) -> DataFrame:
    counts = checkpoint(count_by(heights, [*_SPECIES_KEYS, "height_m"]))
    return fit_groups(counts, _SPECIES_KEYS, "height_m", SigmaClipping(deviations))


def compute_clipped_height_stats(lines: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute the mean and maximum height per species after iterative sigma clipping."""
    return _fit_sigma_clipping(_get_species_heights(lines), deviations).selectExpr(
        *_SPECIES_KEYS,
        "n",
        "bigint(n_kept) AS n_kept",
        "mean AS mean_height",
        "highest AS max_height",
        "int(cuts) AS n_rounds",
    )


def suggest_height_corrections(lines: DataFrame, deviations: float = 3) -> DataFrame:
    """Return the outliers `compute_clipped_height_stats` drops, with their species' `typical_m`.

    `suggested_m` shifts the decimal point by one place if the result is within the inlier range.
    """
    heights = checkpoint(_get_species_heights(lines))
    species_stats = checkpoint(_fit_sigma_clipping(heights, deviations))
    height = col("height_m")

    def null_if_outlier(height_m: Column) -> Column:
        return when(height_m.between(col("lowest"), col("highest")), height_m)

    suggestion = coalesce(null_if_outlier(height / 10), null_if_outlier(height * 10))
    return (
        lookup(heights, species_stats, _SPECIES_KEYS, size="n")
        .filter(null_if_outlier(height).isNull())
        .select(
            *heights.columns,
            col("mean").alias("typical_m"),
            suggestion.alias("suggested_m"),
        )
    )


def impute_heights(
    lines: DataFrame, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the height for every line with a circumference, excluding the training rows.

    Height is modelled as a power law of circumference, scaled by genus and then by species. The
    scales come from median residuals, which are robust to factor-of-ten errors. Rare species are
    shrunk towards their genus, and rare genera towards the overall trend.
    """
    height = when(col("height_m") > 0, col("height_m"))
    training_label = when(col("surveyed_on") < train_before, ln(height))
    visits, fit_stats = checkpoint_with_metrics(
        parse_valid_visits(lines)
        .filter("circumference > 0")
        .select(
            "line_id",
            height.alias("height_m"),
            *(lower(name).alias(name) for name in ("genus", "species")),
            ln("circumference").alias("x"),
            training_label.alias("y"),
        ),
        slope=zeroifnull(regr_slope("y", "x")),
        mean_x=zeroifnull(regr_avgx("y", "x")),
        mean_y=zeroifnull(avg("y")),
        min_y=zeroifnull(F.min("y")),
        max_y=zeroifnull(F.max("y")),
    )
    trend = fit_stats["mean_y"] + fit_stats["slope"] * (col("x") - fit_stats["mean_x"])
    scales = checkpoint(
        visits.filter(all_present("y"))
        .groupingSets([["genus"], ["genus", "species"]], "genus", "species")
        .agg(
            grouping("species").alias("whole_genus"),
            struct(
                percentile_approx(col("y") - trend, 0.5, accuracy=200).alias("median"),
                (F.count("*") / (F.count("*") + _PRIOR_VISITS)).alias("trust"),
            ).alias("scale"),
        )
    )
    genus_scales = scales.filter("whole_genus = 1").selectExpr(
        "genus", "scale AS of_genus"
    )
    species_scales = scales.filter("whole_genus = 0").withColumnRenamed(
        "scale", "of_species"
    )
    targets = lookup(visits.filter("y IS NULL"), genus_scales, ["genus"])
    targets = lookup(targets, species_scales, ["genus", "species"])

    def shrink_to_prior(prior: Column, scale: Column) -> Column:
        return prior + zeroifnull(scale["trust"] * (scale["median"] - prior))

    estimate = trend + shrink_to_prior(
        shrink_to_prior(lit(0.0), col("of_genus")), col("of_species")
    )
    clamped = least(
        greatest(estimate, lit(fit_stats["min_y"])), lit(fit_stats["max_y"])
    )
    return targets.select("line_id", "height_m", exp(clamped).alias("predicted_m"))
