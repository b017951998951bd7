"""Reference statistics for drift checks, computed once and reused across any number of windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmon.contract import Feature
from sparkmon.functions.sql import quote_identifiers, is_in
from sparkmon.operators.cells import absent, value_counts
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.ordered import Ordering, group_sum
from sparkmon.operators.quantiles import Quantile, add_cumulative_counts
from sparkmon.session import materialize, materialize_with_metrics

QUANTILE_BINS = 10

# When quantiles tie, a value gets its own bin if it occurs in at least one in this many rows (0.5%).
_MAX_FREQUENT_VALUES = 200

# Bin index of ``value``, given a profile's ``binning`` and ``edges``. With value binning, the last bin is a catch-all.
BIN_NUMBER = """CASE
    WHEN value IS NULL THEN NULL
    WHEN binning = 'quantile'
        THEN int(array_position(sort_array(array_append(edges, value)), value)) - int(NOT array_contains(edges, value))
    WHEN binning = 'value' THEN int(pmod(array_position(edges, value) - 1, size(edges) + 1)) END"""


def _find_bin_candidates(
    counts_df: DataFrame, n_counts: int, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Collect the small set of values that determines each feature's bins.

    ``frequent`` lists the values (at most 200) that qualify for their own bin. ``marks`` also includes the
    values around each quantile, and pairs every entry with the cumulative count ``below`` it.
    """
    ordering = Ordering.of(counts_df, keys, "value", n_rows=n_counts)
    cumulative_df = add_cumulative_counts(
        counts_df, keys, ordering, value_sum=group_sum("value * n")
    )
    is_frequent = f"n * {_MAX_FREQUENT_VALUES} >= total"

    def quantile_index_expr(rank: str) -> str:
        return f"({rank}) * {n_bins} DIV greatest(total - 1, 1)"

    is_near_quantile = f"below < 2 OR {quantile_index_expr('below - 2')} < {quantile_index_expr('below + n')}"
    return summarize(
        cumulative_df.filter(f"{is_frequent} OR {is_near_quantile}"),
        keys,
        total="max(total)",
        reference_mean="max(value_sum / total)",
        marks="sort_array(collect_list(struct(value, below)))",
        frequent=f"sort_array(collect_list(struct(value, n)) FILTER (WHERE {is_frequent}))",
    )


def _numeric_profile(
    counts_df: DataFrame, n_counts: int, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Build quantile bins, falling back to one bin per frequent value plus a catch-all if any quantiles tie."""

    def value_at_rank(rank: str) -> str:
        return f"element_at(filter(marks, mark -> mark.below <= {rank}), -1).value"

    kth_quantile = Quantile("k", n_bins)
    quantile_expr = kth_quantile.between(
        value_at_rank(kth_quantile.place()),
        value_at_rank(f"{kth_quantile.place()} + 1"),
    )
    candidates_df = _find_bin_candidates(
        counts_df.filter("value IS NOT NULL"), n_counts, keys, n_bins
    )
    quantiles_df = extend(
        candidates_df,
        quantiles=f"transform(sequence(0, {n_bins}), k -> {quantile_expr})",
    )

    count_below_edge = "get(filter(marks, mark -> mark.value >= edge), 0).below"
    quantiles_df = extend(
        quantiles_df,
        reached=f"array_append(transform(slice(quantiles, 1, {n_bins}), edge -> {count_below_edge}), total)",
    )
    quantile_bin_counts = (
        f"transform(sequence(1, {n_bins}), k -> reached[k] - reached[k - 1])"
    )
    value_bin_counts = "array_append(frequent.n, total - aggregate(frequent.n, 0L, (sum, n) -> sum + n))"
    has_distinct_quantiles = f"size(array_distinct(quantiles)) = {n_bins + 1}"
    binned_df = quantiles_df.selectExpr(
        *quote_identifiers(keys),
        "total AS reference_n",
        "reference_mean",
        f"IF({has_distinct_quantiles}, 'quantile', 'value') AS binning",
        f"IF({has_distinct_quantiles}, slice(quantiles, 2, {n_bins - 1}), frequent.value) AS edges",
        f"IF({has_distinct_quantiles}, {quantile_bin_counts}, {value_bin_counts}) AS bin_counts",
    )
    return extend(
        binned_df,
        cell_sizes="transform(bin_counts, n -> named_struct('n', n, 'cells', 1L))",
    )


def _categorical_profile(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the levels with each frequency. For m observations there are fewer than sqrt(2m) distinct frequencies."""
    frequencies_df = summarize(
        counts_df.filter("level IS NOT NULL"), [*keys, "n"], cells="count(1)"
    )
    return summarize(
        frequencies_df,
        keys,
        reference_n="sum(n * cells)",
        cell_sizes="sort_array(collect_list(struct(n, cells)))",
    )


@dataclass(frozen=True)
class Baseline:
    """The value ``counts`` of a reference dataset and its ``profile``, which has one row of bins per feature.

    If ``per`` is set, each group of those columns has its own baseline.
    """

    features: tuple[Feature, ...]
    per: tuple[str, ...]
    counts: DataFrame
    n_counts: int
    n_rows: int
    profile: DataFrame | None

    @classmethod
    def fit(
        cls,
        reference_df: DataFrame,
        features: Sequence[Feature],
        per: Sequence[str] = (),
        n_bins: int | None = QUANTILE_BINS,
    ) -> Baseline:
        """Count and bin the reference data. ``n_bins=None`` skips the profile, which distance metrics do not need."""
        missing_features = absent(reference_df, features)
        if missing_features:
            raise ValueError(f"the reference lacks the features {missing_features}")
        # Up to this many bins, tied quantiles imply a value that is frequent enough for its own bin.
        if n_bins is not None and not 2 <= n_bins <= _MAX_FREQUENT_VALUES:
            raise ValueError(f"n_bins must be from 2 to {_MAX_FREQUENT_VALUES}")
        counts_df, metrics = materialize_with_metrics(
            value_counts(reference_df, features, per), **cls.sizes(features)
        )
        n_counts, n_rows = metrics.values()
        if n_bins is None:
            return cls(tuple(features), tuple(per), counts_df, n_counts, n_rows, None)
        keys = [*per, "feature"]
        numeric_df = counts_df.filter(
            is_in("feature", [f.name for f in features if f.is_numeric])
        )
        categorical_df = counts_df.filter(
            is_in("feature", [f.name for f in features if not f.is_numeric])
        )
        profile_df = union_by_name(
            _numeric_profile(numeric_df, n_counts, keys, n_bins),
            _categorical_profile(categorical_df, keys),
        )
        return cls(
            tuple(features),
            tuple(per),
            counts_df,
            n_counts,
            n_rows,
            materialize(profile_df),
        )

    @property
    def keys(self) -> list[str]:
        return [*self.per, "feature"]

    @staticmethod
    def sizes(features: Sequence[Feature]) -> dict[str, str]:
        """Return aggregate expressions over ``counts`` for its row count and the reference's, including nulls."""
        is_first_feature = is_in("feature", [features[0].name])
        return {
            "n_counts": "count(1)",
            "n_rows": f"coalesce(sum(IF({is_first_feature}, n, 0)), 0)",
        }

    def bins(self) -> DataFrame:
        """Return one row per numeric feature and bin. Bins cover ``[low, high)``, or one value if the two are equal."""
        exploded_df = self.profile.selectExpr("*", "posexplode(bin_counts) AS (bin, n)")
        return exploded_df.selectExpr(
            *quote_identifiers(self.keys),
            "bin",
            "binning",
            "get(edges, IF(binning = 'quantile', bin - 1, bin)) AS low",
            "get(edges, bin) AS high",
            "n",
            "n / reference_n AS share",
        )

    def coarsen(self, counts_df: DataFrame) -> DataFrame:
        """Aggregate value counts to one representative value per bin, which leaves their PSI unchanged."""
        joined_df = counts_df.join(
            self.profile.select(*self.keys, "binning", "edges"), self.keys, "left"
        )
        representative_expr = f"coalesce(get(edges, {BIN_NUMBER} - int(binning = 'quantile')), double('-inf'))"
        binned_df = extend(
            joined_df, value=f"IF(value IS NULL, NULL, {representative_expr})"
        )
        return summarize(
            binned_df, [name for name in counts_df.columns if name != "n"], n="sum(n)"
        )
