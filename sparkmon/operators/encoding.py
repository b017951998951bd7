"""Encoders that are fitted on training data only and can then be applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmon.contract import Feature, Target
from sparkmon.functions.sql import (
    array,
    quote_identifier,
    quote_identifiers,
    literal,
    struct,
)
from sparkmon.operators.cells import per_feature_expr, value_counts
from sparkmon.operators.grouping import broadcast_limit, extend, summarize
from sparkmon.operators.ordered import (
    Ordering,
    add_row_index,
    add_window_aggregates,
    sum_before,
)
from sparkmon.operators.validation import MAX_REPORTED_LEVELS
from sparkmon.session import materialize_with_count

MIN_LEVEL_ROWS = 10

_BYTES_PER_ROW = 100


def encode_labels(df: DataFrame, target: Target, strict: bool = False) -> DataFrame:
    """Add a ``label`` column (1 or 0) and a ``problem`` column for target values that match neither class.

    Invalid values are not corrected. In strict mode they raise a ``ValueError`` that lists them.
    """
    column = quote_identifier(target.name)
    if strict:
        invalid_values = (
            df.filter(f"NOT {target.is_known()}").selectExpr(column).distinct()
        )
        examples = [
            row[0] for row in invalid_values.orderBy(column).take(MAX_REPORTED_LEVELS)
        ]
        if examples:
            raise ValueError(
                f"{target.name} has {invalid_values.count()} values that are neither class: {examples}"
            )
    problem = f"CASE WHEN {column} IS NULL THEN 'null_label' WHEN NOT {target.is_known()} THEN 'unknown_class' END"
    return extend(df, label=target.label(), problem=problem)


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric features. ``table`` holds each ``feature``'s ``mean`` and standard ``deviation``."""

    features: tuple[Feature, ...]
    table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[Feature]) -> Scaler:
        """Fit using the population standard deviation (Spark ML uses the sample one), or 1 for a constant column."""
        moments = []
        for feature in features:
            x = feature.value()
            is_constant = f"min({x}) = max({x})"
            mean = f"IF({is_constant}, min({x}), avg({x}))"
            stddev = f"IF({is_constant}, 1, stddev_pop({x}))"
            moments.append(
                struct(
                    {
                        "feature": literal(feature.name),
                        "mean": mean,
                        "deviation": stddev,
                    }
                )
            )
        return cls(
            tuple(features),
            summarize(train_df, [], moments=array(moments)).selectExpr(
                "inline(moments)"
            ),
        )

    def columns(self) -> dict[str, str]:
        """Return a z-score expression for each feature, keyed by ``<feature>_z``."""
        stats = {row.feature: row for row in self.table.take(len(self.features))}
        return {
            f"{f.name}_z": f"({f.value()} - {literal(stats[f.name].mean)}) / {literal(stats[f.name].deviation)}"
            for f in self.features
        }


@dataclass(frozen=True)
class Vocabulary:
    """Maps categorical levels to integer codes. ``table`` has ``feature``, ``level``, its count ``n`` and ``code``."""

    features: tuple[Feature, ...]
    table: DataFrame
    n_levels: int

    @classmethod
    def ordinal(cls, train_df: DataFrame, features: Sequence[Feature]) -> Vocabulary:
        """Assign zero-based codes to each feature's levels in code point order."""
        counts, n_levels = cls._count(train_df, features)
        indexed = extend(
            add_row_index(counts, ["feature"], "level", n_rows=n_levels),
            code="int(place)",
        )
        return cls(tuple(features), indexed.drop("place"), n_levels)

    @classmethod
    def one_hot(
        cls,
        train_df: DataFrame,
        features: Sequence[Feature],
        min_rows: int = MIN_LEVEL_ROWS,
    ) -> Vocabulary:
        """Assign one-hot slots across all features: one per frequent level, then one per feature for its rare levels."""
        counts, n_levels = cls._count(train_df, features)
        is_rare = f"n < {int(min_rows)}"
        sizes = summarize(
            counts, ["feature"], slots=f"count_if(NOT {is_rare}) + max(int({is_rare}))"
        )
        slot_counts = dict(sizes.take(len(features)))
        offsets = {
            f.name: sum(slot_counts.get(g.name, 0) for g in features[:i])
            for i, f in enumerate(features)
        }
        ordering = Ordering.of(counts, ["feature"], is_rare, "level", n_rows=n_levels)
        indexed = add_window_aggregates(
            counts, ["feature"], ordering, code=sum_before(f"int(NOT {is_rare})")
        )
        offset_expr = per_feature_expr(
            features, lambda feature: literal(offsets[feature.name])
        )
        return cls(
            tuple(features),
            extend(indexed, code=f"int(code + {offset_expr})"),
            n_levels,
        )

    @staticmethod
    def _count(
        train_df: DataFrame, features: Sequence[Feature]
    ) -> tuple[DataFrame, int]:
        return materialize_with_count(
            value_counts(train_df, features).filter("level IS NOT NULL").drop("value")
        )

    def n_codes(self) -> int:
        return self.table.selectExpr("coalesce(max(code) + 1, 0)").first()[0]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_code`` for each feature. The code is null for null values and unseen levels.

        A small vocabulary is broadcast in full. For a large one, only the most frequent levels are
        broadcast, so that these hot keys do not skew the shuffle join that looks up the remaining levels.
        """
        limit = broadcast_limit(df.sparkSession)
        entries = self.table.selectExpr(
            "concat(feature, ':', level) AS _entry", "code AS _code", "n"
        )
        # Weight entries by size, so a long level counts as several rows. Selecting only levels whose
        # relative frequency exceeds weight / limit keeps their total weight within the broadcast limit.
        weight = f"(1 + octet_length(_entry) DIV {_BYTES_PER_ROW})"
        total_weight, n_values = entries.selectExpr(
            f"coalesce(sum({weight}), 0)", "sum(n)"
        ).first()
        can_broadcast_all = total_weight <= limit
        broadcast_lookup = (
            entries
            if can_broadcast_all
            else entries.filter(f"n / {n_values} * {limit} > {weight}")
        )
        broadcast_lookup = F.broadcast(broadcast_lookup.drop("n"))
        full_lookup = entries.drop("n")
        salt = f"string(xxhash64({', '.join(quote_identifiers(df.columns))}))"
        for feature in self.features:
            code_column = f"{feature.name}_code"
            join_key = f"concat({literal(feature.name + ':')}, {feature.value()})"
            df = df.withColumn("_entry", F.expr(join_key)).join(
                broadcast_lookup, "_entry", "left"
            )
            df = df.withColumnRenamed("_code", code_column)
            if not can_broadcast_all:
                df = extend(
                    df,
                    _entry=f"coalesce(IF({quote_identifier(code_column)} IS NULL, _entry, NULL), {salt})",
                )
                df = extend(
                    df.join(full_lookup, "_entry", "left"),
                    **{
                        code_column: f"coalesce({quote_identifier(code_column)}, _code)"
                    },
                )
            df = df.drop("_entry", "_code")
        return df

    def active_codes(self) -> str:
        """Return SQL for the array of a row's non-null codes. Requires the columns added by :meth:`with_codes`."""
        codes = array(
            f"coalesce({quote_identifier(feature.name + '_code')}, -1)"
            for feature in self.features
        )
        return f"array_remove({codes}, -1)"
