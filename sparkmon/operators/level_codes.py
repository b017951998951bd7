"""Dictionary encoding of categorical columns, to reduce data size when whole rows must be shuffled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.sql import quote_identifier, literal, is_in
from sparkmon.operators.baseline import Baseline
from sparkmon.operators.grouping import extend

MAX_CODED_LEVELS = 256


@dataclass(frozen=True)
class LevelCodes:
    """Integer codes for the given ``levels`` of each column. Other values stay strings, so encoding is lossless."""

    levels: dict[str, list[str]]

    @classmethod
    def of(cls, baseline: Baseline) -> LevelCodes:
        """Assign codes to the baseline's most frequent levels, up to :data:`MAX_CODED_LEVELS` in total."""
        categorical_names = [
            feature.name for feature in baseline.features if not feature.is_numeric
        ]
        counts_df = baseline.counts.filter(
            f"{is_in('feature', categorical_names)} AND level IS NOT NULL"
        )
        levels: dict[str, list[str]] = {}
        for row in counts_df.orderBy(F.desc("n"), "feature", "level").take(
            MAX_CODED_LEVELS
        ):
            levels.setdefault(row.feature, []).append(row.level)
        return cls(levels)

    def _columns(self) -> list[tuple[str, str, str, int]]:
        """Return (column name, code column name, levels as SQL, code offset) for each encoded column.

        The offsets keep codes unique across columns, which makes rows compress better.
        """
        columns, offset = [], 0
        for name, levels in self.levels.items():
            columns.append((name, f"_code{offset}", literal(levels), offset))
            offset += len(levels)
        return columns

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a code for each column, keeping the original string only where the code is null."""
        code_exprs, fallback_exprs = {}, {}
        for name, code_column, levels, offset in self._columns():
            code_exprs[code_column] = (
                f"nullif(int(array_position({levels}, {quote_identifier(name)})), 0) + {offset}"
            )
            fallback_exprs[name] = (
                f"IF({code_column} IS NULL, {quote_identifier(name)}, NULL)"
            )
        return extend(extend(df, **code_exprs), **fallback_exprs)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original strings and drop the code columns added by :meth:`encode`."""
        code_columns, decode_exprs = [], {}
        for name, code_column, levels, offset in self._columns():
            code_columns.append(code_column)
            decode_exprs[name] = (
                f"IF({code_column} IS NULL, {quote_identifier(name)}, element_at({levels}, {code_column} - {offset}))"
            )
        return extend(df, **decode_exprs).drop(*code_columns)
