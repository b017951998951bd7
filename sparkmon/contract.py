"""Data contracts that define a table's schema and value constraints."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkmon.functions.sql import quote_identifier, literal, is_in

NUMERIC = "numeric"
CATEGORICAL = "categorical"

# Sentinel level for a missing categorical value. It is distinct from null, which always violates the contract.
MISSING_LEVEL = "__missing__"


@dataclass(frozen=True)
class Feature:
    """Specification of an input column. Bounds are inclusive, and None means unbounded."""

    name: str
    kind: str
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] = ()
    allows_missing: bool = False
    bucket_edges: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in (NUMERIC, CATEGORICAL):
            raise ValueError(
                f"feature {self.name!r} has the unknown kind {self.kind!r}"
            )
        if None not in (self.minimum, self.maximum) and self.minimum > self.maximum:
            raise ValueError(f"feature {self.name!r} has a minimum above its maximum")
        object.__setattr__(
            self, "allowed", tuple(x for x in self.allowed if x is not None)
        )
        object.__setattr__(self, "bucket_edges", tuple(self.bucket_edges))

    @property
    def is_numeric(self) -> bool:
        return self.kind == NUMERIC

    @property
    def sql_type(self) -> str:
        return "double" if self.is_numeric else "string"

    @property
    def levels(self) -> tuple[str, ...]:
        """All valid categorical levels, including the missing sentinel if allowed."""
        return self.allowed + ((MISSING_LEVEL,) if self.allows_missing else ())

    def _cast(self) -> str:
        return f"try_cast({quote_identifier(self.name)} AS {self.sql_type})"

    def value(self) -> str:
        """Cast the column to double or string. NaN and unparseable numbers become null."""
        return f"nanvl({self._cast()}, NULL)" if self.is_numeric else self._cast()

    def below(self, value: str) -> str:
        return (
            "FALSE" if self.minimum is None else f"({value} < {literal(self.minimum)})"
        )

    def above(self, value: str) -> str:
        return (
            "FALSE" if self.maximum is None else f"({value} > {literal(self.maximum)})"
        )

    def admits(self, value: str) -> str:
        """Build a predicate that checks ``value`` against the bounds or allowed levels. Null yields false."""
        if not self.is_numeric:
            return is_in(value, self.levels)
        # Spark orders NaN above infinity, so NaN is rejected even when there is no maximum.
        lower = -math.inf if self.minimum is None else self.minimum
        upper = math.inf if self.maximum is None else self.maximum
        return (
            f"(({value} >= {literal(lower)} AND {value} <= {literal(upper)}) IS TRUE)"
        )

    def obeyed(self) -> str:
        """Build a predicate that validates this feature's column against its constraints."""
        return self.admits(self._cast())


@dataclass(frozen=True)
class Target:
    """A binary classification label column and its two exact class names."""

    name: str
    negative: str
    positive: str

    def as_feature(self) -> Feature:
        return Feature(self.name, CATEGORICAL, allowed=(self.negative, self.positive))

    def is_known(self) -> str:
        return self.as_feature().obeyed()

    def is_positive(self) -> str:
        """Build a predicate that is true for the positive class and false otherwise, including for null."""
        return is_in(self.as_feature().value(), [self.positive])

    def label(self) -> str:
        """Encode the label as 1 (positive), 0 (negative) or null (neither class)."""
        return f"IF({self.is_known()}, int({self.is_positive()}), NULL)"

    def class_name(self, label: str) -> str:
        return f"CASE {label} WHEN 1 THEN {literal(self.positive)} WHEN 0 THEN {literal(self.negative)} END"


@dataclass(frozen=True)
class Contract:
    """The ordered features and target shared by validation, training and serving."""

    features: tuple[Feature, ...]
    target: Target

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if not self.features:
            raise ValueError("a contract has one or more features")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError("a contract names every column once")

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The feature column names followed by the target column name."""
        return [*self.names, self.target.name]

    @property
    def numeric(self) -> tuple[Feature, ...]:
        return tuple(feature for feature in self.features if feature.is_numeric)

    @property
    def categorical(self) -> tuple[Feature, ...]:
        return tuple(feature for feature in self.features if not feature.is_numeric)

    def select(self, *names: str) -> tuple[Feature, ...]:
        by_name = {feature.name: feature for feature in self.features}
        return tuple(by_name[name] for name in names)

    def admits_features(self) -> str:
        """Build a predicate for rows eligible for scoring: all features are valid."""
        return "(" + " AND ".join(f.obeyed() for f in self.features) + ")"

    def admits_row(self) -> str:
        """Build a predicate for rows eligible for training: all features and the target are valid."""
        return f"({self.admits_features()} AND {self.target.is_known()})"

    def struct_type(self) -> StructType:
        """Return the feature schema, with each feature's constraints stored as field metadata."""
        return StructType(
            [
                StructField(
                    f.name,
                    DoubleType() if f.is_numeric else StringType(),
                    False,
                    asdict(f),
                )
                for f in self.features
            ]
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Contract:
        spec = json.loads(text)
        return cls(
            tuple(Feature(**f) for f in spec["features"]), Target(**spec["target"])
        )

    @classmethod
    def from_table(cls, specs: DataFrame, target: Target) -> Contract:
        """Read a contract from a table with one row per feature, ordered by ``ordinal``."""
        fields = [
            "feature",
            "kind",
            "minimum",
            "maximum",
            "allowed",
            "allows_missing",
            "bucket_edges",
        ]
        rows = specs.select("ordinal", *fields).collect()
        return cls(
            tuple(Feature(*row[1:]) for row in sorted(rows, key=lambda r: r.ordinal)),
            target,
        )
