"""Spark ML pipelines that take the contract's features by name and return a probability."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkmon.contract import Contract, Feature
from sparkmon.functions.sql import (
    quote_identifier,
    quote_identifiers,
    literal,
    alias_expressions,
)
from sparkmon.operators import boosting, inference
from sparkmon.operators.cells import add_missing_features, is_complete, value_counts
from sparkmon.operators.derived import DerivedFeature
from sparkmon.operators.encoding import MIN_LEVEL_ROWS, Scaler
from sparkmon.operators.grouping import summarize
from sparkmon.session import checkpointed, run_concurrently

PROBE_ROWS = 256

# Minimum row count for training trees on packed rows, which is much cheaper per row but has more overhead per Spark job.
PACKED_ROWS_SETTING = "spark.sparkmon.packedBoostingRows"
DEFAULT_PACKED_ROWS = 400_000

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_TASKS_BEFORE_GROWING = 32
_MAX_PACKED_ROWS_PER_TASK = 4_000_000


def _add_columns_transformer(columns: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *columns])} FROM __THIS__"
    )


def _count_levels(train_df: DataFrame, features: Sequence[Feature]) -> dict[str, Row]:
    """Count each feature's levels (``n_levels``) and those with at least ``MIN_LEVEL_ROWS`` rows (``n_frequent``)."""
    if not features:
        return {}
    aggregates = {
        "n_levels": "count(1)",
        "n_frequent": f"count_if(n >= {MIN_LEVEL_ROWS})",
    }
    level_counts = {
        row.feature: row
        for row in summarize(
            value_counts(train_df, features), ["feature"], **aggregates
        ).collect()
    }
    return {feature.name: level_counts[feature.name] for feature in features}


def _build_indexers(
    train_df: DataFrame, features: Sequence[Feature], order_type: str
) -> list[StringIndexerModel]:
    """Fit the stage that adds ``<feature>_index``, if one is needed. Unseen levels get the last index plus one."""
    input_columns = [f.name for f in features]
    output_columns = [f"{f.name}_index" for f in features]
    indexer = StringIndexer(
        inputCols=input_columns,
        outputCols=output_columns,
        stringOrderType=order_type,
        handleInvalid="keep",
    )
    return [indexer.fit(train_df)] if features else []


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss over binned numeric and unordered categorical features."""

    name: ClassVar[str] = "hist_gradient_boosting"

    max_iter: int = 200
    learning_rate: float = 0.1
    max_depth: int = 5
    min_samples_leaf: int = 20
    max_bins: int = 255

    def stages(
        self, train_df: DataFrame, features: Sequence[Feature], n_rows: int, seed: int
    ) -> list:
        categorical = [f for f in features if not f.is_numeric]
        for name, counts in _count_levels(train_df, categorical).items():
            if counts.n_levels >= self.max_bins:
                raise ValueError(
                    f"{name} has {counts.n_levels} levels, too many for {self.max_bins} bins"
                )
        input_columns = [f.name for f in features if f.is_numeric] + [
            f"{f.name}_index" for f in categorical
        ]
        return [
            *_build_indexers(train_df, categorical, "alphabetAsc"),
            VectorAssembler(inputCols=input_columns, outputCol="_inputs"),
            GBTClassifier(
                maxIter=self.max_iter,
                stepSize=self.learning_rate,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_samples_leaf,
                maxBins=self.max_bins,
                seed=seed,
            ),
        ]


@dataclass(frozen=True)
class LogisticBaseline:
    """L2-regularised logistic regression that minimises ``C * sum(log loss) + sum(weights^2) / 2``."""

    name: ClassVar[str] = "logistic_regression"

    C: float = 1.0
    max_iter: int = 1000

    def stages(
        self, train_df: DataFrame, features: Sequence[Feature], n_rows: int, seed: int
    ) -> list:
        numeric = [f for f in features if f.is_numeric]
        categorical = [f for f in features if not f.is_numeric]
        scaled_exprs, level_counts, indexers = run_concurrently(
            train_df.sparkSession,
            lambda: Scaler.fit(train_df, numeric).columns() if numeric else {},
            lambda: _count_levels(train_df, categorical),
            lambda: _build_indexers(train_df, categorical, "frequencyDesc"),
        )
        # Rare levels share the last slot. Unseen levels are out of range and encode as all zeros.
        slot_exprs, max_slots = {}, {}
        for name, counts in level_counts.items():
            index, slot_column = quote_identifier(f"{name}_index"), f"{name}_slot"
            slot_exprs[slot_column] = (
                f"IF({index} < {counts.n_levels}, least({index}, {counts.n_frequent}), {index})"
            )
            max_slots[slot_column] = literal(
                min(counts.n_frequent, counts.n_levels - 1)
            )
        one_hot_columns = [f"{slot_column}s" for slot_column in slot_exprs]
        encoder = OneHotEncoder(
            inputCols=list(slot_exprs),
            outputCols=one_hot_columns,
            handleInvalid="keep",
            dropLast=True,
        )
        return [
            *indexers,
            _add_columns_transformer(alias_expressions(scaled_exprs | slot_exprs)),
            *(
                [
                    encoder.fit(
                        train_df.sparkSession.sql(
                            f"SELECT {', '.join(alias_expressions(max_slots))}"
                        )
                    )
                ]
                if slot_exprs
                else []
            ),
            VectorAssembler(
                inputCols=[*scaled_exprs, *one_hot_columns], outputCol="_inputs"
            ),
            LogisticRegression(
                regParam=1 / (self.C * n_rows),
                standardization=False,
                maxIter=self.max_iter,
            ),
        ]


Estimator = BoostedTrees | LogisticBaseline


def _inputs(
    encoders: Sequence[Transformer], columns: Sequence[str], suffix: str
) -> list[inference.ModelInput]:
    """Return a model input per column, mapping each ``<feature>_<suffix>`` back to its source string column."""
    categorical_inputs = {
        f"{feature}_{suffix}": inference.ModelInput(feature, levels)
        for stage in encoders
        if isinstance(stage, StringIndexerModel)
        for feature, levels in zip(stage.getInputCols(), stage.labelsArray, strict=True)
    }
    return [
        categorical_inputs.get(name, inference.ModelInput(name)) for name in columns
    ]


def _get_column_widths(
    encoders: Sequence[Transformer], columns: Sequence[str]
) -> list[int]:
    """Return the vector size of each column, or 1 for a scalar column."""
    sizes = {
        name: size
        for stage in encoders
        if isinstance(stage, OneHotEncoderModel)
        for name, size in zip(stage.getOutputCols(), stage.categorySizes, strict=True)
    }
    return [sizes.get(name, 1) for name in columns]


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline of preprocessing stages and a classifier."""

    pipeline: PipelineModel
    features: tuple[Feature, ...]

    @cached_property
    def _scorer(self) -> tuple[PipelineModel, Column]:
        """The pipeline to apply when scoring, and the probability expression over its output columns."""
        *encoders, assembler, classifier = self.pipeline.stages
        columns = assembler.getInputCols()
        encoding_pipeline = PipelineModel(encoders)
        if (
            isinstance(classifier, GBTClassificationModel)
            and classifier.getMaxDepth() <= inference.MAX_DEPTH
        ):
            return encoding_pipeline, inference.tree_probability(
                classifier, _inputs(encoders, columns, "index")
            )
        if (
            isinstance(classifier, LogisticRegressionModel)
            and classifier.numFeatures <= inference.MAX_WEIGHTS
        ):
            inputs = _inputs(encoders, columns, "slots")
            return encoding_pipeline, inference.linear_probability(
                classifier, inputs, _get_column_widths(encoders, columns)
            )
        return self.pipeline, vector_to_array("_probabilities")[1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of the positive class; it is null for rows with a missing feature value."""
        # Spark ML rejects nulls, so fill them with placeholders and pass the original columns through unchanged.
        fill_exprs = {
            f.name: f"coalesce({f.value()}, {literal(0.0 if f.is_numeric else '')})"
            for f in self.features
        }
        input_df = add_missing_features(df, self.features)
        passthrough_columns = [f"_kept{i}" for i in range(len(input_df.columns))]
        filled = input_df.selectExpr(
            "*", is_complete(self.features), *fill_exprs.values()
        ).toDF(*passthrough_columns, "_complete", *fill_exprs)
        pipeline, probability = self._scorer
        scored = pipeline.transform(filled).select(
            *passthrough_columns, F.when(F.col("_complete"), probability)
        )
        return scored.toDF(*input_df.columns, "probability")

    def fingerprint(self, probe_df: DataFrame, key_columns: Sequence[str]) -> str:
        """Return a SHA-256 hash of the model's input column names and its scores on the first ``PROBE_ROWS`` rows by key."""
        scored = self.score(
            probe_df.orderBy(*quote_identifiers(key_columns)).limit(PROBE_ROWS)
        ).select(*quote_identifiers(key_columns), "probability")
        scores = [f"{row.probability:.9f}" for row in sorted(scored.collect())]
        return hashlib.sha256(
            "|".join([*scores, *self.pipeline.stages[-2].getInputCols()]).encode()
        ).hexdigest()

    def save(self, path: str) -> None:
        """Save the pipeline to a path that does not exist yet. An existing model is never overwritten."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str, features: Sequence[Feature]) -> FittedModel:
        return cls(PipelineModel.load(path), tuple(features))


def _should_use_packed_boosting(
    spark: SparkSession, estimator: Estimator, n_rows: int
) -> bool:
    is_large = n_rows >= int(
        spark.conf.get(PACKED_ROWS_SETTING, str(DEFAULT_PACKED_ROWS))
    )
    is_boosted = isinstance(estimator, BoostedTrees)
    return (
        is_large
        and is_boosted
        and boosting.supports_params(estimator.max_bins, estimator.max_depth)
    )


def train_partitions(spark: SparkSession, estimator: Estimator, n_rows: int) -> int:
    """Return the number of partitions to use for training.

    Spark ML's binning depends on the partitioning, so the count must be independent of the cluster. Packed boosting
    produces the same trees under any partitioning, so its count is sized to use all cores in each wave of tasks.
    """
    if _should_use_packed_boosting(spark, estimator, n_rows):
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = math.ceil(n_rows / (n_cores * _MAX_PACKED_ROWS_PER_TASK))
        return min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), n_waves * n_cores)
    min_partitions = min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), _TASKS_BEFORE_GROWING)
    return max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def fit(
    estimator: Estimator,
    train_df: DataFrame,
    contract: Contract,
    key_columns: Sequence[str],
    derived: Sequence[DerivedFeature] = (),
    seed: int = 0,
) -> FittedModel:
    """Fit a model on rows that satisfy the contract. The same rows and seed give the same model on any cluster.

    ``train_df`` is scanned several times, so it should be a table or a simple filter on one.
    """
    label_expr = f"double({contract.target.label()}) AS _label"
    labelled = train_df.selectExpr(
        *quote_identifiers([*key_columns, *contract.names]), label_expr
    )
    n_rows = labelled.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    derived_stage = _add_columns_transformer(
        [derived_feature.column() for derived_feature in derived]
    )
    features = [
        *contract.features,
        *(derived_feature.feature for derived_feature in derived),
    ]
    *preprocessing, classifier = estimator.stages(
        derived_stage.transform(labelled), features, n_rows, seed
    )
    classifier.setParams(featuresCol="_inputs", labelCol="_label", predictionCol="")
    classifier.setProbabilityCol("_probabilities").setRawPredictionCol("")
    encoded = PipelineModel([derived_stage, *preprocessing]).transform(labelled)
    n_partitions = train_partitions(train_df.sparkSession, estimator, n_rows)
    if _should_use_packed_boosting(train_df.sparkSession, estimator, n_rows):
        model = boosting.fit_gbt(
            classifier, encoded, preprocessing[-1].getInputCols(), n_rows, n_partitions
        )
        return FittedModel(
            PipelineModel([derived_stage, *preprocessing, model]), contract.features
        )
    partitioned = encoded.repartition(
        n_partitions, *quote_identifiers(key_columns)
    ).sortWithinPartitions(*quote_identifiers(key_columns))
    # The checkpoint avoids recomputing the encoding in each of the many small training jobs, and survives executor loss.
    with checkpointed(partitioned.select("_inputs", "_label")) as checkpointed_df:
        model = classifier.fit(checkpointed_df)
    if isinstance(model, HasTrainingSummary):
        # The summary references the deleted checkpoint and the session, and would be serialized with every scoring task.
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return FittedModel(
        PipelineModel([derived_stage, *preprocessing, model]), contract.features
    )
