"""Train, validation and test splits, with overlap metrics and content digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmon.contract import Contract
from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import (
    array,
    quote_identifier,
    quote_identifiers,
    literal,
    struct,
)
from sparkmon.operators.grouping import extend, summarize
from sparkmon.operators.sampling import flag_exact_sample, fraction_quota

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
VALIDATION_FRACTION = 0.2


def assign_splits(
    frame: DataFrame,
    key: Sequence[str],
    held_out: str,
    seed: int,
    fraction: float = VALIDATION_FRACTION,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``: 'test' where ``held_out`` is true, otherwise 'validation' or 'train' at random.

    Validation gets exactly ``fraction`` of each stratum's non-test rows, rounded to the nearest integer.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation fraction must lie strictly between 0 and 1, not {fraction}"
        )
    draws = RandomStream(", ".join(quote_identifiers(key)), seed, "split")
    quota = fraction_quota(fraction, nearest=True)
    flagged_df = flag_exact_sample(
        frame, "split", quota, draws, stratify, among=f"({held_out}) IS NOT TRUE"
    )
    return extend(
        flagged_df,
        split=f"CASE WHEN {held_out} THEN '{TEST}' WHEN split THEN '{VALIDATION}' ELSE '{TRAIN}' END",
    )


def content_digest(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that computes an order-independent SHA-256 digest of the multiset of rows.

    Two independent row hashes are summed rather than XORed, so duplicate rows change the digest.
    Spark's hash skips nulls, so each value is hashed together with a null indicator.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in quote_identifiers(columns)
    )
    hash_sums = ", ".join(
        f"string(sum(CAST(xxhash64({salt}, {hash_inputs}) AS decimal(28))))"
        for salt in (1, 2)
    )
    return f"sha2(concat_ws(':', string(count(1)), {hash_sums}), 256)"


def manifest(splits: DataFrame, contract: Contract) -> DataFrame:
    """Return one row with a content-based ``split_id`` and each split's size and positive rate."""
    split_stats_df = summarize(
        splits,
        ["split"],
        n_rows="count(1)",
        positive_rate=f"avg(int({contract.target.is_positive()}))",
        digest=content_digest(contract.columns),
    )

    def pivot_by_split(column: str, default: str) -> str:
        return struct(
            {
                name: f"coalesce(max(IF(split = '{name}', {column}, NULL)), {default})"
                for name in SPLITS
            }
        )

    return summarize(
        split_stats_df,
        [],
        split_id=f"left(sha2(to_json({pivot_by_split('digest', 'NULL')}), 256), 16)",
        sizes=pivot_by_split("n_rows", "0"),
        positive_rates=pivot_by_split("positive_rate", "NULL"),
    )


def overlap(
    frame: DataFrame,
    contract: Contract,
    split_col: str,
    base_split: str,
    other_splits: Sequence[str],
) -> DataFrame:
    """Compute the exact overlap between ``base_split`` and each of ``other_splits``, as identified by ``split_col``.

    A vector is a row's feature values; a full row also includes the target. ``shared_vector_rate`` is the
    number of distinct shared vectors divided by the other split's row count. ``seen_row_rate`` is the
    fraction of the other split's rows whose vector appears in the base split.
    """
    target = contract.target
    # Track each split's classes per vector in a two-bit mask, so one shuffle computes both vector and
    # full-row overlap. A row with an unknown label also goes to a second group, keyed by vector and label.
    unknown_label_key = f"explode(IF({target.is_known()}, array(NULL), array(NULL, struct({quote_identifier(target.name)})))) AS _odd"
    label_bit = f"IF(_odd IS NULL, coalesce({target.label()} + 1, 0), 1)"
    split_aggs = {}
    for i, name in enumerate([base_split, *other_splits]):
        in_split = f"{quote_identifier(split_col)} = {literal(name)}"
        split_aggs[f"_rows{i}"] = f"count_if({in_split} AND _odd IS NULL)"
        split_aggs[f"_labels{i}"] = f"bit_or(IF({in_split}, {label_bit}, 0))"
    vectors_df = summarize(
        frame.selectExpr("*", unknown_label_key),
        [*contract.names, "_odd"],
        **split_aggs,
    )

    def metrics_struct(i: int, name: str) -> str:
        n_rows = f"sum(_rows{i})"
        n_shared = f"count_if(_rows0 > 0 AND _rows{i} > 0)"
        metrics = {
            "base_rows": "sum(_rows0)",
            "other_rows": n_rows,
            "shared_vectors": n_shared,
            "shared_full_rows": f"sum(bit_count(_labels0 & _labels{i}))",
            "shared_vector_rate": f"try_divide({n_shared}, {n_rows})",
            "seen_row_rate": f"try_divide(sum(IF(_rows0 > 0, _rows{i}, 0)), {n_rows})",
        }
        return struct(
            {"other": literal(name)}
            | {key: f"coalesce({value}, 0)" for key, value in metrics.items()}
        )

    metrics_array = array(
        metrics_struct(i, name) for i, name in enumerate(other_splits, 1)
    )
    return summarize(vectors_df, [], measures=metrics_array).selectExpr(
        "inline(measures)"
    )


def record_overlap(splits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting the records in multiple splits and the records in train or validation."""
    membership_df = summarize(
        splits, key, **{name: f"max(int(split = '{name}'))" for name in SPLITS}
    )
    return summarize(
        membership_df,
        [],
        record_overlap=f"count_if({' + '.join(SPLITS)} > 1)",
        records_covered=f"count_if({TRAIN} + {VALIDATION} > 0)",
    )
