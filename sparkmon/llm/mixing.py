"""Mixes sources to target weights, using pivotal sampling to round each document's copy count.

A source's target gives all of its documents the same fractional copy count. Pivotal sampling (Deville
and Tillé, 1998) makes random, unbiased transfers between the fractional parts of two documents until one
has an integer count. Transfers are weighted by size, so the source's total is preserved. Each block of
documents leaves one residual, and the residuals are reduced the same way in a tree with bounded fan-in.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import literal
from sparkmon.llm.rows import (
    column,
    join_source_rows_skewed,
    materialize_keyed_rows,
    skew_aware_lookup,
    row_digest,
    unpack_rows,
)
from sparkmon.llm.tasks import map_groups
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.ordered import (
    Ordering,
    add_row_index,
    add_window_aggregates,
    sum_before,
)
from sparkmon.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_FRACTIONAL_FILTER = "mass > 0 AND mass < size"


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(column(text), F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sorted sources, nulls last."""
    sources, n_sources = materialize_with_count(
        docs.select(column(source).alias("source")).distinct()
    )
    weight_expr = f"{literal([float(weight) for weight in pattern])}[int(place % {len(pattern)})] AS weight"
    return add_row_index(
        sources, [], "source IS NULL", "source", n_rows=n_sources
    ).selectExpr("source", weight_expr)


def _with_targets(
    sources: DataFrame, n_sources: int, budget: float, total_cap: float
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over a source's ``cap`` (water-filling).

    Sources saturate in order of ``cap / weight``. Treating each source as the first unsaturated one gives
    a candidate level, the remaining budget per unit of weight. The true level is the maximum of these.
    """
    weighted = sources.filter("weight > 0")
    cap_ratio_desc = Ordering.of(weighted, [], "-cap / weight", n_rows=n_sources)
    prefix_sums = add_window_aggregates(
        weighted,
        [],
        cap_ratio_desc,
        caps=sum_before("cap"),
        weights=sum_before("weight"),
    )
    (level,) = prefix_sums.selectExpr(
        f"max(({literal(budget - total_cap)} + caps + cap) / (weights + weight))"
    ).first()
    allocation = (
        "cap"
        if budget >= total_cap
        else f"least(cap, weight * {literal(max(level, 0.0))})"
    )
    return extend(sources, target=f"IF(weight > 0, {allocation}, 0)")


def _pivotal_sample_blocks(rows: pa.RecordBatch, blocks: list[slice]) -> pa.RecordBatch:
    """Redistribute ``mass`` within each block until at most one row has a mass other than 0 or its ``size``."""
    size, mass, draw = (rows[name].to_pylist() for name in ("size", "mass", "draw"))
    for block in blocks:
        pivot = block.start
        for i in range(block.start + 1, block.stop):
            pair_mass = mass[pivot] + mass[i]
            upper = min(pair_mass, size[pivot])
            lower = pair_mass - min(pair_mass, size[i])
            # This selection probability preserves the expected mass of both rows.
            receiver, donor = (
                (pivot, i)
                if draw[i] * (upper - lower) < mass[pivot] - lower
                else (i, pivot)
            )
            if 0 < mass[pivot] < size[pivot]:
                mass[receiver] = min(pair_mass, size[receiver])
                mass[donor] = pair_mass - mass[receiver]
            if not 0 < mass[pivot] < size[pivot]:
                pivot = i
    return rows.set_column(
        rows.column_names.index("mass"), "mass", pa.array(mass, pa.float64())
    )


def _round_fractional_copies(
    rows: DataFrame, max_docs: int, fan_in: int, rng: RandomStream
) -> DataFrame:
    """Round all but one fractional count per source, largest documents first to keep the residual small."""
    rounded = []
    while max_docs > 1:
        rounded.append(rows.filter(f"NOT ({_FRACTIONAL_FILTER})"))
        fractional = extend(
            rows.filter(_FRACTIONAL_FILTER),
            draw=rng.fork(f"level {len(rounded)}").uniform(),
        )
        schema = fractional.schema.toNullable()
        sampled = map_groups(
            fractional,
            ["stratum", "block"],
            _pivotal_sample_blocks,
            schema,
            order=[F.desc("size"), "key"],
        )
        rows = materialize(extend(sampled, block=f"block DIV {fan_in}").drop("draw"))
        max_docs = -(-max_docs // fan_in)
    return union_by_name(*rounded, rows)


def plan_mix(
    metadata: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    *,
    source: str = "source",
    size: str = "size",
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Add each row's ``source_size``, its source's ``target`` size and its number of ``copies`` in the mix.

    The budget, ``total_share`` times the total size, is allocated by ``weights``, a table of ``source``
    and ``weight``. Each target is capped at ``max_copies`` times the source size, and each row at
    ``max_copies`` copies. The final residual is rounded to the nearest integer, so a source misses its
    target by at most half a document. The result depends on the rows and the seed, not on row order or
    partitioning.

    Null is treated as a regular source. A source without a positive, finite weight gets no copies, and one
    with several weights uses the largest. A null or negative size counts as 0, and such rows are rounded
    independently. Duplicate rows are separate documents. Existing columns with the added names are
    overwritten and all others are preserved. Empty input gives empty output.
    """
    if total_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("total_share must be at least 0, max_copies 1 and fan_in 2")
    sizes = F.greatest(column(size).cast("long"), F.lit(0))
    rows, _ = materialize_keyed_rows(
        metadata, source=F.struct(column(source).alias("source")), size=sizes
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").selectExpr(
        "struct(source) AS source", "weight"
    )
    sources = summarize(rows, ["source"], n_docs="count(*)", source_size="sum(size)")
    sources = sources.join(
        summarize(valid_weights, ["source"], weight="double(max(weight))"),
        "source",
        "left",
    )
    sources, metrics = materialize_with_metrics(
        extend(sources, cap=f"double(source_size) * {max_copies}"),
        n_sources="count(*)",
        most_docs="coalesce(max(n_docs), 0)",
        all_sizes="coalesce(sum(source_size), 0)",
        all_caps="coalesce(sum(IF(weight > 0, cap, 0)), 0)",
    )
    targets = _with_targets(
        sources,
        metrics["n_sources"],
        total_share * metrics["all_sizes"],
        metrics["all_caps"],
    )
    rate = f"coalesce(try_divide(target, source_size), IF(weight > 0, {literal(min(total_share, max_copies))}, 0))"
    rows = skew_aware_lookup(
        rows,
        extend(targets, rate=rate).drop("weight", "cap"),
        ["source"],
        "n_docs",
        metrics["n_sources"],
    )

    rng = RandomStream("key", seed, "mix")
    block = f"pmod({rng.fork('block').bits()}, ceil(n_docs / {fan_in}))"
    rows = extend(
        rows, mass="size * (rate % 1)", stratum="xxhash64(source)", block=block
    ).drop("source", "n_docs")
    round_up = f"IF(size > 0, 2 * mass >= size, {rng.uniform()} < rate % 1)"
    plan = extend(
        _round_fractional_copies(rows, metrics["most_docs"], fan_in, rng),
        copies=f"int(rate) + int({round_up})",
    )
    return unpack_rows(plan, "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    *,
    source: str = "source",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, unchanged, by its copy count from :func:`plan_mix`, using word counts as sizes."""
    metadata = docs.select(row_digest(docs), column(source), word_count(text)).toDF(
        "digest", "source", "size"
    )
    plan = plan_mix(metadata, weights, total_share, max_copies, seed=seed).filter(
        "copies > 0"
    )
    return unpack_rows(
        join_source_rows_skewed(docs, plan).selectExpr(
            "row", "explode(sequence(1, copies))"
        )
    )
