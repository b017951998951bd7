"""Prometheus-style cumulative histograms: each bucket counts values less than or equal to ``le``."""

from __future__ import annotations

from collections.abc import Sequence

from sparkmon.functions.sql import array, literal, struct

# Bucket upper bounds for request latency (in seconds) and predicted probabilities.
LATENCY_EDGES = (0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)
SCORE_EDGES = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def histogram(value: str, edges: Sequence[float], **labels: str) -> str:
    """Build an aggregate that returns one bucket struct per edge, plus a final unbounded bucket.

    It keeps a fixed number of counters per group, so it suits batch and streaming aggregations.
    """
    count_exprs = [
        *(f"count(IF({value} <= {literal(float(edge))}, 1, NULL))" for edge in edges),
        f"count({value})",
    ]
    bucket_fields = {
        "bucket": "i + 1",
        "le": f"get(CAST({literal([float(edge) for edge in edges])} AS array<double>), i)",
        "cumulative_count": "reached",
        "total_count": f"count({value})",
        "total_sum": f"sum({value})",
    }
    return f"transform({array(count_exprs)}, (reached, i) -> {struct(labels | bucket_fields)})"
