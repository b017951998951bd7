"""Incremental, reversible line-level deduplication across documents.

A line's key is the line stripped of leading and trailing ASCII whitespace, with A-Z lowercased. Tables
store its 128-bit BLAKE2 digest. A :class:`LineIndex` consists of three tables:

- ``references`` holds the exact reference count for each key and document;
- ``repeated`` lists the keys that meet the document threshold, each with the owner that keeps its lines;
- ``filters`` stores the repeated keys in one cuckoo filter per shard.

Inserting or deleting documents recounts only the affected keys, which are added to or removed from the
filters as they cross the threshold. The filters rule out most lines during the scan, so only candidates
are shuffled. The exact tables are used to verify candidates and to rebuild any filter that overflows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmon.functions.sql import quote_identifier, let
from sparkmon.llm.cuckoo import CuckooFilter
from sparkmon.llm.rows import (
    column,
    digest,
    skew_aware_lookup,
    pack_rows,
    join_and_pack,
    unpack_rows,
    utf8,
)
from sparkmon.llm.tasks import cache_per_worker, iter_slices
from sparkmon.operators.grouping import broadcast_if_small, extend, summarize
from sparkmon.session import materialize, materialize_with_count

# The two halves of a key's digest: "high" selects the shard and "low" the position in its filter.
_KEY_COLUMNS = ["high", "low"]
_FILTER_SCHEMA = "shard long, buckets binary"
_TABLES = ("references", "repeated", "filters")


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    A key is repeated if it has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents. The shard count doubles whenever shards average more than ``shard_keys`` keys. A scan
    broadcasts as many filters as fit in ``broadcast_bytes``; all lines in the other shards are candidates.
    """

    min_chars: int = 40
    min_docs: int = 5
    shard_keys: int = 200_000
    broadcast_bytes: int = 64 << 20
    id_column: str = "doc_id"
    text: str = "text"


class _ShardedFilter:
    """Cuckoo filters for the first ``n_broadcast`` shards. Among those, a shard without a filter has no keys."""

    def __init__(self, filters: dict[int, bytes], n_broadcast: int, n_shards: int):
        self._filters = {shard: CuckooFilter(data) for shard, data in filters.items()}
        self._n_sent = n_broadcast
        self._n_shards = n_shards

    def suspects(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        shards = high % self._n_shards
        is_candidate = shards >= self._n_sent
        for shard, cuckoo_filter in self._filters.items():
            in_shard = shards == shard
            is_candidate[in_shard] = cuckoo_filter.contains(low[in_shard])
        return is_candidate


def _explode_long_lines(
    docs: DataFrame,
    min_chars: int,
    get_filter: Callable[[], _ShardedFilter] | None = None,
) -> DataFrame:
    """Explode binary ``text`` into one row per ``line`` of at least ``min_chars``, with its key digest."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in iter_slices(batch)):
            positions, digests = [], []
            for row, text in enumerate(part["text"].to_pylist()):
                for line, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                    if (
                        len(key) >= 4 * min_chars
                        or len(key.decode(errors="replace")) >= min_chars
                    ):
                        positions += row, line
                        digests.append(blake2b(key, digest_size=16).digest())
            rows, lines = np.array(positions, np.int32).reshape(-1, 2).T
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            metadata = part.drop_columns("text").take(rows)
            result = pa.record_batch(
                [*metadata.columns, lines, high, low],
                names=[*metadata.column_names, "line", *_KEY_COLUMNS],
            )
            yield (
                result.filter(get_filter().suspects(high, low))
                if get_filter
                else result
            )

    schema = extend(
        docs.drop("text"), line="int(NULL)", high="bigint(NULL)", low="bigint(NULL)"
    ).schema
    return docs.mapInArrow(hash_lines, schema)


def _extract_references(docs: DataFrame, settings: LineSettings) -> DataFrame:
    texts = docs.select(column(settings.id_column), utf8(settings.text)).toDF(
        "id", "text"
    )
    return _explode_long_lines(texts, settings.min_chars).selectExpr(
        *_KEY_COLUMNS, "id", "1L AS n"
    )


def _sum_reference_counts(references: DataFrame) -> DataFrame:
    return summarize(references, [*_KEY_COLUMNS, "id"], n="sum(n)").filter("n > 0")


def _find_repeated_keys(references: DataFrame, min_docs: int) -> DataFrame:
    return summarize(
        _sum_reference_counts(references),
        _KEY_COLUMNS,
        n_docs="count(*)",
        owner="max(id)",
    ).filter(f"n_docs >= {min_docs}")


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    low = keys["low"].to_numpy()
    is_current = keys["current"].to_numpy()
    old_keys = low[~is_current]
    new_keys = np.sort(low[is_current])
    cuckoo_filter = CuckooFilter(stored["buckets"][0].as_py()) if len(stored) else None
    if cuckoo_filter:
        cuckoo_filter.delete(np.setdiff1d(old_keys, new_keys))
    if not cuckoo_filter or not cuckoo_filter.insert(np.setdiff1d(new_keys, old_keys)):
        cuckoo_filter = CuckooFilter.holding(new_keys)
    return pa.table({"shard": [shard[0].as_py()], "buckets": [bytes(cuckoo_filter)]})


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. Each update returns a new index; the old one stays usable.

    Rows with the same id form one document, as do all rows with a null id. Null ids sort first.
    """

    settings: LineSettings
    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    n_repeated: int = 0
    n_shards: int = 16

    @classmethod
    def of(cls, docs: DataFrame, settings: LineSettings = LineSettings()) -> LineIndex:
        """Build an index from an initial set of documents, which may be empty."""
        references = materialize(_extract_references(docs, settings))
        repeated = _find_repeated_keys(references, settings.min_docs)
        empty_filters = docs.sparkSession.createDataFrame([], _FILTER_SCHEMA).limit(0)
        return cls(
            settings, references, repeated.limit(0), empty_filters
        )._with_repeated(repeated)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. A document inserted twice counts once, but stays indexed until deleted twice."""
        added = materialize(_extract_references(docs, self.settings))
        return self._changed(added, self._keys_of(added))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents, which must have the text they were inserted with. Unknown documents are ignored."""
        to_delete = materialize(
            _sum_reference_counts(_extract_references(docs, self.settings))
        )
        affected_keys = self._keys_of(to_delete)
        existing = extend(
            self.references.join(affected_keys, _KEY_COLUMNS, "left_semi"), held="TRUE"
        )
        combined = existing.unionByName(extend(to_delete, held="FALSE"))
        deltas = summarize(
            combined,
            [*_KEY_COLUMNS, "id"],
            n="-least(sum(IF(held, n, 0)), sum(IF(held, 0, n)))",
        )
        return self._changed(materialize(deltas.filter("n < 0")), affected_keys)

    @staticmethod
    def _keys_of(references: DataFrame) -> DataFrame:
        return broadcast_if_small(
            *materialize_with_count(references.select(*_KEY_COLUMNS).distinct())
        )

    def _changed(self, deltas: DataFrame, affected_keys: DataFrame) -> LineIndex:
        affected = self.references.join(
            affected_keys, _KEY_COLUMNS, "left_semi"
        ).unionByName(deltas)
        unaffected = self.repeated.join(affected_keys, _KEY_COLUMNS, "left_anti")
        updated = replace(self, references=self.references.unionByName(deltas))
        return updated._with_repeated(
            unaffected.unionByName(
                _find_repeated_keys(affected, self.settings.min_docs)
            )
        )

    def _with_repeated(self, repeated: DataFrame) -> LineIndex:
        """Return an index with the given repeated keys materialized and the filters updated to match."""
        (repeated, n_repeated), n_shards, filters = (
            materialize_with_count(repeated),
            self.n_shards,
            self.filters,
        )
        while n_repeated > n_shards * self.settings.shard_keys:
            n_shards, filters = 2 * n_shards, filters.limit(0)
        keys = extend(self.repeated, current="FALSE").unionByName(
            extend(repeated, current="TRUE")
        )
        keys_by_shard = keys.selectExpr(
            f"pmod(high, {n_shards}) AS shard", "low", "current"
        ).groupBy("shard")
        filters = materialize(
            keys_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
                _update_filter, _FILTER_SCHEMA
            )
        )
        return replace(
            self,
            repeated=repeated,
            filters=filters,
            n_repeated=n_repeated,
            n_shards=n_shards,
        )

    def _screen(self) -> Callable[[], _ShardedFilter]:
        (max_filter_bytes,) = self.filters.selectExpr(
            "coalesce(max(length(buckets)), 1)"
        ).first()
        n_broadcast = self.settings.broadcast_bytes // max_filter_bytes
        filters = dict(self.filters.filter(f"shard < {n_broadcast}").collect())
        return cache_per_worker(
            self.filters.sparkSession,
            partial(_ShardedFilter, filters, n_broadcast, self.n_shards),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from every document except its owner, the one with the largest id.

        The remaining lines are joined with newlines. Adds ``n_lines``, the original line count, and
        ``dropped_lines``, the number and text of each removed line, for use by :func:`restore_lines`.
        Texts are never truncated; a null or empty text counts as one empty line and is left unchanged.
        Duplicate rows get the same result. Existing columns with the added names are overwritten and all
        others are preserved. Empty input gives empty output.
        """
        doc_id = column(self.settings.id_column)
        text = self.settings.text
        doc_key = digest(doc_id.isNull(), doc_id, column(text))
        texts = docs.select(doc_key, doc_id, utf8(text)).toDF("doc", "id", "text")
        candidates = _explode_long_lines(texts, self.settings.min_chars, self._screen())
        joined = skew_aware_lookup(
            candidates, self.repeated, _KEY_COLUMNS, "n_docs", self.n_repeated
        )
        duplicates = joined.filter("n_docs IS NOT NULL AND NOT id <=> owner")
        per_doc = summarize(duplicates, ["doc"], doomed="sort_array(collect_set(line))")
        rows = join_and_pack(docs, per_doc, doc=doc_key).withColumn(
            "text", F.col("row")[text]
        )

        retained_lines = "transform(array_except(sequence(0, size(lines) - 1), doomed), i -> lines[i])"
        result_expr = rf"""struct(
            IF(doomed IS NULL, text, array_join({retained_lines}, '\n')) AS text,
            bigint(size(lines)) AS n_lines,
            transform(coalesce(doomed, array()), i -> struct(i AS line, lines[i] AS text)) AS dropped_lines)"""
        cleaned = extend(
            rows, outcome=let("lines", r"split(coalesce(text, ''), '\n')", result_expr)
        )
        return _unpack_with_text(
            cleaned.select("row", "outcome.*"), text, "n_lines", "dropped_lines"
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting insertions and deletions into net counts."""
        for name, table in zip(
            _TABLES,
            (_sum_reference_counts(self.references), self.repeated, self.filters),
            strict=True,
        ):
            table.write.parquet(f"{path}/{name}")
        summary = [(self.n_repeated, self.n_shards, astuple(self.settings))]
        column_names = ["n_repeated", "n_shards", "settings"]
        self.filters.sparkSession.createDataFrame(summary, column_names).write.parquet(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by :meth:`save`."""
        n_repeated, n_shards, settings = spark.read.parquet(f"{path}/summary").first()
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        return cls(LineSettings(*settings), *tables, n_repeated, n_shards)


def _unpack_with_text(
    rows: DataFrame, text_column: str, *result_columns: str
) -> DataFrame:
    return unpack_rows(
        rows.withColumn(
            "row", F.col("row").withField(quote_identifier(text_column), F.col("text"))
        ),
        *result_columns,
    )


def restore_lines(cleaned: DataFrame, text: str = "text") -> DataFrame:
    """Undo :meth:`LineIndex.deduplicate` so documents can be deleted or deduplicated against a newer index."""
    rows = pack_rows(cleaned, text=text, n_lines="n_lines", dropped="dropped_lines")
    positions = "array_except(sequence(0, int(n_lines) - 1), dropped.line)"
    retained_lines = let(
        "lines",
        r"split(text, '\n')",
        f"transform({positions}, (place, i) -> (place AS line, lines[i] AS text))",
    )
    restored_text = rf"IF(size(dropped) = 0, text, array_join(sort_array(concat({retained_lines}, dropped)).text, '\n'))"
    return _unpack_with_text(extend(rows, text=restored_text), text).drop(
        "n_lines", "dropped_lines"
    )
