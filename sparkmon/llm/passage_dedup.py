"""Substring deduplication: removes long passages from every document but the first that holds them.

Paragraphs, the lines of a text, are MinHashed in bands tuned for high recall. Those that collide are
verified by their exact Jaccard similarity, and each connected component stays in one document.

A passage that was pasted into the middle of a paragraph, or across several, matches none of them. So
every run of ``min_words`` words also counts as a paragraph, with one band of one hash: the smallest of
its long shingles. Equal runs agree in it, and a collision is its own proof for that shingle, which is
what is removed. Words are separated by ASCII white space and compared with A to Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sparkmon.functions.sql import let, literal
from sparkmon.llm.components import find_local_roots, with_roots
from sparkmon.llm.minhash import Banding, jaccard, shingle_hashes, sliding_minima
from sparkmon.llm.rows import (
    column,
    skew_aware_lookup,
    join_and_pack,
    unpack_rows,
    utf8,
)
from sparkmon.llm.tasks import map_groups, iter_slices, values
from sparkmon.llm.tiles import find_similar_pairs, replicate_to_tiles
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.session import materialize, materialize_with_metrics

# A document is known by its id and a hash of its text, and documents are ordered by these.
_DOC_KEY_COLUMNS = ["id", "doc"]
_NULL_ID = 2**63 - 1
_WORDS_PER_TILE_ROW = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PassageSettings:
    """Paragraphs of ``min_words`` words or more match if their shingles are ``threshold`` alike.

    A pair on the threshold is found with probability ``recall``. A verbatim run of ``min_words`` words is
    always found; up to ``min_words - run_shingle_words`` words at each of its ends may stay.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    run_shingle_words: int = 40
    tile_rows: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if not all(
            0 < width <= self.min_words
            for width in (self.shingle_words, self.run_shingle_words)
        ):
            raise ValueError("shingles must have between one and min_words words")


def _doc_key_exprs(id_column: str, text: str) -> dict[str, Column]:
    return {
        "id": F.coalesce(column(id_column).cast("long"), F.lit(_NULL_ID)),
        "doc": F.xxhash64(utf8(text)),
    }


def _extract_paragraphs(
    texts: DataFrame,
    min_words: int,
    detail: str,
    describe: Callable[[list[bytes]], object],
) -> DataFrame:
    """Each long paragraph's words ``start`` to ``end``, their hash ``node``, and a ``detail`` made of them."""
    kind = DataType.fromDDL(
        f"array<struct<start: int, end: int, node: long, {detail}>>"
    )
    arrow_kind = to_arrow_type(kind)

    def split(text: bytes) -> Iterator[tuple]:
        end = 0
        for words in map(bytes.split, text.lower().split(b"\n")):
            end += len(words)
            if len(words) >= min_words:
                yield end - len(words), end, xxhash.xxh3_64_intdigest(
                    b" ".join(words)
                ) - 2**63, describe(words)

    @F.arrow_udf(kind)
    def paragraphs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.array([list(split(text)) for text in part.to_pylist()], arrow_kind)
            for part in iter_slices(texts)
        )

    return texts.select(*_DOC_KEY_COLUMNS, F.inline(paragraphs("text")))


def _distinct_paragraphs(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """One row per wording: its ``bands``, its number of ``copies``, and its ``first`` and ``last`` place."""
    banding = Banding(settings.threshold, settings.recall, settings.max_hashes)

    def bands(words: list[bytes]) -> np.ndarray:
        return banding.keys(shingle_hashes(words, settings.shingle_words))

    return summarize(
        _extract_paragraphs(texts, settings.min_words, "bands: array<long>", bands),
        ["node"],
        bands="any_value(bands)",
        copies="count(*)",
        first="min(struct(id, doc, start, end))",
        last="max(struct(id, doc))",
    )


def _find_lsh_collisions(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """The wordings of each ``bucket`` that has several. Bands that hold the same ones are one bucket."""
    visits = nodes.selectExpr("node", "explode(bands) AS band")
    shared = summarize(visits, ["band"], n_members="count(*)").where("n_members > 1")
    colliding = skew_aware_lookup(visits, shared, ["band"], "n_members").where(
        "n_members IS NOT NULL"
    )
    load = f"ceil((first.end - first.start) / {_WORDS_PER_TILE_ROW}) AS load"
    members = materialize(
        colliding.drop("n_members").join(
            nodes.selectExpr("node", "copies", load), "node"
        )
    )
    buckets = summarize(
        members,
        ["band"],
        bucket="bit_xor(node)",
        n_members="count(*)",
        n_parts=f"ceil(sum(load) / {tile_rows})",
        leader="max(struct(copies, node)).node",
    )
    return (
        skew_aware_lookup(members, buckets, ["band"], "n_members")
        .drop("band", "n_members")
        .distinct()
    )


def _jaccard_similarity(
    texts: list[bytes], settings: PassageSettings, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return jaccard(
        [
            np.unique(shingle_hashes(text.split(), settings.shingle_words))
            for text in texts
        ],
        left,
        right,
    )


def _meets_jaccard_threshold(
    texts: list[bytes], settings: PassageSettings, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return _jaccard_similarity(texts, settings, left, right) >= settings.threshold


def _link_tiles(
    settings: PassageSettings, rows: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    node, part, other = (rows[name].to_numpy() for name in ("node", "part", "other"))
    links = [np.empty((2, 0), np.int64)]
    for tile in tiles:
        pairs = find_similar_pairs(
            part[tile],
            other[tile],
            partial(_meets_jaccard_threshold, rows["text"][tile].to_pylist(), settings),
        )
        links.append(node[tile][np.stack(find_local_roots(pairs))])
    return pa.record_batch(list(np.hstack(links)), names=["a", "b"])


def _split_oversized_buckets(
    crowds: DataFrame, wordings: DataFrame, settings: PassageSettings
) -> tuple[DataFrame, DataFrame]:
    """The links from the members of buckets larger than a tile to their leader, and the tiles still needed.

    Those who match the leader, the most copied member, are connected through it and need not meet. The
    others, the strays, meet each other and the followers. Jaccard distance obeys the triangle inequality,
    so a stray more than two matches away from the leader can match no follower and is spared these.
    """

    @F.arrow_udf("double")
    def likeness(texts: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(values(texts), values(others), strict=True)
        return pa.array(
            [_jaccard_similarity(pair, settings, [0], [1]).item() for pair in pairs],
            pa.float64(),
        )

    crowds = extend(crowds, salt="pmod(node, n_parts)")
    leaders = (
        crowds.select("bucket", "salt", "leader")
        .distinct()
        .join(wordings.toDF("leader", "model"), "leader")
    )
    facing = (
        crowds.drop("leader").join(wordings, "node").join(leaders, ["bucket", "salt"])
    )
    measured = materialize(
        facing.withColumn("likeness", likeness("text", "model")).drop("model", "text")
    )
    judged = extend(measured, follows=f"likeness >= {literal(settings.threshold)}")
    strays = summarize(
        judged,
        ["bucket"],
        stray_parts=f"ceil(sum(IF(follows, 0, load)) / {settings.tile_rows})",
    )
    sized = skew_aware_lookup(judged, strays, ["bucket"], "stray_parts").join(
        wordings, "node"
    )
    within_reach = f"NOT follows AND likeness >= {literal(2 * settings.threshold - 1 - _ROUNDING_TOLERANCE)}"
    n_partners = f"(stray_parts + IF({within_reach}, n_parts, 0))"
    tiles = replicate_to_tiles(
        sized, "IF(follows, stray_parts + salt, pmod(node, stray_parts))", n_partners
    )
    return judged.where("follows").selectExpr("node AS a", "leader AS b"), tiles


def _verify_candidate_links(
    members: DataFrame, wordings: DataFrame, any_crowd: bool, settings: PassageSettings
) -> DataFrame:
    links = []
    tiles = replicate_to_tiles(
        members.where("n_parts = 1").join(wordings, "node"), "0L", "1"
    )
    if any_crowd:
        followers, more_tiles = _split_oversized_buckets(
            members.where("n_parts > 1"), wordings, settings
        )
        links = [followers]
        tiles = union_by_name(tiles, more_tiles)
    tiles = tiles.select("bucket", "tile", "part", "other", "node", "text")
    link = partial(_link_tiles, settings)
    return union_by_name(
        *links,
        map_groups(tiles, ["bucket", "tile"], link, "a long, b long", order=["node"]),
    )


def _find_repeated_paragraphs(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """The paragraphs whose component spans several documents, with the ``first`` place of that component.

    A first scan finds the wordings that recur or collide. A second fetches their places, and the texts to verify.
    """
    nodes = materialize(_distinct_paragraphs(texts, settings))
    members, seen = materialize_with_metrics(
        _find_lsh_collisions(nodes, settings.tile_rows),
        any_crowd="bool_or(n_parts > 1)",
    )
    suspects = union_by_name(
        nodes.where("copies > 1").select("node", "copies"), members
    )
    suspects = summarize(
        suspects, ["node"], copies="max(copies)", collides="count(bucket) > 0"
    )
    paragraphs = _extract_paragraphs(
        texts, settings.min_words, "text: binary", b" ".join
    )
    places = skew_aware_lookup(paragraphs, suspects, ["node"], "copies").where(
        "copies IS NOT NULL"
    )
    places = materialize(
        extend(places, text="IF(collides, text, NULL)").drop("copies", "collides")
    )
    wordings = (
        places.where("text IS NOT NULL").select("node", "text").dropDuplicates(["node"])
    )

    rooted = with_roots(
        nodes.drop("bands"),
        _verify_candidate_links(members, wordings, seen["any_crowd"], settings),
    )
    rooted = materialize(rooted.where("is_linked OR copies > 1"))
    components = summarize(
        rooted, ["root"], first="min(first)", last="max(last)", n_nodes="count(*)"
    )
    shared = components.where("first.id != last.id OR first.doc != last.doc").drop(
        "last"
    )
    clustered = skew_aware_lookup(
        rooted.select("node", "copies", "root"), shared, ["root"], "n_nodes"
    )
    found = skew_aware_lookup(
        places.drop("text"),
        clustered.select("node", "copies", "first"),
        ["node"],
        "copies",
    )
    later = "id != first.id OR doc != first.doc AS later"
    return found.where("first IS NOT NULL").selectExpr(
        *_DOC_KEY_COLUMNS, "start", "end", later, "first"
    )


def _find_repeated_runs(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """The long shingles that are the smallest of a run in several documents.

    A batch sends each shingle to the shuffle for its first holder only. Its other holders are ``later``
    in any case and travel under a key of their own, so that a ubiquitous passage crowds no task. The rows
    are sorted first, so that a task that is run again forms the same batches.
    """
    width = settings.run_shingle_words

    def smallest_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            docs = batch["doc"].to_numpy()
            found = [np.empty((3, 0), np.int64)]
            for row in np.unique(
                np.stack([ids, docs], axis=1), axis=0, return_index=True
            )[1]:
                if (
                    len(words := batch["text"][row].as_py().lower().split())
                    >= settings.min_words
                ):
                    hashes = shingle_hashes(words, width)
                    starts = sliding_minima(hashes, settings.min_words - width + 1)
                    found.append(
                        np.stack([hashes[starts], np.full_like(starts, row), starts])
                    )
            keys, rows, starts = np.hstack(found)
            _, firsts, shingles = np.unique(
                keys, return_index=True, return_inverse=True
            )
            later = rows != rows[firsts][shingles]
            shared = np.bincount(shingles, later)[shingles] > 0
            columns = [
                np.where(later, ids[rows] ^ docs[rows], keys),
                ids[rows],
                docs[rows],
                starts,
                later,
                shared,
            ]
            yield pa.record_batch(
                columns, names=["key", *_DOC_KEY_COLUMNS, "start", "later", "shared"]
            )

    schema = "key long, id long, doc long, start long, later boolean, shared boolean"
    holders = "OVER (PARTITION BY key ORDER BY id, doc ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    judged = extend(
        texts.sortWithinPartitions(*_DOC_KEY_COLUMNS).mapInArrow(
            smallest_shingles, schema
        ),
        later=f"later OR id ^ doc != first(id ^ doc) {holders}",
        shared=f"shared OR id ^ doc != last(id ^ doc) {holders}",
    )
    span = "int(start) AS start", f"int(start + {width}) AS end"
    return judged.where("later OR shared").selectExpr(*_DOC_KEY_COLUMNS, *span, "later")


def _merge_spans(spans: str) -> str:
    """SQL for the union of spans, as spans in order that do not touch."""
    starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends = "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop)"
    zipped = f"zip_with({starts}, {ends}, (start, stop) -> struct(start AS start, stop AS end))"
    return let(
        "starts",
        f"sort_array({spans}.start)",
        let("ends", f"sort_array({spans}.end)", zipped),
    )


def find_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add to each row what it shares with other documents, in spans of words from ``start`` up to ``end``.

    ``repeated`` is all of it, and ``removed`` the part that a document with a smaller integer id keeps.
    ``paragraphs`` lists the shared paragraphs, each with the ``first_id`` and ``first_start`` that name its
    component. What recurs only inside one document is left alone.

    Texts are read whole; a null or empty one has no spans. Null ids come last, and a hash of the text
    orders rows with the same id. Rows that agree in id and text are one document and get the same spans.
    Columns of the added names are replaced and all others kept; an empty table stays empty.
    """
    identity = _doc_key_exprs(id_column, text)
    texts = docs.select(*identity.values(), utf8(text)).toDF(*_DOC_KEY_COLUMNS, "text")
    spans = union_by_name(
        _find_repeated_paragraphs(texts, settings), _find_repeated_runs(texts, settings)
    )
    first = f"nullif(span.first.id, {_NULL_ID}) AS first_id, span.first.start AS first_start"
    paragraph = f"struct(span.start AS start, span.end AS end, {first})"
    per_doc = extend(
        summarize(
            spans,
            _DOC_KEY_COLUMNS,
            spans="collect_set(struct(start, end, later, first))",
        ),
        repeated=_merge_spans("spans"),
        removed=_merge_spans("filter(spans, span -> span.later)"),
        paragraphs=f"sort_array(transform(filter(spans, span -> span.first IS NOT NULL), span -> {paragraph}))",
    )
    rows = join_and_pack(docs, per_doc.drop("spans"), **identity)
    results = {
        name: f"coalesce({name}, array())"
        for name in ("repeated", "removed", "paragraphs")
    }
    return unpack_rows(extend(rows, **results), *results)


def _remove_text_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    borders = [word.span() for word in re.finditer(r"\S+", text, re.ASCII)]
    kept, position = [], 0
    for span in spans:
        start = borders[span["start"]][0]
        end = borders[span["end"] - 1][1]
        # One of the two separators around the span goes with it, a line feed only if both are.
        if start and (text[start - 1] != "\n" or end == len(text)):
            start -= 1
        else:
            end += 1
        kept.append(text[position:start])
        position = end
    return "".join([*kept, text[position:]])


def remove_spans(
    text: str | Column = "text", spans: str | Column = "removed"
) -> Column:
    """The text less the spans that :func:`find_repeated_passages` has marked. A null text stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_text_spans, values(texts), values(spans))), pa.string()
        )

    return cut(F.make_valid_utf8(column(text)), column(spans))
