"""Toxicity classification with two Kneser-Ney language models, one for toxic and one for ordinary text.

A document's margin is its per-word log-likelihood under the toxic model minus that under the ordinary
model. Toxic text is scarce, so with an open vocabulary the margin would mostly reflect which model had
more training data. Each word is therefore mapped to its most discriminative term, either the word itself
or one of its stems, or to a shared unknown token if none is discriminative. Both models use the same counts
to predict a word's surface form from its token, so that factor cancels out of the margin.

Fitting aggregates counts over all labelled documents on the executors. A small enough model is collected
to the driver and broadcast, so scoring needs no shuffle. A larger model is kept unpruned in tables, which
are joined to the documents' words and produce the same scores.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.sql import literal
from sparkmon.llm.kneser_ney import (
    CLASSES,
    START_TOKEN,
    KneserNey,
    KneserNeyTables,
    estimate,
    estimate_tables,
)
from sparkmon.llm.rows import (
    column,
    digest,
    skew_aware_lookup,
    pack_rows,
    unpack_rows,
    utf8,
)
from sparkmon.llm.screening import bloom_join
from sparkmon.llm.tasks import cache_per_worker, iter_slices, values
from sparkmon.operators.grouping import extend, summarize
from sparkmon.operators.ordered import add_row_index
from sparkmon.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_UNKNOWN_TOKEN = START_TOKEN + 1
_WORD_PATTERN = re.compile(r"\w+")
_WORD_CACHE_SIZE = 200_000
_BROADCAST_CHARACTERS_PER_ENTRY = 64
_N_CANDIDATE_THRESHOLDS = 200
_ORDINARY_SCORE = 0.02
_CLASS_TOTAL_AGGS = {name: f"sum({name})" for name in CLASSES}
_USAGE_AGGS = _CLASS_TOTAL_AGGS | {
    f"{name}_contexts": f"bit_or({name}_contexts)" for name in CLASSES
}


@dataclass(frozen=True)
class ToxicitySettings:
    """Vocabulary selection thresholds and size limits for broadcasting the model.

    A word or stem becomes a token if it is at least ``min_ratio`` times as frequent in one class as in the
    other and has a likelihood-ratio statistic of at least ``min_evidence``. The statistic counts each context
    once, so duplicate documents do not inflate it. A model that exceeds ``max_vocabulary`` or ``max_bigrams``
    is joined instead of broadcast, which is slower but requires no pruning.
    """

    min_evidence: float = 15.0
    min_ratio: float = 8.0
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    discount: float = 0.75
    max_vocabulary: int = 100_000
    max_bigrams: int = 1_000_000


def _words(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


class _Vocabulary:
    """Maps text to token IDs. Entries are words or stems ending in ``*``, ordered most discriminative first."""

    def __init__(self, entries: Sequence[str]):
        self._ids = {
            entry: token for token, entry in enumerate(entries, _UNKNOWN_TOKEN + 1)
        }
        self._stem_lengths = {
            len(entry) - 1 for entry in entries if entry.endswith("*")
        }
        self._token = lru_cache(_WORD_CACHE_SIZE)(self._find)

    def _find(self, word: str) -> int:
        candidates = [word, *(word[:length] + "*" for length in self._stem_lengths)]
        return min(filter(None, map(self._ids.get, candidates)), default=_UNKNOWN_TOKEN)

    def tokens(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self._token, _words(text)), np.int64)


def _compute_margins_broadcast(
    docs: DataFrame, text: str, entries: Sequence[str], language_models: KneserNey
) -> DataFrame:
    """Return each packed ``row`` with its ``margin``, which is null for a text without words."""
    get_models = cache_per_worker(
        docs.sparkSession, lambda: (_Vocabulary(entries), language_models)
    )

    @F.arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        vocabulary, models = get_models()
        margins = []
        for tokens in map(vocabulary.tokens, values(texts)):
            ordinary, toxic = models.mean_log_likelihoods(tokens)
            margins.append(toxic - ordinary if len(tokens) else None)
        return pa.array(margins, pa.float64())

    return pack_rows(docs, margin=margin(utf8(text)))


def _explode_word_and_stems(word: str, stem_lengths: Sequence[int]) -> str:
    """Build a SQL expression that explodes a word into itself and its stems, with null where the word is too short."""
    stems = (
        f"IF(length({word}) >= {n}, concat(left({word}, {n}), '*'), NULL)"
        for n in stem_lengths
    )
    return f"explode(array({', '.join([word, *stems])}))"


def _count_word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        counts = Counter(
            (row["key"], *pair)
            for row in values(chunk)
            for pair in pairwise(["", *_words(row["text"])])
        )
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())],
                names=["key", "before", "word", "n"],
            )


def _count_token_bigrams(texts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each (``previous``, ``token``) bigram per ``key``."""
    schema = f"key {dict(texts_df.dtypes)['key']}, before string, word string, n long"
    pairs_df = materialize(texts_df.mapInArrow(_count_word_pairs, schema))
    stem_rows = (
        vocabulary.filter("endswith(entry, '*')")
        .selectExpr("length(entry) - 1 AS length")
        .distinct()
        .collect()
    )
    words_df = summarize(pairs_df, ["word"], demand="sum(n)")
    matched_df = extend(
        words_df,
        entry=_explode_word_and_stems("word", [row.length for row in stem_rows]),
    ).join(vocabulary, "entry")
    tokens_df, n_words = materialize_with_count(
        summarize(matched_df, ["word"], found="min(token)", demand="max(demand)")
    )
    token_expr = f"coalesce(found, {_UNKNOWN_TOKEN})"
    pairs_df = skew_aware_lookup(pairs_df, tokens_df, ["word"], "demand", n_words)
    pairs_df = pairs_df.selectExpr(
        "key", "before AS word", f"{token_expr} AS token", "n"
    )
    pairs_df = extend(
        skew_aware_lookup(pairs_df, tokens_df, ["word"], "demand", n_words),
        previous=f"IF(word = '', {START_TOKEN}, {token_expr})",
    )
    return summarize(pairs_df, ["key", "previous", "token"], n="sum(n)")


def _compute_margins_joined(
    docs: DataFrame, text: str, vocabulary: DataFrame, language_models: KneserNeyTables
) -> DataFrame:
    """Like :func:`_compute_margins_broadcast`, for a model stored in tables. Duplicate texts are scored once."""
    texts_df = docs.select(
        digest(utf8(text)).alias("key"), utf8(text).alias("text")
    ).distinct()
    margins_df = summarize(
        language_models.probabilities(_count_token_bigrams(texts_df, vocabulary)),
        ["key"],
        margin="sum(n * (ln(toxic) - ln(ordinary))) / sum(n)",
    )
    packed_df = pack_rows(docs, key=digest(utf8(text)))
    return skew_aware_lookup(
        packed_df,
        margins_df.join(summarize(packed_df, ["key"], copies="count(*)"), "key"),
        ["key"],
        "copies",
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. The score is the logistic function of ``slope * margin + intercept``."""

    vocabulary: tuple[str, ...] | DataFrame
    language_models: KneserNey | KneserNeyTables
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``margin``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Scores depend only on the text, which is never truncated, so duplicate rows get the same score.
        A text that is null or has no words has margin 0 and score 0. Existing columns with these three names
        are replaced and all others are preserved. Empty input produces an empty result.
        """
        add_margins = (
            _compute_margins_joined
            if isinstance(self.vocabulary, DataFrame)
            else _compute_margins_broadcast
        )
        score_expr = f"coalesce(1 / (1 + exp(-{literal(self.slope)} * margin - {literal(self.intercept)})), 0)"
        scored_df = extend(
            add_margins(docs, text, self.vocabulary, self.language_models),
            score=score_expr,
        )
        scored_df = extend(
            scored_df, margin="coalesce(margin, 0)", predicted="int(score >= 0.5)"
        )
        return unpack_rows(scored_df, "margin", "score", "predicted")

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Drop the rows that :meth:`score` predicts to be toxic and return the rest unchanged."""
        return unpack_rows(
            self.score(pack_rows(docs, text=text)).filter("predicted = 0")
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's count per class, with a 64-bit bitmap of the hashes of its preceding words."""
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        texts = pa.array([["", *_words(text)] for text in chunk["text"].to_pylist()])
        dict_encoded = texts.flatten().dictionary_encode()
        word_ids = dict_encoded.indices.to_numpy()
        n_words = len(dict_encoded.dictionary)
        labels = np.repeat(chunk["label"].to_numpy(), texts.value_lengths().to_numpy())
        bits = (
            1
            << np.fromiter(
                map(zlib.crc32, dict_encoded.dictionary.cast(pa.binary()).to_pylist()),
                np.int64,
            )
            % 64
        )
        context_bits = np.roll(bits[word_ids], 1)
        word_stats = {"entry": dict_encoded.dictionary}
        for label, name in enumerate(CLASSES):
            class_mask = labels == label
            word_stats[name] = np.bincount(word_ids[class_mask], minlength=n_words)
            word_stats[f"{name}_contexts"] = np.zeros(n_words, np.int64)
            np.bitwise_or.at(
                word_stats[f"{name}_contexts"],
                word_ids[class_mask],
                context_bits[class_mask],
            )
        yield pa.record_batch(word_stats).select(["entry", *_USAGE_AGGS]).slice(1)


def _select_discriminative_terms(
    train_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return the words and stems (``entry``) whose frequency differs clearly by class, with their ``evidence``."""
    counts_df = train_df.mapInArrow(
        _count_words,
        ", ".join(["entry string", *(f"{name} long" for name in _USAGE_AGGS)]),
    )
    words_df, totals = materialize_with_metrics(
        summarize(counts_df, ["entry"], **_USAGE_AGGS), **_CLASS_TOTAL_AGGS
    )
    if not all(totals.values()):
        return words_df.selectExpr("entry", "0D AS evidence").filter("FALSE")
    exploded_df = words_df.selectExpr(
        f"{_explode_word_and_stems('entry', settings.stem_lengths)} AS entry",
        *_USAGE_AGGS,
    )
    terms_df = summarize(
        exploded_df.filter("entry IS NOT NULL"), ["entry"], **_USAGE_AGGS
    )
    terms_df = extend(
        terms_df,
        **{f"{name}_rate": f"{name} / {total}" for name, total in totals.items()},
        rate=f"(ordinary + toxic) / {sum(totals.values())}",
    )
    g_statistic = " + ".join(
        f"IF({name} > 0, 2 * {name} * ln({name}_rate / rate), 0)" for name in CLASSES
    )
    context_ratio = {
        name: f"bit_count({name}_contexts) / greatest({name}, 1)" for name in CLASSES
    }
    evidence = f"({g_statistic}) * IF(toxic_rate > ordinary_rate, {context_ratio['toxic']}, {context_ratio['ordinary']})"
    selected_df = extend(terms_df, evidence=evidence).filter(
        f"""evidence >= {literal(settings.min_evidence)}
        AND greatest(toxic_rate, ordinary_rate) >= {literal(settings.min_ratio)} * least(toxic_rate, ordinary_rate)"""
    )
    return selected_df.select("entry", "evidence")


def _count_class_bigrams_broadcast(
    train_df: DataFrame, entries: Sequence[str]
) -> DataFrame:
    n_tokens = _UNKNOWN_TOKEN + 1 + len(entries)
    get_vocabulary = cache_per_worker(
        train_df.sparkSession, partial(_Vocabulary, entries)
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            texts = [
                np.append(START_TOKEN, get_vocabulary().tokens(text))
                for text in chunk["text"].to_pylist()
            ]
            labels = np.repeat(
                chunk["label"].to_numpy(), [len(tokens) - 1 for tokens in texts]
            )
            bigrams = np.concatenate(
                [tokens[:-1] * n_tokens + tokens[1:] for tokens in texts]
            )
            distinct, inverse = np.unique(bigrams, return_inverse=True)
            counts = [
                np.bincount(inverse[labels == label], minlength=len(distinct))
                for label in range(len(CLASSES))
            ]
            yield pa.record_batch(
                [*np.divmod(distinct, n_tokens), *counts],
                names=["previous", "token", *CLASSES],
            )

    counts_df = train_df.mapInArrow(
        count_bigrams, "previous long, token long, ordinary long, toxic long"
    )
    return summarize(counts_df, ["previous", "token"], **_CLASS_TOTAL_AGGS)


def _count_class_bigrams_joined(
    train_df: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    bigrams_df = _count_token_bigrams(
        train_df.selectExpr("bigint(label) AS key", "text"), vocabulary
    )
    class_aggs = {
        name: f"sum(IF(key = {label}, n, 0))" for label, name in enumerate(CLASSES)
    }
    return summarize(bigrams_df, ["previous", "token"], **class_aggs)


def _fit_uncalibrated(train_df: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    """Fit the language models on all discriminative terms and their bigrams, keeping them in memory if small enough."""
    terms_df, metrics = materialize_with_metrics(
        _select_discriminative_terms(train_df, settings),
        n="count(*)",
        characters="coalesce(sum(length(entry)), 0)",
    )
    n_tokens = _UNKNOWN_TOKEN + 1 + metrics["n"]
    counts_df = None
    if (
        max(metrics["n"], metrics["characters"] / _BROADCAST_CHARACTERS_PER_ENTRY)
        <= settings.max_vocabulary
    ):
        ranked_terms = terms_df.toArrow().sort_by(
            [("evidence", "descending"), ("entry", "ascending")]
        )
        entries = tuple(ranked_terms["entry"].to_pylist())
        counts_df, n_bigrams = materialize_with_count(
            _count_class_bigrams_broadcast(train_df, entries)
        )
        if n_bigrams <= settings.max_bigrams or not entries:
            return ToxicityModel(
                entries, estimate(counts_df, n_tokens, settings.discount, n_bigrams)
            )
    indexed_df = add_row_index(terms_df, [], "-evidence", "entry", n_rows=metrics["n"])
    vocabulary = materialize(
        indexed_df.selectExpr("entry", f"place + {_UNKNOWN_TOKEN + 1} AS token")
    )
    if counts_df is None:
        counts_df = materialize(_count_class_bigrams_joined(train_df, vocabulary))
    return ToxicityModel(
        vocabulary, estimate_tables(counts_df, n_tokens, settings.discount)
    )


def _calibrate(model: ToxicityModel, train_df: DataFrame) -> ToxicityModel:
    """Calibrate the score to 0.5 at the margin between the class means that minimizes misclassifications."""
    margins_df, metrics = materialize_with_metrics(
        model.score(train_df).select("label", "margin"),
        low="avg(IF(label = 0, margin, NULL))",
        high="avg(IF(label = 1, margin, NULL))",
        odds="(count_if(label = 1) + 1) / (count_if(label = 0) + 2)",
    )
    if not model.vocabulary or metrics["high"] <= metrics["low"]:
        return replace(model, intercept=math.log(metrics["odds"]))
    bin_width = (metrics["high"] - metrics["low"]) / _N_CANDIDATE_THRESHOLDS
    bin_expr = f"least(greatest(floor((margin - {literal(metrics['low'])}) / {literal(bin_width)}), 0), {_N_CANDIDATE_THRESHOLDS})"
    error_deltas = np.zeros(_N_CANDIDATE_THRESHOLDS + 1)
    for row in summarize(
        extend(margins_df, place=bin_expr), ["place"], surplus="sum(2 * label - 1)"
    ).collect():
        error_deltas[row.place] = row.surplus
    errors = np.cumsum(error_deltas[:-1])
    threshold_offset = bin_width * (
        1 + float(np.median(np.flatnonzero(errors == errors.min())))
    )
    slope = math.log(1 / _ORDINARY_SCORE - 1) / threshold_offset
    return replace(
        model, slope=slope, intercept=-slope * (metrics["low"] + threshold_offset)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity classifier on all documents whose ID is labelled 0 (ordinary) or 1 (toxic).

    Null IDs and other label values are ignored, and an ID with both labels is treated as toxic. Null text is
    treated as empty, and documents are not deduplicated. If nothing separates the classes, such as with a
    single class or no rows, every text with words is scored as the smoothed proportion of toxic examples.
    """
    labels_df = labels.select(column(id_column), column(label).try_cast("double")).toDF(
        "id", "label"
    )
    labels_df = summarize(
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        label="int(max(label))",
    )
    texts_df = docs.select(column(id_column), utf8(text)).toDF("id", "text")
    train_df = materialize(bloom_join(texts_df, labels_df, "id").drop("id"))
    return _calibrate(_fit_uncalibrated(train_df, settings), train_df)
