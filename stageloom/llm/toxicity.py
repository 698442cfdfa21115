"""Toxicity scoring on deobfuscated text.

The classifier learns its vocabulary from labeled data, so it is language-agnostic. Its features
are stems: word prefixes, up to and including whole words. Stems associated with toxic labels are
weighted by sparse logistic regression. Their weights are non-negative, so they only raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm.batches import (
    map_batches,
    mix64,
    lengths_to_offsets,
    with_computed_columns,
)
from stageloom.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    to_code_points,
    fit_character_model,
    deobfuscate_texts,
    to_symbols,
)
from stageloom.llm.frames import unique_column_name, unicode_text
from stageloom.llm.tokens import to_ids_and_offsets
from stageloom.session import ScratchSpace

_SHORTEST_STEM, _LONGEST_STEM = 3, 14
_MIN_EXAMPLES_PER_STEM = 2
_MIN_LIFT = 3.0
_L1_PENALTY = 0.3
_N_ITERATIONS = 60
_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted character model, sorted stem hashes and logistic regression coefficients."""

    characters: CharacterModel
    stems: np.ndarray
    stem_weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        text_indices, stem_indices, counts = _count_stems(texts, self.stems)
        stem_logits = np.bincount(
            text_indices,
            self.stem_weights[stem_indices] * _log_counts(counts),
            len(texts),
        )
        lengths = _log_lengths(np.array([len(text) for text in texts]))
        scores = _sigmoid(stem_logits + self.length_weight * lengths + self.bias)
        # Length can only lower a score. Texts with no positively weighted stem stay below 0.5.
        return np.where(
            stem_logits > 0, scores, np.minimum(scores, np.nextafter(0.5, 0))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_stems: int = 2_000,
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on at most ``max_examples`` of them.

    The training sample is the labeled ids with the smallest hashes. Only their features (up to
    ``max_stems`` stem counts) are collected to the driver. Null ids and labels are ignored, an id
    or text with conflicting labels counts as toxic, and identical texts are deduplicated. Without
    toxic examples, the model never predicts toxic.
    """
    character_model = fit_character_model(docs, text_column)
    doc_id = column(id_column).alias("id")
    texts = docs.select(doc_id, unicode_text(text_column).alias("text"))
    valid_labels = labels.select(
        doc_id, column(label_column).cast("boolean").alias("y")
    ).dropna()
    with ScratchSpace() as scratch:
        deobfuscated_df = deobfuscate_texts(
            _sample_examples(texts, valid_labels, max_examples), character_model
        )
        examples = scratch.materialize(deobfuscated_df.drop("text"))
        stems = _select_predictive_stems(examples, max_stems)
        bias, length_weight, *weights = _fit_weights(
            _build_feature_rows(examples, stems), len(stems)
        )
    return ToxicityModel(character_model, stems, np.array(weights), length_weight, bias)


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts with their label ``y``, deterministically by id hash."""
    y = F.max("y").alias("y")
    sampled_labels = (
        labels.groupBy("id").agg(y).orderBy(F.xxhash64("id"), "id").limit(limit)
    )
    by_id = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "y")
    return by_id.agg(F.max("text").alias("text")).groupBy("text").agg(y)


def _build_feature_rows(examples: DataFrame, stems: np.ndarray) -> pa.Table:
    """Collect each example's label, length and stem counts in a partition-independent order."""
    text = F.col("restored")
    broadcast_stems = examples.sparkSession.sparkContext.broadcast(stems)
    schema = "stems array<int>, counts array<int>"
    counts_df = with_computed_columns(
        examples, text, partial(_count_stems_in_blocks, broadcast_stems), schema
    )
    features_df = counts_df.withColumns(
        {"order": F.xxhash64(text), "length": F.length(text)}
    ).drop(text)
    return features_df.toArrow().sort_by("order")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (between 0 and 1) and ``predicted`` (1 if ``score >= 0.5``, otherwise 0).

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    score below 0.5. Produces one output row per input row, without a shuffle.
    """
    scored_df = _with_score(docs, model, text_column, "score")
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, preserving the input schema."""
    score_column = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, text_column, score_column)
        .filter(F.col(score_column) < 0.5)
        .drop(score_column)
    )


def _with_score(
    docs: DataFrame, model: ToxicityModel, text_column: str, score_column: str
) -> DataFrame:
    score_fn = partial(_score, docs.sparkSession.sparkContext.broadcast(model))
    return with_computed_columns(
        docs, unicode_text(text_column), score_fn, f"{score_column} double"
    )


def _score(model: Broadcast, text_blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
    deobfuscator = Deobfuscator(model.value.characters)
    for texts in text_blocks:
        yield [model.value.scores(deobfuscator.restore(texts.to_pylist()))]


def _stem_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and stem hashes per stem length. End-of-word counts as a character."""
    code_points = to_code_points("\n".join([*texts, ""]))
    in_word = to_symbols(code_points) > 0
    code_points = code_points * in_word
    positions = np.flatnonzero(in_word & ~np.roll(in_word, 1))
    word_offsets = np.searchsorted(
        positions, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    hashes = np.ones(len(positions), np.uint64)
    for length in range(1, _LONGEST_STEM + 1):
        characters = code_points[positions]
        hashes = mix64(hashes + characters)
        if length >= _SHORTEST_STEM:
            yield text_indices, hashes.view(np.int64)
        active = np.flatnonzero(characters)
        text_indices = text_indices[active]
        hashes = hashes[active]
        positions = positions[active] + 1


def _count_stems(texts: Sequence[str], stems: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse counts as (text index, stem index, count) arrays. ``stems`` must be sorted."""
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[stems & (_FILTER_SIZE - 1)] = True
    pairs = []
    for text_indices, hashes in _stem_hashes(texts):
        candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SIZE - 1)])
        stem_indices = np.searchsorted(stems[:-1], hashes[candidates])
        pairs.append(
            (text_indices[candidates] * len(stems) + stem_indices)[
                stems[stem_indices] == hashes[candidates]
            ]
        )
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return *np.divmod(unique_pairs, max(len(stems), 1)), counts


def _count_stems_in_blocks(
    stems: Broadcast, text_blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    for texts in text_blocks:
        text_indices, *value_arrays = _count_stems(texts.to_pylist(), stems.value)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        yield [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in value_arrays
        ]


def _stem_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        is_toxic = batch["y"].to_numpy(zero_copy_only=False)
        for text_indices, hashes in _stem_hashes(batch["restored"].to_pylist()):
            unique_indices = np.unique(hashes + text_indices, return_index=True)[1]
            stems, inverse, doc_counts = np.unique(
                hashes[unique_indices], return_inverse=True, return_counts=True
            )
            yield stems, np.bincount(
                inverse[is_toxic[text_indices[unique_indices]]], minlength=len(stems)
            ), doc_counts


def _select_predictive_stems(examples: DataFrame, max_stems: int) -> np.ndarray:
    """Select high-lift stems, ranked by toxic example count times log lift (weight of evidence)."""
    n_toxic, n_clean = examples.agg(F.count_if("y"), F.count_if(~F.col("y"))).first()
    counts_df = map_batches(
        examples, _stem_frequencies, "stem bigint, toxic int, total int"
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("total") - F.sum("toxic")
    lift = (toxic_count / max(n_toxic, 1)) / ((clean_count + 1) / (n_clean + 1))
    top_stems = (
        counts_df.groupBy("stem")
        .agg(toxic_count.alias("toxic"), lift.alias("lift"))
        .filter(
            (F.col("toxic") >= _MIN_EXAMPLES_PER_STEM) & (F.col("lift") >= _MIN_LIFT)
        )
        .orderBy(F.desc(F.col("toxic") * F.log("lift")), "stem")
        .limit(max_stems)
    )
    return np.sort(top_stems.toArrow()["stem"].to_numpy())


def _fit_weights(rows: pa.Table, n_stems: int) -> np.ndarray:
    """Fit logistic regression by coordinate descent. Returns bias, length weight, stem weights."""
    y = rows["y"].to_numpy().astype(float)
    stems, offsets = to_ids_and_offsets(rows["stems"].combine_chunks())
    values = _log_counts(to_ids_and_offsets(rows["counts"].combine_chunks())[0])
    row_indices = np.repeat(np.arange(len(y)), np.diff(offsets))
    all_rows = np.arange(len(y))
    sort_order = np.argsort(stems, kind="stable")
    entries_by_stem = np.split(
        sort_order, np.searchsorted(stems[sort_order], np.arange(1, n_stems + 1))
    )[:-1]

    # Each feature is a tuple of (row indices, values, L1 penalty, min weight, max weight).
    features = [
        (all_rows, np.ones(len(y)), 0.0, -np.inf, np.inf),
        (all_rows, _log_lengths(rows["length"].to_numpy()), 0.0, -np.inf, 0.0),
        *(
            (row_indices[entries], values[entries], _L1_PENALTY, 0.0, np.inf)
            for entries in entries_by_stem
        ),
    ]
    weights = np.zeros(len(features))
    logits = np.zeros(len(y))
    update_order = sorted(
        range(len(features)), key=lambda index: -y[features[index][0]].sum()
    )
    for _ in range(_N_ITERATIONS):
        for index in update_order:
            feature_rows, x, penalty, min_weight, max_weight = features[index]
            p = _sigmoid(logits[feature_rows])
            step = ((y[feature_rows] - p) @ x - penalty) / ((p * (1 - p)) @ x**2 + 0.01)
            weight = min(
                max(weights[index] + min(max(step, -1), 1), min_weight), max_weight
            )
            logits[feature_rows] += (weight - weights[index]) * x
            weights[index] = weight
    return weights


def _log_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _log_lengths(n_chars: np.ndarray) -> np.ndarray:
    return np.log1p(n_chars / 2000)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
