"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., KDD 2013). Its L1 penalty drives most of them to
exactly zero, which keeps the model sent to the executors small. Temperature scaling, fitted on a held-out
calibration set, converts the scores to calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    prepare_for_udfs,
    select_id_and_text,
    plain,
    chunk_slices,
    make_text_udf,
)
from keyloom.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    normalize_code_points,
    collapse_separators,
    windows,
)
from keyloom.llm.training import sample_by_class, deterministic_uniform

UNDETERMINED = "und"
NGRAM_CHARS = (1, 2, 3)
# N-grams are hashed into 2^18 features, which bounds the model size regardless of the corpus.
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# Every fifth sampled text of each language is held out for temperature calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. ``weights`` has one row per active feature and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        feature_to_row = np.full(_N_FEATURES, -1, np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        has_weight = feature_to_row[features.values] >= 0
        active_features = features.where(has_weight)
        terms = (
            self.weights[feature_to_row[active_features.values]]
            * values[has_weight, None]
        )
        return (
            active_features.holding(terms).reduce(dtype=np.float64) / self.temperature
        )

    def predict(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        class_names = pa.array([*self.languages, UNDETERMINED])
        class_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            probabilities = _softmax(self.logits(*tf_idf(texts, self.idf)))[has_letter]
            class_ids[has_letter], score[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return {"lang_pred": class_names.take(class_ids), "score": score}


def fit_language_model(
    docs: DataFrame, max_examples: int = 4000, config: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a language classifier on rows where both ``text`` and ``lang`` are non-null.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on a deduplicated,
    class-balanced sample of at most ``max_examples`` rows, selected by text hash. If there are no labelled rows,
    the returned model has no languages.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    class_counts = dict(
        docs.where("lang IS NOT NULL")
        .groupBy(F.col("lang").cast("string"))
        .count()
        .collect()
    )
    idf = _inverse_document_frequencies(labelled)
    empty_model = LanguageModel(
        (), idf, np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
    )
    if not class_counts:
        return empty_model
    vectorize = make_text_udf(
        partial(_vectorize, idf=idf), "features array<int>, values array<float>"
    )
    sampled_docs = sample_by_class(
        labelled, "lang", deterministic_uniform("text"), class_counts, max_examples
    ).distinct()
    vectors = sampled_docs.select(
        "priority", "lang", vectorize("text").alias("v")
    ).select("priority", "lang", "v.*")
    sample = vectors.orderBy("priority", "lang").limit(max_examples).toArrow()
    if not len(sample):
        return empty_model

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    features, values = (
        Ragged.of_lists(sample[name].combine_chunks())
        for name in ("features", "values")
    )
    rows_by_language = (
        np.flatnonzero(labels == label) for label in range(len(languages))
    )
    held_out = np.concatenate(
        [
            rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
            for rows in rows_by_language
        ]
    )
    examples = [
        (features[i], values[i], labels[i])
        for i in np.setdiff1d(np.arange(len(labels)), held_out)
    ]
    model = LanguageModel(
        tuple(languages), idf, *_fit_ftrl(examples, len(languages), config)
    )
    if not len(held_out):
        return model
    calibration_inputs = (
        Ragged.of_rows([column[i] for i in held_out]) for column in (features, values)
    )
    logits = model.logits(next(calibration_inputs), next(calibration_inputs).values)
    return replace(model, temperature=_fit_temperature(logits, labels[held_out]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language (``lang_pred``) and its probability (``score``) for each document.

    Predictions use only the text. The result is ``und`` with a score of 0 if the text is null or has no letters,
    or if the model has no languages. Ties resolve to the language that sorts first.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _prediction_column(model).alias("guess"))
        .select("doc_id", "guess.*")
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. If the model has none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = _prediction_column(model)
    return prepare_for_udfs(docs).where(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )


def count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the distinct hashed n-gram features of each text and their counts."""
    code_points = collapse_separators(normalize_code_points(texts))
    row_prefixes = (
        np.arange(
            len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) << _FEATURE_BITS)
        )
        << _FEATURE_BITS
    )
    keys = []
    for n in NGRAM_CHARS:
        ngrams = windows(code_points, n, 1 << 21)
        hashes = (ngrams.values ^ (ngrams.values >> 17)) * (
            GOLDEN_GAMMA + 2 * n
        ) + n * (GOLDEN_GAMMA >> 2)
        keys.append(
            (hashes >> 64 - _FEATURE_BITS).astype(np.uint32)
            | np.repeat(row_prefixes[:-1], ngrams.lengths)
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        Ragged(
            (unique_keys & _N_FEATURES - 1).astype(np.int32),
            np.searchsorted(unique_keys, row_prefixes),
        ),
        counts,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the features of each text and their L2-normalized TF-IDF values, using sublinear term frequency."""
    features, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
    norms = np.sqrt(features.holding(values * values).reduce())
    return features, values / np.repeat(norms, features.lengths)


def _prediction_column(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")("text")


def _vectorize(texts: pa.Array, idf: np.ndarray) -> dict[str, pa.Array]:
    features, values = tf_idf(texts, idf)
    return {
        "features": features.to_lists(),
        "values": features.holding(values).to_lists(),
    }


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    partial_counts = prepare_for_udfs(docs.select("text")).mapInArrow(
        _count_document_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies within a partition. An extra trailing feature holds the total document count."""
    counts = np.zeros(_N_FEATURES + 1, np.int64)
    for batch in batches:
        texts = plain(batch["text"])
        counts[-1] += len(texts)
        for rows in chunk_slices(texts):
            np.add.at(counts, count_ngrams(texts[rows])[0].values, 1)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"feature": seen, "n": counts[seen]})


def _fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    config: FtrlConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the features with a nonzero weight, along with their per-class weights."""
    seen = np.zeros(_N_FEATURES, bool)
    for features, _, _ in examples:
        seen[features] = True
    feature_to_row = np.cumsum(seen) - 1
    # Per-weight state, named as in the paper: z is the adjusted gradient sum and n is the sum of squared gradients.
    z_state, sqrt_n_state = np.zeros((2, seen.sum(), n_classes), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -config.l1, config.l1) - z) / (
            (config.beta + sqrt_n) / config.alpha + config.l2
        )

    for features, values, label in examples * config.epochs:
        rows = feature_to_row[features]
        z, sqrt_n = z_state.take(rows, axis=0), sqrt_n_state.take(rows, axis=0)
        weights = compute_weights(z, sqrt_n)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = values[:, None] * errors
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        z_state[rows], sqrt_n_state[rows] = (
            z + gradient - (new_sqrt_n - sqrt_n) / config.alpha * weights,
            new_sqrt_n,
        )
    weights = compute_weights(z_state, sqrt_n_state)
    has_weight = weights.any(axis=1)
    return np.flatnonzero(seen)[has_weight], weights[has_weight]


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss. Label smoothing prevents overconfidence at perfect accuracy."""
    smoothing = 1 / (len(labels) + 1)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
