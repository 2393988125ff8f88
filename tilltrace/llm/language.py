"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) with majority voting. A family's
classifiers are trained on that family alone, so their weights focus on the features that
distinguish closely related languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    row_key,
    select_texts,
    text_or_empty,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# The model is broadcast, so cap its weights at 256 MiB.
MAX_CLASSIFIERS = 4096

_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# With this slope, a margin of 1 maps to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """The training languages grouped by family, and their fitted classifiers.

    `machines[0]` predicts the family, and `machines[1 + i]` the language within family `i`. Each is
    a weight matrix with one row per pair of classes.
    """

    families: list[list[str]]
    machines: list[np.ndarray]


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 1000,
    cost: float = 1.0,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Each classifier is fitted in its own task, on a deterministic sample of at most
    `examples_per_class` untruncated texts per class. `cost` is the SVM penalty parameter C.
    Rows are deduplicated, so a heavily duplicated text cannot dominate its language's sample.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select(row_key(), text_or_empty(), col("lang").cast("string"))
    distinct_count = approx_count_distinct(xxhash64("row"))
    lang_counts = dict(
        valid_df.groupBy("lang").agg(distinct_count).take(MAX_CLASSIFIERS + 2)
    )
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(lang_counts):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    lang_groups = list(langs_by_family.values())

    class_sets = [lang_groups, *([[lang] for lang in family] for family in lang_groups)]
    pair_counts = [math.comb(len(classes), 2) for classes in class_sets]
    if sum(pair_counts) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} machines are needed; group languages in families"
        )
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    weights = np.zeros((len(class_pairs), _FEATURES), np.float32)
    if class_pairs:
        examples_df = _sample_examples(valid_df, lang_counts, examples_per_class)
        for pair_id, weight_bytes in _fit_pairwise_classifiers(
            examples_df, class_pairs, examples_per_class, cost
        ).collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(lang_groups, np.split(weights, np.cumsum(pair_counts)[:-1]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred`, and a `score` from 0 to 1.

    The score increases with the predicted class's smallest margin at each level; it is a
    confidence, not a calibrated probability. Texts with no letters (including null texts) get 'und'
    and 0, as do all texts if the model is empty. Ties are broken by larger margins, then by code
    order. Long texts are not truncated and duplicate rows are preserved. No other columns are
    read, and empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.machines)
    families = model.families

    def predict(batch: pa.RecordBatch) -> dict:
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        if families:
            features = np.stack(
                [_extract_features(text) for text in _texts_as_bytes(batch)]
            )
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            family_ids, family_scores = _predict_by_vote(
                features, broadcast_weights.value[0], len(families)
            )
            for family_id in np.unique(family_ids[has_letter]):
                mask = has_letter & (family_ids == family_id)
                langs = families[family_id]
                lang_ids, lang_scores = _predict_by_vote(
                    features[mask], broadcast_weights.value[1 + family_id], len(langs)
                )
                predictions[mask] = np.array(langs, object)[lang_ids]
                scores[mask] = family_scores[mask] * lang_scores
        return {"row": batch["row"], "lang_pred": predictions, "score": scores}

    texts = select_texts(docs, _has_letter().alias("has_letter"))
    return row_key_to_doc_id(
        map_texts(texts, predict, f"{ROW_KEY_SCHEMA}, lang_pred string, score double")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def _extract_features(text: bytes) -> np.ndarray:
    """Return a unit vector of square-rooted relative frequencies of hashed byte 2- to 4-grams."""
    padded = b" " + text.translate(_LETTERS_ONLY) + b"   "
    grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    counts = np.zeros(_FEATURES, np.float32)
    for mask in (0xFFFF, 0xFFFFFF, 0xFFFFFFFF):
        buckets = (grams & np.uint32(mask)) * np.uint32(0x9E3779B1) >> (
            32 - _FEATURE_BITS
        )
        counts += np.bincount(buckets, minlength=_FEATURES)
    return np.sqrt(counts / (3 * len(grams)))


def _sample_examples(
    df: DataFrame, lang_counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample texts per language and return their sparse features and `rank` in hash order.

    A hash threshold first downsamples each language to about twice `max_examples`, so that
    ranking stays cheap even for the largest language.
    """
    fractions = map_from_arrays(
        lit(list(lang_counts)),
        lit([2 * max_examples / n for n in lang_counts.values()]),
    )
    uniform_hash = xxhash64("row") / 2.0**64 + 0.5

    def featurize(batch: pa.RecordBatch) -> dict:
        vectors = [_extract_features(text) for text in _texts_as_bytes(batch)]
        return {
            "row": batch["row"],
            "lang": batch["lang"],
            "places": [
                np.flatnonzero(vector).astype(np.uint16).tobytes() for vector in vectors
            ],
            "values": [vector[vector > 0].tobytes() for vector in vectors],
        }

    sampled_df = df.filter(uniform_hash <= fractions[col("lang")]).distinct()
    examples_df = map_texts(
        sampled_df,
        featurize,
        f"{ROW_KEY_SCHEMA}, lang string, places binary, values binary",
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "row"))
    return examples_df.withColumn("rank", rank).drop("row")


def _fit_pairwise_classifiers(
    examples_df: DataFrame, class_pairs: list[tuple], max_examples: int, cost: float
) -> DataFrame:
    """Fit one SVM per class pair. A family's sample quota is split evenly across its languages."""
    assignments = [
        {
            "lang": lang,
            "contest": pair_id,
            "sign": label,
            "quota": max(1, max_examples // len(langs)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, langs in zip((1, -1), pair, strict=True)
        for lang in langs
    ]
    assignments = examples_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )

    def fit_pair(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")]).to_pydict()
        indices = [
            np.frombuffer(packed, np.uint16).astype(np.intp)
            for packed in rows["places"]
        ]
        values = [np.frombuffer(packed, np.float32) for packed in rows["values"]]
        weights = _fit_svm(indices, values, rows["sign"], cost)
        return pa.table({"contest": [key[0].as_py()], "weights": [weights.tobytes()]})

    return (
        examples_df.join(broadcast(assignments), "lang")
        .filter("rank <= quota")
        .groupBy("contest")
        .applyInArrow(fit_pair, "contest bigint, weights binary")
    )


def _fit_svm(
    indices: list[np.ndarray], values: list[np.ndarray], labels: list[int], cost: float
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so a rare language is not outweighed.
    """
    class_costs = {
        label: cost * len(labels) / (2 * labels.count(label)) for label in set(labels)
    }
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            neg_gradient = 1 - labels[i] * float(weights[indices[i]] @ values[i])
            step = (
                min(max(duals[i] + neg_gradient, 0.0), class_costs[labels[i]])
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _predict_by_vote(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return each text's top-voted class and a confidence based on that class's smallest margin."""
    first, second = np.triu_indices(n_classes, 1)
    margins = np.zeros((len(features), n_classes, n_classes))
    margins[:, first, second] = [weights @ vector for vector in features]
    margins[:, second, first] = -margins[:, first, second]
    predictions = (
        (margins > 0).sum(axis=2) + np.tanh(margins.mean(axis=2)) / 2
    ).argmax(axis=1)
    margins[:, range(n_classes), range(n_classes)] = np.inf
    min_margins = margins[np.arange(len(features)), predictions].min(axis=1)
    return predictions, (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * min_margins)) / 2
