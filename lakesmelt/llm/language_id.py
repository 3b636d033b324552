"""Language identification with one character-level Kneser-Ney model per language.

Each text is assigned the language whose model has the lowest cross-entropy, in bits per character. The
prediction is rejected if that cross-entropy exceeds a threshold calibrated on held-out labelled texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    expr,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from lakesmelt.errors import ConfigError
from lakesmelt.llm.batches import map_texts, split_text_batches, to_utf8_bytes
from lakesmelt.llm.expressions import column
from lakesmelt.llm.kneser_ney import (
    CharacterModel,
    NGramLevel,
    NGrams,
    cross_entropies,
    estimate_discount,
)
from lakesmelt.session import checkpoint_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
_MAX_SAMPLE_HASH = 2**63 - 1

# One fold of the training texts is held out to calibrate rejection. Calibration is skipped if it is too small.
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 10

# Below roughly this many characters, sampling noise affects a text's entropy more than its topic does.
_STEADY_LENGTH = 1_000
# Lower bound on the rejection threshold, in median absolute deviations. Guards against small calibration sets.
_MIN_DEVIATIONS = 8

# Columns that uniquely identify an n-gram level of a model. Trial models are trained without the held-out texts.
_LEVEL_KEYS = ["trial", "lang", "length"]

_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits_per_char: double, n_chars: long, rejected: boolean>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and the threshold for rejecting a prediction."""

    order: int
    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    """Baseline for each language: the median bits per character of its held-out texts."""
    max_excess: float = math.inf
    """Rejection threshold for long texts, in bits per character above the baseline. Short texts get more tolerance."""

    def identify(
        self, docs: DataFrame, *, text_col: str = "text", output_col: str = "language"
    ) -> DataFrame:
        """Add a struct column with the predicted language of each whole text, without a shuffle.

        The struct contains ``lang``, ``score`` (its probability among the trained languages), ``bits_per_char``,
        ``n_chars`` (the number of characters scored) and ``rejected``. Rejected texts still report the best-scoring
        language, and ties are broken alphabetically. Null texts and texts without letters are labelled ``und`` with
        score 0 and rejected. With no trained models, every text is ``und``, but only those texts are rejected. All
        input rows and columns are preserved, including duplicate rows. An existing ``output_col`` is overwritten.
        """
        return docs.withColumn(
            output_col, map_texts(column(text_col), self._predict, _PREDICTION_SCHEMA)
        )

    def _predict(self, texts: list[bytes]) -> pa.Array:
        ngrams, languages = NGrams.of(texts, self.order), sorted(self.models)
        entropies = cross_entropies([self.models[lang] for lang in languages], ngrams)
        if not languages:
            languages, entropies = [UNDETERMINED], np.zeros((len(texts), 1))
        best_idx = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        has_letters = ngrams.lengths > 0
        odds = np.exp2((bits[:, None] - entropies) * ngrams.lengths[:, None])
        baseline_bits = np.array(
            [self.usual_bits.get(lang, 0.0) for lang in languages]
        )[best_idx]
        fields = {
            "lang": pa.array([*languages, UNDETERMINED]).take(
                np.where(has_letters, best_idx, len(languages))
            ),
            "score": np.where(
                has_letters & bool(self.models), 1 / odds.sum(axis=1), 0.0
            ),
            "bits_per_char": pa.array(bits, mask=~(has_letters & bool(self.models))),
            "n_chars": ngrams.lengths,
            "rejected": ~has_letters
            | (
                _normalized_excess_bits(bits, baseline_bits, ngrams.lengths)
                > self.max_excess
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_identifier(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    order: int = 4,
    sample_bytes_per_language: int = 8 * 1024**2,
    max_ngrams: int = 2_000_000,
    max_calibration_texts: int = 100_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a character n-gram model of the given ``order`` per language and calibrate the rejection threshold.

    Whole texts are sampled by hash, giving roughly ``sample_bytes_per_language`` per language. Discounts, context
    totals and continuation counts are computed from all sampled n-grams in Spark. The models are then pruned to the
    ``max_ngrams`` most frequent n-grams of each length, split evenly across languages, to bound their size.
    One fifth of the sample, capped at ``max_calibration_texts``, is held out and scored by models trained on the
    rest. The threshold is set to reject at most ``false_rejection_rate`` of the held-out texts. If there are fewer
    than ten of them, texts that contain letters are never rejected.

    Rows with no language or no letters are ignored, as are all other columns. Texts are deduplicated.
    """
    df = labelled.select(
        column(language_col).cast("string"), column(text_col).cast("string")
    ).toDF("lang", "text")
    df = df.filter("lang IS NOT NULL AND text <> ''").withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1)
    )
    lang_stats = (
        df.groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ConfigError(
            f"{language_col} has more than {MAX_LANGUAGES} values, and can't be a column of languages"
        )
    if not lang_stats:
        return LanguageIdentifier(order, {})

    sample = _sample_per_language(df, lang_stats, sample_bytes_per_language)
    counts = _count_all_levels(_count_ngrams(sample, order), order)
    models, trial_models = _estimate_models(
        counts, max(max_ngrams // len(lang_stats), 1)
    )
    trial_identifier = LanguageIdentifier(order, trial_models)
    scored = trial_identifier.identify(sample.filter("set_aside")).filter(
        "language.bits_per_char IS NOT NULL"
    )
    holdout = (
        scored.select("draw", "language.*")
        .orderBy("draw")
        .limit(max_calibration_texts)
        .toArrow()
    )
    if holdout.num_rows < _MIN_CALIBRATION_TEXTS:
        return LanguageIdentifier(order, models)
    return LanguageIdentifier(
        order,
        models,
        *_calibrate_rejection(holdout, list(models), false_rejection_rate),
    )


def _sample_per_language(
    df: DataFrame, stats: list[Row], target_bytes: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes: about ``target_bytes`` and at least one text per language."""
    cutoffs = {
        lang: max(min_hash, _MAX_SAMPLE_HASH * min(target_bytes, size) // size)
        for lang, size, min_hash in stats
    }
    cutoff = create_map(*(lit(item) for pair in cutoffs.items() for item in pair))[
        col("lang")
    ]
    sample = df.filter(col("draw") <= cutoff).distinct()
    return checkpoint_dataframe(
        sample.withColumn("set_aside", col("draw") % _CALIBRATION_FOLDS == 0)
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both in the full sample and excluding the held-out texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            indices_by_lang = defaultdict(list)
            for row_idx, lang in enumerate(batch["lang"].to_pylist()):
                indices_by_lang[lang].append(row_idx)
            for lang, indices in indices_by_lang.items():
                ngrams = NGrams.of(to_utf8_bytes(batch["text"].take(indices)), order)
                is_holdout = np.repeat(
                    batch["set_aside"].take(indices).to_numpy(zero_copy_only=False),
                    ngrams.lengths,
                )
                size = len(ngrams.distinct)
                code_points = pa.py_buffer(ngrams.distinct.tobytes())
                columns = {
                    "lang": pa.repeat(lang, size),
                    "gram": pa.Array.from_buffers(
                        pa.binary(4 * order), size, [None, code_points]
                    ).cast(pa.binary()),
                    "in_all": np.bincount(ngrams.occurrences, minlength=size),
                    "in_rest": np.bincount(
                        ngrams.occurrences[~is_holdout], minlength=size
                    ),
                }
                yield pa.record_batch(columns)

    sorted_sample = sample.sortWithinPartitions("lang")
    batch_counts = sorted_sample.mapInArrow(
        count_partition, "lang string, gram binary, in_all long, in_rest long"
    )
    return batch_counts.groupBy("lang", "gram").agg(
        F.sum("in_all").alias("in_all"), F.sum("in_rest").alias("in_rest")
    )


def _count_all_levels(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` at every level. Lower orders use continuation counts (distinct preceding characters)."""
    levels = [ngram_counts]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy("lang", expr("substring(gram, 5)").alias("gram"))
        levels.append(
            by_suffix.agg(
                *(count_if(col(name) > 0).alias(name) for name in ("in_all", "in_rest"))
            )
        )
    counts = reduce(DataFrame.union, levels).selectExpr(
        "lang",
        "gram",
        "length(gram) div 4 AS length",
        "stack(2, false, in_all, true, in_rest) AS (trial, count)",
    )
    return checkpoint_dataframe(counts.filter("count > 0"))


def _estimate_models(
    counts: DataFrame, top_k: int
) -> tuple[dict[str, CharacterModel], dict[str, CharacterModel]]:
    """Estimate the final and trial models from all ``counts``, then prune each level to its ``top_k`` n-grams."""
    count_of_counts = (count_if(col("count") == frequency) for frequency in (1, 2))
    level_stats = (
        counts.groupBy(_LEVEL_KEYS)
        .agg(*count_of_counts, count("*").alias("size"))
        .collect()
    )
    context_window = Window.partitionBy(
        *_LEVEL_KEYS, expr("substring(gram, 1, length(gram) - 4)")
    )
    df = counts.withColumn("total", F.sum("count").over(context_window))
    if any(level.size > top_k for level in level_stats):
        rank = row_number().over(
            Window.partitionBy(_LEVEL_KEYS).orderBy(desc("count"), "gram")
        )
        df = df.withColumn("rank", rank).filter(col("rank") <= top_k).drop("rank")
    top_ngrams = df.toArrow().sort_by([(name, "ascending") for name in _LEVEL_KEYS])

    models, trial_models, offset = {}, {}, 0
    for is_trial, lang, length, n1, n2, size in sorted(level_stats):
        rows = top_ngrams.slice(offset, min(size, top_k))
        offset += rows.num_rows
        ngrams = np.frombuffer(b"".join(rows["gram"].to_numpy()), np.uint32).reshape(
            -1, length
        )
        level = NGramLevel.of(
            ngrams,
            rows["count"].to_numpy(),
            rows["total"].to_numpy(),
            estimate_discount(n1, n2),
        )
        (trial_models if is_trial else models).setdefault(lang, []).append(level)
    return models, trial_models


def _calibrate_rejection(
    holdout: pa.Table, languages: list[str], false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language baselines and the threshold. Languages with no held-out texts get the highest baseline."""
    predicted, bits, lengths = (
        holdout[name].to_numpy() for name in ("lang", "bits_per_char", "n_chars")
    )
    baselines = {
        lang: float(np.median(bits[predicted == lang])) for lang in set(predicted)
    }
    excess = _normalized_excess_bits(
        bits, np.array([baselines[lang] for lang in predicted]), lengths
    )
    quantile = np.quantile(excess, 1 - false_rejection_rate, method="higher")
    threshold = max(quantile, _MIN_DEVIATIONS * np.median(abs(excess)))
    return dict.fromkeys(languages, max(baselines.values())) | baselines, float(
        threshold
    )


def _normalized_excess_bits(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the bits per character above the baseline, scaled to have similar variance across text lengths."""
    return (bits - baseline_bits) * np.sqrt(lengths / (lengths + _STEADY_LENGTH))
