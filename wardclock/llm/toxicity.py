"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). The ratios are computed over all labelled texts and
drive feature selection and scaling; a logistic regression then fits the weights.
Features are n-gram rates rather than binary indicators, so length alone doesn't inflate a text's score.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.llm.batches import (
    as_strings,
    map_batches,
    sliced_udf,
    batch_slices,
    store_with_metrics,
    with_struct_fields,
)
from wardclock.llm.hashing import GOLDEN_RATIO
from wardclock.llm.regression import SparseRows, fit_logistic, logistic

log = logging.getLogger(__name__)

NGRAM_SIZES = (3, 4, 5)

_HASH_BITS = 22
# Rates are per thousand characters. A smoothing term is added to the length so one word can't dominate a short text.
_RATE_PER, _EXTRA_LENGTH = 1000, 300
# An n-gram is used only if its G statistic exceeds this critical value (p = 0.001).
_MIN_EVIDENCE = 10.83
_PRIOR_DOCUMENTS = 2.0
_SAMPLING_RANGE = 1 << 52
_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "clean": pa.int64(), "toxic": pa.int64()}
)
_RATES_TYPE = pa.struct(
    {"columns": pa.list_(pa.int32()), "rates": pa.list_(pa.float32())}
)
_SCORES_TYPE = pa.struct({"score": pa.float64(), "predicted": pa.int32()})


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """A model's vocabulary of hashed n-grams, with one feature column per n-gram."""

    grams: np.ndarray

    def rates(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices of the features in `text` and their length-normalized frequencies."""
        indices = self._column_of[_hash_ngrams(text)]
        columns, counts = np.unique(indices[indices >= 0], return_counts=True)
        return columns.astype(np.int32), (
            counts * _RATE_PER / (len(text) + _EXTRA_LENGTH)
        ).astype(np.float32)

    @cached_property
    def _column_of(self) -> np.ndarray:
        table = np.full(1 << _HASH_BITS, -1, np.min_scalar_type(-len(self.grams) - 1))
        table[self.grams] = np.arange(len(self.grams))
        return table


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model with a bias and one weight per feature, premultiplied by the feature's log-count ratio."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return a toxicity score from 0 to 1, where 0.5 means the text is equally likely under both classes."""
        columns, rates = self.features.rates(text)
        return float(logistic(np.sum(self.weights[columns] * rates) + self.bias))


def train_toxicity(
    labelled: DataFrame,
    max_ngrams: int = 2048,
    max_examples: int = 20_000,
    penalty: float = 50.0,
) -> ToxicityModel:
    """Train a model on rows (text, toxic), where `toxic` is 0 or 1. Other columns and unlabelled rows are ignored.

    Counts and ratios use every row, and the `max_ngrams` most discriminative n-grams are kept. The regression is
    fitted on at most `max_examples` rows, up to half from each class, sampled by a hash of the text. Classes are
    weighted equally, and `penalty` is the regularization strength. Rows are deduplicated. If either class has no
    examples, a warning is logged and the model scores every text as the smoothed proportion of toxic labels.
    """
    examples = labelled.select(
        col("text").cast("string"), (col("toxic").cast("int") != 0).alias("toxic")
    )
    examples, class_sizes = store_with_metrics(
        examples.filter("toxic IS NOT NULL").distinct(),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    if not class_sizes["toxic"] or not class_sizes["clean"]:
        log.warning(
            "Nothing to learn from %(toxic)d toxic and %(clean)d clean texts; all scores are equal.",
            class_sizes,
        )
        odds = (class_sizes["toxic"] + 1) / (class_sizes["clean"] + 1)
        return ToxicityModel(
            NgramFeatures(np.empty(0, int)), np.empty(0), float(np.log(odds))
        )

    ngrams, ratios = _select_discriminative_ngrams(examples, max_ngrams)
    sample = _sample_training_features(
        examples, NgramFeatures(ngrams), class_sizes, max_examples
    )
    columns = pc.list_flatten(sample["columns"]).to_numpy()
    scaled_features = SparseRows(
        rows=pc.list_parent_indices(sample["columns"]).to_numpy(),
        columns=columns,
        values=pc.list_flatten(sample["rates"]).to_numpy() * ratios[columns],
        shape=(len(sample), len(ngrams)),
    )
    weights, bias = fit_logistic(scaled_features, sample["toxic"].to_numpy(), penalty)
    return ToxicityModel(NgramFeatures(ngrams), weights * ratios, bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` for the full `text`, and `predicted`: 1 if the score is at least `threshold`, otherwise 0.

    The score depends only on the text. A null or empty text is scored like one with no n-grams in the vocabulary.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [
            (score, int(score >= threshold))
            for score in map(model.score, as_strings(texts))
        ]

    return with_struct_fields(
        documents,
        sliced_udf(documents.sparkSession, score_batch, _SCORES_TYPE)(
            col("text").cast("string")
        ),
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash every character n-gram of the lowercased text."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    hashes = code_points * GOLDEN_RATIO
    ngram_hashes = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes >> 64 - _HASH_BITS)
    return np.concatenate(ngram_hashes).view(np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each n-gram."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            for text, is_toxic in zip(
                as_strings(batch["text"][rows]), batch["toxic"][rows].to_pylist()
            ):
                counts[int(is_toxic)][_hash_ngrams(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen, counts[0, seen].astype(np.int64), counts[1, seen].astype(np.int64)],
        schema=_COUNTS_SCHEMA,
    )


def _select_discriminative_ngrams(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `limit` significant n-grams, ranked by G statistic, and their log-count ratios."""
    counts = (
        map_batches(examples, _count_document_frequencies, _COUNTS_SCHEMA)
        .groupBy("gram")
        .agg(*sum_columns("clean", "toxic"))
    )
    counts, totals = store_with_metrics(
        counts, clean=F.sum("clean"), toxic=F.sum("toxic")
    )
    totals = {label: (total or 0) + 1 for label, total in totals.items()}
    proportions = {
        label: total / sum(totals.values()) for label, total in totals.items()
    }

    def g_test_term(label: str) -> Column:
        expected = (col("clean") + col("toxic")) * proportions[label]
        return zeroifnull(2 * col(label) * F.log(col(label) / expected))

    def log_frequency(label: str) -> Column:
        return F.log(
            (col(label) + _PRIOR_DOCUMENTS * proportions[label]) / totals[label]
        )

    g_statistic = g_test_term("toxic") + g_test_term("clean")
    ratio = log_frequency("toxic") - log_frequency("clean")
    significant = counts.select(
        "gram", *alias_columns(evidence=g_statistic, ratio=ratio)
    ).filter(col("evidence") > _MIN_EVIDENCE)
    top_ngrams = significant.orderBy(desc("evidence"), "gram").take(limit)
    return np.array([row.gram for row in top_ngrams], int), np.array(
        [row.ratio for row in top_ngrams], float
    )


def _sample_training_features(
    examples: DataFrame,
    features: NgramFeatures,
    class_sizes: dict[str, int],
    limit: int,
) -> pa.Table:
    """Return features for a stratified sample of at most `limit` rows, independent of row order and partitioning."""
    class_size = when(col("toxic"), class_sizes["toxic"]).otherwise(
        class_sizes["clean"]
    )
    ranked = examples.withColumn(
        "rank",
        pmod(xxhash64("text", "toxic"), lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
        * class_size,
    )
    rates_udf = sliced_udf(
        examples.sparkSession,
        lambda texts: list(map(features.rates, as_strings(texts))),
        _RATES_TYPE,
    )
    sample = with_struct_fields(
        ranked.filter(col("rank") < limit / 2), rates_udf("text")
    )
    return sample.drop("text").orderBy("rank").limit(limit).toArrow()
