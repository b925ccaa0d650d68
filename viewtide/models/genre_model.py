"""Predict genres for videos that no rule matches, using the rule-classified videos as training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import string_array
from viewtide.functions.text import tokenize_by_script

NUM_FEATURES = 2**17
# Kept small because smoothing adds this weight to every hashed feature, and most of them never occur.
SMOOTHING = 0.05


def _add_features(videos: DataFrame) -> DataFrame:
    tokens = tokenize_by_script(F.lower(F.concat_ws(" ", "title", "tags")))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(videos.withColumn("words", tokens))


def _distinct_genres(examples: DataFrame) -> Sequence[str]:
    return sorted(row.genre for row in examples.select("genre").distinct().collect())


def predict_genres(videos: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` and ``confidence``, training on the titles and tags of examples with a known ``genre``.

    The model is naive Bayes over hashed tokens: it trains in one pass and its size does not depend on the data.
    Both columns are null if there are no examples.
    """
    genres = _distinct_genres(examples)
    if not genres:
        null = F.lit(None)
        return videos.withColumns(
            {"predicted_genre": null.cast("string"), "confidence": null.cast("double")}
        )
    label = (F.array_position(string_array(genres), F.col("genre")) - 1).cast("double")
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        _add_features(examples).withColumn("label", label)
    )
    return model.transform(_add_features(videos)).select(
        *videos.columns,
        F.get(string_array(genres), F.col("prediction").cast("int")).alias(
            "predicted_genre"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
