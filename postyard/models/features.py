"""Feature extraction shared by the models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    split,
    transform,
    trim,
)

from postyard.functions.cleaning import distinct_tags

# Hold out one post in five from training so that every run can be evaluated.
IS_HELD_OUT = "index_var % 5 <=> 0"


def extract_post_words() -> Column:
    """Tokenize the full title and description into distinct lowercase words, in any script."""
    text = lower(concat_ws(" ", "title", "description"))
    return array_remove(array_distinct(split(text, r"[^\p{L}\p{M}\p{N}]+")), "")


def extract_tag_terms() -> Column:
    """Return lowercased, trimmed tags, prefixed with ``#`` to distinguish them from words."""
    return transform(
        distinct_tags(lower("tag_list")), lambda tag: concat(lit("#"), trim(tag))
    )


def with_features(posts: DataFrame, terms: Column, num_features: int) -> DataFrame:
    """Add ``features``, a fixed-size binary vector of the terms present in each post.

    Feature hashing avoids building a vocabulary and keeps model size independent of the data.
    """
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(posts.withColumn("terms", terms)).drop("terms")
