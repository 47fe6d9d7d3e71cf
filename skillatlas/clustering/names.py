"""TF-IDF features for skill names."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    struct,
)

from skillatlas.clustering.scaling import standardize
from skillatlas.functions.fields import tokenize_name
from skillatlas.functions.literals import array_literal

MAX_TERMS = 50


@dataclass(frozen=True)
class NameVectorizer:
    """A vocabulary in code point order, with each term's smoothed inverse document frequency."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(cls, skills_df: DataFrame, max_terms: int = MAX_TERMS) -> "NameVectorizer":
        """Fit on the most frequent terms, breaking ties by code point order.

        Each row's ``skill`` is treated as one document.
        """
        tokens_df = skills_df.select(tokenize_name("skill").alias("words"))
        occurrences_df = tokens_df.select(
            explode("words").alias("term"), lit(True).alias("is_use")
        )
        document_terms_df = tokens_df.select(
            explode(array_distinct("words")), lit(False)
        )
        top_terms_df = (
            occurrences_df.union(document_terms_df)
            .groupBy("term")
            .agg(
                count_if("is_use").alias("uses"),
                count_if(~col("is_use")).alias("names"),
            )
            .orderBy(desc("uses"), "term")
            .limit(max_terms)
            .withColumn("documents", skills_df.select(count("*")).scalar())
        )
        vocabulary = sorted(top_terms_df.collect(), key=lambda row: row.term)
        return cls(
            tuple(row.term for row in vocabulary),
            tuple(
                math.log((1 + row.documents) / (1 + row.names)) + 1
                for row in vocabulary
            ),
        )

    def transform(
        self, skills_df: DataFrame, output_col: str = "name_weights"
    ) -> DataFrame:
        """Add an L2-normalized array of TF-IDF weights, or all zeros if no vocabulary term occurs."""
        if not self.terms:
            return skills_df.withColumn(output_col, array().cast("array<double>"))
        stages = [
            CountVectorizerModel.from_vocabulary(list(self.terms), "_words", "_counts"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf), inputCol="_counts", outputCol="_raw"
            ),
            Normalizer(inputCol="_raw", outputCol="_unit"),
        ]
        tfidf_df = skills_df.withColumn("_words", tokenize_name("skill"))
        for stage in stages:
            tfidf_df = stage.transform(tfidf_df)
        return tfidf_df.select(
            *skills_df.columns, vector_to_array(col("_unit")).alias(output_col)
        )

    def term_weights(self, skills_df: DataFrame) -> DataFrame:
        """Return one row per skill and matching term, or a null term with weight 0 if none match."""
        entries = F.transform(
            "name_weights",
            lambda weight, index: struct(
                index.alias("term_index"), weight.alias("weight")
            ),
        )
        nonzero_entries = inline_outer(
            F.filter(entries, lambda entry: entry.weight > 0)
        )
        return (
            self.transform(skills_df.select("skill"))
            .select("skill", nonzero_entries)
            .select(
                "skill",
                get(array_literal(self.terms, "string"), col("term_index")).alias(
                    "term"
                ),
                "term_index",
                coalesce("weight", lit(0.0)).alias("weight"),
            )
        )


def add_name_features(profile_df: DataFrame) -> DataFrame:
    """Add a ``features`` column containing only the skill name's TF-IDF weights."""
    return NameVectorizer.fit(profile_df).transform(profile_df, "features")


def add_combined_features(profile_df: DataFrame, text_weight: float = 1.0) -> DataFrame:
    """Add ``features``: the z-scores followed by the TF-IDF weights scaled by ``text_weight``."""
    features_df = NameVectorizer.fit(profile_df).transform(standardize(profile_df))
    scaled_weights = F.transform("name_weights", lambda weight: weight * text_weight)
    return features_df.withColumn("features", concat("features", scaled_weights)).drop(
        "name_weights"
    )
