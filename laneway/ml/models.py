"""Named feature and model steps on ``pyspark.ml``; coefficients and metrics come back as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IndexToString, RegexTokenizer, StandardScaler, StringIndexer, Tokenizer,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at each whitespace character."""
    return Tokenizer(inputCol=col, outputCol=out).transform(df)


def regex_tokenize(df: DataFrame, col: str, out: str = "tokens", pattern: str = "\\W", gaps: bool = True) -> DataFrame:
    """Lower-case and split on a pattern (non-word characters by default), dropping empty tokens."""
    return RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=gaps).transform(df)


def index_labels(df: DataFrame, col: str, out: str = "label_index", invalid: str = "skip"):
    """Fit a frequency-ordered label index (ties by label text); returns (model, indexed frame)."""
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                          handleInvalid=invalid).fit(df)
    return model, model.transform(df)


def restore_labels(df: DataFrame, col: str, labels: Sequence[str], out: str = "restored") -> DataFrame:
    """Map indices back to labels."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def index_categorical_features(df: DataFrame, col: str, max_categories: int = 4, out: str = "indexed"):
    """Re-code dimensions with at most ``max_categories`` distinct values; returns (model, frame).
    ``model.categoryMaps`` tells which dimensions are categorical."""
    model = VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories).fit(df)
    return model, model.transform(df)


def scale_features(df: DataFrame, col: str, with_mean: bool = False, out: str = "scaled_vec"):
    """Divide by the sample standard deviation (0 where it is 0), optionally centring first."""
    model = StandardScaler(inputCol=col, outputCol=out, withMean=with_mean, withStd=True).fit(df)
    return model, model.transform(df)


def vector_stats(df: DataFrame, col: str) -> DataFrame:
    """Per dimension of a vector column: max, sample variance, L1 and L2 norm."""
    s = df.select(Summarizer.metrics("max", "variance", "normL1", "normL2").summary(F.col(col)).alias("s"))
    arrays = s.select(*[vector_to_array(F.col(f"s.{m}")).alias(m) for m in ("max", "variance", "normL1", "normL2")])
    return arrays.select(F.posexplode(F.arrays_zip("max", "variance", "normL1", "normL2")).alias("dimension", "z")) \
        .select(F.col("dimension").cast("int"), F.col("z.max").alias("max"), F.col("z.variance").alias("variance"),
                F.col("z.normL1").alias("l1"), F.col("z.normL2").alias("l2"))


def fit_elastic_net(df: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10000,
                    features: str = "features", label: str = "label"):
    return LinearRegression(regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter,
                            featuresCol=features, labelCol=label).fit(df)


def fit_glm(df: DataFrame, family: str = "gaussian", link: str = "identity", reg: float = 0.3, max_iter: int = 10,
            features: str = "features", label: str = "label"):
    return GeneralizedLinearRegression(family=family, link=link, regParam=reg, maxIter=max_iter,
                                       featuresCol=features, labelCol=label).fit(df)


def fit_multinomial_logistic(df: DataFrame, features: str = "features", label: str = "label", max_iter: int = 100):
    """Multinomial logistic regression by L-BFGS with no intercept and no penalty."""
    return LogisticRegression(family="multinomial", fitIntercept=False, regParam=0.0, maxIter=max_iter,
                              featuresCol=features, labelCol=label).fit(df)


def tree_pipeline(max_categories: int = 4, seed: int = 7, label: str = "label", features: str = "features") -> Pipeline:
    """Label indexer, feature indexer and decision tree."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="skip"),
        VectorIndexer(inputCol=features, outputCol="indexed", maxCategories=max_categories),
        DecisionTreeClassifier(labelCol="label_index", featuresCol="indexed", seed=seed),
    ])


def fit_tree_pipeline(df: DataFrame, max_categories: int = 4, seed: int = 7) -> PipelineModel:
    return tree_pipeline(max_categories, seed).fit(df)


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, accuracy and test error (the overall precision equals accuracy)."""
    acc = F.avg((F.col(label) == F.col(prediction)).cast("double"))
    return df.agg(F.count(F.lit(1)).alias("n"), acc.alias("accuracy")).select(
        "n", "accuracy", (1 - F.col("accuracy")).alias("test_error"))


def fit_kmeans(df: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, features: str = "features",
               prediction: str = "cluster"):
    """K-means; the model gives centres and ``summary.trainingCost`` (squared-error cost)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol=prediction).fit(df)


def score_with_saved_model(model, path: str, df: DataFrame) -> DataFrame:
    """Save a fitted pipeline model with its stages to a new ``path``, load it back and score ``df``
    with the loaded copy. An existing path is never replaced."""
    model.write().save(path)
    return PipelineModel.load(path).transform(df)
