"""ML jobs over the sample files: fee regression (LIBSVM), vehicle class logistic regression (LIBSVM)
and vehicle kind classification and clustering from axles, weight and length (dense lines)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.ml import models
from laneway.ml.features import WoeEncoder, fit_woe_maps, sparse_dimension_stats, split_by_key
from laneway.ml.regression import (
    coefficient_table, cross_validated_errors, fit_least_squares, grams_by_fold, linear_prediction, regression_metrics)
from laneway.session import scratch_dir
from laneway.sources.files import scan_libsvm
from laneway.sources.samples import data_set, parse_labeled_vectors, parse_sparse_records, to_feature_vector

KEY = ["source", "line_no"]


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "sample_lines")


def parse_sparse_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM sample lines parsed into labels and 0-based sparse vectors, with the data set width."""
    lines = sample_lines(spark, data_dir).where(F.col("source").endswith(".svm"))
    return parse_sparse_records(lines).select("source", "line_no", "valid", "label", "indices", "values", "width")


def parse_labeled_dense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """'label,axles weight length' sample lines parsed into a text label and a feature array."""
    lines = sample_lines(spark, data_dir).where(F.col("source").endswith(".csv"))
    return parse_labeled_vectors(lines).select("source", "line_no", "valid", "label", "features")


def sparse_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    p = parse_sparse_sample_lines(spark, data_dir)
    return p.where(F.col("valid") & (data_set(F.col("source")) == name))


def dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_labeled_dense_lines(spark, data_dir).where("valid").select(
        *KEY, "label", array_to_vector("features").alias("features"))


def _width(rows: DataFrame) -> int:
    w = rows.agg(F.max("width")).first()[0]
    return int(w or 0)


def feature_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension of the vehicle-class vectors: max, sample variance, L1 and L2 norm."""
    rows = sparse_rows(spark, data_dir, "vclass")
    return sparse_dimension_stats(rows, _width(rows))


def index_vehicle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels indexed by frequency (ties by text), with counts and the label each index maps back to."""
    rows = dense_rows(spark, data_dir)
    model, _ = models.index_labels(rows, "label")
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    restored = models.restore_labels(model.transform(counts), "label_index", model.labels)
    return restored.select("label", "label_index", "n", "restored")


def index_categorical_axle_features(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Per dimension and distinct value: whether the dimension is categorical and the value's category."""
    rows = dense_rows(spark, data_dir)
    model, _ = models.index_categorical_features(rows, "features", max_categories)
    cats = [(int(d), float(v), float(i)) for d, m in model.categoryMaps.items() for v, i in m.items()]
    cat_df = spark.createDataFrame(cats, "dimension int, value double, category double")
    categorical = spark.createDataFrame([(int(d),) for d in model.categoryMaps] or [(-1,)], "dimension int") \
        .withColumn("categorical", F.lit(True))
    values = rows.select(F.posexplode(vector_to_array("features")).alias("dimension", "value")) \
        .select(F.col("dimension").cast("int"), "value").distinct()
    return (values.join(categorical, "dimension", "left").join(cat_df, ["dimension", "value"], "left")
            .select("dimension", "value", F.coalesce("categorical", F.lit(False)).alias("categorical"),
                    "category"))


def scaled_axle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dense_rows(spark, data_dir)
    return models.scale_features(rows, "features", with_mean=False)[1]


def scale_axle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature divided by its sample standard deviation (0 where the deviation is 0), not centred."""
    return scaled_axle_rows(spark, data_dir).select(*KEY, vector_to_array("scaled_vec").alias("scaled"))


def split_train_test(spark: SparkSession, data_dir: str, train_weight: float = 0.7, seed: int = 42) -> DataFrame:
    """Valid dense sample rows split 70/30 by a seeded hash of their key."""
    return split_by_key(dense_rows(spark, data_dir), KEY, train_weight, seed).select(*KEY, "part")


def woe_encode_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axle count and weight band replaced by their weight of evidence for the freight class.

    The maps are fitted from the sample rows (category counts aggregated in Spark), then supplied to
    the encoder, which looks each value up natively.
    """
    rows = dense_rows(spark, data_dir).select(
        *KEY, "label", vector_to_array("features").alias("f")).select(
        *KEY, "label", F.col("f")[0].cast("int").cast("string").alias("axles"),
        F.floor(F.col("f")[1] / 10).cast("int").cast("string").alias("weight_band"),
        (F.col("label") == "freight").cast("int").alias("is_freight"))
    maps = fit_woe_maps(rows, ["axles", "weight_band"], "is_freight")
    enc = WoeEncoder(inputCols=["axles", "weight_band"], outputCols=["axles_woe", "weight_band_woe"],
                     maps=[maps["axles"], maps["weight_band"]])
    return enc.transform(rows).drop("is_freight")


def _fee_rows(spark, data_dir):
    rows = sparse_rows(spark, data_dir, "fee")
    return rows, _width(rows)


def fee_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least-squares coefficients (least-norm when not unique) of fee on its features."""
    b, w = fit_least_squares(sparse_rows(spark, data_dir, "fee"))
    return coefficient_table(spark, b, w)


def fee_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R squared of the least-squares fee fit on its own rows."""
    rows = sparse_rows(spark, data_dir, "fee")
    b, w = fit_least_squares(rows)
    return regression_metrics(rows.withColumn("prediction", linear_prediction(b, w)), "label", "prediction")


def _fee_vectors(spark, data_dir):
    rows, width = _fee_rows(spark, data_dir)
    return rows.select(*KEY, "label", to_feature_vector(width).alias("features")), width


def fee_elastic_net(spark: SparkSession, data_dir: str, reg: float = 0.3, l1_ratio: float = 0.8,
                    max_iter: int = 10000) -> DataFrame:
    """Elastic-net regression of fee: coefficients, objective history and residuals in one long table
    (section, item, value)."""
    rows, width = _fee_vectors(spark, data_dir)
    model = models.fit_elastic_net(rows, reg, l1_ratio, max_iter)
    coef = [("coefficient", "intercept", float(model.intercept))] + \
        [("coefficient", str(i), float(x)) for i, x in enumerate(model.coefficients.toArray())]
    hist = [("objective", str(i), float(x)) for i, x in enumerate(model.summary.objectiveHistory)]
    head = spark.createDataFrame(coef + hist, "section string, item string, value double")
    resid = model.transform(rows).select(
        F.lit("residual").alias("section"), F.concat_ws(":", "source", F.col("line_no").cast("string")).alias("item"),
        (F.col("label") - F.col("prediction")).alias("value"))
    return head.unionByName(resid)


def fee_penalty_selection(spark: SparkSession, data_dir: str, penalties: Sequence[float] = (0.03, 0.1, 0.3, 1.0, 3.0), l1_ratio: float = 0.8,
                          folds: int = 5, path: str | None = None) -> DataFrame:
    """Choose the penalty of the fee model by cross-validation; the model fitted with it on all rows is saved to ``path``.

    The samples are read once for all folds and penalties: what the fits need of a fold is a small matrix of sums.
    """
    rows, width = _fee_rows(spark, data_dir)
    errors = cross_validated_errors(grams_by_fold(rows, width, F.pmod("line_no", F.lit(folds))), penalties, l1_ratio)
    best = min(errors, key=lambda p: (errors[p], -p))
    vectors = rows.select("label", to_feature_vector(width).alias("features"))
    models.fit_elastic_net(vectors, best, l1_ratio).save(path or scratch_dir(spark, "fee-model"))
    return spark.createDataFrame([(float(p), e, p == best) for p, e in errors.items()], "penalty double, mean_rmse double, chosen boolean")


def fee_glm(spark: SparkSession, data_dir: str, reg: float = 0.3, max_iter: int = 10) -> DataFrame:
    """Gaussian identity-link GLM of fee: per term coefficient, standard error, t and p value, with the
    model's dispersion, deviances, residual degrees of freedom and AIC on every row."""
    rows, width = _fee_vectors(spark, data_dir)
    model = models.fit_glm(rows, "gaussian", "identity", reg, max_iter)
    s = model.summary
    terms = [str(i) for i in range(width)] + ["intercept"]
    coefs = list(model.coefficients.toArray()) + [model.intercept]
    try:
        se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    except Exception:
        se = tv = pv = [None] * len(terms)
    out = [(t, float(c), *(None if x is None else float(x) for x in (a, b_, c_)))
           for t, c, a, b_, c_ in zip(terms, coefs, se, tv, pv)]
    df = spark.createDataFrame(out, "term string, coefficient double, std_error double, t_value double, p_value double")
    return df.select("*", F.lit(float(s.dispersion)).alias("dispersion"),
                     F.lit(float(s.nullDeviance)).alias("null_deviance"),
                     F.lit(float(s.deviance)).alias("deviance"),
                     F.lit(int(s.residualDegreeOfFreedom)).alias("residual_dof"),
                     F.lit(float(s.aic)).alias("aic"))


def fee_glm_residuals(spark: SparkSession, data_dir: str, reg: float = 0.3, max_iter: int = 10) -> DataFrame:
    """What the model of ``fee_glm`` predicts for each fee sample, and how far the fee is from it."""
    rows, _ = _fee_vectors(spark, data_dir)
    predicted = models.fit_glm(rows, "gaussian", "identity", reg, max_iter).transform(rows)
    return predicted.select(*KEY, "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def vclass_logistic(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Ten-class multinomial logistic regression (no intercept, no penalty) on a 60/40 seeded split;
    predictions and their probability for the held-out rows."""
    rows = sparse_rows(spark, data_dir, "vclass")
    width = _width(rows)
    vec = split_by_key(rows.select(*KEY, "label", to_feature_vector(width).alias("features")), KEY, 0.6, seed)
    classes = (F.col("label") >= 0) & (F.col("label") <= 9) & (F.col("label") == F.floor("label"))
    train = vec.where((F.col("part") == "train") & classes)
    model = models.fit_multinomial_logistic(train)
    test = model.transform(vec.where(F.col("part") == "test"))
    return test.select(*KEY, "label", "prediction",
                       F.array_max(vector_to_array("probability")).alias("probability"))


def vehicle_pipeline(max_categories: int = 4, seed: int = 7) -> Pipeline:
    """Label indexer, feature indexer and decision tree (labels are restored after prediction)."""
    return models.tree_pipeline(max_categories, seed)


def vehicle_tree_predictions(spark: SparkSession, data_dir: str, seed: int = 5, train_weight: float = 0.7,
                             description_path: str | None = None) -> DataFrame:
    rows = dense_rows(spark, data_dir)
    indexers = Pipeline(stages=vehicle_pipeline().getStages()[:2]).fit(rows)
    indexed = split_by_key(indexers.transform(rows), KEY, train_weight, seed)
    tree = vehicle_pipeline().getStages()[2].fit(indexed.where(F.col("part") == "train"))
    path = description_path or scratch_dir(spark, "vehicle-tree")
    spark.createDataFrame([(tree.toDebugString,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return models.restore_labels(tree.transform(indexed.where(F.col("part") == "test")), "prediction",
                                 indexers.stages[0].labels, "predicted_label")


def vehicle_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree predictions of vehicle kind for the held-out 30% (indexers fitted on all rows)."""
    return vehicle_tree_predictions(spark, data_dir).select(*KEY, "label", "predicted_label")


def vehicle_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and test error of the vehicle tree on its held-out rows."""
    return models.classification_metrics(vehicle_tree_classifier(spark, data_dir), "label", "predicted_label")


def axle_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Two clusters of scaled (axles, weight, length), centres fitted on a seeded 80% and every row assigned."""
    rows = split_by_key(scaled_axle_rows(spark, data_dir), KEY, 0.8, seed)
    model = models.fit_kmeans(rows.where(F.col("part") == "train"), k, seed, max_iter, features="scaled_vec")
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    assigned = model.transform(rows).select(*KEY, F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(centres), "cluster").select(*KEY, "cluster", "centre")


def cluster_libsvm_samples(spark: SparkSession, path: str, k: int = 2, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Cluster the samples of the LIBSVM files at ``path`` on scaled features: centre, size and cost of each cluster.

    The cost is the sum of squared distances to the centre.
    """
    _, scaled = models.scale_features(scan_libsvm(spark, path), "features")
    model = models.fit_kmeans(scaled, k, seed, max_iter, features="scaled_vec")
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    squares = F.zip_with(vector_to_array("scaled_vec"), "centre", lambda x, c: (x - c) * (x - c))
    sizes = model.transform(scaled).join(F.broadcast(centres), "cluster").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("cost"))
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "centre", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("cost", F.lit(0.0)).alias("cost"))


def saved_model_scoring(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the vehicle pipeline on all rows, save it, load it back and score every row with both."""
    rows = dense_rows(spark, data_dir)
    model = vehicle_pipeline().fit(rows)
    target = path or scratch_dir(spark, "vehicle-model")
    labels = model.stages[0].labels
    before = models.restore_labels(model.transform(rows), "prediction", labels, "predicted_before")
    after = models.restore_labels(models.score_with_saved_model(model, target, rows), "prediction", labels,
                                  "predicted_after")
    return before.select(*KEY, "label", "predicted_before").join(after.select(*KEY, "predicted_after"), KEY)
