"""Training, scoring and evaluating MLlib classifiers on feature tables.

Feature tables hold ``features`` as array<double> and ``label`` as bigint;
``prepare`` turns them into the (vector, double) columns MLlib estimators
read.  Evaluation returns one-row DataFrames, so metrics stay distributed
aggregations rather than driver-side numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import overall_accuracy
from tessera.session import work_dir

FEATURES, LABEL = "features", "label_index"


def prepare(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Add the vector and double label columns MLlib reads (``features``, ``label_index``)."""
    out = df.withColumn(FEATURES, array_to_vector(F.col(features)))
    if label in df.columns:
        out = out.withColumn(LABEL, F.col(label).cast("double"))
    return out


def random_forest(num_trees: int = 10, max_depth: int = 5, seed: int = 42, max_bins: int = 32) -> RandomForestClassifier:
    """The standard forest: Gini, bootstrap, sqrt(features) tried per split, 32 bins."""
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )


def logistic_regression(max_iter: int = 100, reg_param: float = 0.0) -> LogisticRegression:
    """Multinomial logistic regression, L2 penalty on unstandardized coefficients."""
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )


def in_threads(tasks: list[Callable], parallelism: int) -> list:
    """Results of several fits that run at the same time, in order.

    Each runs in a plain thread with its own copy of Spark's local properties.
    MLlib's own parallel tuning hands one copy to all of its threads, where one fit
    may clear a value that another is about to read.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda task: task(), tasks))


class OneVsRestInThreads(OneVsRest):
    """MLlib's one-vs-rest, with the class models fitted by ``in_threads``.

    Every partition of the data sends its own statistics of all features for each level of each
    tree.  So there are no more partitions than cores: what is sent doesn't grow with the rows.
    """

    def _fit(self, dataset: DataFrame) -> OneVsRestModel:
        label, features, binary = self.getLabelCol(), self.getFeaturesCol(), "is_class"
        data = dataset.select(label, features).coalesce(dataset.sparkSession.sparkContext.defaultParallelism).persist()
        classes = int(data.agg(F.max(label)).first()[0]) + 1
        columns = {self.getClassifier().labelCol: binary, self.getClassifier().featuresCol: features}

        def fit(k: int):
            return lambda: self.getClassifier().fit(data.withColumn(binary, (F.col(label) == k).cast("double")), columns)

        models = in_threads([fit(k) for k in range(classes)], self.getParallelism())
        data.unpersist()
        return self._copyValues(OneVsRestModel(models=models))


def gbt_one_vs_rest(max_iter: int = 20, max_depth: int = 5, seed: int = 42, parallelism: int = 10) -> OneVsRest:
    """One boosted-tree binary model per class; the highest margin wins (ties: smaller class)."""
    gbt = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return OneVsRestInThreads(classifier=gbt, featuresCol=FEATURES, labelCol=LABEL, parallelism=parallelism)


def decision_tree(max_depth: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, maxDepth=max_depth, seed=seed)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, smoothing=smoothing, modelType="multinomial")


def estimator_for(family: str, num_trees=None, max_depth=None, max_iter=None, reg_param=None, seed=None) -> Estimator | None:
    """An estimator for a normalised family name; null settings take the family's defaults."""
    seed = 42 if seed is None else int(seed)
    max_depth = 5 if max_depth is None else int(max_depth)
    if family == "random_forest":
        return random_forest(num_trees or 20, max_depth, seed)
    if family == "logistic_regression":
        return logistic_regression(max_iter or 100, 0.0 if reg_param is None else float(reg_param))
    if family == "gbt_one_vs_rest":
        return gbt_one_vs_rest(max_iter or 20, max_depth, seed)
    if family == "decision_tree":
        return decision_tree(max_depth, seed)
    if family == "naive_bayes":
        return naive_bayes()
    return None


def score(model: Model, df: DataFrame) -> DataFrame:
    """Predictions with ``prediction`` and, where the model gives it, ``probability`` as array<double>."""
    out = model.transform(df)
    if "probability" in out.columns:
        out = out.withColumn("probability", vector_to_array("probability"))
    return out


def evaluate(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: n_test, n_correct, accuracy (null when there are no test rows)."""
    acc = overall_accuracy(scored.select(F.col(label).alias("label"), "prediction"))
    return acc.select(F.col("n").alias("n_test"), "n_correct", "accuracy")


def fit_and_evaluate(estimator: Estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on ``train`` (prepared), score ``test`` and return n_train, n_test, n_correct, accuracy.

    When the training set is empty no model is fitted and accuracy is null.
    """
    n_train = train.count()
    spark = train.sparkSession
    if n_train == 0:
        n_test = test.count()
        return spark.createDataFrame([(0, n_test, 0, None)], "n_train bigint, n_test bigint, n_correct bigint, accuracy double")
    model = estimator.fit(train)
    result = evaluate(score(model, test))
    return result.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct", "accuracy")


def softmax_objective(model, train: DataFrame, reg_param: float) -> DataFrame:
    """Mean training log-loss plus reg_param * ||W||^2 / 2 at the model's coefficients."""
    coef = model.coefficientMatrix.toArray()
    penalty = 0.5 * reg_param * float((coef**2).sum())
    probs = score(model, train)
    loss = F.avg(-F.log(F.greatest(F.get(F.col("probability"), F.col(LABEL).cast("int")), F.lit(1e-300))))
    return probs.agg((loss + F.lit(penalty)).alias("train_objective"))


def split_importances(forest: Model) -> DataFrame:
    """``position, importance`` of every feature that a fitted forest splits on.

    A feature's importance is the impurity decrease of its splits, weighted by the
    training rows at each split, summed over all trees and divided by the sum of all
    features.  MLlib's own ``featureImportances`` gives every tree the same weight instead.
    """
    spark = SparkSession.active()
    path = work_dir(spark, "forest") + "/model"
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("nodeData.*").where("leftChild >= 0")
    decrease = F.col("gain") * F.aggregate("impurityStats", F.lit(0.0), lambda total, n: total + n)
    summed = nodes.groupBy(F.col("split.featureIndex").alias("position")).agg(F.sum(decrease).alias("decrease"))
    total = summed.agg(F.sum("decrease")).first()[0]
    return summed.select("position", (F.col("decrease") / F.lit(total)).alias("importance"))
