"""A learned same-letter matcher trained on reviewer verdicts.

Each letter is summarised once (its senders, recipients, canonical dates, years, layers, places,
languages and fonds, all bounded by the letter's few rows); a reviewed pair joins the two
summaries and compares them into numeric features. The model is Spark ML logistic regression
(which standardises the features internally). Scores are cross-fitted: pairs are split into
folds by a hash of the pair, and each fold is scored by a model trained on the other folds only,
so no pair is scored by a model that saw its own reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.functions.text import split_list
from quiltgraph.operators.duplicates import latest_verdicts
from quiltgraph.params import DAY
from quiltgraph.session import checkpoint_dir

FEATURES = ["same_sender", "same_target", "crossed", "same_day", "same_year", "year_gap",
            "day_gap", "no_day", "same_layer", "same_fonds", "from_overlap", "to_overlap",
            "same_language", "both_undated"]


def letter_profiles(edges_clean: DataFrame) -> DataFrame:
    """One row per letter with the sets of values its rows carry."""
    year = F.regexp_extract(F.col("date"), r"(\d{4})", 1)
    rows = edges_clean.select(
        "evt", "source", "target", "datasource", "fonds", "language",
        F.when(F.col("date_type") == DAY, F.col("date")).alias("day"),
        F.when(year != "", year.cast("int")).alias("yr"),
        F.to_date(F.when(F.col("date_type") == DAY, F.col("date")), "dd-MM-yyyy").alias("d"),
        F.explode_outer(F.array_union(F.coalesce(split_list(F.col("sending_place")), F.array()),
                                      F.array())).alias("pf"),
        "target_place")
    rows = rows.withColumn("pt", F.explode_outer(F.coalesce(split_list(F.col("target_place")),
                                                            F.array())))
    return rows.groupBy("evt").agg(
        F.collect_set("source").alias("senders"), F.collect_set("target").alias("targets"),
        F.collect_set("datasource").alias("layers"), F.collect_set("fonds").alias("fonds"),
        F.collect_set("language").alias("languages"), F.collect_set("day").alias("days"),
        F.min("yr").alias("yr"), F.min("d").alias("d"),
        F.collect_set("pf").alias("from_places"), F.collect_set("pt").alias("to_places"))


def _meets(a: Column, b: Column) -> Column:
    return F.arrays_overlap(a, b).cast("double")


def _jaccard(a: Column, b: Column) -> Column:
    u = F.array_size(F.array_union(a, b))
    return F.when(u > 0, F.array_size(F.array_intersect(a, b)) / u).otherwise(0.0)


def pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features comparing the two letters of each pair ``(evt_a, evt_b, ...)``."""
    pa = profiles.select(*[F.col(c).alias(f"a_{c}") for c in profiles.columns])
    pb = profiles.select(*[F.col(c).alias(f"b_{c}") for c in profiles.columns])
    j = pairs.join(pa, pairs["evt_a"] == pa["a_evt"], "left").join(
        pb, pairs["evt_b"] == pb["b_evt"], "left")
    empty = F.array().cast("array<string>")

    def s(side: str, name: str) -> Column:
        return F.coalesce(F.col(f"{side}_{name}"), empty)

    ygap = F.abs(F.col("a_yr") - F.col("b_yr"))
    dgap = F.abs(F.datediff(F.col("a_d"), F.col("b_d")))
    feats = {
        "same_sender": _meets(s("a", "senders"), s("b", "senders")),
        "same_target": _meets(s("a", "targets"), s("b", "targets")),
        "crossed": F.greatest(_meets(s("a", "senders"), s("b", "targets")),
                              _meets(s("a", "targets"), s("b", "senders"))),
        "same_day": _meets(s("a", "days"), s("b", "days")),
        "same_year": F.coalesce((F.col("a_yr") == F.col("b_yr")).cast("double"), F.lit(0.0)),
        "year_gap": F.coalesce(F.log1p(ygap), F.lit(-1.0)),
        "day_gap": F.coalesce(F.log1p(dgap), F.lit(-1.0)),
        "no_day": (F.col("a_d").isNull() | F.col("b_d").isNull()).cast("double"),
        "same_layer": _meets(s("a", "layers"), s("b", "layers")),
        "same_fonds": _meets(s("a", "fonds"), s("b", "fonds")),
        "from_overlap": _jaccard(s("a", "from_places"), s("b", "from_places")),
        "to_overlap": _jaccard(s("a", "to_places"), s("b", "to_places")),
        "same_language": _meets(s("a", "languages"), s("b", "languages")),
        "both_undated": (F.col("a_yr").isNull() & F.col("b_yr").isNull()).cast("double"),
    }
    return j.select(*pairs.columns, *[v.cast("double").alias(k) for k, v in feats.items()])


def labelled_pairs(edges_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest verdict per unordered reviewed pair as a 0/1 label, with its features.

    Only reviewed letters are summarised, however many others the edge table holds.
    """
    v = latest_verdicts(reviews).select(
        "evt_a", "evt_b", F.when(F.col("verdict") == "same", 1).otherwise(0).alias("label"))
    reviewed = v.select(F.explode(F.array("evt_a", "evt_b")).alias("evt")).distinct()
    return pair_features(v, letter_profiles(edges_clean.join(reviewed, "evt", "left_semi")))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the matcher on labelled pair features."""
    return _pipeline().fit(labelled)


def _fold(n_folds: int) -> Column:
    return F.pmod(F.xxhash64("evt_a", "evt_b"), F.lit(n_folds))


def _folded(labelled: DataFrame, n_folds: int) -> DataFrame:
    """Labelled pairs with their fold, checkpointed so the folds' fits reuse one computation."""
    checkpoint_dir(labelled.sparkSession)
    return labelled.withColumn("fold", _fold(n_folds)).checkpoint()


def cross_fitted_scores(labelled: DataFrame, n_folds: int = 5) -> DataFrame:
    """Each pair scored by a model trained without its fold: ``(evt_a, evt_b, label, score)``."""
    data = _folded(labelled, n_folds)
    scored = None
    for k in range(n_folds):
        model = train(data.filter(F.col("fold") != k))
        part = model.transform(data.filter(F.col("fold") == k)).select(
            "evt_a", "evt_b", F.col("label").cast("int"),
            vector_to_array(F.col("probability"))[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def fold_report(labelled: DataFrame, n_folds: int = 5) -> DataFrame:
    """Held-out quality per fold: training and test pairs and the held-out ROC AUC."""
    data = _folded(labelled, n_folds)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    rows = []
    for k in range(n_folds):
        train_part, test_part = data.filter(F.col("fold") != k), data.filter(F.col("fold") == k)
        model = train(train_part)
        auc = evaluator.evaluate(model.transform(test_part))
        rows.append((k, train_part.count(), test_part.count(), float(auc)))
    spark = labelled.sparkSession
    return spark.createDataFrame(rows, "fold int, train_pairs bigint, test_pairs bigint, auc double")
