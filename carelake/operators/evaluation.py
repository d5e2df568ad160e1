"""Distributed evaluation of a risk score against readmission labels.

Every metric is an aggregate over the scored rows (or over their distinct
scores), so nothing but the final figures reaches the driver.  The scored
set pairs predictions with the split on ``patient_id``; the predicted class
is ``score >= threshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import running_totals


def scored_set(predictions: DataFrame, split: DataFrame, threshold: float = 0.5,
               score: str = "readmission_risk_score") -> DataFrame:
    """Split rows joined to their patient's score, with actual and predicted class."""
    carried = [c for c in _EXTREME_FEATURES if c in predictions.columns]
    p = predictions.select("patient_id", F.col(score).alias("score"), *carried)
    s = split.select("patient_id", F.col("has_readmission").alias("actual"), "split")
    joined = s.join(p, "patient_id")
    return joined.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))


_EXTREME_FEATURES = ["feature_age", "feature_total_encounters", "feature_readmission_rate",
                     "feature_emergency_visits"]


def _test(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "test")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts for all four (actual, predicted) pairs of the test rows, zeros included."""
    t = _test(scored)
    return t.agg(*[F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
                   for a in (0, 1) for p in (0, 1)]).select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
        for a in (0, 1) for p in (0, 1)])).alias("m")).select("m.*")


def _ratio0(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Train and test accuracy; test precision, recall and F1 for class 1 (0 on a zero denominator)."""
    a, p, sp = F.col("actual"), F.col("predicted"), F.col("split")
    agg = scored.agg(
        F.count_if(sp == "train").alias("n_train"), F.count_if((sp == "train") & (a == p)).alias("ok_train"),
        F.count_if(sp == "test").alias("n_test"), F.count_if((sp == "test") & (a == p)).alias("ok_test"),
        F.count_if((sp == "test") & (a == 1) & (p == 1)).alias("tp"),
        F.count_if((sp == "test") & (a == 0) & (p == 1)).alias("fp"),
        F.count_if((sp == "test") & (a == 1) & (p == 0)).alias("fn"))
    prec = _ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        F.try_divide(F.col("ok_train").cast("double"), F.col("n_train").cast("double")).alias("train_accuracy"),
        F.try_divide(F.col("ok_test").cast("double"), F.col("n_test").cast("double")).alias("test_accuracy"),
        prec.alias("precision"), rec.alias("recall"),
        _ratio0(F.lit(2.0) * prec * rec, prec + rec).alias("f1"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows, with macro and weighted averages."""
    t = _test(scored)
    a, p = F.col("actual"), F.col("predicted")
    agg = t.agg(F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("ok"),
                *[F.count_if((a == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
                *[F.count_if(p == c).alias(f"pp{c}") for c in (0, 1)],
                *[F.count_if(a == c).alias(f"s{c}") for c in (0, 1)])
    per = []
    for c in (0, 1):
        prec = _ratio0(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = _ratio0(F.col(f"tp{c}"), F.col(f"s{c}"))
        per.append((prec, rec, _ratio0(F.lit(2.0) * prec * rec, prec + rec), F.col(f"s{c}")))
    acc = _ratio0(F.col("ok"), F.col("n"))
    rows = [F.struct(F.lit(str(c)).alias("label"), m[0].alias("precision"), m[1].alias("recall"),
                     m[2].alias("f1"), m[3].alias("support")) for c, m in zip((0, 1), per)]
    macro = [(per[0][i] + per[1][i]) / 2 for i in range(3)]
    weighted = [_ratio0(per[0][i] * per[0][3] + per[1][i] * per[1][3], F.col("n")) for i in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"), macro[1].alias("recall"),
                         macro[2].alias("f1"), F.col("n").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"), F.col("n").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("n").alias("support")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _score_steps(scored: DataFrame) -> DataFrame:
    """Per distinct test score: positives and negatives at it (pos, neg) and above it (pos_above, neg_above).

    The running totals are spread over ranges of the score, so a model that
    gives nearly every row its own score is no single task.
    """
    per = (_test(scored).where(F.col("score").isNotNull()).groupBy("score")
           .agg(F.count_if(F.col("actual") == 1).alias("pos"), F.count_if(F.col("actual") == 0).alias("neg")))
    return running_totals(per, [], [F.col("score").desc()], {"pos_above": "pos", "neg_above": "neg"})


def roc_curve(scored: DataFrame) -> DataFrame:
    """False and true positive rates at each distinct test score, plus the origin (null threshold)."""
    totals = _test(scored).agg(F.count_if(F.col("actual") == 1).alias("P"), F.count_if(F.col("actual") == 0).alias("N"))
    reached = lambda above, at, total: F.try_divide((F.col(above) + F.col(at)).cast("double"), F.col(total).cast("double"))
    pts = _score_steps(scored).crossJoin(F.broadcast(totals)).select(
        F.col("score").alias("threshold"), reached("neg_above", "neg", "N").alias("fpr"),
        reached("pos_above", "pos", "P").alias("tpr"))
    origin = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                                 F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve: P(random positive outscores random negative), ties counting half."""
    totals = _test(scored).agg(F.count_if(F.col("actual") == 1).alias("positives"),
                               F.count_if(F.col("actual") == 0).alias("negatives"))
    wins = _score_steps(scored).agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") * F.lit(0.5))).alias("wins"),
        F.sum("pos").alias("sp"), F.sum("neg").alias("sn"))
    return wins.crossJoin(totals).select(
        F.when((F.col("sp") > 0) & (F.col("sn") > 0),
               F.col("wins") / (F.col("sp").cast("double") * F.col("sn").cast("double"))).alias("roc_auc"),
        "positives", "negatives")


def score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Rows per equal-width bin of each class's own score range, all bins listed."""
    t = _test(scored).where(F.col("score").isNotNull())
    stats = t.groupBy("actual").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = t.join(F.broadcast(stats), "actual").withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("score") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy("actual", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select("actual", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["actual", "bin"], "left").select(
        "actual", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def extreme_predictions(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest and k lowest scored test patients with outcome and key features.

    Each end is a global top-k (``orderBy().limit``), which Spark computes
    as a per-partition top-k followed by a single small merge.
    """
    t = _test(scored).where(F.col("score").isNotNull())
    ends = []
    for end, order in (("highest", F.col("score").desc()), ("lowest", F.col("score").asc())):
        top = t.orderBy(order, F.col("patient_id").asc()).limit(k)
        w = Window.orderBy(order, F.col("patient_id").asc())
        ends.append(top.withColumn("rank", F.row_number().over(w)).withColumn("end", F.lit(end)))
    both = ends[0].unionByName(ends[1])
    return both.select(
        "end", "rank", "patient_id", "actual", "predicted", F.col("score").alias("probability"),
        "feature_age", "feature_total_encounters", "feature_readmission_rate", "feature_emergency_visits")
