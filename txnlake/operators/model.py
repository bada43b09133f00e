"""Training fraud models with MLlib on the four model inputs.

Inputs, in model order: amount, holder-to-merchant distance, category, day part.  The two
text inputs are indexed (unseen values get their own index) and kept categorical, so trees
split on category sets rather than on index order.  Training, threshold tuning and scoring
are distributed; nothing is collected but the fitted model and a few counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import count_where

MODEL_FEATURES = ["f0", "f1", "f2", "f3"]
LABEL = "label"
# Candidate decision thresholds on the fraud probability.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def as_model_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Copy the four inputs, in model order, to the names the pipelines read."""
    return df.withColumns({name: F.col(c) for name, c in zip(MODEL_FEATURES, features)})


def _indexers(train: DataFrame):
    cat = StringIndexer(inputCol="f2", outputCol="f2_idx", handleInvalid="keep",
                        stringOrderType="alphabetAsc").fit(train)
    part = StringIndexer(inputCol="f3", outputCol="f3_idx", handleInvalid="keep",
                         stringOrderType="alphabetAsc").fit(train)
    return cat, part


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["f0", "f1", "f2_idx", "f3_idx"], outputCol="features")


def _max_bins(cat, part) -> int:
    # categorical splits need a bin per category, unseen values included
    return max(32, len(cat.labelsArray[0]) + 1, len(part.labelsArray[0]) + 1)


def fit_fraud_classifier(train: DataFrame, seed: int = 7, kind: str = "forest",
                         trees: int = 50, max_depth: int = 8, max_iter: int = 20) -> PipelineModel:
    """A tree ensemble on the four inputs, with the decision threshold tuned for F1 on the
    training rows.  ``train`` carries ``f0``..``f3`` and ``label`` (0 or 1).

    ``kind="forest"`` grows all trees of a random forest together, one pass over the data
    per tree level; ``kind="gbt"`` boosts ``max_iter`` trees one after another.
    """
    cat, part = _indexers(train)
    assembler = _assembler()
    prepared = assembler.transform(part.transform(cat.transform(train)))
    bins = _max_bins(cat, part)
    if kind == "forest":
        estimator = RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=trees,
                                           maxDepth=max_depth, maxBins=bins, seed=seed)
    elif kind == "gbt":
        estimator = GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=max_iter,
                                  maxDepth=min(max_depth, 5), maxBins=bins, seed=seed)
    else:
        raise ValueError(kind)
    fitted = estimator.fit(prepared)
    threshold = tune_threshold(fitted.transform(prepared))
    fitted.setThresholds([1.0 - threshold, threshold])
    return PipelineModel(stages=[cat, part, assembler, fitted])


def tune_threshold(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> float:
    """The probability cut with the best F1, from one aggregate over all scored rows."""
    p1 = vector_to_array(F.col("probability"))[1]
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = p1 > F.lit(t)
        aggs += [count_where(flagged & (F.col(LABEL) == 1)).alias(f"tp{i}"),
                 count_where(flagged & (F.col(LABEL) == 0)).alias(f"fp{i}")]
    aggs.append(count_where(F.col(LABEL) == 1).alias("pos"))
    row = scored.agg(*aggs).first()
    best, best_f1 = 0.5, -1.0
    for i, t in enumerate(thresholds):
        tp, fp, pos = row[f"tp{i}"], row[f"fp{i}"], row["pos"]
        f1 = 2 * tp / (2 * tp + fp + (pos - tp)) if tp else 0.0
        if f1 > best_f1:
            best, best_f1 = t, f1
    return best


def fit_decision_tree(train: DataFrame, max_depth: int = 5) -> PipelineModel:
    """A single decision tree on the four inputs."""
    cat, part = _indexers(train)
    assembler = _assembler()
    prepared = assembler.transform(part.transform(cat.transform(train)))
    tree = DecisionTreeClassifier(labelCol=LABEL, featuresCol="features", maxDepth=max_depth,
                                  maxBins=_max_bins(cat, part)).fit(prepared)
    return PipelineModel(stages=[cat, part, assembler, tree])


def predict(model: PipelineModel, df: DataFrame, output: str = "fraud_prediction") -> DataFrame:
    """``df`` (carrying ``f0``..``f3``) with the model's class as FLOAT in ``output``."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, F.col("prediction").cast("float").alias(output))
