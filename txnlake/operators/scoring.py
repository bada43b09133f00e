"""Scoring transactions with a fraud model.

A model takes four inputs in this order: amount, holder-to-merchant distance, category and
day part.  Two kinds of model are served:

* MLlib pipeline models run inside the JVM through ``transform``;
* Python models -- any object with ``predict(frame) -> array`` -- are loaded once on the
  driver, broadcast, and applied per Arrow batch by a pandas UDF, never per row.

A row with a NULL input keeps its place and gets a NULL prediction; predictions are FLOAT.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schema import MODEL_INPUTS, PREDICTION

RULE_AMOUNT = 120.0
RULE_NIGHT_PARTS = ("Madrugada", "Noite")
RULE_CATEGORY = "online_retail"
RULE_DISTANCE = 1.0


class RuleModel:
    """Stand-in fraud model: 1.0 when a large amount falls at night, or an online
    purchase is far from home; else 0.0.

    It uses all four inputs, so inputs passed in the wrong order show.
    """

    def __init__(self, amount: float = RULE_AMOUNT, night_parts: Sequence[str] = RULE_NIGHT_PARTS,
                 category: str = RULE_CATEGORY, distance: float = RULE_DISTANCE):
        self.amount = amount
        self.night_parts = tuple(night_parts)
        self.category = category
        self.distance = distance

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        amt, dist, cat, part = (features.iloc[:, i] for i in range(4))
        night = part.isin(self.night_parts).to_numpy()
        large = (amt.to_numpy(dtype="float64") > self.amount) & night
        far_online = (cat.to_numpy() == self.category) & (dist.to_numpy(dtype="float64") > self.distance)
        return (large | far_online).astype("float64")

    def as_column(self, amt: Column, dist: Column, cat: Column, part: Column) -> Column:
        """The same rule as a Spark expression, for plans that stay in the JVM."""
        hit = ((amt > F.lit(self.amount)) & part.isin(*self.night_parts)) | \
              ((cat == F.lit(self.category)) & (dist > F.lit(self.distance)))
        return (F.when(amt.isNull() | dist.isNull() | cat.isNull(), F.lit(None))
                 .when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


# --- saving and loading Python models through Spark's file systems -----------------------

def save_python_model(spark: SparkSession, model, path: str) -> str:
    """Pickle a model into a one-row Parquet table, so any Hadoop file system can hold it."""
    blob = pickle.dumps(model)
    spark.createDataFrame([(bytearray(blob),)], "model binary").coalesce(1) \
         .write.mode("errorifexists").parquet(path)
    return path


def load_python_model(spark: SparkSession, path: str):
    """Load a pickled model once, on the driver.  Only load paths you trust."""
    row = spark.read.parquet(path).first()
    return pickle.loads(bytes(row["model"]))


# --- applying a model ---------------------------------------------------------------------

def portable_bytes(model) -> bytes:
    """Pickle a model for the executors.

    A model class defined in this package is pickled by value, so executors need only the
    libraries the model itself uses, not this package.  Classes from other installed
    libraries are pickled by reference, as usual.
    """
    import importlib

    from pyspark import cloudpickle
    module_name = type(model).__module__
    if module_name.split(".")[0] != __name__.split(".")[0]:
        return cloudpickle.dumps(model)
    module = importlib.import_module(module_name)
    cloudpickle.register_pickle_by_value(module)
    try:
        return cloudpickle.dumps(model)
    finally:
        cloudpickle.unregister_pickle_by_value(module)


def _predict_udf(model_bc):
    @F.pandas_udf(T.FloatType())
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        model = pickle.loads(model_bc.value)
        for amt, dist, cat, part, filled in batches:
            frame = pd.DataFrame({"f0": amt, "f1": dist, "f2": cat, "f3": part})
            complete = filled.to_numpy(bool)
            out = pd.array([pd.NA] * len(frame), dtype="Float32")
            if complete.any():
                out[complete] = np.asarray(model.predict(frame[complete]), dtype="float32")
            yield pd.Series(out)
    return predict


def score_python(df: DataFrame, model, features: Sequence[str] = MODEL_INPUTS,
                 output: str = PREDICTION) -> DataFrame:
    """Append ``output`` from a Python model, broadcast once and applied per Arrow batch.

    Each task unpickles the broadcast model once and reuses it for all its batches.
    """
    spark = df.sparkSession
    model_bc = spark.sparkContext.broadcast(portable_bytes(model))
    # pandas cannot tell NULL from NaN, which is a value the model may score.
    filled = reduce(and_, [F.col(c).isNotNull() for c in features])
    return df.withColumn(output, _predict_udf(model_bc)(*[F.col(c) for c in features], filled))


def score_mllib(df: DataFrame, model, features: Sequence[str] = MODEL_INPUTS,
                output: str = PREDICTION) -> DataFrame:
    """Append ``output`` from a fitted MLlib pipeline whose inputs are named ``f0``..``f3``.

    Inputs are filled before the vector assembler (which rejects NULLs) and the
    prediction of a row with any NULL input is set back to NULL.
    """
    names = [f"f{i}" for i in range(len(features))]
    missing = None
    for c in features:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    prepared = df.withColumn("_missing", missing)
    for name, c, dtype in zip(names, features, [df.schema[c].dataType for c in features]):
        fill = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0.0)
        prepared = prepared.withColumn(name, F.coalesce(F.col(c), fill))
    scored = model.transform(prepared)
    pred = F.when(F.col("_missing"), F.lit(None)).otherwise(F.col("prediction")).cast("float")
    return scored.select(*df.columns, pred.alias(output))


def score(df: DataFrame, model, features: Sequence[str] = MODEL_INPUTS,
          output: str = PREDICTION, in_jvm: bool = False) -> DataFrame:
    """Append the model's prediction for ``features`` (in model order) as FLOAT.

    MLlib models run in the JVM.  A Python model is broadcast and applied per Arrow batch;
    with ``in_jvm`` a model that can state itself as a Spark expression (``as_column``)
    is evaluated inside generated code instead, with no Python workers at all.
    """
    from pyspark.ml import Model
    if isinstance(model, Model):
        return score_mllib(df, model, features, output)
    if in_jvm and hasattr(model, "as_column"):
        return df.withColumn(output, model.as_column(*[F.col(c) for c in features]).cast("float"))
    return score_python(df, model, features, output)


def rule_prediction(model: RuleModel, features: Sequence[str] = MODEL_INPUTS) -> Column:
    """The rule model as a Column over ``features`` in model order."""
    return model.as_column(*[F.col(c) for c in features])


# --- SQL statements of the same results, for DuckDB ----------------------------------------

RULE_PREDICTION_SQL_EXPR = """CAST(CASE WHEN {amt} IS NULL OR {dist} IS NULL OR {cat} IS NULL THEN NULL
            WHEN ({amt} > 120 AND {part} IN ('Madrugada', 'Noite'))
              OR ({cat} = 'online_retail' AND {dist} > 1.0) THEN 1.0 ELSE 0.0 END AS FLOAT)"""
