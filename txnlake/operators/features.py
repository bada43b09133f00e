"""Scoring features: the epoch as text, hour, day part and holder-to-merchant distance.

One row-wise function serves batch and streaming plans.  No step shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import day_part, epoch_hour, epoch_to_text, planar_distance
from txnlake.schema import MODEL_INPUTS


def derive_features(raw: DataFrame) -> DataFrame:
    """Replace ``unix_time`` by its text and append hour, day part and distance.

    The hour comes from the epoch seconds (UTC), never from ``trans_date_trans_time``;
    the two disagree by the holder's time-zone offset.
    """
    hour = epoch_hour(F.col("unix_time"))
    return raw.withColumns({
        "unix_time": epoch_to_text(F.col("unix_time")),
        "hour": hour,
        "time_category": day_part(hour),
        "distancia_cliente_comerciante": planar_distance(
            F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")),
    })


def select_features(df: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """The model's inputs alone, in model order: amount, distance, category, day part."""
    return df.select(*columns)


def with_silver_features(silver: DataFrame) -> DataFrame:
    """Silver rows with the scoring path's hour, day part and distance from silver names."""
    hour = epoch_hour(F.col("unix_time"))
    return silver.withColumns({
        "hour": hour,
        "time_category": day_part(hour),
        "distancia_cliente_comerciante": planar_distance(
            F.col("latitude"), F.col("longitude"),
            F.col("latitude_comerciante"), F.col("longitude_comerciante")),
    })


# --- SQL statements of the same results, for DuckDB ------------------------------------

EPOCH_HOUR_SQL_EXPR = "CAST(((({epoch} % 86400) + 86400) % 86400) // 3600 AS INTEGER)"
DAY_PART_SQL_EXPR = """CASE WHEN {hour} >= 0 AND {hour} < 6 THEN 'Madrugada'
            WHEN {hour} >= 6 AND {hour} < 12 THEN 'Manhã'
            WHEN {hour} >= 12 AND {hour} < 18 THEN 'Tarde' ELSE 'Noite' END"""
DISTANCE_SQL_EXPR = "sqrt(pow({mlat} - {lat}, 2) + pow({mlon} - {lon}, 2))"

DERIVE_FEATURES_SQL = f"""
SELECT "Unnamed", trans_date_trans_time, cc_num, merchant, category, amt, "first", "last",
       gender, street, city, state, zip, lat, "long", city_pop, job, dob, trans_num,
       strftime(make_timestamp(CAST(unix_time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS unix_time,
       merch_lat, merch_long, is_fraud, merch_zipcode, source_file, hour,
       {DAY_PART_SQL_EXPR.format(hour="hour")} AS time_category,
       {DISTANCE_SQL_EXPR.format(lat="lat", lon='"long"', mlat="merch_lat", mlon="merch_long")}
         AS distancia_cliente_comerciante
FROM (SELECT *, {EPOCH_HOUR_SQL_EXPR.format(epoch="unix_time")} AS hour FROM card_txns) t
"""

# Silver rows (as the CTE ``silver``) with the scoring features from silver names.
SILVER_FEATURES_SQL_SELECT = f"""
SELECT *, {DAY_PART_SQL_EXPR.format(hour="hour")} AS time_category,
       {DISTANCE_SQL_EXPR.format(lat="latitude", lon="longitude", mlat="latitude_comerciante",
                                 mlon="longitude_comerciante")} AS distancia_cliente_comerciante
FROM (SELECT *, {EPOCH_HOUR_SQL_EXPR.format(epoch="unix_time")} AS hour FROM silver) s
"""
