"""Holder-to-merchant distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.bucketing import range_bucket

# Distance bands in degrees: below 0.5, [0.5, 1), [1, 2), 2 or more; NULL is 'unknown'.
DISTANCE_BAND_EDGES = [None, 0.5, 1.0, 2.0, None]
DISTANCE_BAND_LABELS = ["<0.5", "0.5-1", "1-2", "2+"]
DISTANCE_BAND_NULL = "unknown"


def planar_distance(lat: Column, lon: Column, merch_lat: Column, merch_lon: Column) -> Column:
    """Euclidean distance in raw degrees, with no latitude correction and no wrap at ±180.

    It is a model input, so it keeps the square-root-of-squares form exactly.  Any NULL
    coordinate gives NULL.
    """
    return F.sqrt(F.pow(merch_lat - lat, 2) + F.pow(merch_lon - lon, 2))


def distance_band(distance: Column) -> Column:
    """Band label for a distance in degrees."""
    return range_bucket(distance, DISTANCE_BAND_EDGES, DISTANCE_BAND_LABELS,
                        default=DISTANCE_BAND_LABELS[-1], null_label=DISTANCE_BAND_NULL)
