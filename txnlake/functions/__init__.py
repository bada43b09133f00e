"""Column building blocks: each takes and returns ``pyspark.sql.Column``.

They are plain built-in expressions, so they run inside whole-stage code generation and
serve batch and streaming plans alike.
"""

from txnlake.functions.bucketing import range_bucket
from txnlake.functions.geo import DISTANCE_BAND_EDGES, DISTANCE_BAND_LABELS, distance_band, planar_distance
from txnlake.functions.labels import count_where, fraud_count, fraud_flag, rate_percent
from txnlake.functions.temporal import (
    AGE_BAND_DEFAULT, AGE_BAND_EDGES, AGE_BAND_LABELS, DAY_PART_DEFAULT, DAY_PART_EDGES,
    DAY_PART_LABELS, age_band, age_years, day_part, epoch_hour, epoch_to_text, month_start,
    utc_date,
)
from txnlake.functions.text import is_header_row, normalized_text, valid_card_number

__all__ = [
    "AGE_BAND_DEFAULT", "AGE_BAND_EDGES", "AGE_BAND_LABELS", "DAY_PART_DEFAULT",
    "DAY_PART_EDGES", "DAY_PART_LABELS", "DISTANCE_BAND_EDGES", "DISTANCE_BAND_LABELS",
    "age_band", "age_years", "count_where", "day_part", "distance_band", "epoch_hour",
    "epoch_to_text", "fraud_count", "fraud_flag", "is_header_row", "month_start",
    "normalized_text", "planar_distance", "range_bucket", "rate_percent", "utc_date",
    "valid_card_number",
]
