"""What the dashboard shows, read from the stored lake rather than recomputed.

The marts are read as published; the top merchants and the rate shares are computed from
the stored marts (a handful of rows); prediction counts come from the live scored table
through its commit log.  Each view is a lazy DataFrame; call again to refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import marts, scores
from txnlake.schema import MART_AVG_BY_AGE_BAND, MART_COUNT_BY_MERCHANT, MART_FRAUD_RATE
from txnlake.sources.lake import Lake, has_sink_log, read_current, read_sink


def dashboard_views(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Mean amount by age band, the ten busiest merchants, fraud rate by category and its
    shares, and -- once the scoring stream has committed -- scored rows per prediction."""
    rates = read_current(spark, lake.gold_dir(MART_FRAUD_RATE), lake.fmt)
    views = {
        MART_AVG_BY_AGE_BAND: read_current(spark, lake.gold_dir(MART_AVG_BY_AGE_BAND), lake.fmt),
        "top_merchants": marts.top_merchants(read_current(spark, lake.gold_dir(MART_COUNT_BY_MERCHANT), lake.fmt)),
        MART_FRAUD_RATE: rates,
        "fraud_rate_share": marts.fraud_rate_share(rates, materialize=False),
    }
    if has_sink_log(spark, lake.live_dir()):
        views["prediction_counts"] = scores.prediction_counts(read_sink(spark, lake.live_dir(), lake.fmt))
    return views
