"""Reading the lake's stored tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy; Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.schema import BRONZE_COLUMNS

CARD_TXNS = "card_txns"
LANDING_FILES = "landing_files"
FRAUD_SCORES = "fraud_scores"
SCORE_INPUTS = "score_inputs"
ACCESS_REQUESTS = "access_requests"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transactions table: the 24 landing columns and ``source_file``."""
    return read_table(spark, data_dir, CARD_TXNS).select(*BRONZE_COLUMNS)
