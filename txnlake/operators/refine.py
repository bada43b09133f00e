"""Bronze to silver: drop repeated rows, give Portuguese names, add age and age band.

Deduplication compares every transaction column, ``Unnamed`` included, across all history.
It plans as a partial aggregate before the shuffle and a final one after it, so a line
repeated many times collapses on the map side instead of piling onto one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import age_band, age_years
from txnlake.schema import SILVER_RENAMES, TRANSACTION_COLUMNS


def dedup_rows(bronze: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns``; other columns are dropped.

    NULLs compare equal and text compares exactly.
    """
    return bronze.select(*columns).dropDuplicates()


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = SILVER_RENAMES) -> DataFrame:
    """Rename in one projection; unmapped columns keep their names and places."""
    return df.withColumnsRenamed(dict(mapping))


def with_age(df: DataFrame, ts_col: str = "data_transacao",
             dob_col: str = "data_nascimento") -> DataFrame:
    """Append ``idade`` (age in 365-day years) and ``faixa_etaria`` (its band)."""
    age = age_years(F.col(ts_col), F.col(dob_col))
    return df.withColumn("idade", age).withColumn("faixa_etaria", age_band(F.col("idade")))


def silver_transactions(bronze: DataFrame) -> DataFrame:
    """The cleaning stage: dedup, rename and age, in that order."""
    return with_age(rename_columns(dedup_rows(bronze)))


def age_at_transaction(bronze: DataFrame) -> DataFrame:
    """Age and age band of each raw row, as silver defines them, repeats included."""
    aged = with_age(bronze, "trans_date_trans_time", "dob")
    return aged.select("trans_num", "trans_date_trans_time", "dob", "idade", "faixa_etaria")


# --- SQL statements of the same results, for DuckDB over ``card_txns`` -----------------

_TRANSACTION_COLUMN_LIST = ", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)

DEDUP_ROWS_SQL = f"SELECT DISTINCT {_TRANSACTION_COLUMN_LIST} FROM card_txns"

RENAME_COLUMNS_SQL = """
SELECT "Unnamed", trans_date_trans_time AS data_transacao, cc_num AS numero_cartao,
       merchant AS comerciante, category AS categoria, amt AS valor, "first" AS primeiro_nome,
       "last" AS sobrenome, gender AS genero, street AS rua, city AS cidade, state AS estado,
       zip AS cep, lat AS latitude, "long" AS longitude, city_pop AS populacao_cidade,
       job AS profissao, dob AS data_nascimento, trans_num AS id_transacao, unix_time,
       merch_lat AS latitude_comerciante, merch_long AS longitude_comerciante,
       is_fraud AS fraude, merch_zipcode AS cep_comerciante, source_file
FROM card_txns
"""

AGE_YEARS_SQL_EXPR = """CAST(trunc((CAST(floor(epoch({ts}) / 86400) AS BIGINT)
                        - ({dob} - DATE '1970-01-01')) / 365) AS INTEGER)"""
AGE_BAND_SQL_EXPR = """CASE WHEN {age} < 18 THEN 'Menor de 18' WHEN {age} < 30 THEN '18-29'
            WHEN {age} < 50 THEN '30-49' WHEN {age} < 65 THEN '50-64' ELSE '65+' END"""

AGE_AT_TRANSACTION_SQL = f"""
SELECT trans_num, trans_date_trans_time, dob, idade,
       {AGE_BAND_SQL_EXPR.format(age="idade")} AS faixa_etaria
FROM (SELECT *, {AGE_YEARS_SQL_EXPR.format(ts="trans_date_trans_time", dob="dob")} AS idade
      FROM card_txns) a
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT "Unnamed", trans_date_trans_time AS data_transacao, cc_num AS numero_cartao,
       merchant AS comerciante, category AS categoria, amt AS valor, "first" AS primeiro_nome,
       "last" AS sobrenome, gender AS genero, street AS rua, city AS cidade, state AS estado,
       zip AS cep, lat AS latitude, "long" AS longitude, city_pop AS populacao_cidade,
       job AS profissao, dob AS data_nascimento, trans_num AS id_transacao, unix_time,
       merch_lat AS latitude_comerciante, merch_long AS longitude_comerciante,
       is_fraud AS fraude, merch_zipcode AS cep_comerciante, idade,
       {AGE_BAND_SQL_EXPR.format(age="idade")} AS faixa_etaria
FROM (SELECT *, {AGE_YEARS_SQL_EXPR.format(ts="trans_date_trans_time", dob="dob")} AS idade
      FROM ({DEDUP_ROWS_SQL}) d) a
"""
