"""Ad-hoc SQL over the lake's six named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.sources.lake import Lake, register_lake_tables

# An example question the named tables answer together: per category, silver's rows and
# frauds next to the published fraud-rate mart.
CATEGORY_OVERVIEW_SQL = """
SELECT s.categoria,
       count(*) AS transacoes,
       count_if(s.fraude = 1) AS fraudes,
       max(m.taxa_fraude_percentual) AS taxa_fraude_percentual
FROM silver_transactions s
LEFT JOIN taxa_fraude_por_categoria m ON s.categoria <=> m.categoria
GROUP BY s.categoria
"""

# The dashboard's four panels, each bar or slice a row.
DASHBOARD_SQL = """
SELECT 'valor_medio_por_faixa_etaria' AS panel, faixa_etaria AS label, valor_medio_transacoes AS value
FROM valor_medio_por_faixa_etaria
UNION ALL
(SELECT 'total_transacoes_por_comerciante', comerciante, CAST(total_transacoes AS DOUBLE)
 FROM total_transacoes_por_comerciante ORDER BY total_transacoes DESC, comerciante ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'taxa_fraude_por_categoria', categoria, taxa_fraude_percentual FROM taxa_fraude_por_categoria
UNION ALL
SELECT 'live_deteccao_fraude', CAST(fraud_prediction AS STRING), CAST(count(*) AS DOUBLE)
FROM live_deteccao_fraude GROUP BY fraud_prediction
"""


def lake_sql(spark: SparkSession, lake: Lake, text: str = CATEGORY_OVERVIEW_SQL,
             database: str | None = None) -> DataFrame:
    """Register (or refresh) the lake's table names, then answer ``text``.

    Names without a schema mean those of ``database``; the session's own choice of schema is
    left as it was.
    """
    register_lake_tables(spark, lake, database)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or before)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(before)
