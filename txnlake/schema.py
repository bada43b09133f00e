"""The transaction record, its silver names and the lake's table names, each defined once."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of a landing CSV line, in file order, with their types.
TRANSACTION_FIELDS: list[tuple[str, str]] = [
    ("Unnamed", "INT"),
    ("trans_date_trans_time", "TIMESTAMP"),
    ("cc_num", "STRING"),
    ("merchant", "STRING"),
    ("category", "STRING"),
    ("amt", "DOUBLE"),
    ("first", "STRING"),
    ("last", "STRING"),
    ("gender", "STRING"),
    ("street", "STRING"),
    ("city", "STRING"),
    ("state", "STRING"),
    ("zip", "STRING"),
    ("lat", "DOUBLE"),
    ("long", "DOUBLE"),
    ("city_pop", "INT"),
    ("job", "STRING"),
    ("dob", "DATE"),
    ("trans_num", "STRING"),
    ("unix_time", "BIGINT"),
    ("merch_lat", "DOUBLE"),
    ("merch_long", "DOUBLE"),
    ("is_fraud", "INT"),
    ("merch_zipcode", "STRING"),
]

TRANSACTION_COLUMNS: list[str] = [name for name, _ in TRANSACTION_FIELDS]
TRANSACTION_DDL: str = ", ".join(f"`{n}` {t}" for n, t in TRANSACTION_FIELDS)

# Bronze rows carry the landing file they came from.
SOURCE_FILE = "source_file"
BRONZE_COLUMNS: list[str] = TRANSACTION_COLUMNS + [SOURCE_FILE]
BRONZE_DDL: str = TRANSACTION_DDL + f", `{SOURCE_FILE}` STRING"

_SPARK_TYPES = {
    "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
}

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(n, _SPARK_TYPES[t], True) for n, t in TRANSACTION_FIELDS])
BRONZE_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])

STRING_TRANSACTION_COLUMNS: list[str] = [n for n, t in TRANSACTION_FIELDS if t == "STRING"]
TYPED_TRANSACTION_COLUMNS: list[str] = [n for n, t in TRANSACTION_FIELDS if t != "STRING"]

# Silver renames raw names to Portuguese; Unnamed and unix_time keep their names.
SILVER_RENAMES: dict[str, str] = {
    "trans_date_trans_time": "data_transacao",
    "cc_num": "numero_cartao",
    "merchant": "comerciante",
    "category": "categoria",
    "amt": "valor",
    "first": "primeiro_nome",
    "last": "sobrenome",
    "gender": "genero",
    "street": "rua",
    "city": "cidade",
    "state": "estado",
    "zip": "cep",
    "lat": "latitude",
    "long": "longitude",
    "city_pop": "populacao_cidade",
    "job": "profissao",
    "dob": "data_nascimento",
    "trans_num": "id_transacao",
    "merch_lat": "latitude_comerciante",
    "merch_long": "longitude_comerciante",
    "is_fraud": "fraude",
    "merch_zipcode": "cep_comerciante",
}

SILVER_TRANSACTION_COLUMNS: list[str] = [SILVER_RENAMES.get(c, c) for c in TRANSACTION_COLUMNS]
SILVER_COLUMNS: list[str] = SILVER_TRANSACTION_COLUMNS + ["idade", "faixa_etaria"]

# Features the scoring path adds to a raw row, and the model's inputs in model order.
FEATURE_COLUMNS: list[str] = ["hour", "time_category", "distancia_cliente_comerciante"]
MODEL_INPUTS: list[str] = ["amt", "distancia_cliente_comerciante", "category", "time_category"]
SILVER_MODEL_INPUTS: list[str] = ["valor", "distancia_cliente_comerciante", "categoria",
                                  "time_category"]
PREDICTION = "fraud_prediction"
SCORED_COLUMNS: list[str] = TRANSACTION_COLUMNS + FEATURE_COLUMNS + [PREDICTION]
SCORED_DDL: str = TRANSACTION_DDL + (", `hour` INT, `time_category` STRING, "
                                     f"`distancia_cliente_comerciante` DOUBLE, `{PREDICTION}` FLOAT")

# Holder data withheld from readers who may not see personal details.
HOLDER_COLUMNS: list[str] = ["Unnamed", "cc_num", "first", "last", "gender", "street", "city",
                             "state", "zip", "lat", "long", "city_pop", "job", "dob"]
SCORED_PUBLIC_COLUMNS: list[str] = [c for c in SCORED_COLUMNS if c not in HOLDER_COLUMNS]

# SQL names of the six lake tables.
BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"
MART_AVG_BY_AGE_BAND = "valor_medio_por_faixa_etaria"
MART_COUNT_BY_MERCHANT = "total_transacoes_por_comerciante"
MART_FRAUD_RATE = "taxa_fraude_por_categoria"
LIVE_SCORED_TABLE = "live_deteccao_fraude"
GOLD_MARTS: list[str] = [MART_AVG_BY_AGE_BAND, MART_COUNT_BY_MERCHANT, MART_FRAUD_RATE]
LAKE_TABLES: list[str] = [LIVE_SCORED_TABLE, MART_FRAUD_RATE, MART_COUNT_BY_MERCHANT,
                          MART_AVG_BY_AGE_BAND, BRONZE_TABLE, SILVER_TABLE]
