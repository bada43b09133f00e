"""Access audit: whole-name, case-sensitive matching with denial by default.

The requests below are made up for the test.
"""

import json

from txnlake.operators import audit

REQUESTS = [
    (1, "analista", "delta", "default", "taxa_fraude_por_categoria", "SELECT", True),
    (2, "cientista", "delta", "default", "bronze_transactions", "SELECT", True),
    (3, "analista", "delta", "default", "bronze_transactions", "SELECT", False),
    (4, "analista2", "delta", "default", "taxa_fraude_por_categoria", "SELECT", False),
    (5, "Analista", "delta", "default", "taxa_fraude_por_categoria", "SELECT", False),
    (6, "cientista ", "delta", "default", "live_deteccao_fraude", "SELECT", False),
    (7, "cientista", "Delta", "default", "live_deteccao_fraude", "SELECT", False),
    (8, "cientista", "delta", "default", "live_deteccao_fraude", "select", False),
    (9, "cientista", "delta", "default", "silver_transactions", "SELECT", False),
    (10, None, "delta", "default", "live_deteccao_fraude", "SELECT", False),
    (11, "cientista", "delta", None, "live_deteccao_fraude", "SELECT", False),
    (12, "cientista", "delta", "default", "valor_medio_por_faixa_etaria", "INSERT", False),
    (13, "analista", "delta", "default", "total_transacoes_por_comerciante", "SELECT", True),
    (14, "cientista\n", "delta", "default", "live_deteccao_fraude", "SELECT", False),
]


def _df(spark):
    return spark.createDataFrame([r[:6] for r in REQUESTS], "request_id BIGINT, user_name STRING, "
                                 "catalog_name STRING, schema_name STRING, table_name STRING, privilege STRING")


def test_grant_matrix(spark):
    got = {r.request_id: r.allowed for r in audit.access_audit(_df(spark)).collect()}
    assert got == {r[0]: r[6] for r in REQUESTS}


def test_rules_from_json_give_the_same_answers(spark):
    text = json.dumps({"tables": [
        {"user": r.user, "catalog": r.catalog, "schema": r.schema, "table": r.table,
         "privileges": list(r.privileges)} for r in audit.LAKE_GRANT_RULES]})
    rules = audit.parse_grant_rules(text)
    assert rules == audit.LAKE_GRANT_RULES
    got = {r.request_id: r.allowed for r in audit.access_audit(_df(spark), rules).collect()}
    assert got == {r[0]: r[6] for r in REQUESTS}


def test_summary_counts_every_request(spark):
    summary = audit.access_audit_summary(audit.access_audit(_df(spark))).collect()
    assert sum(r.allowed + r.denied for r in summary) == len(REQUESTS)
