"""Access audit of the lake's SQL layer: which requests the grant rules allow.

It reports and enforces nothing.  The rules are data; each is a set of anchored,
case-sensitive patterns over user, catalog, schema and table, plus the privileges it
grants.  The first rule whose four patterns match a request decides it; a request that no
rule matches, or that holds a NULL field, is denied.  The whole audit is one expression
per row, so it never shuffles.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GrantRule:
    user: str
    catalog: str
    schema: str
    table: str
    privileges: tuple[str, ...]


# The lake's grant rules: analysts and scientists may read the live scores and the three
# marts; scientists may also read bronze.  Nothing grants silver.
LAKE_GRANT_RULES: tuple[GrantRule, ...] = (
    GrantRule("(cientista|analista)", "delta", "default", "live_deteccao_fraude", ("SELECT",)),
    GrantRule("(cientista|analista)", "delta", "default", "taxa_fraude_por_categoria", ("SELECT",)),
    GrantRule("(cientista|analista)", "delta", "default", "total_transacoes_por_comerciante", ("SELECT",)),
    GrantRule("(cientista|analista)", "delta", "default", "valor_medio_por_faixa_etaria", ("SELECT",)),
    GrantRule("cientista", "delta", "default", "bronze_transactions", ("SELECT",)),
)


def parse_grant_rules(text: str) -> tuple[GrantRule, ...]:
    """Rules from the SQL layer's JSON rules file: ``{"tables": [{"user", "catalog",
    "schema", "table", "privileges"}]}``; a missing pattern matches anything."""
    rules = []
    for entry in json.loads(text).get("tables", []):
        rules.append(GrantRule(entry.get("user", ".*"), entry.get("catalog", ".*"),
                               entry.get("schema", ".*"), entry.get("table", ".*"),
                               tuple(entry.get("privileges", ()))))
    return tuple(rules)


def _whole_match(value: Column, pattern: str) -> Column:
    return F.coalesce(value.rlike(f"^(?:{pattern})\\z"), F.lit(False))


def allowed(rules: tuple[GrantRule, ...] = LAKE_GRANT_RULES, user: str = "user_name",
            catalog: str = "catalog_name", schema: str = "schema_name", table: str = "table_name",
            privilege: str = "privilege") -> Column:
    """True when the first matching rule grants the privilege; never NULL."""
    expr = None
    for r in rules:
        match = (_whole_match(F.col(user), r.user) & _whole_match(F.col(catalog), r.catalog)
                 & _whole_match(F.col(schema), r.schema) & _whole_match(F.col(table), r.table))
        grant = F.coalesce(F.col(privilege).isin(*r.privileges), F.lit(False))
        expr = F.when(match, grant) if expr is None else expr.when(match, grant)
    return expr.otherwise(F.lit(False)) if expr is not None else F.lit(False)


def access_audit(requests: DataFrame, rules: tuple[GrantRule, ...] = LAKE_GRANT_RULES) -> DataFrame:
    """Every request, unchanged, with ``allowed``; repeated requests are judged separately."""
    return requests.withColumn("allowed", allowed(rules))


def access_audit_summary(audited: DataFrame) -> DataFrame:
    """Allowed and denied requests per (user, table); NULLs are their own values."""
    return audited.groupBy("user_name", "table_name").agg(
        F.count_if(F.col("allowed")).alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"))


# --- SQL statements of the same results, for DuckDB ---------------------------------------

ACCESS_AUDIT_SQL = """
SELECT *, coalesce(
  (user_name IN ('analista', 'cientista') AND catalog_name = 'delta' AND schema_name = 'default'
     AND table_name IN ('live_deteccao_fraude', 'taxa_fraude_por_categoria',
                        'total_transacoes_por_comerciante', 'valor_medio_por_faixa_etaria')
     AND privilege = 'SELECT')
  OR (user_name = 'cientista' AND catalog_name = 'delta' AND schema_name = 'default'
     AND table_name = 'bronze_transactions' AND privilege = 'SELECT'), false) AS allowed
FROM access_requests"""

ACCESS_AUDIT_SUMMARY_SQL = f"""
SELECT user_name, table_name, count(*) FILTER (WHERE allowed) AS allowed,
       count(*) FILTER (WHERE NOT allowed) AS denied
FROM ({ACCESS_AUDIT_SQL}) a GROUP BY user_name, table_name"""
