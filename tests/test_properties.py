"""Property tests: laws that hold for any bronze rows, including NULLs and repeats."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnlake.operators import marts, refine
from txnlake.schema import BRONZE_DDL

CATEGORIES = st.sampled_from(["a", "A", " a", "b", None])
MERCHANTS = st.sampled_from(["m1", "m2", "M1", None])
LABELS = st.sampled_from([0, 1, 2, None])
AMOUNTS = st.one_of(st.none(), st.floats(min_value=-500, max_value=5000, allow_nan=False))
ROW = st.tuples(st.integers(0, 5), MERCHANTS, CATEGORIES, AMOUNTS, LABELS,
                st.sampled_from(["f1", "f2"]))


def _bronze(spark, rows):
    full = []
    for idx, merchant, category, amt, label, src in rows:
        values = {"Unnamed": idx, "merchant": merchant, "category": category, "amt": amt,
                  "is_fraud": label, "trans_date_trans_time": dt.datetime(2024, 6, 15, 12),
                  "dob": dt.date(1990, 1, 1), "source_file": src}
        full.append(tuple(values.get(c.split()[0].strip("`")) for c in BRONZE_DDL.split(", ")))
    return spark.createDataFrame(full, BRONZE_DDL)


SETTINGS = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(ROW, max_size=30))
def test_marts_laws(spark, rows):
    silver = refine.silver_transactions(_bronze(spark, rows))
    n = silver.count()
    # dedup is idempotent and keeps only input rows
    assert refine.dedup_rows(refine.dedup_rows(_bronze(spark, rows))).count() == n
    # merchant counts sum to silver's rows
    total = marts.count_by_merchant(silver).agg(F.sum("total_transacoes")).first()[0]
    assert (total or 0) == n
    # rates stay within [0, 100]
    for r in marts.fraud_rate_by_category(silver).collect():
        assert 0.0 <= r.taxa_fraude_percentual <= 100.0


@SETTINGS
@given(rows=st.lists(ROW, max_size=30), parts=st.integers(1, 4))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    bronze = _bronze(spark, rows)
    a = sorted(map(tuple, marts.fraud_rate_by_category(refine.silver_transactions(bronze)).collect()),
               key=str)
    b = sorted(map(tuple, marts.fraud_rate_by_category(
        refine.silver_transactions(bronze.repartition(parts))).collect()), key=str)
    assert a == b
