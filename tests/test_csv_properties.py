"""Property test: any CSV text written by a standard writer parses as plain Python reads it.

The field values are generated for the test.
"""

import csv
import io
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.plain_csv import parse_file
from txnlake.schema import TRANSACTION_FIELDS
from txnlake.sources.landing import read_landing_batch

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"xé-:.9')), max_size=8)
NUMBERISH = st.sampled_from(["", "0", "-12", "3.50", "1e3", "N/A", "12.5O", "1.234,56", "99999999999", " 7"])
DATEISH = st.sampled_from(["", "2024-06-15", "2024-13-40", "15/06/2024", "2024-6-1"])
TIMEISH = st.sampled_from(["", "2024-06-15 12:00:00", "15/06/2024 12:00", "2024-06-15T12:00:00", "2024-06-15 25:00:00"])


def field(sql_type):
    if sql_type == "STRING":
        return TEXT
    if sql_type == "DATE":
        return DATEISH
    if sql_type == "TIMESTAMP":
        return TIMEISH
    return NUMBERISH


ROW = st.tuples(*[field(t) for _, t in TRANSACTION_FIELDS])
# short and long lines
SHAPED = st.tuples(ROW, st.integers(min_value=-3, max_value=2)).map(
    lambda rs: list(rs[0])[: 24 + rs[1]] if rs[1] < 0 else list(rs[0]) + ["extra"] * rs[1])


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(SHAPED, min_size=1, max_size=12), crlf=st.booleans())
def test_spark_parse_equals_plain_python(spark, rows, crlf):
    buf = io.StringIO()
    writer = csv.writer(buf, quotechar='"', doublequote=True, lineterminator="\r\n" if crlf else "\n")
    writer.writerow([""] + [n for n, _ in TRANSACTION_FIELDS[1:]])
    for r in rows:
        writer.writerow(r)
    text = buf.getvalue()
    root = tempfile.mkdtemp(prefix="csvprop-")
    rel = "landing/transactions/dt=2024-06-15/f.csv"
    os.makedirs(os.path.dirname(os.path.join(root, rel)))
    with open(os.path.join(root, rel), "wb") as fh:
        fh.write(text.encode("utf-8"))
    got = sorted((tuple(r) for r in read_landing_batch(spark, os.path.join(root, "landing/transactions")).collect()),
                 key=repr)
    want = sorted(parse_file(text, rel), key=repr)
    assert got == want


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(SHAPED, min_size=1, max_size=12), crlf=st.booleans())
def test_quarantine_equals_plain_python(spark, rows, crlf):
    import datetime as dt

    from tests.plain_csv import bad_fields
    from txnlake.sources.landing import bad_lines
    out = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, quotechar='"', doublequote=True, lineterminator="").writerow(r)
        out.append(buf.getvalue() + ("\r" if crlf else ""))
    lines = [(i, "landing/transactions/dt=2024-06-15/f.csv", dt.datetime(2024, 6, 15), i + 2, line)
             for i, line in enumerate(out) if line.rstrip("\r") != ""]
    header = [(-1, "landing/transactions/dt=2024-06-15/f.csv", dt.datetime(2024, 6, 15), 1, "h")]
    df = spark.createDataFrame(header + lines, "line_id BIGINT, file_path STRING, file_time TIMESTAMP, "
                                               "line_no INT, line STRING")
    got = {(r.line_id, r.field_count, tuple(r.bad_fields)) for r in bad_lines(df).collect()}
    want = set()
    for i, _, _, _, line in lines:
        count, bad = bad_fields(line.rstrip("\r"))
        if count != 24 or bad:
            want.add((i, count, tuple(bad)))
    assert got == want
