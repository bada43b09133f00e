"""Landing CSV files through the streaming ingest, against a plain-Python reading.

All rows below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest

from tests.plain_csv import bad_fields, parse_file
from txnlake.sources import landing
from txnlake.sources.lake import Lake, read_sink
from txnlake.streaming.ingest import ingest_new_files

HEADER = ",trans_date_trans_time,cc_num,merchant,category,amt,first,last,gender,street,city,state,zip," \
         "lat,long,city_pop,job,dob,trans_num,unix_time,merch_lat,merch_long,is_fraud,merch_zipcode"
GOOD = ('0,2024-11-18 11:21:16,900000000697963,"Peleahol, Casvami ""Big"" Supply",fuel_station,21.31,'
        'Ana,Lúcia,F,2673 Linlin Way,Zelk,PL,03781,26.3418,-120.275,26070,Pharmacist,1979-04-27,'
        '9878c19a5c59d484266556ce4772d0a8,1731946876,26.51,-119.71,0,57562')
SPACES = '1,2024-11-18 08:19:25,9000 0000 0821 5793, Selixom and Sons , groceries_store,20.57,Ix,Q,M,' \
         '"6928 Yar St, Apt 324",Dorva Falls,NC,41302,48.33,-108.88,4379,"Senior, acting",1944-03-01,' \
         '12798311ad82282c0f00c78530c2bceb,1731939565,48.91,-109.78,2,'
BAD = '2,18/11/2024 14:27,9000,M,cat,12.5O,a,b,F,s,c,st,z,1.0,x,3,j,1979-13-45,t,17,1.0,2.0,1,z'
SHORT = '3,2024-11-18 08:23:55,9000000010628835,Lomar,fuel_station,"1.234,56",Lin'
LONG = GOOD.replace("0,2024", "4,2024", 1) + ",extra,fields"

FILES = {
    "landing/transactions/dt=2024-11-18/a.csv":
        "﻿" + "\r\n".join([HEADER, GOOD, SPACES, "", BAD, SHORT, LONG, GOOD]),
    "landing/transactions/dt=2024-11-19/b.csv": "\n".join([GOOD, SPACES, "", ""]),
}
LATER = {"landing/transactions/dt=2024-11-20/c.csv": "\n".join([HEADER, BAD, GOOD])}
REWRITE = {"landing/transactions/dt=2024-11-18/a.csv": "\n".join([HEADER, SHORT, SHORT, SHORT])}


def write_files(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))


def expected(files, header=True):
    rows = []
    for rel, text in files.items():
        rows += parse_file(text, rel, header)
    return rows


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(df, rows):
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    assert got == sorted(rows, key=_key)


@pytest.fixture()
def lake():
    return Lake(tempfile.mkdtemp(prefix="lake-"))


def test_ingest_parses_like_plain_python(spark, lake):
    write_files(lake.root, FILES)
    ingest_new_files(spark, lake)
    bronze = read_sink(spark, lake.bronze_dir)
    same_rows(bronze, expected(FILES))
    # quoted comma, doubled quote, spaces and non-ASCII text are kept exactly
    names = {r.merchant for r in bronze.collect()}
    assert 'Peleahol, Casvami "Big" Supply' in names and " Selixom and Sons " in names


def test_headerless_reading_keeps_header_lines_as_rows(spark, lake):
    write_files(lake.root, FILES)
    ingest_new_files(spark, lake, header=False)
    bronze = read_sink(spark, lake.bronze_dir)
    same_rows(bronze, expected(FILES, header=False))
    header_rows = bronze.where("cc_num = 'cc_num'").collect()
    assert len(header_rows) == 1 and header_rows[0].Unnamed is None and header_rows[0].amt is None


def test_restart_reads_new_paths_only(spark, lake):
    write_files(lake.root, FILES)
    ingest_new_files(spark, lake)
    write_files(lake.root, REWRITE)
    write_files(lake.root, LATER)
    ingest_new_files(spark, lake)
    ingest_new_files(spark, lake)
    same_rows(read_sink(spark, lake.bronze_dir), expected(FILES) + expected(LATER))


def test_sink_without_its_checkpoint_is_refused(spark, lake):
    write_files(lake.root, FILES)
    ingest_new_files(spark, lake)
    with pytest.raises(RuntimeError):
        ingest_new_files(spark, lake, checkpoint_dir=lake.path("_checkpoint", "elsewhere"))


def test_batch_read_equals_stream_read(spark, lake):
    write_files(lake.root, FILES)
    same_rows(landing.read_landing_batch(spark, lake.landing_dir), expected(FILES))


def _lines_df(spark, files, t0=dt.datetime(2024, 11, 18)):
    rows, line_id = [], 0
    for k, (rel, text) in enumerate(files.items()):
        for i, line in enumerate(text.split("\n")):
            rows.append((line_id, rel, t0 + dt.timedelta(hours=k), i + 1, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id BIGINT, file_path STRING, file_time TIMESTAMP, "
                                       "line_no INT, line STRING")


def test_quarantine_matches_plain_python(spark):
    lines = _lines_df(spark, FILES)
    got = {(r.line_id, r.field_count, tuple(r.bad_fields)) for r in landing.bad_lines(lines).collect()}
    want = set()
    for r in landing.ingested_lines(lines).collect():
        clean = r.line.lstrip("﻿")
        clean = clean[:-1] if clean.endswith("\r") else clean
        count, bad = bad_fields(clean)
        if count != 24 or bad:
            want.add((r.line_id, count, tuple(bad)))
    assert got == want
    assert any("amt" in b for _, _, b in got) and any(c > 24 for _, c, _ in got)


def test_quarantine_considers_the_lines_that_ingest_reads(spark, lake):
    """Made-up files: blank lines before the header and between rows, and a number with a space."""
    row = ["0", "2024-11-18 10:00:00", "4", "m", "c", " 7", *["t"] * 7, "1.0", "1.0", "5", "j", "1990-01-01", "id", "9", "1.0", "1.0", "0", "z"]
    files = {"landing/transactions/dt=2024-11-18/a.csv": "\n  \n,header\n" + ",".join(row) + "\n \t\n" + ",".join(["x", *row[1:]])}
    write_files(lake.root, files)
    ingest_new_files(spark, lake)
    assert [r.amt for r in read_sink(spark, lake.bronze_dir).collect()] == [7.0, 7.0]
    lines = _lines_df(spark, files)
    assert [r.line_no for r in landing.ingested_lines(lines).sort("line_no").collect()] == [4, 6]
    assert [(r.line_no, r.bad_fields) for r in landing.bad_lines(lines).collect()] == [(6, ["Unnamed"])]


def test_ingested_lines_take_first_version_only(spark):
    first = _lines_df(spark, {"landing/transactions/dt=2024-11-18/a.csv": "h\nx\ny"})
    rewrite = _lines_df(spark, {"landing/transactions/dt=2024-11-18/a.csv": "h\nz"},
                        t0=dt.datetime(2024, 11, 19))
    kept = landing.ingested_lines(first.unionByName(rewrite)).collect()
    assert sorted(r.line for r in kept) == ["x", "y"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quarantine_matches_plain_python_on_landed_lines(spark, test_data_root, scale):
    data_dir = os.path.join(test_data_root, scale)
    lines = spark.read.parquet(os.path.join(data_dir, "landing_files.parquet"))
    got = {(r.line_id, r.field_count, tuple(r.bad_fields)) for r in landing.bad_lines(lines).collect()}
    want = set()
    for r in landing.ingested_lines(lines).collect():
        clean = r.line.lstrip("﻿")
        clean = clean[:-1] if clean.endswith("\r") else clean
        count, bad = bad_fields(clean)
        if count != 24 or bad:
            want.add((r.line_id, count, tuple(bad)))
    assert got == want and got
