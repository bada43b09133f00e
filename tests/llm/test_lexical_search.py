"""Ranked search against its SQL statement, and on rows the SQL does not fit."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from txnlake.llm import lexical_search

DOCS = "doc_id long, text string, score string"


def test_term_boundaries():
    automaton = lexical_search.term_automaton([b"a", b"ab", "é9".encode()])
    text = lexical_search.normalised("A ab,a b É9 é9-a  a".encode())
    assert [n for _, n in automaton.iter(f" {text.decode('latin-1')} ")] == [0, 1, 2, 0, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, test_data_root, folder):
    data_dir = f"{test_data_root}/{folder}"
    assert_matches_sql(lexical_search.benchmark_matches(spark, data_dir), lexical_search.BENCHMARK_MATCHES_SQL, data_dir)


def test_ties_repeats_and_odd_rows(spark):
    rows = [(5, "red fox", "x"), (3, "Red  fox!", "x"), (3, "red fox", "x"), (None, "red fox", "x"), (8, None, "x"), (9, "", "x"),
            (10, "x" * 5_000_000 + " fox", "x"), (11, "dog", "x")]
    items = spark.createDataFrame([(1, "fox"), (1, "RED"), (2, None), (3, "cat"), (None, "dog")], "item_id int, text string")
    found = lexical_search.search_documents(spark.createDataFrame(rows, DOCS), items, top=3).collect()
    assert sorted([(r.item_id or 0, r["rank"], r.doc_id) for r in found]) == [(0, 1, 11), (1, 1, 3), (1, 2, 3), (1, 3, 5)]
    assert len({r.score for r in found if r.item_id == 1}) == 1


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for some_docs, some_items in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert lexical_search.search_documents(some_docs, some_items).collect() == []


def test_items_beyond_one_automaton(spark, sf0001):
    """Several passes give the same result as one."""
    from txnlake.llm.common import documents
    from txnlake.sources.tables import read_table

    docs, items = documents(spark, sf0001), read_table(spark, sf0001, "benchmark")
    one = lexical_search.search_documents(docs, items).collect()
    more = lexical_search.search_documents(docs, items, automaton_bytes=2000).collect()
    assert one and sorted(one) == sorted(more)
