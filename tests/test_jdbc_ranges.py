"""The parallel JDBC read splits ids into disjoint ranges that cover every row."""

import duckdb
import pytest

from shoplake.sources.jdbc import id_range_predicates


@pytest.mark.parametrize("ranges", [1, 2, 3, 7, 50])
def test_ranges_cover_each_row_once(ranges):
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (-5), (1), (1), (2), (10), (11), (NULL), (NULL), "
                "(1000000)) v(sales_id)")
    # Bounds as guessed earlier: rows below and above them must still be read once.
    clauses = id_range_predicates("sales_id", 1, 11, ranges)
    total = sum(con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in clauses)
    assert total == 9


def test_no_bounds_reads_everything():
    assert id_range_predicates("id", None, None, 4) == ["id IS NOT NULL", "id IS NULL"]
