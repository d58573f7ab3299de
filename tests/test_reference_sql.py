"""Every report with reference SQL matches DuckDB running that SQL over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from quiltgraph.plans import reference_sql, reports


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duckdb(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    df = getattr(reports, name)(spark, d)
    got = df.collect()
    cols, want = _duckdb(d, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    assert _rows(got) == _rows(want)
