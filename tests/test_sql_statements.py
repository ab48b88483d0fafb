"""The Spark plans agree with the plain SQL statement of each result, on clean and odd tables."""

from __future__ import annotations

import pytest

from dirlens.operators import catalog as K
from dirlens.operators import lineage as G
from dirlens.operators import runs as R
from dirlens.plans import queries as Q
from dirlens.sources import captures as C
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("scan_pages", Q.scan_pages, C.SCAN_PAGES_SQL, ["captures"]),
    ("capture_intake", Q.capture_intake, C.CAPTURE_INTAKE_SQL, ["captures"]),
    ("dedup_last_wins", Q.dedup_last_wins, K.DEDUP_LAST_WINS_SQL, ["prior_catalog"]),
    ("fetch_outcomes", Q.fetch_outcomes, R.FETCH_OUTCOMES_SQL, ["fetch_log"]),
    ("fetch_outcomes_by_kind", Q.fetch_outcomes_by_kind, R.FETCH_OUTCOMES_BY_KIND_SQL, ["fetch_log"]),
    ("run_summary", Q.run_summary, R.RUN_SUMMARY_SQL, ["run_events"]),
    ("run_progress", Q.run_progress, R.RUN_PROGRESS_SQL, ["run_events"]),
    ("run_throughput", Q.run_throughput, R.RUN_THROUGHPUT_SQL, ["run_events"]),
    ("recent_errors", Q.recent_errors, R.RECENT_ERRORS_SQL, ["run_events"]),
    ("open_tasks", Q.open_tasks, R.OPEN_TASKS_SQL, ["run_events"]),
    ("capture_lineage", Q.capture_lineage, G.CAPTURE_LINEAGE_SQL, ["captures", "fetch_log"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_query_matches_its_sql_statement(spark, data_root, folder, name, query, sql, tables):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(query(spark, tables_dir)), duckdb_rows(sql, tables_dir, tables))
