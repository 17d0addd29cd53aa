"""Jobs called again with the same folder: they resume or replace, and the files they write can be read."""

import csv
import glob

from ludex.plans import queries as q


def rows(df):
    return sorted(map(repr, df.collect()))


def test_streams_take_each_landed_file_once(spark, sf001, tmp_path):
    first = rows(q.incremental_detail_ingest(spark, sf001, str(tmp_path / "details")))
    assert first == rows(q.detail_ledger_build(spark, sf001))
    assert rows(q.incremental_detail_ingest(spark, sf001, str(tmp_path / "details"))) == first
    found = q.incremental_stats_ingest(spark, sf001, str(tmp_path / "stats"))
    assert rows(found) == rows(q.stats_ingest(spark, sf001))


def test_statistics_resume(spark, sf001, tmp_path):
    first = rows(q.collect_game_stats(spark, sf001, str(tmp_path)))
    assert rows(q.collect_game_stats(spark, sf001, str(tmp_path))) == first


def test_cleaned_tables_are_replaced_and_exported(spark, sf001, tmp_path):
    counts = {r.table_name: r.row_count for r in q.clean_report_tables(spark, sf001, str(tmp_path)).collect()}
    assert {r.table_name: r.row_count for r in q.clean_report_tables(spark, sf001, str(tmp_path)).collect()} == counts
    files = [f for f in glob.glob(f"{tmp_path}/**/*.csv", recursive=True) if "tags" in f]
    lines = [line for f in files for line in list(csv.reader(open(f, newline="")))[1:]]
    assert len(lines) == counts["tags"]
