"""Round trips of the file sources and sinks (all rows are made up for the test)."""

import glob
import json
import os

from pyspark.sql import functions as F

from compare import spark_rows
from ludex.operators import documents
from ludex.plans import jobs
from ludex.sources import files

AWKWARD = [
    (1, 'He said "hi", then left', "Success"),
    (2, "  padded  ", "HTTP 500"),
    (3, "", "Network error"),
    (4, None, "No valid data"),
    (5, "line one\nline two\r\nthree", "Not a game (Type: dlc )"),
    (6, "Ларм 海空光海龍 İngilizce", "Success"),
    (7, "back\\slash, comma", "Invalid App ID"),
]
LEDGER = "appid bigint, name string, status string"


def test_csv_ledger_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, LEDGER)
    path = str(tmp_path / "ledger_csv")
    files.write_csv_table(df, path)
    back = files.read_csv_table(spark, path, LEDGER)
    assert spark_rows(back) == spark_rows(df)
    header = open(glob.glob(os.path.join(path, "part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "appid,name,status"


def test_missing_ledger_reads_empty_and_append_adds_rows(spark, tmp_path):
    path = str(tmp_path / "ledger")
    assert files.read_csv_table(spark, path, LEDGER, missing_ok=True).count() == 0
    df = spark.createDataFrame(AWKWARD, LEDGER)
    files.append_ledger(df, path, fmt="csv")
    files.append_ledger(df, path, fmt="csv")
    back = files.read_csv_table(spark, path, LEDGER)
    assert back.count() == 2 * len(AWKWARD)
    assert spark_rows(back.dropDuplicates()) == spark_rows(df)


def test_json_documents_keep_unicode_unescaped(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, LEDGER)
    path = str(tmp_path / "docs")
    files.write_json_documents(df, path)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert "海空光海龍" in text and "\\u" not in text
    back = files.read_json_documents(spark, path, LEDGER)
    assert spark_rows(back) == spark_rows(df)
    assert files.read_json_documents(spark, str(tmp_path / "absent"), LEDGER, missing_ok=True).count() == 0


def test_chunks_of_one_thousand(spark, tmp_path):
    docs = spark.range(0, 2500, 1, 7).select(F.col("id").alias("appid"), F.concat(F.lit("game "), F.col("id")).alias("name"))
    numbered = documents.number_arrivals(docs, ["appid"], "ingest_seq", 1000)
    chunk_dir = str(tmp_path / "chunks")
    files.write_json_chunks(numbered, chunk_dir, "ingest_seq", 1000)
    assert [os.path.basename(f) for f in glob.glob(os.path.join(chunk_dir, "chunks=*"))] == ["chunks=000000000"]
    chunks = []
    for part in glob.glob(os.path.join(chunk_dir, "*", "part-*")):
        numbers = [d["ingest_seq"] for d in json.loads(open(part, encoding="utf-8").read())]
        assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
        chunks.append((numbers[0], len(numbers)))
    assert sorted(chunks) == [(0, 1000), (1000, 1000), (2000, 500)]
    schema = "appid bigint, name string, ingest_seq bigint, chunk bigint"
    loaded = files.load_collection(spark, chunk_dir, schema, str(tmp_path / "collection"))
    assert spark_rows(loaded.select("appid", "name", "ingest_seq", "chunk")) == spark_rows(numbered.select("appid", "name", "ingest_seq", "chunk"))
    again = files.load_collection(spark, chunk_dir, schema, str(tmp_path / "collection"))
    assert again.count() == 5000


def test_a_folder_holds_a_thousand_chunks(spark, tmp_path):
    numbered = spark.range(0, 2010, 1, 3).select(F.col("id").alias("appid"), F.col("id").alias("ingest_seq"))
    chunk_dir = str(tmp_path / "chunks")
    files.write_json_chunks(numbered, chunk_dir, "ingest_seq", 2)
    counts = {os.path.basename(f): len(glob.glob(os.path.join(f, "part-*"))) for f in glob.glob(os.path.join(chunk_dir, "chunks=*"))}
    assert counts == {"chunks=000000000": 1000, "chunks=000001000": 5}
    loaded = files.load_collection(spark, chunk_dir, "appid bigint, ingest_seq bigint", str(tmp_path / "collection"))
    assert spark_rows(loaded) == spark_rows(numbered)


def test_replace_table_gives_the_same_table_on_rerun(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, LEDGER)
    path = str(tmp_path / "table")
    first = spark_rows(files.replace_table(df, path))
    second = spark_rows(files.replace_table(df, path))
    assert first == second == spark_rows(df)


def test_replace_tables_writes_every_table_concurrently(spark, tmp_path):
    ledger = spark.createDataFrame(AWKWARD, LEDGER)
    named = {f"part{i}": ledger.where(F.col("appid") % 3 == i) for i in range(3)}
    named["all"] = ledger
    stored = files.replace_tables(named, str(tmp_path / "tables"), parallel=3)
    assert sorted(stored) == sorted(named)
    for name, df in named.items():
        assert spark_rows(stored[name]) == spark_rows(df)
    assert sorted(os.listdir(tmp_path / "tables")) == sorted(named)


def test_concurrent_writes_report_a_failure_after_the_rest_finish(spark, tmp_path):
    ledger = spark.createDataFrame(AWKWARD, LEDGER)
    done = []

    def good():
        files.write_csv_table(ledger, str(tmp_path / "good"))
        done.append("good")

    def bad():
        raise ValueError("cannot write")

    try:
        files.run_concurrently({"bad": bad, "good": good}, parallel=2)
        raised = False
    except ValueError:
        raised = True
    assert raised and done == ["good"]


def test_landed_folder_key_and_fingerprint(spark, tmp_path):
    from ludex.sources.landed import folder_fingerprint, qualified_folder

    folder = tmp_path / "landed"
    files.replace_table(spark.createDataFrame(AWKWARD, LEDGER), str(folder / "prior_ledger.parquet"))
    plain, uri = str(folder), "file:" + str(folder)
    assert qualified_folder(spark, plain) == qualified_folder(spark, uri) == qualified_folder(spark, plain + "/")
    before = folder_fingerprint(spark, plain)
    assert before == folder_fingerprint(spark, uri)
    assert dict((n, s) for n, s, _ in before)["currency_rates"] is None
    files.write_csv_table(spark.createDataFrame([("EUR", 1.1)], "currency string, rate double"), str(folder / "currency_rates.parquet"))
    assert folder_fingerprint(spark, plain) != before


def test_cleaned_documents_and_chunks_are_stored_compressed(spark, tmp_path):
    text = F.concat(F.lit('{"steam_appid": '), F.col("id"), F.lit(', "type": "game", "about_the_game": "'), F.repeat(F.lit("A quiet game. "), 100), F.lit('"}'))
    stored = spark.range(300).select(F.col("id").alias("appid"), F.timestamp_seconds("id").alias("landed_at"), text.alias("game_json"))
    cleaned = jobs.clean_game_details(stored, str(tmp_path / "cleaned"), carry=["landed_at"])
    collection = jobs.load_document_collection(cleaned, str(tmp_path / "chunks"), str(tmp_path / "collection"), 100)
    assert [tuple(r) for r in collection.select("appid", "ingest_seq").orderBy("appid").collect()] == [(i, i) for i in range(300)]
    for folder in ("cleaned", "chunks"):
        parts = glob.glob(str(tmp_path / folder / "**" / "part-*"), recursive=True)
        assert parts and sum(os.path.getsize(p) for p in parts) < 300 * 1400 / 4
