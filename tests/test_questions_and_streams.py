"""Vetting generated SQL, streaming ingest, merges and plan shapes."""

import json
import os

from pyspark.sql import functions as F

from fareflow.operators import cleaning
from fareflow.plans import landing, questions, warehouse
from fareflow.schemas import RAW_FIELDS, WAREHOUSE_COLUMNS
from fareflow.session import new_work_dir, read_table
from fareflow.sources import feed
from fareflow.streaming import ingest as streams


def test_statement_classes(spark):
    parser = spark._jsparkSession.sessionState().sqlParser()
    # Statements made up for the test, including destructive ones that must be refused.
    cases = {
        "SELECT count(*) FROM flights": (True, None),
        "with a as (select 1 as x) select x from a": (True, None),
        "SELECT 1 -- trailing remark": (True, None),
        "": (False, "empty"),
        None: (False, "empty"),
        "SELECT 1; SELECT 2": (False, "multiple_statements"),
        "DELETE FROM flights; DROP TABLE flights": (False, "multiple_statements"),
        "```sql\nSELECT 1\n```": (False, "syntax"),
        "SELEC 1": (False, "syntax"),
        "SELECT ';' AS semi": (True, None),
        "DROP TABLE flights": (False, "not_a_query"),
        "DELETE FROM flights WHERE daystilljourn < 0": (False, "not_a_query"),
        "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a": (False, "not_a_query"),
    }
    for stmt, expected in cases.items():
        assert questions.classify(parser, stmt) == expected, stmt


def test_statement_text_strips_semicolons(spark):
    df = spark.createDataFrame([("  SELECT 1 ;; \n",), (None,), ("\n",)], "s string")
    assert [r[0] for r in df.select(questions.statement_text(F.col("s"))).collect()] == ["SELECT 1", None, ""]


def test_check_generated_sql_log(spark, sf001):
    out = questions.check_generated_sql(spark, sf001)
    rows = out.collect()
    assert len(rows) == read_table(spark, sf001, "sql_questions").count()
    assert all((r.accepted is True) == (r.reason is None) for r in rows)
    by_reason = {r.reason for r in rows}
    assert {"empty", "multiple_statements", "syntax", "not_a_query", None} <= by_reason
    for r in rows:
        if r.statement and r.statement.upper().startswith(("DROP", "DELETE")):
            assert not r.accepted


def test_answers_come_only_from_accepted_statements(spark, sf0001):
    answers = questions.answer_questions(spark, sf0001)
    checked = questions.check_generated_sql(spark, sf0001)
    accepted = {r.statement for r in checked.where("accepted").collect()}
    got = answers.collect()
    assert got and {r.statement for r in got} <= accepted
    for r in got:
        if r.status == "ok" and r.row is not None:
            assert set(json.loads(r.row)) <= set(r.columns)


def test_feed_to_warehouse_equals_batch_clean_and_restarts_cleanly(spark, sf0001):
    work = new_work_dir(spark, "test-feed")
    transport = feed.Transport(kind="files", path=sf0001, file_glob="fare_feed.parquet")
    args = (spark, transport, f"{work}/landing", f"{work}/warehouse", f"{work}/cp")
    streams.ingest_stream(*args)
    first = streams.read_warehouse(spark, f"{work}/warehouse")
    decoded = feed.json_decode(read_table(spark, sf0001, "fare_feed"))
    batch = cleaning.clean_for_warehouse(decoded)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    streams.ingest_stream(*args)
    assert streams.read_warehouse(spark, f"{work}/warehouse").count() == first.count()


def test_quarantine_matches_python_json(spark, data_root):
    tables = os.path.join(data_root, "odd")
    keys = ["Date of Booking", "Date of Journey", "Airline-Class", "Departure Time", "Arrival Time", "Duration",
            "Total Stops", "Price"]
    expected = {}
    for r in read_table(spark, tables, "fare_feed").select("partition", "offset", "value").toLocalIterator():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
            reason = None if isinstance(obj, dict) and all(k in obj for k in keys) else (
                "missing_field" if isinstance(obj, dict) else "malformed")
        except (UnicodeDecodeError, ValueError):
            reason = "malformed"
        if reason:
            expected[(r.partition, r.offset)] = reason
    got = {(r.partition, r.offset): r.reason for r in landing.feed_quarantine(spark, tables).collect()}
    assert got == expected


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_cleaning_plans(spark, sf0001):
    raw = read_table(spark, sf0001, "fare_landed")
    for df in (cleaning.clean_for_warehouse(raw), cleaning.modelling_rows(raw)):
        plan = physical_plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_warehouse_cleaning_has_one_shuffle_and_prunes_columns(spark, sf0001):
    df = cleaning.clean_for_warehouse(read_table(spark, sf0001, "fare_landed"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_split_is_stable_under_repartitioning(spark, sf0001):
    from fareflow.ml import features as fx
    rows = spark.createDataFrame([(f"id{i}",) for i in range(2000)], "row_id string")
    a = {r.row_id: r.split for r in fx.train_test_split(rows).collect()}
    b = {r.row_id: r.split for r in fx.train_test_split(rows.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.25 < share < 0.35


def test_landed_file_counts_sum(spark, sf001):
    q = landing.landed_file_quality(spark, sf001).collect()
    assert sum(r.rows for r in q) == read_table(spark, sf001, "fare_landed").count()
    assert all(r.kept_rows <= r.rows - r.repeated_rows for r in q)


def test_value_shares_sum_to_100(spark, sf001):
    out = warehouse.value_shares(spark, sf001).groupBy("column_name").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in out)


def test_warehouse_columns(spark, sf0001):
    assert tuple(warehouse.warehouse_table(spark, sf0001).columns) == WAREHOUSE_COLUMNS
    assert tuple(feed.json_decode(read_table(spark, sf0001, "fare_feed")).columns) == RAW_FIELDS


def test_every_accepted_question_has_an_answer(spark, sf0001):
    answers = questions.answer_questions(spark, sf0001)
    checked = questions.check_generated_sql(spark, sf0001)
    accepted = checked.where("accepted").select("question_id", "statement")
    answered = accepted.join(answers.select("statement").distinct(), "statement")
    assert answered.count() == accepted.count() > 0
    assert answers.select("statement").distinct().count() == accepted.select("statement").distinct().count()


def folder_topic(spark, tables, folder):
    """The messages of ``tables`` as a folder of three files."""
    read_table(spark, tables, "fare_feed").repartition(3).write.parquet(f"{folder}/fare_feed.parquet")
    return str(folder)
