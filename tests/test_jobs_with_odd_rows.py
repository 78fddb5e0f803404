"""Rows and statements that jobs must survive: failing SQL, broken payloads, empty columns."""

import json
import uuid

from pyspark.sql import functions as F

from fareflow.operators import analytics, cleaning, profiling
from fareflow.plans import questions, warehouse
from fareflow.schemas import PAYLOAD_KEYS
from fareflow.sources.feed import payload_problem
from fareflow.streaming import ingest as streams


def test_statements_are_split_outside_quotes_and_comments(spark):
    parser = spark._jsparkSession.sessionState().sqlParser()
    # Statements made up for the test, some of which must be refused.
    cases = {
        "SELECT 1; -- note": (True, None),
        "SELECT 1 /* a; b */": (True, None),
        "SELECT 'it''s; fine' AS a": (True, None),
        "(SELECT 1) UNION (SELECT 2)": (True, None),
        "SELEC 1; SELECT 2": (False, "multiple_statements"),
        "-- only a remark": (False, "syntax"),
        "VALUES (1)": (False, "not_a_query"),
        "TABLE flights": (False, "not_a_query"),
        "SELECT reflect('java.lang.System', 'exit', 1)": (False, "not_a_query"),
        "SELECT `java_method`('java.lang.System', 'exit', 1)": (False, "not_a_query"),
        "SELECT TRANSFORM(price) USING 'cat' FROM flights": (False, "not_a_query"),
        "SELECT 'reflect(' AS word": (True, None),
    }
    for statement, expected in cases.items():
        assert questions.classify(parser, statement) == expected, statement


def test_a_failing_statement_stops_no_other(spark, sf0001, tmp_path):
    # A question log made up for the test.
    log = [(1, "SELECT price, price FROM flights LIMIT 2"), (2, "SELECT CAST('x' AS INT) AS n"),
           (3, "SELECT nothing FROM flights"), (4, "SELECT count(*) AS n FROM flights"),
           (5, "SELECT count(*) AS n FROM flights;"), (6, "SELECT 1 AS one WHERE false"), (7, "DROP TABLE flights")]
    spark.createDataFrame(log, "question_id long, generated_sql string").write.parquet(f"{tmp_path}/sql_questions.parquet")
    spark.read.parquet(f"{sf0001}/fare_landed.parquet").write.parquet(f"{tmp_path}/fare_landed.parquet")
    got = {}
    for r in questions.answer_questions(spark, str(tmp_path)).collect():
        got.setdefault(r.statement, []).append(r)
    assert len(got) == 5
    assert [r.status for r in got[log[1][1]]] == [r.status for r in got[log[2][1]]] == ["error"]
    twice = got[log[0][1]]
    assert len(twice) == 2 and all(set(json.loads(r.row)) == {"price", "price_2"} == set(r.columns) for r in twice)
    assert [json.loads(r.row)["n"] for r in got[log[3][1]]] == [warehouse.flight_count(spark, str(tmp_path)).first()[0]]
    assert [(r.status, r.row) for r in got[log[5][1]]] == [("ok", None)]


def test_payloads_hold_exactly_one_object(spark):
    # Payloads made up for the test; most are broken on purpose.
    whole = json.dumps(dict.fromkeys(PAYLOAD_KEYS, "x"))
    cases = [(whole, None), (f" {whole}\n", None), (whole.replace('"x"', "null", 1), None), (whole.replace('"x"', "7", 1), None),
             (whole[:-1] + ', "Price": "again"}', None), (whole[:-1] + ', "more": {"a": [1]}}', None),
             ('{"Price": "1"}', "missing_field"), ("{}", "missing_field"),
             (whole + whole, "malformed"), (f"{whole},{whole}", "malformed"), (whole + " zz }", "malformed"),
             (whole.replace('"', "'"), "malformed"), (f"[{whole}]", "malformed"), (whole[:-1], "malformed"),
             (whole + "}", "malformed"), ("null", "malformed"), ("", "malformed"), (None, "malformed")]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, value string")
    got = dict(rows.select("i", payload_problem(F.col("value").cast("binary"))).collect())
    assert {cases[i][0]: r for i, r in got.items()} == dict(cases)


def test_a_named_table_takes_a_second_append(spark, sf0001):
    table = f"fares_{uuid.uuid4().hex}"
    once = warehouse.clean_for_warehouse(spark, sf0001, table=table).count()
    assert warehouse.clean_for_warehouse(spark, sf0001, table=table).count() == 2 * once == spark.table(table).count()
    assert warehouse.warehouse_export_text(spark, sf0001, table=f"{table}_text").count() == once
    assert warehouse.warehouse_export_text(spark, sf0001, table=f"{table}_text").count() == 2 * once


def test_columns_of_nulls_are_described(spark):
    df = spark.createDataFrame([("a", 1.0, None, None), ("b", 3.0, None, None), ("b", None, None, None)],
                               "t string, n double, no_t string, no_n double")
    assert {tuple(r) for r in profiling.describe_text(df, ["t", "no_t"]).collect()} == {
        ("t", 3, 2, "b", 2), ("no_t", 0, 0, None, None)}
    numbers = {r.column_name: r for r in profiling.describe_numeric(df, ["n", "no_n"]).collect()}
    assert numbers["n"]["count"] == 2 and numbers["n"]["mean"] == 2.0
    assert numbers["no_n"]["count"] == 0 and numbers["no_n"]["q50"] is None


def test_metrics_of_equal_labels(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    r = analytics.regression_metrics(df).first()
    assert (r.n, r.mae, r.r2, r.adj_r2) == (2, 1.0, None, None)


def test_rename_and_append(spark):
    a = cleaning.rename_columns(spark.createDataFrame([(1, "x")], "a int, b string"), {"a": "c", "absent": "d"})
    assert a.columns == ["c", "b"]
    assert analytics.append_rows(a, a.select("b", "c")).collect() == a.collect() * 2


def test_stream_removes_repeats_across_a_restart(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/fare_landed.parquet").drop("source_file")
    folders = [str(tmp_path / name) for name in ("landing", "warehouse", "checkpoint")]
    for _ in range(2):
        raw.write.mode("append").parquet(folders[0])
        streams.landing_to_warehouse(spark, *folders).awaitTermination()
        assert streams.read_warehouse(spark, folders[1]).count() == cleaning.clean_for_warehouse(raw).count()
