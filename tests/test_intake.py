"""The warehouse table takes in each landed file once."""

from fareflow.operators import cleaning, quality
from fareflow.schemas import WAREHOUSE_COLUMNS
from fareflow.session import read_table
from fareflow.sources import feed, intake
from fareflow.schemas import PAYLOAD_KEYS
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(str, df.select(*WAREHOUSE_COLUMNS).collect()))


def test_only_new_files_are_parsed_and_a_stopped_run_leaves_no_trace(spark, sf0001, tmp_path, monkeypatch):
    raw, root = read_table(spark, sf0001, "fare_landed"), str(tmp_path / "table")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    late = files[1]  # lands after files with later names
    early = raw.where(F.col("source_file") != late)
    intake.take_in(spark, early, root)
    first = {r.source_file: r for r in intake.read_log(spark, root).collect()}
    assert rows(intake.read_rows(spark, root)) == rows(cleaning.clean_for_warehouse(early))

    fields, parsed = cleaning.warehouse_fields, []
    monkeypatch.setattr(cleaning, "warehouse_fields", lambda df, keep=(): parsed.append(df) or fields(df, keep))
    with monkeypatch.context() as stopped:
        stopped.setattr(F, "count_if", None)  # the rows are written, then the run fails before its log
        try:
            intake.take_in(spark, raw, root)
        except TypeError:
            pass
    assert len(intake.batches(spark, root)) == 1 and rows(intake.read_rows(spark, root)) == rows(cleaning.clean_for_warehouse(early))

    intake.take_in(spark, raw, root)
    intake.take_in(spark, raw, root)
    assert [r.source_file for r in parsed[-2].select("source_file").distinct().collect()] == [late]
    assert parsed[-1].count() == 0
    log = {r.source_file: r for r in intake.read_log(spark, root).collect()}
    assert {f: r for f, r in log.items() if f != late} == first and sorted(log) == files
    monkeypatch.undo()
    whole = rows(cleaning.clean_for_warehouse(raw))
    assert rows(intake.read_rows(spark, root)) == whole and log[late].warehouse_rows == len(whole)


def test_rows_are_shuffled_once_by_digest_and_repeats_are_told_by_file(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "fare_landed")
    record = {c: "5,000" if c == "price" else None for c in raw.columns}
    copies = spark.createDataFrame([record | {"source_file": name} for name in ("b", "a", None, "b", "a", None)], raw.schema)
    found = intake.cleaned_per_file(copies).select("source_file", "first").collect()
    assert sorted((r.source_file or "", r.first) for r in found) == [("", True), ("a", False), ("b", False)]
    plan = intake.cleaned_per_file(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_new_files_are_found_without_a_shuffle(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "fare_landed")
    new = intake.not_in_log(raw, intake.read_log(spark, str(tmp_path / "none")))
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


def test_quality_report_brings_equal_records_together_before_counting(spark, sf0001):
    report = quality.landed_file_quality(read_table(spark, sf0001, "fare_landed"))
    steps = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Exchange" in line or "Aggregate" in line]
    assert "Exchange" in steps[-1]  # the step nearest to the table


def test_payload_with_a_further_member_is_malformed(spark):
    # payloads made up for the test
    whole = "{" + ",".join(f'"{k}":"1"' for k in PAYLOAD_KEYS) + "}"
    texts = [whole, whole + ',"x":1', whole + "," + whole, whole + "]", "[" + whole + "]", whole[:-1], " " + whole + " "]
    found = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary").select(
        "i", feed.payload_problem(F.col("value")).alias("p")).collect()
    assert {r.i: r.p for r in found} == {0: None, 6: None} | dict.fromkeys(range(1, 6), "malformed")
