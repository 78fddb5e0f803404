"""Generated SQL from the ask-in-English page: vet it, then answer it on Spark.

Only exactly one read-only query (``SELECT`` or ``WITH ... SELECT``) may run.
Spark's own SQL parser, which lives in the driver's session, decides. The log is
first reduced on the cluster to distinct statements that no earlier run has
classified; those pass through the driver in batches of fixed size. This limits
accidents; it is not a sandbox (an accepted query can still read files by path).
"""

from __future__ import annotations

import re
import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.plans.warehouse import flights_view
from fareflow.session import code_fingerprint, new_work_dir, path_exists, read_table, stable_work_dir

CLASSIFICATION_SCHEMA = "statement string, accepted boolean, reason string"
#: Statements held by the driver at once.
STATEMENTS_AT_ONCE = 1000

_TEXT = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_QUOTED = rf"{_TEXT}|`[^`]*`"
_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*.*?\*/", re.DOTALL)
_BETWEEN_SEMICOLONS = re.compile(rf"(?:{_QUOTED}|[^;])+", re.DOTALL)
_READS = re.compile(r"[\s(]*(select|with)\b", re.IGNORECASE)
#: Java methods called by name, and rows piped through a shell command.
_RUNS_CODE = re.compile(r"\b((try_)?reflect|java_method)`?\s*\(|\busing\s*''", re.IGNORECASE)


def statement_text(c):
    """Surrounding white space removed, then trailing semicolons and white space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+", ""), r"[\s;]+$", "")


def _parses(parse, text: str) -> bool:
    try:
        parse(text)
    except Exception:
        return False
    return True


def classify(parser, statement: str | None) -> tuple[bool, str | None]:
    """(accepted, reason) for one statement, using a session's SQL parser."""
    if statement is None or statement == "":
        return False, "empty"
    bare = _COMMENT.sub(lambda m: m[1] or " ", statement)
    parts = [p for p in _BETWEEN_SEMICOLONS.findall(bare) if p.strip()]
    if len(parts) > 1:
        return False, "multiple_statements"
    if not parts or not _parses(parser.parsePlan, statement):
        return False, "syntax"
    if (not _READS.match(parts[0]) or _RUNS_CODE.search(re.sub(_TEXT, "''", parts[0], flags=re.DOTALL))
            or not _parses(parser.parseQuery, parts[0])):
        return False, "not_a_query"
    return True, None


def classify_statements(spark: SparkSession, statements: DataFrame) -> DataFrame:
    """Classes of the non-empty values of a ``statement`` column.

    Classes are kept in the shared checkpoint folder, so a statement is parsed once
    however often it is asked. Every batch adds a folder of its own.
    """
    path = stable_work_dir(spark, "statement-classes", spark.version + code_fingerprint(sys.modules[__name__]))
    new = statements.select("statement").where("statement <> ''").distinct()
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path), "statement", "left_anti")
    else:
        spark.createDataFrame([], CLASSIFICATION_SCHEMA).write.parquet(f"{path}/batch={uuid.uuid4().hex}")
    parser = spark._jsparkSession.sessionState().sqlParser()
    for rows in batched(new.toLocalIterator(), STATEMENTS_AT_ONCE):
        classes = [(r.statement, *classify(parser, r.statement)) for r in rows]
        spark.createDataFrame(classes, CLASSIFICATION_SCHEMA).write.parquet(f"{path}/batch={uuid.uuid4().hex}")
    return spark.read.parquet(path).drop("batch").dropDuplicates(["statement"])


def check_generated_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged question: cleaned statement, whether it may run, and why not."""
    questions = read_table(spark, tables_dir, "sql_questions").select(
        "question_id", statement_text(F.col("generated_sql")).alias("statement"))
    empty = F.coalesce("statement", F.lit("")) == ""
    return questions.join(classify_statements(spark, questions), "statement", "left").select(
        "question_id", "statement", F.when(empty, False).otherwise(F.col("accepted")).alias("accepted"),
        F.when(empty, "empty").otherwise(F.col("reason")).alias("reason"))


def distinct_names(names: list[str]) -> list[str]:
    """``names`` with a number added to each that an earlier one equals."""
    out: list[str] = []
    for name in names:
        number, free = 1, name
        while free in out:
            number += 1
            free = f"{name}_{number}"
        out.append(free)
    return out


def answer_questions(spark: SparkSession, tables_dir: str, parallelism: int = 8) -> DataFrame:
    """Run each distinct accepted statement once against the ``flights`` view.

    Columns: statement, status ('ok' or 'error'), error, columns (the result's column
    names), row (one result row as JSON; NULL for an empty result or an error). A
    statement that fails has its error as its answer and stops no other. Which
    questions asked a statement is in ``check_generated_sql``: answers are not
    repeated for each of them. Rejected statements are never executed.
    """
    accepted = check_generated_sql(spark, tables_dir).where("accepted").select("statement").distinct()
    flights_view(spark, tables_dir)
    work = new_work_dir(spark, "answers")
    spark.createDataFrame([], "statement string, row string").write.parquet(f"{work}/rows/answer=none")
    statuses = "statement string, status string, error string, columns array<string>"
    spark.createDataFrame([], statuses).write.parquet(f"{work}/statements/batch=none")

    def answer(statement: str) -> tuple:
        try:
            result = spark.sql(statement)
            names = distinct_names(result.columns)
            row = F.to_json(F.struct(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)]), {"ignoreNullFields": "false"})
            (result.toDF(*[f"c{i}" for i in range(len(names))]).select(F.lit(statement).alias("statement"), row.alias("row"))
             .write.parquet(f"{work}/rows/answer={uuid.uuid4().hex}"))
        except PySparkException as e:
            return statement, "error", str(e), None
        return statement, "ok", None, names

    with ThreadPoolExecutor(parallelism) as pool:
        for rows in batched(accepted.toLocalIterator(), STATEMENTS_AT_ONCE):
            answered = list(pool.map(answer, [r.statement for r in rows]))
            spark.createDataFrame(answered, statuses).write.parquet(f"{work}/statements/batch={uuid.uuid4().hex}")
    return (spark.read.parquet(f"{work}/statements").join(spark.read.parquet(f"{work}/rows"), "statement", "left")
            .select("statement", "status", "error", "columns", "row"))


def sql_query(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Run one caller-supplied read-only query over the ``flights`` view and return
    its result, column names kept. Anything else is refused before it runs."""
    statement = sql.strip().rstrip("; \t\r\n") if sql is not None else None
    accepted, reason = classify(spark._jsparkSession.sessionState().sqlParser(), statement)
    if not accepted:
        raise ValueError(f"statement refused: {reason}")
    flights_view(spark, tables_dir)
    return spark.sql(statement)
