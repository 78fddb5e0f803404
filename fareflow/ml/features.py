"""Feature vectors for the fare model, the train/test split and min-max scaling.

Training rows and scoring requests are first brought to the same eight input
columns (:data:`INPUT_COLUMNS`); one SQL expression, generated from the
vocabulary table, then encodes them into 17 doubles:

0 hours, 1 stops code, 2 class code, 3 departure city code, 4 arrival city
code, 5 lead days, 6-15 one indicator per company, 16 departure day-part code.

Codes are positions in the vocabulary; labels absent from a list take the
position of ``Missing``. The encoder and the scaler are SQL statements, so they
run inside Spark's generated code and are saved with the model as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions import parsing as P

INPUT_COLUMNS = ("hours", "total_stops", "ticket_class", "departure_location", "arrival_location",
                 "lead_days", "company", "day_part")
N_FEATURES = 17
MISSING = "Missing"
# Fields of the vocabulary table, in the order the features use them.
VOCAB_FIELDS = ("total_stops", "ticket_class", "city", "company", "day_part")


@dataclass(frozen=True)
class Vocabulary:
    """Labels of each encoded field, in code order."""

    labels: dict[str, tuple[str, ...]]

    def code_of_missing(self, field: str) -> int | None:
        labels = self.labels[field]
        return labels.index(MISSING) if MISSING in labels else None


def load_vocabulary(vocab: DataFrame) -> Vocabulary:
    """Read the ``(field, code, label)`` table, a fixed list of labels."""
    rows = vocab.select("field", "code", "label").collect()
    out: dict[str, dict[int, str]] = {}
    for r in rows:
        out.setdefault(r["field"], {})[int(r["code"])] = r["label"]
    labels = {f: tuple(v for _, v in sorted(codes.items())) for f, codes in out.items()}
    missing = [f for f in VOCAB_FIELDS if f not in labels]
    if missing:
        raise ValueError(f"vocabulary lacks fields {missing}")
    return Vocabulary(labels)


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _code_sql(col: str, labels: tuple[str, ...], missing_code: int | None) -> str:
    arr = "array(" + ", ".join(_lit(x) for x in labels) + ")"
    pos = f"nullif(array_position({arr}, {col}), 0) - 1"
    fallback = "CAST(NULL AS BIGINT)" if missing_code is None else str(missing_code)
    return f"CAST(coalesce({pos}, {fallback}) AS DOUBLE)"


def position_code(c: str, labels: tuple[str, ...] | list[str], missing: str | None = MISSING) -> Column:
    """Position from 0 of ``c`` in an ordered label list, as a double; a label
    absent from the list (or NULL) takes the position of ``missing``. Serves
    both ordered codes (stops, class) and sorted label codes (cities, day part)."""
    labels = tuple(labels)
    return F.expr(_code_sql(f"`{c}`", labels, labels.index(missing) if missing in labels else None))


def one_hot(c: str, labels: tuple[str, ...] | list[str], missing: str = MISSING) -> list[Column]:
    """One 0/1 indicator per label, none dropped; NULL counts as ``missing`` and
    an unknown label sets no indicator."""
    value = F.coalesce(F.col(c), F.lit(missing))
    return [(value == F.lit(x)).cast("double").alias(f"{c}_{i}") for i, x in enumerate(labels)]


def features_sql(vocab: Vocabulary) -> str:
    """SQL expression of the unscaled 17-slot array; NULL when hours, lead days or
    day part is missing."""
    L = vocab.labels
    slots = [
        "CAST(hours AS DOUBLE)",
        _code_sql("total_stops", L["total_stops"], vocab.code_of_missing("total_stops")),
        _code_sql("ticket_class", L["ticket_class"], vocab.code_of_missing("ticket_class")),
        _code_sql("departure_location", L["city"], vocab.code_of_missing("city")),
        _code_sql("arrival_location", L["city"], vocab.code_of_missing("city")),
        "CAST(lead_days AS DOUBLE)",
        *[f"CAST(coalesce(company, {_lit(MISSING)}) = {_lit(c)} AS DOUBLE)" for c in L["company"]],
        _code_sql("day_part", L["day_part"], None),
    ]
    if len(slots) != N_FEATURES:
        raise ValueError(f"vocabulary gives {len(slots)} feature slots, expected {N_FEATURES}")
    return ("CASE WHEN hours IS NULL OR lead_days IS NULL OR day_part IS NULL THEN NULL "
            f"ELSE array({', '.join(slots)}) END")


def encoder(vocab: Vocabulary) -> SQLTransformer:
    """A pipeline stage adding ``features`` from the eight input columns."""
    return SQLTransformer(statement=f"SELECT *, {features_sql(vocab)} AS features FROM __THIS__")


def inputs_from_modelling(df: DataFrame) -> DataFrame:
    """Model inputs from modelling-table rows. The modelling day part is mapped to
    the model's labels by bucket position, never by name."""
    to_model = F.create_map(*[x for a, b in zip(P.MODELLING_DAY_PARTS, P.MODEL_DAY_PARTS) for x in (F.lit(a), F.lit(b))])
    return df.select(
        "*",
        F.col("duration").alias("hours"),
        F.col("daystilljourn").alias("lead_days"),
        to_model[F.col("journey_time")].alias("day_part"),
    )


_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def iso_date(c: Column) -> Column:
    y, m, d = (F.regexp_extract(c, _ISO_DATE, i).try_cast("int") for i in (1, 2, 3))
    return F.when(c.rlike(_ISO_DATE), P.make_timestamp(y, m, d).cast("date"))


def inputs_from_requests(df: DataFrame) -> DataFrame:
    """Model inputs from scoring requests (form fields as text), with the request id and
    the booking day.
    The form fields themselves are dropped: their names differ from the model
    inputs only by case, which Spark does not distinguish."""
    h, m = P.clock_parts(F.col("Departure_Time"))
    dep_hour = F.when((h < 24) & (m < 60), h)
    booked = iso_date(F.col("Date_of_Booking"))
    return df.select(
        "request_id",
        booked.alias("booked_on"),
        P.duration_hours_lenient(F.col("Duration"), 2).alias("hours"),
        F.col("Total_Stops").alias("total_stops"),
        F.col("Ticket_Class").alias("ticket_class"),
        F.col("Departure_Location").alias("departure_location"),
        F.col("Arrival_Location").alias("arrival_location"),
        F.datediff(iso_date(F.col("Date_of_Journey")), booked).alias("lead_days"),
        F.col("Company").alias("company"),
        F.get(F.array(*[F.lit(x) for x in P.MODEL_DAY_PARTS]), F.floor(dep_hour / 6).cast("int")).alias("day_part"),
    )


def build_feature_vectors(modelling: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``row_id``, ``label`` (price) and the unscaled ``features`` of modelling rows
    that have lead days."""
    rows = inputs_from_modelling(modelling.where(F.col("daystilljourn").isNotNull()))
    return rows.select("row_id", F.col("price").cast("double").alias("label"),
                       F.expr(features_sql(vocab)).alias("features"))


def test_bucket(key: Column, seed: int = 1) -> Column:
    """0-99 bucket of a row key, from the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def train_test_split(df: DataFrame, key: str = "row_id", test_share: float = 0.3, seed: int = 1) -> DataFrame:
    """Add ``split`` ('train' or 'test'). Membership depends only on the key and the
    seed, so it is the same in every run, whatever the partitioning."""
    cut = int(round(test_share * 100))
    return df.withColumn("split", F.when(test_bucket(F.col(key), seed) < cut, F.lit("test")).otherwise(F.lit("train")))


def minmax_bounds(train: DataFrame, col: str = "features", n: int = N_FEATURES) -> tuple[list[float], list[float]]:
    """Per-slot minimum and maximum over the training rows, in one aggregation."""
    aggs = []
    for i in range(n):
        aggs += [F.min(F.col(col)[i]).alias(f"lo{i}"), F.max(F.col(col)[i]).alias(f"hi{i}")]
    row = train.where(F.col(col).isNotNull()).agg(*aggs).first()
    lo = [float(row[f"lo{i}"]) if row[f"lo{i}"] is not None else 0.0 for i in range(n)]
    hi = [float(row[f"hi{i}"]) if row[f"hi{i}"] is not None else 0.0 for i in range(n)]
    return lo, hi


def scaled_columns(n: int = N_FEATURES) -> list[str]:
    return [f"_scaled{i}" for i in range(n)]


def scaler(lo: list[float], hi: list[float], col: str = "features") -> SQLTransformer:
    """A pipeline stage adding ``scaled`` (array) and one column per slot:
    (x - lo) / (hi - lo), the divisor 1 where hi = lo; values are not clipped."""
    parts = []
    for i, (a, b) in enumerate(zip(lo, hi)):
        d = (b - a) if b != a else 1.0
        parts.append(f"(({col}[{i}] - CAST('{a!r}' AS DOUBLE)) / CAST('{d!r}' AS DOUBLE))")
    cols = ", ".join(f"{p} AS {c}" for p, c in zip(parts, scaled_columns(len(lo))))
    arr = "CASE WHEN " + col + " IS NULL THEN NULL ELSE array(" + ", ".join(parts) + ") END"
    return SQLTransformer(statement=f"SELECT *, {arr} AS scaled, {cols} FROM __THIS__")
