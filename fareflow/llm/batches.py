"""Run a text function over a column in Arrow batches, a few hundred texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Texts turned into Python strings at once; bounds a task's memory, not its work.
TEXTS_AT_ONCE = 256


#: Values that a hash is cut down to where it decides on a sample: more than any table has rows.
_PICKS = 1 << 53


def sample_limit(wanted: int, total: int) -> int:
    """The limit below which about ``wanted`` of ``total`` evenly spread values under 2^53 lie."""
    return _PICKS if wanted >= total else wanted * _PICKS // total


def in_sample(key: Column, wanted: int, total: int) -> Column:
    """True for about ``wanted`` of ``total`` rows, always the same ones, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(_PICKS)) < sample_limit(wanted, total)


def map_texts(ids: Column, text: Column, docs: DataFrame, fields: str,
              start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """One row per row of ``docs``: its id and the tuple that a function gives for its text.

    ``fields`` names and types the tuple's values, as in ``n_words long, kept boolean``.
    ``start`` runs once per task and returns that function; set-up such as a
    tokenizer goes there. A null text counts as the empty text. Only the two
    named columns leave ``docs``, so its other columns may have any name.
    """

    def each() -> Callable[[list[str]], Iterable[tuple]]:
        score = start()
        return lambda texts: map(score, texts)

    return map_text_lists(ids, text, docs, fields, each)


def map_text_lists(ids: Column, text: Column, docs: DataFrame, fields: str,
                   start: Callable[[], Callable[[list[str]], Iterable[tuple]]]) -> DataFrame:
    """As ``map_texts``, with a function from a few hundred texts to their tuples."""
    rows = docs.select(ids.alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    out = StructType([StructField(docs.select(ids).columns[0], rows.schema["id"].dataType), *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                columns = zip(*score(part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))],
                    schema=arrow)

    return rows.mapInArrow(run, out)
