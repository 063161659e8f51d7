"""Shared steps of the text operators: batches of texts through NumPy, and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import fresh_dir

#: Rows whose texts are worked on together; bounds what one task holds beside its input batch.
ROWS_AT_ONCE = 256
#: Bytes of texts that Spark hands to a Python worker at once, which a batch of long texts would otherwise exceed.
BATCH_BYTES = "16m"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifier and text of every landed document."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def encoded_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text, one at a time."""
    return (value.as_py() for value in column.cast(pa.binary()))


def add_text_columns(docs: DataFrame, compute: Callable[..., dict[str, list]], added: str,
                     key: str | None = None, rows: int = ROWS_AT_ONCE) -> DataFrame:
    """``docs`` with its ``text`` replaced by columns computed from it.

    ``compute`` gets the texts of up to ``rows`` rows and returns a list or array for every
    column that the DDL string ``added`` declares. If ``key`` names a number column without
    nulls, ``compute`` gets its values as well, and it is replaced too.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    new = T.StructType.fromDDL(added)
    rest = [f for f in docs.schema.fields if f.name not in ("text", key)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                keys = [batch.column(key).to_numpy()] if key else []
                found = compute(encoded_texts(batch.column("text")), *keys)
                arrays = [batch.column(f.name) for f in rest]
                arrays += [pa.array(found[f.name], type=f.type) for f in types]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in rest] + types.names)

    return docs.mapInArrow(run, T.StructType(rest + new.fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared work folder, and read from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, parts: int) -> F.Column:
    """Fixed pseudo-random part (0 to ``parts`` - 1) of a row, from the text form of its identifier."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts
