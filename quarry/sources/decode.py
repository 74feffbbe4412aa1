"""Files decoded to rows of text on the executors, one file per task at a time.

A decoder is a plain function of (content, columns) that yields
``(row number, *cells)``.  The contents come from Spark's ``binaryFile``
source or from any table that holds them; neither they nor the rows pass
through the driver.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ROWS_PER_BATCH = 50_000

Decoder = Callable[[bytes, list[str]], Iterable[tuple]]


def csv_rows(content: bytes, columns: list[str]) -> Iterator[tuple]:
    """Data rows of a headed CSV file, bound by header name; the header is row 1.

    An empty cell, a cell missing at the end of a short row and a column the
    header lacks are NULL; blank lines are skipped.
    """
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline=""))
    places = None
    for number, cells in enumerate((row for row in rows if row), start=1):
        if places is None:
            at = {name: place for place, name in enumerate(cells)}
            places = [at.get(c, sys.maxsize) for c in columns]
            continue
        yield (number, *[(cells[p] or None) if p < len(cells) else None for p in places])


def decode_files(files: DataFrame, id_column: str, row_column: str, columns: list[str],
                 decoder: Decoder) -> DataFrame:
    """Rows of every file in ``files`` (``id_column``, ``content``): the id, ``row_column``, ``columns``.

    Rows leave the decoder in batches of ``ROWS_PER_BATCH``, so a large file
    is never held as rows in the Python worker as a whole.
    """
    files = files.select(id_column, "content")
    schema = StructType([files.schema[id_column], StructField(row_column, IntegerType())]
                        + [StructField(c, StringType()) for c in columns])
    names, batch_rows = schema.fieldNames(), ROWS_PER_BATCH
    # Python workers need not have this library installed: the decoder
    # travels with the task, pickled by value.
    for module in {__name__, decoder.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_id, content in zip(pdf[id_column], pdf["content"]):
                chunk = []
                for row in decoder(bytes(content), columns):
                    chunk.append((file_id, *row))
                    if len(chunk) >= batch_rows:
                        yield pd.DataFrame(chunk, columns=names, dtype=object)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=names, dtype=object)

    return files.mapInPandas(decode, schema)
