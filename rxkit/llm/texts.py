"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the fixed share of documents that a model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def map_batches(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch | dict]],
    schema: str,
    end: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``mapInArrow`` over single record batches; ``fn`` yields column dictionaries, and ``end`` closes a task."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in fn(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type, from_pandas=True) for f in target], schema=target
                )
        end()

    return df.mapInArrow(run, schema)


class Memo(dict):
    """A dictionary that starts afresh once it holds ``limit`` entries, so that a
    worker's memory stays bounded however many different words it meets."""

    def __init__(self, make: Callable, limit: int = 600_000):
        self.make = make
        self.limit = limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
