"""Work through each group's rows in order, holding one group's running state at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The functions below run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 4096


def stream_groups(rows: DataFrame, key: str, schema: str, work: Callable[[object, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Call ``work(key, rows)`` for each run of rows with equal ``key`` and return what it yields.

    ``rows`` must hold every key in one partition, its rows together. They reach
    ``work`` one after another (as tuples of the other columns) and its results
    leave as they come, so a group may be larger than memory. The order of rows is kept.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)
    others = [c for c in rows.columns if c != key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(batch.column(key).to_pylist(), zip(*[batch.column(c).to_pylist() for c in others]))

        source = records()
        waiting = next(source, None)
        out: list[tuple] = []
        while waiting is not None:
            current = waiting[0]

            def group() -> Iterator[tuple]:
                nonlocal waiting
                while waiting is not None and waiting[0] == current:
                    row = waiting[1]
                    yield row
                    waiting = next(source, None)

            members = group()
            for result in work(current, members):
                out.append(result)
                if len(out) >= BATCH_ROWS:
                    yield _batch(out, target)
                    out = []
            for _ in members:  # rows that the work left unread
                pass
        if out:
            yield _batch(out, target)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
