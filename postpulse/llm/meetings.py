"""Rows that belong together, met in one task: some are held there, the others pass by."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Held = TypeVar("Held")


def meet(held: DataFrame, passing: DataFrame, load: Callable[[pa.Table], Held], answer: Callable[[Held, pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """What ``answer`` says to the ``passing`` rows of each ``place``, given the rows ``held`` there.

    Both tables have a whole number ``place``. A place's held rows arrive first
    and are loaded once; its passing rows follow batch by batch, sorted by
    ``order``. A task therefore keeps the held rows of a single place, which its
    caller bounds, and never all rows that pass by. Where nothing is held,
    nothing is answered.
    """
    rows = held.withColumn("passes", F.lit(False)).unionByName(passing.withColumn("passes", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, loaded = None, [], None
        for batch in batches:
            places, passes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "passes"))
            cuts = np.flatnonzero((places[1:] != places[:-1]) | (passes[1:] != passes[:-1])) + 1
            for low, high in pairwise([0, *cuts.tolist(), len(places)]):
                if low == high:
                    continue
                if places[low] != at:
                    at, parts, loaded = places[low], [], None
                if not passes[low]:
                    parts.append(batch.slice(low, high - low))
                    continue
                if parts:
                    loaded, parts = load(pa.Table.from_batches(parts)), []
                if loaded is not None:
                    yield from answer(loaded, batch.slice(low, high - low))

    return rows.repartition("place").sortWithinPartitions("place", "passes", *order).mapInArrow(run, schema)
