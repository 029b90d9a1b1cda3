"""Best-fit packing of token sequences, planned on the histogram of lengths.

How many pieces of each length there are decides the whole packing, and there are no more lengths
than the capacity.  Best fit, longest first, runs over those counts and gives runs of slots;
every piece then takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.pieces import text_buffer, text_slices
from filingspark.llm.running import running_totals
from filingspark.llm.tokens import ended, library_codes, shipped

ROWS_PER_CELL = 100_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of the documents' ids, cut to at most ``capacity``.

    Only documents longer than that are cut; all pieces but the first are then full.  A null text
    counts as empty and gives the end id alone; rows that share a doc_id all stay.
    """
    definition = shipped(documents.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = library_codes(definition.value)
        for batch in text_slices(batches, "text"):
            ids, at = ended(*codes(*text_buffer(batch.column(1))), end_id)
            sizes = np.diff(at)
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            end = sizes[row] - (number[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            low, high = (at[row] + start).tolist(), (at[row] + end).tolist()
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start), "length": pa.array(end - start),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(low, high)], pa.int64())})

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def planned_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length, as rows of
    (length, first rank, first sequence, pieces per sequence, offset), sorted.

    The pieces of a run fill one sequence after another.  Best fit takes the sequences with the
    least room that still suffices; sequences with equal room are handled together, so the work
    follows the capacity and not the number of pieces.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: (first sequence, how many)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for free in range(length, capacity + 1):
            each = free // length
            if free == capacity and left:
                room[free].append((sequences, -(-left // each)))
                sequences += -(-left // each)
            while left and room[free]:
                first, number = room[free].pop()
                full = min(number, left // each)
                for taken, per in ((full, each), (min(1, number - full), left - full * each)):
                    if taken and per:
                        runs.append((length, rank, first, per, capacity - free))
                        room[free - per * length].append((first, taken))
                        first, number = first + taken, number - taken
                        left, rank = left - taken * per, rank + taken * per
                if number:
                    room[free].append((first, number))
            if not left:
                break
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``pieces`` should be a stored table, as it is read twice; ``order`` names columns that tell its
    rows apart (rows equal in them get slots in any order).  Every piece is placed, without gaps.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = planned_runs(counts, capacity)
    cells = 1 + sum(counts.values()) // ROWS_PER_CELL
    ranked = running_totals(pieces.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells))),
                            ["length"], ["_cell"], order, {"_rank": F.lit(1)}).drop("_cell")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = (runs[:, 0] << 44) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            run = runs[np.searchsorted(firsts, (length << 44) + rank, side="right") - 1]
            k = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in names),
                 pa.array(run[:, 2] + k // run[:, 3]), pa.array(run[:, 4] + k % run[:, 3] * length)],
                names=[*names, "sequence_id", "offset"])

    return ranked.select(*names, "_rank").mapInArrow(place, schema)
