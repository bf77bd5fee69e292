"""Connected groups of map cells."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def connected_cells(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Add ``part``: cells that share a side or corner, directly or through others, have the same number.

    ``cells`` has each cell once.  They are joined up in one task, since a map of a
    region has only so many cells, however many readings lie in them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        found = pd.concat(parts)
        left, number, part = set(zip(found[row], found[column])), {}, 0
        while left:
            open_cells = [left.pop()]
            while open_cells:
                r, c = cell = open_cells.pop()
                number[cell] = part
                near = {(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
                left -= near
                open_cells += near
            part += 1
        yield found.assign(part=[number[cell] for cell in zip(found[row], found[column])])
    shape = ", ".join(f"{name} {kind}" for name, kind in cells.dtypes)
    return cells.repartition(1).mapInPandas(run, f"{shape}, part long")
