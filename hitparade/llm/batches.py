"""Small slices of the batches that Spark hands to a Python function."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

SLICE_ROWS = 1000


def slices(batches: Iterator[pd.DataFrame], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``, so that results are sent on before they pile up."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]
