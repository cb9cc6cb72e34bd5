"""Arrow functions whose Python memory stays the same however large the batches are.

Spark hands a column over in batches of up to 10,000 rows or 64 MB, and a worker
holds two of them. As Python objects, a batch can take ten times its size. Functions made
here get batches of a few megabytes, see one megabyte at a time and hand each
result on before the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from corpusloom.session import limit_batches

SLICE_BYTES = 1 << 20


def arrow_function(convert: Callable, returns: str):
    """Column function that applies ``convert``, from an Arrow array to one of equal length, to slices of each batch.

    Workers need this package only if ``convert`` does.
    """
    import pyarrow as pa

    limit_batches(SparkSession.active())
    size = SLICE_BYTES

    def run(batches):
        for values in batches:
            rows = max(1, len(values) * size // max(1, values.nbytes))
            for start in range(0, len(values), rows):
                yield convert(values.slice(start, rows))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)


def computed_once(values: Column) -> Column:
    """``values`` as a column that filters may use without computing it again.

    Spark copies an expression into a filter on its result, so a Python function would run
    twice, in two workers for each task. It never moves a filter below a generated row.
    """
    return F.explode(F.array(values))
