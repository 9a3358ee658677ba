"""Compare a table with its replica at a cost that scales with their difference, not their size.

Each task adds its row digests to an invertible Bloom lookup table (Goodrich and Mitzenmacher,
2011), with a negative sign for replica rows. Identical rows cancel out, and only cells are
shuffled. A *pure* cell, which holds a single digest, can be decoded directly, and subtracting that
digest from its other cells produces more pure cells (peeling). Digests are partitioned into
fixed-size *sketches*, which are decoded on the executors. If a sketch holds too many digests to
decode, its rows are retried with more sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tablewright.functions.columns import any_of, quoted
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize_with_metrics
from tablewright.sources.shipping import distribute_package

# A sketch has three hash tables of this many cells. It almost always decodes at a load factor of
# 0.5, unless two digests collide in all their cells, which at that load affects 1 in 2,000 sketches.
TABLE_CELLS = 2048
SKETCH_DIGESTS = 3 * TABLE_CELLS // 2
GROWTH_FACTOR = 8

# Digests are summed as three limbs, narrow enough that trillions of rows cannot overflow a cell.
_LIMB_BASE = 2**21
_CHECKSUM_PRIME = 2_097_143
_SUM_COLUMNS = ["count", "limb_0", "limb_1", "limb_2", "check"]


def compare_replica(
    table: DataFrame, replica: DataFrame, expected_rows: int = 1000
) -> DataFrame:
    """Return the rows whose counts differ, with ``surplus`` as table count minus replica count.

    ``expected_rows`` estimates the number of differing rows. If it is too low, each eightfold
    increase costs one more scan. The comparison is null-safe, and a difference can be missed only
    if another one cancels its 63-bit digest. The replica must have the table's columns and types,
    in any order.
    """
    columns = list(map(quoted, table.columns))
    if table.dtypes != replica.select(*columns).dtypes:
        raise ValueError("the replica's columns have other types than the table's")
    distribute_package(table.sparkSession)
    signed = table.withColumn("_sign", lit(1)).union(replica.select(*columns, lit(-1)))
    content = _encode_for_hashing(struct(*columns), table.schema)
    hashed = signed.withColumn("_digest", shiftrightunsigned(xxhash64(content), 1))

    undecoded = hashed
    n_sketches = expected_rows // SKETCH_DIGESTS + 1
    diff_digests = None
    while True:
        # Assign sketches by the leading bits so that adding sketches splits the ones that failed.
        sketch_id = expr(f"_digest DIV {2**63 // n_sketches - 1}")
        decoded, failure_metrics = materialize_with_metrics(
            _decode_sketches(undecoded.withColumn("_sketch", sketch_id)),
            n=count_if(isnull("_digest")),
        )
        digests = decoded.select("_digest").dropna()
        diff_digests = digests if diff_digests is None else diff_digests.union(digests)
        if not failure_metrics["n"]:
            break
        failed_sketches = decoded.where("_digest IS NULL").select("_sketch")
        undecoded = lookup(
            undecoded.withColumn("_sketch", sketch_id),
            failed_sketches,
            "_sketch",
            "semi",
        )
        n_sketches *= GROWTH_FACTOR

    diff_rows = lookup(hashed, diff_digests, "_digest", "semi")
    return (
        diff_rows.groupBy(*columns)
        .agg(F.sum("_sign").alias("surplus"))
        .where("surplus <> 0")
    )


def _encode_for_hashing(value: Column, data_type: DataType) -> Column:
    """Encode the nulls and array lengths in ``value`` explicitly, as Spark's hashes ignore both."""
    content = value
    if isinstance(data_type, StructType):
        content = struct(
            *(
                _encode_for_hashing(value[field.name], field.dataType)
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType):
        items = transform(
            value, lambda item: _encode_for_hashing(item, data_type.elementType)
        )
        content = struct(size(value), items)
    return struct(value.isNull().alias("is_null"), content.alias("content"))


def _checksum(limbs: list | np.ndarray) -> Column | np.ndarray:
    """Compute a nonlinear checksum of the limbs that a sum of digests is unlikely to match."""
    return (limbs[0] * limbs[1] + limbs[2] * limbs[2]) % _CHECKSUM_PRIME


def _low_digits(digests: Column | np.ndarray, base: int) -> list:
    """Return the three least significant digits in ``base``, which must be a power of two."""
    shift = shiftright if isinstance(digests, Column) else np.right_shift
    return [
        shift(digests, position * (base.bit_length() - 1)) % base
        for position in range(3)
    ]


def _cell_indices(digests: Column | np.ndarray) -> list:
    return [
        table * TABLE_CELLS + cell
        for table, cell in enumerate(_low_digits(digests, TABLE_CELLS))
    ]


def _decode_sketches(df: DataFrame) -> DataFrame:
    """Return each uncancelled ``_digest`` per ``_sketch``, or a single null if decoding fails."""
    limbs = _low_digits(col("_digest"), _LIMB_BASE)
    cell = explode(array(*_cell_indices(col("_digest"))))
    terms = [lit(1), *limbs, _checksum(limbs)]
    cells = (
        df.select("_sketch", "_sign", "_digest", cell.alias("cell"))
        .groupBy("_sketch", "cell")
        .agg(
            *(
                F.sum(col("_sign") * term).alias(name)
                for name, term in zip(_SUM_COLUMNS, terms)
            )
        )
        .where(any_of(col(name) != 0 for name in _SUM_COLUMNS))
    )
    return cells.groupBy("_sketch").applyInArrow(
        _peel_sketch, "_sketch long, _digest long"
    )


def _peel_sketch(cells: pa.Table) -> pa.Table:
    sums = np.zeros((len(_SUM_COLUMNS), 3 * TABLE_CELLS), np.int64)
    digests = []
    sums[:, cells["cell"].to_numpy()] = [
        cells[name].to_numpy() for name in _SUM_COLUMNS
    ]
    while len(digests) <= sums.shape[1]:
        count = sums[0]
        limbs = sums[1:4] // np.where(sums[0] == 0, 1, sums[0]) % _LIMB_BASE
        pure_cells = (count != 0) & (
            sums[1:] == count * np.array([*limbs, _checksum(limbs)])
        ).all(axis=0)
        candidates = _LIMB_BASE ** np.arange(3) @ limbs
        pure_cells = np.flatnonzero(
            pure_cells
            & (_cell_indices(candidates) == np.arange(len(count))).any(axis=0)
        )
        recovered, first_indices = np.unique(candidates[pure_cells], return_index=True)
        if not len(recovered):
            break
        digests += recovered.tolist()
        contributions = sums[:, pure_cells[first_indices]].T
        for indices in _cell_indices(recovered):
            np.subtract.at(sums.T, indices, contributions)
    digests = pa.array([None] if sums.any() else digests, pa.int64())
    return pa.table(
        {"_sketch": pa.repeat(cells["_sketch"][0], len(digests)), "_digest": digests}
    )
