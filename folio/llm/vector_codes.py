"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are turned into whole numbers first, and everything after that is
exact, so codes and codebooks don't depend on the machine, the partitions or
the order of the rows. Inner products run in floating-point BLAS all the same:
integers are broken into limbs so short that no product sum reaches 2**53.

Vectors that are null or have a null, NaN or infinite component are dropped, and
so are vectors of another length than most have. Where the length is no multiple of
the number of parts, zeros fill the last part. Components beyond what 64-bit
distances can hold count as the largest possible ones. Among equal ids the
lesser vector comes first; null ids come last. With fewer vectors than
entries, codebooks are shorter. An empty table gives no codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.session import ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# A component x becomes floor(SCALE * x).
SCALE = 256

# Vectors compared at a time in a task.
_BLOCK = 1024


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of integers to the base 2**bits, lowest first; the last one carries the sign."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for stacks of 64-bit integer matrices, exact as long as the result fits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for k, y in enumerate(right):
            total += (x @ y).astype(np.int64) << (bits * (i + k))
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each part's nearest entry; the first of equally near ones.

    ``vectors`` and ``codebooks`` are stacks with one matrix for each part.
    """
    products = exact_products(vectors, codebooks.transpose(0, 2, 1))
    costs = (codebooks ** 2).sum(-1)[:, None, :] - 2 * products
    codes = costs.argmin(-1)
    least = np.take_along_axis(costs, codes[..., None], -1)[..., 0]
    return codes, least + (vectors ** 2).sum(-1)


def _whole_numbers(column: pa.Array, length: int, parts: int) -> np.ndarray:
    """The vectors of an Arrow list column as a stack of integer matrices, one for each part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = 1 << (60 - length.bit_length()) // 2
    whole = np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)
    whole = np.pad(whole.reshape(len(column), length), ((0, 0), (0, -length % parts)))
    width = whole.shape[1] // parts
    return np.ascontiguousarray(whole.reshape(len(column), parts, width).transpose(1, 0, 2))


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector is finite and as long as most are, and that length."""
    finite = vectors.where(_finite(F.col(vector)))
    usual = (finite.groupBy(F.size(vector).alias("length")).count()
             .orderBy(F.desc("count"), F.desc("length")).first())
    length = usual["length"] if usual else 0
    return finite.where(F.size(vector) == length), length


def _part_sums(codebooks: np.ndarray, length: int, vector: str):
    """Per task: number and component sums of the parts that each entry is nearest to."""
    parts, entries, width = codebooks.shape

    def run(batches):
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                own = _whole_numbers(batch.column(vector).slice(at, _BLOCK), length, parts)
                codes, _ = nearest_entries(own, codebooks)
                slots = (codes + np.arange(parts)[:, None] * entries).ravel()
                np.add.at(sums, slots, np.pad(own, ((0, 0), (0, 0), (0, 1)), constant_values=1)
                          .reshape(len(slots), width + 1))
        used = np.flatnonzero(np.repeat(sums[:, -1] > 0, width + 1))
        yield pa.RecordBatch.from_pydict({"slot": used, "total": sums.ravel()[used]})
    return run


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as a stack of integer matrices: part, entry, component.

    They start as the parts of the vectors with the least ids. Each round
    assigns all vectors and moves every entry to the floor of its parts' mean;
    entries without any stay. Only sums for each entry leave the tasks.
    """
    ship_package(vectors.sparkSession)
    usable, length = usable_vectors(vectors.select(key, vector), vector)
    first = usable.orderBy(F.asc_nulls_last(key), vector).limit(entries).select(vector).toArrow()
    column = first.column(vector).combine_chunks()
    codebooks = _whole_numbers(column, length, parts)
    for _ in range(rounds if len(column) else 0):
        totals = (usable.select(vector)
                  .mapInArrow(_part_sums(codebooks, length, vector), "slot long, total long")
                  .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
        count, width = codebooks.shape[1:]
        sums = np.zeros(parts * count * (width + 1), np.int64)
        sums[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        sums = sums.reshape(parts, count, width + 1)
        sizes = sums[..., -1:]
        codebooks = np.where(sizes > 0, sums[..., :-1] // np.maximum(sizes, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray,
                   vector: str = "embedding") -> DataFrame:
    """Usable rows with ``code`` (one byte for each part) and ``error`` in place of the vector.

    ``error`` is the squared distance between the vector and what its code stands for.
    """
    ship_package(vectors.sparkSession)
    if codebooks.shape[1] > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    usable, length = usable_vectors(vectors.drop("code", "error"), vector)
    kept = [f for f in usable.schema.fields if f.name != vector]
    schema = T.StructType([*kept, T.StructField("code", T.BinaryType()),
                           T.StructField("error", T.LongType())])
    names = [f.name for f in kept]

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                codes, errors = nearest_entries(
                    _whole_numbers(batch.column(vector), length, len(codebooks)), codebooks)
                code = [row.tobytes() for row in codes.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), pa.array(code, pa.binary()),
                     pa.array(errors.sum(0))], [*names, "code", "error"])
    return usable.mapInArrow(run, schema)
