"""Apply vectorized functions to a text column in size-bounded chunks of whole texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Soft limit on chunk size: texts are never split, so the last text in a chunk may cross it.
CHUNK_BYTES = 400 << 10

# Every task holds Spark's default 64 MB batch in both the JVM and the Python worker. This smaller
# size fits the JVM's pooled buffers. It is set on the session unless already configured.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_900_000

# After freeing a block this large, glibc reuses the memory of smaller arrays instead of returning
# it to the OS and page-faulting it back in for every chunk.
REUSED_BYTES = 31 << 20

# Takes a chunk's Arrow columns (text column first) and returns one sequence per output column.
ChunkWork = Callable[..., Sequence]


@dataclass(frozen=True)
class TextBytes:
    """Concatenated UTF-8 texts. Text `i` is `raw[offsets[i]:offsets[i + 1]]`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        """Build from an Arrow string or binary array that contains no nulls."""
        binary = texts.cast(pa.large_binary())
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def values(self) -> np.ndarray:
        """The raw bytes as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    def mapped(self, table: bytes) -> np.ndarray:
        """Translate each byte through a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def eights(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_passthrough_columns(names: Sequence[str]) -> dict[str, Column]:
    """Alias columns to avoid collisions with internal columns, and return them keyed by alias."""
    return {
        f"kept_{i}": literal_column(name).alias(f"kept_{i}")
        for i, name in enumerate(names)
    }


def map_chunks(
    df: DataFrame,
    func: ChunkWork,
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`. The first column must contain non-null texts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.empty(REUSED_BYTES, np.uint8)
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                columns = map(_as_arrow, func(*chunk.columns), arrow_schema.types)
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    func: ChunkWork,
    schema: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's `keep` columns plus the columns that `func` computes from `inputs`.

    A computed column replaces a passthrough column of the same name. Does not trigger a shuffle.
    """
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep if name.lower() not in computed_schema.names]
    columns = [*inputs, *map(literal_column, keep_cols)]
    source = df.select(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    n_inputs = len(inputs)

    def annotate_chunk(*chunk: pa.Array) -> list:
        return [*chunk[n_inputs:], *func(*chunk[:n_inputs])]

    output_schema = StructType(source.schema.fields[n_inputs:] + computed_schema.fields)
    return map_chunks(source, annotate_chunk, output_schema, chunk_bytes).toDF(
        *keep_cols, *computed_schema.names
    )


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    texts = batch.column(0)
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    sizes = sizes.fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def _as_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
