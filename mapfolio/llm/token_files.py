"""Binary file format for a tokenised corpus, with random access to any range of token ids.

A directory contains ``part-*.pfor`` files and a Parquet ``manifest`` that lists each file with its
global token offset. The manifest is written last, and unlisted files are ignored. File layout:

    blocks          the documents' concatenated token ids, in patched frame-of-reference blocks
    block index     the start offset of each block and the end offset of the last (8 bytes each)
    document index  each document's id, id validity flag and token count (17 bytes each)
    footer          the block and document counts (8 bytes each), and ``PFORIDS1``
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import offsets
from mapfolio.llm import pfor
from mapfolio.llm.batches import binary_column, split_by_size, split_batches
from mapfolio.llm.corpus import doc_id, text_or_empty
from mapfolio.llm.tokenizing import TOKEN_DTYPE, make_encoder_loader
from mapfolio.operators.skew import repartition_by_hash
from mapfolio.runtime import task_count
from mapfolio.sources.files import BufferedRangeReader, Folder
from mapfolio.sources.store import is_directory, qualify_path

MAGIC = b"PFORIDS1"
MANIFEST_SCHEMA = "file string, start long, n_tokens long"

_FOOTER_FORMAT = "<qq8s"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("named", "?"), ("n_tokens", "<i8")])


class TokenFileReader:
    """Random-access reader that uses a token file's indexes to read only the requested blocks."""

    def __init__(self, content: bytes | BufferedRangeReader):
        footer_start = len(content) - struct.calcsize(_FOOTER_FORMAT)
        if footer_start < 0 or not content[footer_start:].endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, content[footer_start:])
        doc_index_start = footer_start - n_docs * _DOCUMENT_DTYPE.itemsize
        block_index_start = doc_index_start - (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        self._content = content
        self._starts = np.frombuffer(
            content[block_index_start:doc_index_start], _OFFSET_DTYPE
        )
        self.documents = np.frombuffer(
            content[doc_index_start:footer_start], _DOCUMENT_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the file's token ids from position ``start`` to ``end`` (exclusive)."""
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        starts = self._starts[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(self._content[starts[0] : starts[-1]], np.uint8)
        return pfor.decode(data, starts[:-1] - starts[0])[offset : offset + end - start]


def write_token_file(
    out: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: float = pfor.PERCENTILE,
) -> int:
    """Stream batches of (document ids, token ids, bounds) to ``out`` and return the token count."""
    block_sizes = []
    doc_entries = [np.empty(0, _DOCUMENT_DTYPE)]
    pending_ids = np.empty(0, TOKEN_DTYPE)

    def write_blocks(ids: np.ndarray) -> None:
        data, bounds = pfor.encode(ids, percentile)
        out.write(data)
        block_sizes.append(np.diff(bounds))

    for doc_ids, ids, bounds in batches:
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(bounds)]
        doc_entries.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(pending_ids)
    block_index = offsets(np.concatenate(block_sizes))
    doc_index = np.concatenate(doc_entries)
    out.write(block_index.astype(_OFFSET_DTYPE).tobytes() + doc_index.tobytes())
    out.write(struct.pack(_FOOTER_FORMAT, len(block_index) - 1, len(doc_index), MAGIC))
    return int(doc_index["n_tokens"].sum())


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Encode each document, append ``eos_id``, and write the ids to ``output_dir`` in doc_id order.

    Null doc_ids sort last, and duplicate doc_ids are ordered deterministically. Null or empty text
    encodes to just the EOS id. Each task attempt streams its partition to a separate file, and only
    successful attempts are listed in the manifest. Raises ``FileExistsError`` if ``output_dir``
    already has a manifest.
    """
    spark = docs.sparkSession
    root = qualify_path(spark, output_dir)
    get_encoder = make_encoder_loader(tokenizer_path)
    if is_directory(spark, f"{root}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (batch["doc_id"], *get_encoder().encode(batch["text"], eos_id))
            for batch in split_batches(batches, "text")
        )
        if (first_batch := next(encoded_batches, None)) is not None:
            task = TaskContext.get()
            file_name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.pfor"
            with Folder(root).create(file_name) as out:
                n_tokens = write_token_file(
                    out, chain([first_batch], encoded_batches), percentile
                )
            yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})

    sort_keys = F.asc_nulls_last("doc_id"), F.col("content")
    hashed_docs = docs.select(
        doc_id(), text_or_empty(), F.xxhash64("text").alias("content")
    )
    sorted_docs = hashed_docs.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Collects at most one row per task to the driver.
    files = (
        sorted_docs.mapInArrow(write_partition, "file string, n_tokens long")
        .toArrow()
        .sort_by("file")
    )
    starts = pa.array(offsets(files["n_tokens"].to_numpy())[:-1])
    manifest = spark.createDataFrame(
        files.add_column(1, "start", starts), MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.parquet(f"{root}/manifest")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    root = qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with Folder(root).sliceable(entry["file"]) as content:
                yield from _iter_document_batches(
                    TokenFileReader(content), entry["start"]
                )

    files = repartition_by_hash(
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest"), "file"
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    reader: TokenFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    all_bounds = offsets(reader.documents["n_tokens"])
    for rows in split_by_size(np.diff(all_bounds)):
        doc_entries = reader.documents[rows]
        bounds = all_bounds[rows.start : rows.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_entries["doc_id"].copy(), mask=~doc_entries["named"]
                ),
                "start": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": binary_column(
                    reader.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
