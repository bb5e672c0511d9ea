"""Store a tokenised corpus as Arrow stream files of fixed-length sequences that trainers can memory-map.

The token ids of all documents, each followed by an end-of-document id, are concatenated and split into sequences.
Each file contains record batches with these columns:

    input_ids        fixed_size_list<uint16, or uint32 for a larger vocabulary>
    attention_mask   fixed_size_list<bool>, false for the padding in the file's last sequence
    documents        list<struct<doc_id, start>>, the documents that start in the sequence and their offsets

The Parquet table ``manifest`` in the same folder lists the files in order. Each task attempt writes to a unique file
name and only successful attempts enter the manifest, so readers never see partial output from a lost executor.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.blocks import (
    to_list_array,
    pack_uint32_le,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerlake.llm.library_tokenizer import LibraryTokenizer
from ledgerlake.llm.tasks import prepare_workers, row_key, to_utf8_bytes
from ledgerlake.llm.vocabulary import read_vocabulary
from ledgerlake.operators.joins import get_shuffle_partitions
from ledgerlake.sources import files

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_DOCUMENT_START_TYPE = pa.struct({"doc_id": pa.int64(), "start": pa.int32()})


@dataclass(frozen=True)
class Packing:
    """Packing settings: the sequence length and the end-of-document id, which also pads a file's last sequence."""

    sequence_length: int = 2048
    end_id: int = 0


def write_token_files(
    docs_df: DataFrame,
    tokenizer_path: str,
    folder: str,
    packing: Packing = Packing(),
    shards: int | None = None,
) -> DataFrame:
    """Tokenise each ``text``, write the token ids in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be new and on a file system that Arrow can access from every executor. Rows are range-partitioned
    into at most ``shards`` files, which defaults to the number of shuffle partitions.

    A null or empty text produces only the end-of-document id, and a long text can span multiple sequences. Null
    ``doc_id`` values sort last and a hash of the text breaks ties. Rows are not deduplicated. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    folder = files.get_qualified_uri(spark, folder)
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(
        LibraryTokenizer(read_vocabulary(tokenizer_path).decode())
    )

    text = to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
    # The input partition id is the last sort key, so even many identical rows can be split across range partitions.
    keyed_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        row_key(),
        F.spark_partition_id().alias("origin"),
        text,
    )
    sort_keys = F.asc_nulls_last("doc_id"), "row_key", "origin"
    sorted_df = keyed_df.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_shard = partial(
        _write_shard, tokenizer=tokenizer, folder=folder, packing=packing
    )
    manifest_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_shard, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # A single-partition window is safe here because there is only one row per file.
    shard_window = Window.partitionBy(F.lit(0)).orderBy("shard")
    manifest_df.withColumn(
        "start", F.sum("n_tokens").over(shard_window) - F.col("n_tokens")
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``shard`` number, name, ``n_sequences``, ``n_tokens`` and global token offset ``start``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` as little-endian uint32."""
    prepare_workers(spark)
    manifest_df = read_manifest(spark, folder).select("file", "start")
    read_shards = partial(_read_shards, folder=files.get_qualified_uri(spark, folder))
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


class TokenFile:
    """Zero-copy random access to the sequences of one memory-mapped local file."""

    def __init__(self, path: str) -> None:
        self.table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        return (
            self.table["input_ids"][number].values.to_numpy(),
            self.table["attention_mask"][number].values,
        )


class TokenCorpus:
    """Random access to all sequences of a local folder of token files, in corpus order and without Spark.

    Files are memory-mapped lazily. A copy pickled to another process, such as a data loader worker, maps them again.
    """

    def __init__(self, folder: str) -> None:
        manifest = pq.read_table(f"{folder}/manifest").sort_by("shard")
        self.folder = folder
        self._names = manifest["file"].to_pylist()
        self._firsts = sizes_to_offsets(manifest["n_sequences"].to_numpy())
        self._mapped: dict[int, TokenFile] = {}

    def __reduce__(self) -> tuple:
        return TokenCorpus, (self.folder,)

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of its file."""
        number = range(len(self))[number]
        file_index = int(np.searchsorted(self._firsts, number, "right")) - 1
        if file_index not in self._mapped:
            self._mapped[file_index] = TokenFile(
                f"{self.folder}/{self._names[file_index]}"
            )
        return self._mapped[file_index][number - int(self._firsts[file_index])]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    folder: str,
    packing: Packing,
) -> Iterator[pa.RecordBatch]:
    sequence_batches = _pack_sequences(
        _encode_batches(batches, tokenizer.value, packing.end_id), packing
    )
    first_batch = next(sequence_batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    entry = {
        "shard": shard,
        "file": f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrows",
        "n_sequences": 0,
        "n_tokens": 0,
    }
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    sink = file_system.open_output_stream(f"{path}/{entry['file']}")
    with sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: LibraryTokenizer, end_id: int
) -> Iterator[tuple]:
    """Yield each block's token ids (with end-of-document ids), document start offsets and ``doc_id`` values."""
    for batch in batches:
        id_type = (
            np.uint16 if max(tokenizer.largest_id, end_id) < 1 << 16 else np.uint32
        )
        doc_ids = batch["doc_id"]
        for block in iter_text_blocks(batch["text"]):
            ids, offsets = tokenizer.encode(block)
            starts = offsets[:-1] + np.arange(len(block))
            yield np.insert(ids.astype(id_type), offsets[1:], end_id), starts, doc_ids[
                : len(block)
            ]
            doc_ids = doc_ids[len(block) :]


def _pack_sequences(
    blocks: Iterable[tuple], packing: Packing
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, np.uint16)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for block_token_ids, block_starts, block_doc_ids in blocks:
        starts = np.append(starts, block_starts + len(ids))
        doc_ids = pa.concat_arrays([doc_ids, block_doc_ids])
        ids = np.append(ids, block_token_ids)
        if n_tokens := len(ids) - len(ids) % packing.sequence_length:
            n_docs = np.searchsorted(starts, n_tokens)
            yield _to_sequences_batch(
                ids[:n_tokens], starts[:n_docs], doc_ids[:n_docs], packing
            )
            ids = ids[n_tokens:]
            starts = starts[n_docs:] - n_tokens
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _to_sequences_batch(ids, starts, doc_ids, packing)


def _to_sequences_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, packing: Packing
) -> pa.RecordBatch:
    length = packing.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=packing.end_id)
    doc_starts = pa.StructArray.from_arrays(
        [doc_ids, pa.array(starts % length, pa.int32())],
        fields=list(_DOCUMENT_START_TYPE),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "documents": to_list_array(
                doc_starts,
                np.searchsorted(starts, np.arange(0, len(padded) + 1, length)),
            ),
        }
    )


def _read_shards(
    listed: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in listed):
        with file_system.open_input_stream(f"{path}/{entry['file']}") as source:
            yield from _reassemble_documents(pa.ipc.open_stream(source), entry["start"])


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], base_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents of one file. The last document in a batch may continue into the next batch."""
    ids, starts, doc_ids = (
        np.empty(0, "<u4"),
        np.empty(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_documents_batch(offsets: np.ndarray) -> pa.RecordBatch:
        packed = pack_uint32_le(ids, offsets)
        return pa.record_batch(
            [
                doc_ids[: len(packed)],
                base_offset + offsets[:-1],
                np.diff(offsets),
                packed,
            ],
            _DOCUMENTS_SCHEMA,
        )

    for batch in batches:
        sequence_indices = batch["documents"].value_parent_indices().to_numpy()
        doc_starts = batch["documents"].flatten()
        batch_offsets = (
            sequence_indices * batch["input_ids"].type.list_size
            + doc_starts.field("start").to_numpy()
        )
        starts = np.append(starts, len(ids) + batch_offsets)
        doc_ids = pa.concat_arrays([doc_ids, doc_starts.field("doc_id")])
        ids = np.append(
            ids, batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        yield build_documents_batch(starts)
        base_offset, ids, starts, doc_ids = (
            base_offset + starts[-1],
            ids[starts[-1] :],
            starts[:1],
            doc_ids[-1:],
        )
    yield build_documents_batch(np.append(starts, len(ids)))
