"""Write many small files directly to a mounted file system from Spark tasks.

Without its native library, the Hadoop client spawns a ``chmod`` process for every directory, file
and checksum it creates there, which takes far longer than writing the chunk itself.
"""

import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_CHECKSUM = 512


def write_chunks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``text`` in Spark's partitioned text layout and yield the ``file_name`` column.

    Files are written to a hidden temporary path, then renamed, so task retries are idempotent.
    """
    for batch in batches:
        for crawl_id, file_name, text in zip(*batch.columns):
            partition_dir = Path(
                folder, f"crawl_id={crawl_id}", f"file_name={file_name}"
            )
            partition_dir.parent.mkdir(exist_ok=True)
            partition_dir.mkdir(exist_ok=True)
            data = text.as_buffer().to_pybytes() + b"\n"
            for name, content in (
                ("part-0.txt", data),
                (".part-0.txt.crc", _checksums(data)),
            ):
                tmp_path = partition_dir / f"_draft-{uuid.uuid4().hex}"
                tmp_path.write_bytes(content)
                tmp_path.replace(partition_dir / name)
        yield batch.select(["file_name"])


def _checksums(data: bytes) -> bytes:
    """Build the Hadoop ``.crc`` sidecar content that Spark's readers use to detect corruption."""
    offsets = range(0, len(data), _BYTES_PER_CHECKSUM)
    checksums = [
        zlib.crc32(data[offset : offset + _BYTES_PER_CHECKSUM]) for offset in offsets
    ]
    return struct.pack(
        f">4sI{len(checksums)}I", b"crc", _BYTES_PER_CHECKSUM, *checksums
    )
