"""Readers for ``.tar.gz`` archives that each hold a single file and are named after it.

Each archive is streamed twice: once to validate it and locate its member, and once to emit that
member in chunks of a few megabytes. Archives can therefore be of any size.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.sources.deliveries import Delivery, open_content
from chatlens.sources.lines import decode_lines

ARCHIVE_SUFFIX = ".tar.gz"
UNREADABLE_ARCHIVE = "unreadable_archive"
MISSING_MEMBER = "missing_member"

_CHUNK_BYTES = 4 * 2**20
_UNPACKED_SCHEMA = "file_name string, raw_line binary, fault string"


def find_superseded_archives(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each archive whose uncompressed file is also in ``files``."""
    names = files.select("file_name")
    return names.intersect(names.select(F.concat("file_name", F.lit(ARCHIVE_SUFFIX))))


def read_archive_lines(delivery: Delivery) -> DataFrame:
    """Read the lines of archives with no uncompressed copy, under the archive's ``file_name``.

    Uncompressed files are only listed, not read. An invalid archive yields no lines, only one row
    with its ``fault``. File system errors are not treated as archive errors and fail the task.
    """
    superseded = find_superseded_archives(delivery.names())
    archives = delivery.contents(ARCHIVE_SUFFIX).join(
        superseded, "file_name", "left_anti"
    )
    return unpack_archives(archives)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract each archive's lines or error row, as in :func:`read_archive_lines`.

    The input may be batch or streaming. Each row has a ``file_name`` and either inline ``content``
    or a ``path`` to stream it from.
    """
    archives = archives.select("file_name", "path", "content")
    return decode_lines(archives.mapInArrow(_unpack_batches, _UNPACKED_SCHEMA))


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, path, content in zip(*batch.columns):
            source = open_content(path.as_py(), content.as_py())
            with io.BufferedReader(source, _CHUNK_BYTES) as file:
                for lines, error in _unpack_archive(name.as_py(), file):
                    yield pa.record_batch(
                        {
                            "file_name": pa.repeat(name, len(lines)),
                            "raw_line": pa.array(lines, pa.binary()),
                            "fault": pa.array([error] * len(lines), pa.string()),
                        }
                    )


def _unpack_archive(
    name: str, file: BinaryIO
) -> Iterator[tuple[list[bytes | None], str | None]]:
    try:
        member = _find_member(
            posixpath.basename(name).removesuffix(ARCHIVE_SUFFIX), file
        )
    except (tarfile.TarError, zlib.error, gzip.BadGzipFile, EOFError):
        yield [None], UNREADABLE_ARCHIVE
        return
    if member is None:
        yield [None], MISSING_MEMBER
        return
    file.seek(0)
    with tarfile.open(fileobj=file, mode="r:gz") as archive:
        stream = archive.extractfile(member)
        while lines := stream.readlines(_CHUNK_BYTES):
            yield [
                line.removesuffix(b"\r\n").removesuffix(b"\n") for line in lines
            ], None


def _find_member(member_name: str, file: BinaryIO) -> tarfile.TarInfo | None:
    """Return the last regular file named ``member_name``. Raises if the archive is corrupt."""
    last_match = None
    with gzip.open(file) as stream:
        with tarfile.open(fileobj=stream, mode="r:") as archive:
            while member := archive.next():
                if member.isreg() and member.name.removeprefix("./") == member_name:
                    last_match = member
                archive.members.clear()
            eof_block_end = archive.offset + tarfile.BLOCKSIZE
        # Seeking to the end makes gzip verify its checksum.
        if stream.seek(0, io.SEEK_END) < eof_block_end:
            raise EOFError("the archive ends before its closing block")
    return last_match
