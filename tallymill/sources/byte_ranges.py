"""Read the lines that start within a byte range of a file, inside a Spark task.

Lines are terminated by LF, CRLF or CR. All other bytes are treated as text, including a byte-order
mark. A line belongs to the range containing its first byte, so files can be split at any offset.
Only one block of lines is held in memory at a time. Files are opened through Arrow, using the
executors' own credentials.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 4 * 2**20
# Read size used to find the end of the last line when it extends past the end of the range.
READ_AHEAD_BYTES = 2**16

# Maps each extension to its codec and magic bytes. The extension alone is not reliable.
_COMPRESSIONS = {
    ".gz": ("gzip", b"\x1f\x8b"),
    ".bz2": ("bz2", b"BZh"),
    ".zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}
# Magic bytes of the checksum sidecar that Hadoop creates for each local file it writes.
_CHECKSUM_MAGIC = b"crc\x00"
_LF, _CR = b"\n\r"


class FileChangedError(OSError):
    """Raised when a file has changed since its lines were numbered."""


class TextFile(NamedTuple):
    """File metadata. `file_path` is relative to the tree root; the other fields detect changes."""

    file_path: str
    file_bytes: int
    changed_ns: int


class ByteRange(NamedTuple):
    """The byte range [`start`, `end`) of a file. `end` is None for the file's last range."""

    file: TextFile
    start: int
    end: int | None

    @property
    def n_bytes(self) -> int:
        return (self.end or self.file.file_bytes) - self.start


class LineBlock(NamedTuple):
    """Consecutive lines. `bounds` holds each line's start offset, then the block's end offset."""

    texts: pa.Array
    bounds: np.ndarray


class FileTree:
    """A directory tree or a single file. Paths are literal, with no glob expansion."""

    def __init__(self, uri: str) -> None:
        self._store, self._root = fs.FileSystem.from_uri(uri)
        self._is_local = isinstance(self._store, fs.LocalFileSystem)
        self._is_single = self._store.get_file_info(self._root).is_file
        self._folder = posixpath.dirname(self._root) if self._is_single else self._root

    def files(self, exclude: re.Pattern | None = None) -> list[TextFile]:
        """List all files except Hadoop checksums, sorted. Raise if a directory can't be listed.

        Files and directories under the root whose name fully matches `exclude` are skipped.
        """
        listing = self._entries(lambda name: not (exclude and exclude.fullmatch(name)))
        entries = {entry.path: entry for entry in listing}
        data_files = (
            entry
            for path, entry in entries.items()
            if not self._is_checksum(path, entries)
        )
        return sorted(map(self._describe, data_files))

    def look_up(self, file_path: str) -> TextFile:
        """Return the current metadata of the file at the given relative path."""
        entry = self._store.get_file_info(posixpath.join(self._folder, file_path))
        if not entry.is_file:
            raise FileNotFoundError(f"{entry.path} is not a file that can be read")
        return self._describe(entry)

    def ranges(
        self, files: Iterable[TextFile], split_bytes: int
    ) -> Iterator[ByteRange]:
        """Split files into ranges of `split_bytes` bytes. Compressed files are not split."""
        for file in files:
            should_split = file.file_bytes > split_bytes and not self.codec(file)
            starts = range(0, file.file_bytes, split_bytes) if should_split else [0]
            yield from (
                ByteRange(file, *bounds) for bounds in zip(starts, [*starts[1:], None])
            )

    def lines(self, file: TextFile, start: int, end: int | None) -> Iterator[LineBlock]:
        """Yield the lines starting in bytes [`start`, `end`), reading to EOF if `end` is None.

        For a compressed file, offsets refer to the uncompressed text, and everything up to `end`
        is decompressed.
        """
        if self.look_up(file.file_path) != file:
            raise FileChangedError(
                f"{self._path(file)} has changed since it was listed"
            )
        position = max(start - 1, 0)
        end = math.inf if end is None else end
        with self._open_at(file, position) as stream:
            for data in _read_line_aligned_blocks(stream, end - position):
                texts, bounds = _split_lines(data)
                first, last = np.searchsorted(
                    bounds[:-1], [start - position, end - position]
                )
                if first < last:
                    yield LineBlock(
                        texts[first:last], bounds[first : last + 1] + position
                    )
                position += len(data)
                if position >= end:
                    return

    def codec(self, file: TextFile) -> str | None:
        """Return the file's compression codec, or None if it is uncompressed."""
        name, magic = _COMPRESSIONS.get(
            posixpath.splitext(file.file_path)[1], (None, b"")
        )
        return name if name and self._begins_with(self._path(file), magic) else None

    def _entries(self, name_filter: Callable[[str], bool]) -> list[fs.FileInfo]:
        if self._is_single:
            return self._store.get_file_info([self._root])
        if self._is_local:
            # Use os.walk because Arrow's listing would skip broken symlinks.
            paths = []
            for folder, subfolders, names in os.walk(
                self._root, onerror=_raise, followlinks=True
            ):
                subfolders[:] = filter(name_filter, subfolders)
                paths += [
                    posixpath.join(folder, name) for name in filter(name_filter, names)
                ]
            return self._store.get_file_info(paths)
        entries = self._store.get_file_info(fs.FileSelector(self._root, recursive=True))
        files = (entry for entry in entries if entry.type != fs.FileType.Directory)
        return [
            file
            for file in files
            if all(map(name_filter, self._relative(file).split("/")))
        ]

    def _relative(self, entry: fs.FileInfo) -> str:
        return entry.path.removeprefix(self._folder).lstrip("/")

    def _describe(self, entry: fs.FileInfo) -> TextFile:
        # Use ctime for local files because, unlike mtime, it can't be backdated.
        has_change_time = self._is_local and entry.is_file
        changed_ns = (
            os.stat(entry.path).st_ctime_ns if has_change_time else entry.mtime_ns
        )
        return TextFile(self._relative(entry), entry.size or 0, changed_ns or 0)

    def _is_checksum(self, path: str, entries: dict[str, fs.FileInfo]) -> bool:
        folder, name = posixpath.split(path)
        data_name = name[1:-4]
        is_sidecar = (
            name == f".{data_name}.crc" and posixpath.join(folder, data_name) in entries
        )
        return is_sidecar and self._begins_with(path, _CHECKSUM_MAGIC)

    def _begins_with(self, path: str, magic: bytes) -> bool:
        """Check a file's magic bytes. Return False if unreadable; the reading task reports that."""
        try:
            with self._store.open_input_file(path) as stream:
                return stream.read(len(magic)) == magic
        except OSError:
            return False

    def _open_at(self, file: TextFile, position: int) -> pa.NativeFile:
        if codec := self.codec(file):
            stream = self._store.open_input_stream(self._path(file), compression=codec)
            for skipped_bytes in range(0, position, BLOCK_BYTES):
                stream.read(min(BLOCK_BYTES, position - skipped_bytes))
        else:
            stream = self._store.open_input_file(self._path(file))
            stream.seek(position)
        return stream

    def _path(self, file: TextFile) -> str:
        return posixpath.join(self._folder, file.file_path)


def _raise(error: OSError) -> None:
    raise error


def _read_line_aligned_blocks(
    stream: pa.NativeFile, remaining_bytes: float
) -> Iterator[bytes]:
    """Yield blocks ending on a line boundary, with limited read-ahead past `remaining_bytes`."""
    pending = []
    while block := stream.read(
        min(BLOCK_BYTES, max(remaining_bytes, READ_AHEAD_BYTES))
    ):
        remaining_bytes -= len(block)
        # A CR at the end of the block may be the first half of a CRLF.
        if split_at := max(block.rfind(_LF), block.rfind(_CR, 0, -1)) + 1:
            yield b"".join([*pending, block[:split_at]])
            pending = []
        pending.append(block[split_at:])
    if remainder := b"".join(pending):
        yield remainder


def _split_lines(data: bytes) -> LineBlock:
    values = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero((values == _LF) | (values == _CR))
    inner_breaks = breaks[breaks < len(data) - 1]
    starts_crlf = (values[inner_breaks] == _CR) & (values[inner_breaks + 1] == _LF)
    bounds = np.concatenate([[0], inner_breaks[~starts_crlf] + 1, [len(data)]])
    offsets = (bounds - np.searchsorted(breaks, bounds)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b"\n\r"))]
    return LineBlock(
        pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers), bounds
    )
