"""Block-gzipped (BGZF) files: lines from a byte range of a file, and files written in parallel.

A BGZF file is a run of small gzip members, each of which names its own size.
So a reader can start at any member, and files can be joined by joining their
bytes. That lets many tasks read one large file, and many tasks compress it.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import fresh_dir, reliable_checkpoint
from allelesieve.sources.paths import resolve_path

BLOCK_INPUT = 65280
LARGEST_BLOCK = 1 << 16
EOF_BLOCK = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
_HEADER = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
_HEADER_BYTES, _FOOTER_BYTES = 18, 8
_COPY_BYTES = 8 << 20


def is_bgzf(fh) -> bool:
    """Whether an open file starts with a BGZF block."""
    fh.seek(0)
    return bool(_HEADER.match(fh.read(_HEADER_BYTES)))


def next_block(fh, start: int) -> int | None:
    """Where the first block at or after byte ``start`` begins; nothing if there is none.

    Compressed data may hold the bytes of a header by chance, so the block after it is looked at too.
    """
    fh.seek(start)
    data = fh.read(2 * LARGEST_BLOCK + 2 * _HEADER_BYTES)
    for found in _HEADER.finditer(data):
        at = found.start()
        after = at + _size(data[at : at + _HEADER_BYTES])
        if after == len(data) or _HEADER.match(data, after):
            return start + at
    return None


def _size(header: bytes) -> int:
    return struct.unpack("<H", header[16:18])[0] + 1


def _blocks(fh, at: int) -> Iterator[tuple[int, bytes]]:
    fh.seek(at)
    while len(header := fh.read(_HEADER_BYTES)) == _HEADER_BYTES:
        size = _size(header)
        yield at, zlib.decompress(fh.read(size - _HEADER_BYTES)[:-_FOOTER_BYTES], -15)
        at += size


def range_lines(fh, start: int, end: int) -> Iterator[bytes]:
    """The lines that belong to bytes ``start`` to ``end`` of a BGZF file.

    A line belongs to the range whose blocks hold the line break before it, and
    the file's first line to the first range. So ranges that follow each other
    give every line once, also where a line spans blocks or whole ranges.
    """
    first = next_block(fh, start)
    if first is None or first >= end:
        return
    skip, open_line = start > 0, []
    for at, data in _blocks(fh, first):
        if at >= end:
            if skip:
                return
            head, newline, _ = data.partition(b"\n")
            open_line.append(head)
            if newline:
                yield b"".join(open_line)
                return
            continue
        if skip:
            _, newline, data = data.partition(b"\n")
            if not newline:
                continue
            skip = False
        head, *lines = data.split(b"\n")
        open_line.append(head)
        if lines:
            yield b"".join(open_line)
            yield from lines[:-1]
            open_line = [lines[-1]]
    if not skip and any(open_line):
        yield b"".join(open_line)


def compressed_block(data: bytes) -> bytes:
    """At most ``BLOCK_INPUT`` bytes as one block."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    header = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x06\x00BC\x02\x00" + struct.pack("<H", len(body) + 25)
    return header + body + struct.pack("<II", zlib.crc32(data), len(data))


class _Part:
    """Blocks of one stretch of a file, without the block that ends a file."""

    def __init__(self, path: str):
        fs, inner = resolve_path(path)
        fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.path, self.out, self.held = path, fs.open_output_stream(inner), bytearray()

    def add(self, line: str) -> None:
        self.held += line.encode() + b"\n"
        while len(self.held) >= BLOCK_INPUT:
            self.out.write(compressed_block(bytes(self.held[:BLOCK_INPUT])))
            del self.held[:BLOCK_INPUT]

    def close(self) -> None:
        if self.held:
            self.out.write(compressed_block(bytes(self.held)))
        self.out.close()


def write_bgzf_files(lines: DataFrame, out_dir: str, order_by: list[str], file: str = "file", line: str = "line") -> DataFrame:
    """Write column ``line`` to one BGZF file for each value of ``file``, in the order of ``order_by``.

    Tasks compress stretches of files side by side, so a large file doesn't wait
    for one task. The stretches are then joined by copying their bytes, and a
    file gets its name only when it is complete; an attempt that fails leaves
    nothing under that name. Returns the written ``file`` names, with ``path``.
    """
    parts_dir, out_dir = fresh_dir(lines.sparkSession, "bgzf-parts"), out_dir.rstrip("/")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, part, current, written = TaskContext.get().partitionId(), None, None, []
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != current:
                    if part:
                        part.close()
                    # An attempt's files have names of their own, so a repeated task can't mix with a lost one.
                    current, part = name, _Part(f"{parts_dir}/{uuid.uuid4().hex}")
                    written.append((name, number, part.path))
                part.add(text.as_py())
        if part:
            part.close()
        yield pa.RecordBatch.from_pylist([{"file": n, "part": p, "path": path} for n, p, path in written], schema=_PARTS)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [{"file": row["file"], "path": publish([part["path"] for part in row["parts"]], f"{out_dir}/{row['file']}")}
                    for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(done, schema=_FILES)

    dealt = lines.select(F.col(file).alias("file"), F.col(line).alias("line"), *[F.col(c).alias(f"_o{n}") for n, c in enumerate(order_by)])
    keys = ["file", *[f"_o{n}" for n in range(len(order_by))]]
    # Range partitioning looks at its input twice, so the lines are spelled out once before it.
    ordered = reliable_checkpoint(dealt, "bgzf-lines").repartitionByRange(*keys).sortWithinPartitions(*keys).select("file", "line")
    parts = reliable_checkpoint(ordered.mapInArrow(compress, "file string, part int, path string"), "bgzf-parts-list")
    by_file = parts.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("part", "path"))).alias("parts"))
    return reliable_checkpoint(by_file.mapInArrow(join, "file string, path string"), "bgzf-files")


def without_file(files: DataFrame, out_dir: str, file: str = "file") -> DataFrame:
    """The rows whose ``file`` isn't in ``out_dir`` yet."""
    out_dir = out_dir.rstrip("/")

    @F.arrow_udf("boolean")
    def exists(names: pa.Array) -> pa.Array:
        found = [resolve_path(f"{out_dir}/{name}") for name in names.to_pylist()]
        return pa.array([fs.get_file_info(inner).is_file for fs, inner in found], pa.bool_())

    return files.where(~exists(F.col(file)))


_PARTS = pa.schema([("file", pa.string()), ("part", pa.int32()), ("path", pa.string())])
_FILES = pa.schema([("file", pa.string()), ("path", pa.string())])


def publish(parts: list[str], path: str) -> str:
    """Join compressed stretches into one file that appears under ``path`` at once."""
    fs, inner = resolve_path(path)
    folder, name = inner.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    unfinished = f"{folder}/_{uuid.uuid4().hex}.{name}.unfinished"
    with fs.open_output_stream(unfinished) as out:
        for part in parts:
            source, inner_part = resolve_path(part)
            with source.open_input_stream(inner_part) as stretch:
                while data := stretch.read(_COPY_BYTES):
                    out.write(data)
        out.write(EOF_BLOCK)
    fs.move(unfinished, inner)
    return path
