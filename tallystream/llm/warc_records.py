"""Serialize and parse WARC records, including recovery from corrupt files. Runs on executors."""

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 256 * 1024
_CHUNK_BYTES = 16 * 1024
_READ_AHEAD_BYTES = 1024
_BUFFER_BYTES = 4 * 2**20


class Record(NamedTuple):
    """A validated record. If gzipped, ``offset`` is the offset of its gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it.

    A gap between the records of one gzip member uses that member's offset, and its length is in uncompressed bytes.
    """

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    """Return the SHA-1 digest in Base32, the conventional encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, omitting None fields. If ``compression_level`` is set, wrap it in its own gzip member."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if compression_level is None:
        return record
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def salvage(file: pa.NativeFile, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in file order.

    After a validation error, reading resumes at the next gzip member or version line, including within an intact
    multi-record member. A false-positive start marker only extends the gap. For a truncated or corrupt member, the
    leading records are recovered as long as their digests match. Only one record and two buffers are held in memory,
    regardless of file or member size.
    """
    return _scan_records(
        _BufferedSource(file), _read_record_or_member, max_record_bytes
    )


class _BufferedSource:
    """A random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < end and not self._start <= offset <= end <= self._start + len(
            self._buffer
        ):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : end - self._start]

    def release(self, offset: int) -> None:
        """Allow bytes before ``offset`` to be discarded. The caller must not read them again."""

    def next_start(self, offset: int) -> int:
        while offset < self.size:
            self.release(offset)
            if match := _RECORD_START.search(
                self.read(offset, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return offset + match.start()
            offset += _CHUNK_BYTES
        return self.size


class _GzipMember(_BufferedSource):
    """A reader for a gzip member's decompressed content, up to ``limit`` bytes or the first error.

    ``damage`` holds the error message, if any, and ``end`` is the file offset where decompression stopped.
    A member larger than the buffer is decompressed twice: once to verify its checksum, and again as it is read.
    """

    def __init__(
        self, source: _BufferedSource, offset: int, limit: int = sys.maxsize
    ) -> None:
        self.size, self.end, self.damage = 0, offset, None
        self._start = 0
        self._buffer = bytearray()
        self._pieces = _inflate(source, offset, limit)
        try:
            for chunk, end in _inflate(source, offset, limit):
                self.size, self.end = self.size + len(chunk), end
                if self.size <= _BUFFER_BYTES:
                    self._buffer += chunk
                else:
                    self._buffer.clear()
        except _CorruptRecordError as error:
            self.damage = str(error)

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._pieces)[0]
        return bytes(self._buffer[offset - self._start : end - self._start])

    def release(self, offset: int) -> None:
        released_bytes = min(offset - self._start, len(self._buffer))
        del self._buffer[:released_bytes]
        self._start += released_bytes


class _ReadResult(NamedTuple):
    """The entries read up to ``end``. ``damage`` describes any corruption already known to start at that offset."""

    entries: Iterable[Record | Gap]
    end: int
    damage: str | None = None


def _scan_records(
    source: _BufferedSource,
    read_fn: Callable[[_BufferedSource, int, int], _ReadResult],
    max_bytes: int,
) -> Iterator[Record | Gap]:
    """Yield records and gaps using ``read_fn``, resuming at the next start marker after corrupt data."""
    offset, gap = 0, None
    while offset < source.size:
        source.release(offset)
        try:
            result = read_fn(source, offset, max_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = source.next_start(offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from result.entries
        offset = result.end
        gap = Gap(result.end, 0, result.damage) if result.damage else None
    if gap:
        yield gap._replace(length=source.size - gap.offset)


def _read_record_or_member(
    source: _BufferedSource, offset: int, max_bytes: int
) -> _ReadResult:
    """Read the uncompressed record or the contents of the gzip member at ``offset``."""
    if source.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_record(source, offset, max_bytes)
    member = _GzipMember(source, offset)
    if gzip_error := member.damage:
        if not (verified_bytes := _count_verified_bytes(member, max_bytes)):
            raise _CorruptRecordError(gzip_error)
        member = _GzipMember(source, offset, verified_bytes)
    entries = _scan_records(member, _read_record, max_bytes)
    first_entries = list(islice(entries, 2))
    if len(first_entries) == 1 and isinstance(first_entries[0], Gap):
        raise _CorruptRecordError(first_entries[0].reason)
    end = (
        _clamp_to_next_member(source, offset, member.end) if gzip_error else member.end
    )
    return _ReadResult(
        (entry._replace(offset=offset) for entry in chain(first_entries, entries)),
        end,
        gzip_error,
    )


def _clamp_to_next_member(source: _BufferedSource, offset: int, end: int) -> int:
    """Clamp ``end`` to the next member's start, since decompressor read-ahead can overrun a truncated member."""
    search_start = max(end - _READ_AHEAD_BYTES, offset + 1)
    magic_index = source.read(search_start, end - search_start + len(_GZIP_MAGIC)).find(
        _GZIP_MAGIC
    )
    return end if magic_index < 0 else search_start + magic_index


def _count_verified_bytes(member: _GzipMember, max_bytes: int) -> int:
    """Return the total byte length of the leading digest-verified records in a corrupt member.

    A member's only record is never counted, since the corruption must then be in that record or its gzip framing.
    """
    offset = 0
    while True:
        member.release(offset)
        try:
            [record], end, _ = _read_record(member, offset, max_bytes)
        except _CorruptRecordError:
            return offset
        algorithm = record.fields.get("warc-block-digest", "").lower().partition(":")[0]
        if algorithm not in _DIGEST_ALGORITHMS or not (
            offset or _VERSION_LINE.match(member.read(end, _MAX_START_MARKER_BYTES))
        ):
            return offset
        offset = end


def _inflate(
    source: _BufferedSource, offset: int, limit: int
) -> Iterator[tuple[bytes, int]]:
    """Decompress the first ``limit`` bytes of a gzip member, yielding each chunk with its end offset in the file."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    read_size = _CHUNK_BYTES
    while limit and not decompressor.eof:
        if not (compressed := source.read(offset, read_size)):
            raise _CorruptRecordError("truncated gzip member")
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(compressed, limit)
        except zlib.error as error:
            if len(compressed) == 1:
                raise _CorruptRecordError("corrupt gzip member") from error
            # A failed call returns no partial output, so retry with smaller reads to isolate the corrupt byte.
            decompressor, read_size = snapshot, len(compressed) // 2
            continue
        limit -= len(chunk)
        offset += len(compressed) - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        yield chunk, offset


def _read_record(source: _BufferedSource, offset: int, max_bytes: int) -> _ReadResult:
    fields, block_start = _parse_header(source, offset)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    end = block_start + length + len(_BLANK_LINE)
    if end > source.size:
        raise _CorruptRecordError("truncated record")
    block = source.read(block_start, length)
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return _ReadResult([Record(offset, fields, block)], end)


def _parse_header(source: _BufferedSource, offset: int) -> tuple[dict[str, str], int]:
    chunk = source.read(offset, _CHUNK_BYTES)
    if not _VERSION_LINE.match(chunk):
        raise _CorruptRecordError("no version line")
    header, terminator, _ = (
        chunk if _BLANK_LINE in chunk else source.read(offset, _MAX_HEADER_BYTES)
    ).partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip() for name, _, value in lines}
    # A truncated header runs into the next record's header, so a second version line indicates truncation.
    is_complete = (
        terminator
        and all(colon for _, colon, _ in lines)
        and not _VERSION_LINE.search(header, 1)
    )
    has_fields = all(map(fields.get, _MANDATORY_FIELDS)) and re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    )
    if not (is_complete and has_fields):
        raise _CorruptRecordError("malformed header")
    return fields, offset + len(header) + len(_BLANK_LINE)


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Check a block against its declared digest. A missing digest or an unsupported algorithm always passes."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
