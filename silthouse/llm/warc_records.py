"""Serialize WARC records (ISO 28500) and recover them from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from io import SEEK_CUR, SEEK_END, BytesIO
from typing import BinaryIO

MAX_HEADER_BYTES = 2**24
MAX_RECORD_BYTES = 2**29

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_RECORD_BOUNDARY_PATTERN = re.compile(_BLANK_LINE + _VERSION_LINE.pattern)
_BOUNDARY_BYTES = len(_BLANK_LINE) + _VERSION_BYTES
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):([^\r\n]*)\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_READ_BYTES = 2**13


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation."""


class _CorruptMemberError(CorruptRecordError):
    """Raised when a gzip member fails to decompress after at least one complete record."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record. The keys of ``fields`` are lowercase."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the content length and block digest."""
    digest_field = {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    header_fields = {**fields, **digest_field, "Content-Length": len(block)}.items()
    header = "".join(
        f"\r\n{name}: {value}" for name, value in header_fields if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, 3, _GZIP_FORMAT)


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, int, Record | CorruptRecordError]]:
    """Yield ``(start, end, record or error)`` for each valid record and corrupt byte range.

    Records may be uncompressed or in gzip members. After a validation failure, scanning resumes at
    the next byte because a corrupt record's length cannot be trusted. Each corrupt range reports
    its first error.

    Multi-record members, as in a file compressed as a whole, are recovered one record at a time, so
    they can be any size. Their records and errors are reported with the member's offsets. If such a
    member is truncated or corrupt, its checksum is unusable, so records before the failure are kept
    only if their own block digest verifies them.
    """
    size, offset, corrupt_range = file.seek(0, SEEK_END), 0, None
    while offset < size:
        try:
            records, end = _read_records_at(file, offset, max_record_bytes)
        except CorruptRecordError as error:
            if isinstance(error, _CorruptMemberError):
                end, verified_records = file.tell(), _read_verified_records(
                    file, offset, max_record_bytes
                )
                yield from ((offset, end, record) for record in verified_records)
            corrupt_range = corrupt_range or (offset, CorruptRecordError(*error.args))
            offset = _find_next_start(file, offset + 1, size, _RECORD_START_PATTERN)
            continue
        if corrupt_range:
            yield corrupt_range[0], offset, corrupt_range[1]
        yield from ((offset, end, record) for record in records)
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range[0], size, corrupt_range[1]


def _find_next_start(
    file: BinaryIO, offset: int, size: int, pattern: re.Pattern
) -> int:
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        if match := pattern.search(file.read(_READ_BYTES + _VERSION_BYTES)):
            return start + match.start()
    return size


def _read_records_at(
    file: BinaryIO, offset: int, limit: int
) -> tuple[Iterable[Record | CorruptRecordError], int]:
    file.seek(offset)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_gzip:
        return [_read_record(file, limit)], file.tell()
    content = _read_single_record_member(file, offset, limit)
    if content is None:
        return _recover_member_records(file, offset, limit), file.tell()
    stream, records = BytesIO(content), []
    while stream.tell() < len(content):
        records.append(_read_record(stream, limit))
    return records, file.tell()


def _read_single_record_member(
    file: BinaryIO, offset: int, limit: int
) -> bytearray | None:
    """Validate a whole gzip member and return its content, or None if it has multiple records."""
    content = bytearray()
    size = 0
    is_multi_record = False
    try:
        for chunk in _inflate(file, offset):
            search_start = max(len(content) - _BOUNDARY_BYTES, 0)
            content += chunk
            size += len(chunk)
            is_multi_record = is_multi_record or bool(
                _RECORD_BOUNDARY_PATTERN.search(content, search_start)
            )
            if is_multi_record or size > limit:
                del content[:-_BOUNDARY_BYTES]
    except CorruptRecordError as error:
        if is_multi_record:
            raise _CorruptMemberError(*error.args) from error
        raise
    if size > limit and not is_multi_record:
        raise CorruptRecordError("record too large")
    return None if is_multi_record else content


def _recover_member_records(
    file: BinaryIO, offset: int, limit: int
) -> Iterator[Record | CorruptRecordError]:
    """Yield a gzip member's records, and errors with the decompressed offsets of corrupt ranges."""
    reader = _MemberReader(_inflate(file, offset))
    corrupt_range = None

    def build_range_error(start: int, reason: str) -> CorruptRecordError:
        return CorruptRecordError(
            f"{reason}, in bytes {start} to {reader.start} of the member's content"
        )

    while reader.holds(1):
        try:
            record = _read_record(reader, limit)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or (reader.start, str(error))
            reader.drop_until_version_line()
            continue
        if corrupt_range:
            yield build_range_error(*corrupt_range)
        reader.drop(reader.taken)
        corrupt_range = None
        yield record
    if corrupt_range:
        yield build_range_error(*corrupt_range)


def _read_verified_records(file: BinaryIO, offset: int, limit: int) -> Iterator[Record]:
    """Yield records with a verified block digest from the readable part of a corrupt member."""
    for result in _recover_member_records(file, offset, limit):
        if isinstance(result, Record):
            if (
                result.fields.get("warc-block-digest", "").lower().partition(":")[0]
                in _DIGEST_ALGORITHMS
            ):
                yield result


def _inflate(file: BinaryIO, offset: int) -> Iterator[bytes]:
    """Decompress a gzip member in chunks, verify its CRC and leave the file at the member's end."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    file.seek(offset)
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            yield decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
    file.seek(-len(decompressor.unused_data), SEEK_CUR)


class _MemberReader:
    """A file-like reader over a gzip member's chunks that treats decompression errors as EOF.

    ``held`` buffers the content from offset ``start``; ``taken`` is the read position within it.
    """

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks = chunks
        self.held = bytearray()
        self.start = 0
        self.taken = 0

    def holds(self, size: int) -> bool:
        """Decompress until ``size`` bytes are buffered; return False if the stream ends first."""
        with suppress(CorruptRecordError, StopIteration):
            while len(self.held) < size:
                self.held += next(self.chunks)
        return len(self.held) >= size

    def read(self, size: int) -> bytes:
        self.holds(self.taken + size)
        data = bytes(self.held[self.taken : self.taken + size])
        self.taken += len(data)
        return data

    def readline(self, size: int) -> bytes:
        search_start = self.taken
        search_end = self.taken + size
        while (newline_index := self.held.find(b"\n", search_start, search_end)) < 0:
            search_start = len(self.held)
            if search_start >= search_end or not self.holds(search_start + 1):
                return self.read(size)
        return self.read(newline_index + 1 - self.taken)

    def drop(self, size: int) -> None:
        del self.held[:size]
        self.start, self.taken = self.start + size, 0

    def drop_until_version_line(self) -> None:
        """Skip the record at ``start`` and advance to the next WARC version line or EOF."""
        self.drop(1)
        while not (match := _VERSION_LINE.search(self.held)):
            self.drop(max(len(self.held) - _VERSION_BYTES, 0))
            if not self.holds(len(self.held) + 1):
                break
        self.drop(match.start() if match else len(self.held))


def _read_record(file: BinaryIO | _MemberReader, limit: int) -> Record:
    if not _VERSION_LINE.fullmatch(file.read(_VERSION_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _read_fields(file)
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    if (length := int(fields["content-length"])) > limit:
        raise CorruptRecordError("record too large")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block does not end at its length")
    _check_digest(fields, "warc-block-digest", block)
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # A block digest already covers the payload, and a revisit's payload is in another record.
    if "warc-block-digest" not in fields and fields["warc-type"] != "revisit":
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_head, payload)


def _read_fields(file: BinaryIO | _MemberReader) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            # A duplicate mandatory field indicates a truncated header running into the next one.
            if name in fields and name in _MANDATORY_FIELDS:
                raise CorruptRecordError("mandatory field repeated")
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            raise CorruptRecordError("malformed field")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise CorruptRecordError(f"{name} does not match")
