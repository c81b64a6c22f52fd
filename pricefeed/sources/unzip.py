"""Zip extraction and XML tokenizing, the archive-reading steps that Spark has no operator for.

Each reader takes one archive and yields rows of raw strings. Documents are streamed in chunks,
so memory use does not grow with their uncompressed size. Validation and casting are left to Spark.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import zlib
from collections import Counter
from collections.abc import Generator, Iterator
from typing import BinaryIO
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile, ZipInfo

BAD_ZIP = "bad_zip"
NO_DOCUMENT = "no_document"
BAD_XML = "bad_xml"
EMPTY = "empty"
UNREADABLE = (BAD_ZIP, NO_DOCUMENT, BAD_XML)

CHUNK_BYTES = 1 << 20
MAX_SPLIT_BYTES = 32 << 20
PRICE_TAG = "prix"
STATION_DEPTH = 2
PRICE_DEPTH = 3

# The standard library can raise any of these, depending on where a file is corrupt.
ZIP_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    OverflowError,
)
XML_ERRORS = (expat.ExpatError, LookupError, ValueError)


def document_name(path: str) -> str:
    return path.rpartition("/")[2].removesuffix(".zip") + ".xml"


def _iter_chunks(archive: ZipFile, member: ZipInfo | str) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _read_last_chunk(archive: ZipFile, member: ZipInfo) -> bytes:
    """Read a member to the end, which verifies its checksum, and return the last chunk."""
    chunk = b""
    for chunk in _iter_chunks(archive, member):
        pass
    return chunk


def is_intact(file: BinaryIO) -> bool:
    """Return whether `file` is a valid zip whose members all pass their CRC checks."""
    try:
        return ZipFile(file).testzip() is None
    except ZIP_ERRORS:
        return False


def _new_parser() -> expat.XMLParserType:
    return expat.ParserCreate(namespace_separator=":")


def _parse(
    path: str, content: bytes, parser: expat.XMLParserType, rows: list
) -> Generator[tuple, None, str | None]:
    """Yield the rows that the parser's handlers append to `rows`, or return an error code if the archive is unreadable.

    No row is yielded until the whole archive has been validated, so a multi-chunk document first
    gets a validation pass without handlers.
    """
    xml_name = document_name(path)
    last_xml_chunk = None
    try:
        archive = ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            last_chunk = _read_last_chunk(archive, member)
            if member.filename == xml_name:
                last_xml_chunk = last_chunk
    except ZIP_ERRORS:
        return BAD_ZIP
    if last_xml_chunk is None:
        return NO_DOCUMENT

    try:
        if len(last_xml_chunk) == archive.getinfo(xml_name).file_size:
            parser.Parse(last_xml_chunk, True)
        else:
            for current_parser in (_new_parser(), parser):
                for chunk in _iter_chunks(archive, xml_name):
                    current_parser.Parse(chunk)
                    yield from rows
                    rows.clear()
                current_parser.Parse(b"", True)
    except XML_ERRORS:
        return BAD_XML
    yield from rows
    return None


def price_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Yield (None, ordinal, station id, attributes) per price element, or a single row with an error code."""
    rows, depth, ordinal, station_id = [], 0, 0, None

    def start_element(tag: str, attributes: dict[str, str]) -> None:
        nonlocal depth, ordinal, station_id
        depth += 1
        if depth == PRICE_DEPTH and tag == PRICE_TAG:
            ordinal += 1
            rows.append((None, ordinal, station_id, attributes))
        elif depth == STATION_DEPTH:
            station_id = attributes.get("id")

    def end_element(_: str) -> None:
        nonlocal depth
        depth -= 1

    parser = _new_parser()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    error_code = yield from _parse(path, content, parser, rows)
    if error_code or not ordinal:
        yield error_code or EMPTY, None, None, None


def station_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Yield (None, ordinal, attributes, price count, [(tag path, text)]) per station, or a single error row.

    The list holds the station's other descendants in document order, each with its path relative to
    the station and the text before its first child.
    """
    rows, tags, descendants, station_attrs, text_parts = [], [], [], {}, None
    ordinal = price_count = 0

    def start_element(tag: str, attributes: dict[str, str]) -> None:
        nonlocal descendants, station_attrs, price_count, text_parts
        tags.append(tag)
        text_parts = None
        if len(tags) == PRICE_DEPTH and tag == PRICE_TAG:
            price_count += 1
        elif len(tags) <= STATION_DEPTH:
            station_attrs, descendants, price_count = attributes, [], 0
        else:
            text_parts = []
            descendants.append(("/".join(tags[STATION_DEPTH:]), text_parts))

    def append_text(text: str) -> None:
        if text_parts is not None:
            text_parts.append(text)

    def end_element(tag: str) -> None:
        nonlocal ordinal, text_parts
        if len(tags) == STATION_DEPTH and tag != PRICE_TAG:
            ordinal += 1
            rows.append(
                (
                    None,
                    ordinal,
                    station_attrs,
                    price_count,
                    [(name, "".join(parts)) for name, parts in descendants],
                )
            )
        tags.pop()
        text_parts = None

    parser = _new_parser()
    parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.CharacterDataHandler,
        parser.EndElementHandler,
    ) = (start_element, append_text, end_element)
    if error_code := (yield from _parse(path, content, parser, rows)):
        yield error_code, None, None, None, None


def _detect_document_layout(first_chunk: bytes) -> tuple[int, bytes, bytes]:
    """Return the first station's byte offset, the most common station end tag and the root end tag."""
    parser = expat.ParserCreate()
    open_tags = []
    stations = []

    def start_element(tag: str, _: dict[str, str]) -> None:
        open_tags.append(tag)
        if len(open_tags) == STATION_DEPTH:
            stations.append((parser.CurrentByteIndex, tuple(open_tags)))

    parser.StartElementHandler, parser.EndElementHandler = (
        start_element,
        lambda _: open_tags.pop(),
    )
    parser.Parse(first_chunk)
    (root_tag, station_tag), _ = Counter(tags for _, tags in stations).most_common(1)[0]
    return stations[0][0], f"</{station_tag}>".encode(), f"</{root_tag}>".encode()


def document_pieces(path: str, content: bytes) -> Iterator[tuple]:
    """Split a document at station boundaries, about once per chunk, and yield (index, zip bytes) per split.

    Each split repeats the prolog and root element, so it can be read as a standalone archive. Boundaries are
    found by a byte search, which can match inside an XML comment; they are correct if all splits are well formed.
    If the archive cannot be split, the last split is unreadable.
    """
    xml_name = document_name(path)

    def zip_document(document: bytes) -> bytes:
        with ZipFile(buffer := io.BytesIO(), "w") as split_archive:
            split_archive.writestr(xml_name, document)
        return buffer.getvalue()

    def iter_splits() -> Iterator[bytes]:
        try:
            archive, header, pending = ZipFile(io.BytesIO(content)), None, b""
            for member in archive.infolist():
                if member is not archive.getinfo(xml_name):
                    _read_last_chunk(archive, member)
            for chunk in _iter_chunks(archive, xml_name):
                if header is None:
                    offset, station_end_tag, root_end_tag = _detect_document_layout(
                        chunk
                    )
                    header, chunk = chunk[:offset], chunk[offset:]
                stations, separator, pending = (pending + chunk).rpartition(
                    station_end_tag
                )
                if separator:
                    yield zip_document(header + stations + separator + root_end_tag)
                elif len(pending) > MAX_SPLIT_BYTES:
                    raise ValueError("A station is too large for one piece.")
            yield zip_document((header or b"") + pending)
        except (*ZIP_ERRORS, *XML_ERRORS):
            yield b""

    return enumerate(iter_splits())


def member_rows(_: str, content: bytes) -> Iterator[tuple]:
    """Yield (member number, name, size, SHA-256, chunk number, bytes) per chunk of each file in an intact zip."""

    def compute_digest_and_size(member: ZipInfo) -> tuple[str, int]:
        with archive.open(member) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest(), stream.tell()

    try:
        archive = ZipFile(io.BytesIO(content))
        members = [
            (member, *compute_digest_and_size(member)) for member in archive.infolist()
        ]
    except ZIP_ERRORS:
        return
    for member_no, (member, digest, size) in enumerate(members, start=1):
        if not member.is_dir():
            for chunk_no, chunk in enumerate(
                _iter_chunks(archive, member) if size else [b""]
            ):
                yield member_no, member.filename, size, digest, chunk_no, chunk
