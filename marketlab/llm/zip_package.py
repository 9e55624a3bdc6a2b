"""Finds the members of a ZIP package from its directory, without reading the members.

The directory stands at the end of the package.  Members that are stored without
compression can then be read from any place in them.  Packages beyond 4 GiB or 65,535
members have their numbers in ZIP64 records.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

# Signatures, and the layout of what follows them.
END = b"PK\x05\x06", struct.Struct("<4s4H2LH")
END64_LOCATOR = b"PK\x06\x07", struct.Struct("<4sLQL")
END64 = b"PK\x06\x06", struct.Struct("<4sQ2H2L4Q")
ENTRY = b"PK\x01\x02", struct.Struct("<4s6H3L5H2L")
LOCAL = b"PK\x03\x04", struct.Struct("<4s5H3L2H")
ZIP64_FIELD = 1
LONGEST_COMMENT = 0xFFFF
UTF8_NAME = 0x800

# Reads a number of bytes from a place in the package.
ReadAt = Callable[[int, int], bytes]


class Member(NamedTuple):
    name: str
    header: int
    size: int
    stored: bool


def _record(data: bytes, at: int, kind: tuple[bytes, struct.Struct]) -> tuple:
    signature, layout = kind
    if data[at:at + 4] != signature or len(data) < at + layout.size:
        raise ValueError("the ZIP package is damaged")
    return layout.unpack_from(data, at)


def _wide_numbers(extra: bytes) -> list[int]:
    """The numbers in the ZIP64 field of a directory entry."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == ZIP64_FIELD:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return []


def _directory_place(read: ReadAt, size: int) -> tuple[int, int]:
    """Where the directory begins, and its size."""
    begin = max(0, size - END[1].size - LONGEST_COMMENT - END64_LOCATOR[1].size)
    tail = read(begin, size - begin)
    at = tail.rfind(END[0])
    while at >= 0 and not (at + END[1].size <= len(tail)
                           and at + END[1].size + END[1].unpack_from(tail, at)[-1] == len(tail)):
        at = tail.rfind(END[0], 0, at)                  # a comment can hold the signature
    if at < 0:
        raise ValueError("not a ZIP package")
    *_, length, start, _ = END[1].unpack_from(tail, at)
    locator = at - END64_LOCATOR[1].size
    if locator >= 0 and tail[locator:locator + 4] == END64_LOCATOR[0]:
        place = _record(tail, locator, END64_LOCATOR)[2]
        *_, length, start = _record(read(place, END64[1].size), 0, END64)
    return start, length


def read_directory(read: ReadAt, size: int) -> list[Member]:
    """The members of a package of ``size`` bytes, in the order of its directory."""
    start, length = _directory_place(read, size)
    data, at, members = read(start, length), 0, []
    while at < length:
        entry = _record(data, at, ENTRY)
        flags, method, packed, full = entry[3], entry[4], entry[8], entry[9]
        names, extras, comments, header = entry[10], entry[11], entry[12], entry[16]
        at += ENTRY[1].size
        name = data[at:at + names].decode("utf-8" if flags & UTF8_NAME else "cp437")
        wide = iter(_wide_numbers(data[at + names:at + names + extras]))
        # The field holds only the numbers that don't fit the entry, in this order.
        full, packed, header = (next(wide) if n == 0xFFFFFFFF else n for n in (full, packed, header))
        members.append(Member(name, header, packed, method == 0))
        at += names + extras + comments
    return members


def content_start(read: ReadAt, member: Member) -> int:
    """Where the content of a stored member begins in the package."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed, so no part of it can be read by itself")
    *_, names, extras = _record(read(member.header, LOCAL[1].size), 0, LOCAL)
    return member.header + LOCAL[1].size + names + extras
