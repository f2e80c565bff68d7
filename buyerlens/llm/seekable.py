"""The Zstandard seekable format: independent frames followed by a seek table of frame sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a bundle's contents do not match its seek table, index or record metadata."""


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Serialise a seek table from each frame's (compressed, decompressed) sizes."""
    entries = b"".join(struct.pack(_ENTRY_FORMAT, *sizes) for sizes in frame_sizes)
    body = entries + struct.pack(_FOOTER_FORMAT, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(body)) + body


def read_frame_offsets(file: BinaryIO) -> list[int]:
    """Return each frame's start offset and the final end offset, reading only the seek table."""
    header_size, entry_size, footer_size = map(
        struct.calcsize, (_HEADER_FORMAT, _ENTRY_FORMAT, _FOOTER_FORMAT)
    )
    footer_offset = file.seek(0, 2) - footer_size
    if footer_offset < header_size:
        raise CorruptBundleError("the file is too short for a seek table")
    file.seek(footer_offset)
    n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(footer_size))
    entries_offset = footer_offset - n_frames * entry_size
    if magic != _SEEKABLE_MAGIC or flags or entries_offset < header_size:
        raise CorruptBundleError("the file does not end in a seek table")
    file.seek(entries_offset)
    entries = struct.iter_unpack(
        _ENTRY_FORMAT, file.read(footer_offset - entries_offset)
    )
    offsets = [0, *accumulate(compressed_size for compressed_size, _ in entries)]
    if offsets[-1] != entries_offset - header_size:
        raise CorruptBundleError("the seek table does not match the size of the file")
    return offsets


def read_frame(file: BinaryIO, offsets: Sequence[int], frame_index: int) -> bytes:
    """Decompress one frame without reading any other."""
    file.seek(offsets[frame_index])
    try:
        return zstandard.decompress(
            file.read(offsets[frame_index + 1] - offsets[frame_index])
        )
    except zstandard.ZstdError as error:
        raise CorruptBundleError(f"frame {frame_index} is damaged") from error
