"""A file format for token ids using patched frame-of-reference (PFOR) encoding.

Ids are stored in blocks of 128. Each block stores its minimum and each id's delta from that minimum, bit-packed at a
width that fits a chosen percentile of the block. The few larger deltas are exceptions: their low bits are stored
inline and their high bits go in the block's exception list. An index of block offsets allows random access to any range.

All numbers are little-endian.

==========  ==========================================================================================
header      ``HEADER_DTYPE``: magic bytes, document count and id count
documents   one ``DOCUMENT_DTYPE`` record per document, in order
index       one ``BLOCK_DTYPE`` record per block, plus a sentinel with the end offsets of the next two sections
planes      ``width`` 16-byte bit planes per block; plane ``b`` holds bit ``b`` of the 128 deltas
exceptions  one ``EXCEPTION_DTYPE`` record per exception, ordered by block
==========  ==========================================================================================
"""

from typing import BinaryIO

import numpy as np

from skyledger.llm.text import lengths_to_offsets, segment_ids

MAGIC_BYTES = b"SKYPFOR1"
IDS_PER_BLOCK = 128
PLANE_BYTES = IDS_PER_BLOCK // 8

HEADER_DTYPE = np.dtype([("magic", "S8"), ("n_documents", "<u8"), ("n_ids", "<u8")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
BLOCK_DTYPE = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)
EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high_bits", "<u4")])

# Candidate percentiles for each block's bit width; the one with the smallest encoded size is used.
PERCENTILES = (75, 90, 95, 98, 100)


def encode(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialise ``DOCUMENT_DTYPE`` records and their uint32 token ids to file contents. ``ids`` must not be empty."""
    blocks = np.pad(
        ids.astype(np.uint32, copy=False), (0, -len(ids) % IDS_PER_BLOCK), "edge"
    ).reshape(-1, IDS_PER_BLOCK)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    widths = _choose_bit_widths(blocks)

    high_bits = blocks >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits)
    exceptions = np.zeros(len(exception_indices), EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high_bits"] = (
        exception_indices % IDS_PER_BLOCK,
        high_bits.ravel()[exception_indices],
    )

    index = np.zeros(len(blocks) + 1, BLOCK_DTYPE)
    index["minimum"][:-1] = minima
    index["first_plane"] = lengths_to_offsets(widths)
    index["first_exception"] = np.searchsorted(
        exception_indices, np.arange(len(index)) * IDS_PER_BLOCK
    )

    header = np.array((MAGIC_BYTES, len(documents), len(ids)), HEADER_DTYPE)
    return b"".join(
        section.tobytes()
        for section in (
            header,
            documents,
            index,
            _pack_bit_planes(blocks, widths),
            exceptions,
        )
    )


def _choose_bit_widths(blocks: np.ndarray) -> np.ndarray:
    ranks = np.ceil(np.array(PERCENTILES) * IDS_PER_BLOCK / 100).astype(int)
    widths = np.frexp(np.sort(blocks, axis=1)[:, ranks - 1].astype(np.float64))[1]
    encoded_sizes = (
        widths * PLANE_BYTES + (IDS_PER_BLOCK - ranks) * EXCEPTION_DTYPE.itemsize
    )
    return widths[np.arange(len(blocks)), encoded_sizes.argmin(axis=1)].astype(
        np.uint32
    )


def _pack_bit_planes(blocks: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max())
    planes = np.empty((len(blocks), max_width, PLANE_BYTES), np.uint8)
    for shift in range(0, max_width, 8):
        byte_values = (blocks >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            planes[:, bit] = np.packbits(
                byte_values & (1 << bit - shift), bitorder="little"
            ).reshape(-1, PLANE_BYTES)
    return planes[np.arange(max_width) < widths[:, None]]


class Reader:
    """Random-access reader for an open token file. ``documents`` holds its ``DOCUMENT_DTYPE`` records."""

    def __init__(self, file: BinaryIO):
        self._file = file
        (header,) = self._records(0, HEADER_DTYPE, 0, 1)
        if header["magic"] != MAGIC_BYTES:
            raise ValueError("Not a token file")
        self.n_ids = int(header["n_ids"])
        self.documents = self._records(
            HEADER_DTYPE.itemsize, DOCUMENT_DTYPE, 0, int(header["n_documents"])
        )
        n_blocks = -(-self.n_ids // IDS_PER_BLOCK)
        self._index_at = HEADER_DTYPE.itemsize + self.documents.nbytes
        self._planes_at = self._index_at + (n_blocks + 1) * BLOCK_DTYPE.itemsize
        (sentinel,) = self._records(self._index_at, BLOCK_DTYPE, n_blocks, n_blocks + 1)
        self._exceptions_at = (
            self._planes_at + int(sentinel["first_plane"]) * PLANE_BYTES
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"The file has {self.n_ids} ids, not {start} to {stop}")
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        index = self._records(self._index_at, BLOCK_DTYPE, start_block, stop_block + 1)
        plane_offsets = index["first_plane"].astype(np.int64)
        exception_offsets = index["first_exception"].astype(np.int64)
        widths = np.diff(plane_offsets).astype(np.uint32)

        planes = self._records(
            self._planes_at, np.dtype((np.uint8, PLANE_BYTES)), *plane_offsets[[0, -1]]
        )
        blocks = _unpack_bit_planes(planes, widths)
        exceptions = self._records(
            self._exceptions_at, EXCEPTION_DTYPE, *exception_offsets[[0, -1]]
        )
        block_indices = segment_ids(exception_offsets)
        blocks[block_indices, exceptions["place"]] |= (
            exceptions["high_bits"] << widths[block_indices]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]

    def _records(
        self, section_offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        n_bytes = int(stop - start) * dtype.itemsize
        self._file.seek(section_offset + int(start) * dtype.itemsize)
        buffer = self._file.read(n_bytes)
        if len(buffer) != n_bytes:
            raise ValueError("The token file is cut short")
        return np.frombuffer(buffer, dtype)


def _unpack_bit_planes(packed_planes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max(initial=0))
    planes = np.zeros((len(widths), max_width, PLANE_BYTES), np.uint8)
    planes[np.arange(max_width) < widths[:, None]] = packed_planes
    deltas = np.zeros(len(widths) * IDS_PER_BLOCK, np.uint32)
    for shift in range(0, max_width, 8):
        byte_values = np.zeros(len(deltas), np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            byte_values |= np.unpackbits(
                planes[:, bit].ravel(), bitorder="little"
            ) * np.uint8(1 << bit - shift)
        deltas |= byte_values.astype(np.uint32) << shift
    return deltas.reshape(-1, IDS_PER_BLOCK)
