"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values relative to their minimum, in the following little-endian layout:

    header      minimum (4 bytes), bit width, number of exceptions, bytes per patch (1 byte each)
    low bits    32 bytes per bit of width; value i is stored in lane i % 8 of 8 interleaved lanes
    positions   1 byte per exception (a value that exceeds the bit width)
    patches     the high bits of each exception
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mapfolio.kernels.arrays import offsets, concat_ranges

BLOCK_SIZE = 256
PERCENTILE = 90

_WORD, _WORD_BITS = np.dtype("<u4"), 32
_LANES = BLOCK_SIZE // _WORD_BITS
_BYTES_PER_BIT = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", _WORD), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and block boundaries.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last
    block is padded with the last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(_WORD, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    percentile_idx = int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1
    headers["width"] = _bit_length(
        np.partition(blocks, percentile_idx, axis=1)[:, percentile_idx]
    )
    shifts = headers["width"].astype(_WORD)[:, None]
    high_bits = blocks >> shifts
    blocks -= high_bits << shifts
    exception_idx = np.flatnonzero(high_bits)
    headers["exceptions"] = np.bincount(
        exception_idx // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["patch"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    widths, counts, patch_sizes = _get_header_sizes(headers)
    bounds = offsets(
        _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths + counts * (1 + patch_sizes)
    )
    data = np.empty(bounds[-1], np.uint8)
    body_starts = bounds[:-1] + _HEADER_DTYPE.itemsize
    data[_header_byte_indices(bounds[:-1])] = headers.view(np.uint8)
    for bit_width in np.unique(widths[widths > 0]).tolist():
        windows = sliding_window_view(data, _BYTES_PER_BIT * bit_width, writeable=True)
        windows[body_starts[widths == bit_width]] = _pack(
            blocks[widths == bit_width], bit_width
        )
    exception_starts = body_starts + _BYTES_PER_BIT * widths
    data[concat_ranges(exception_starts, counts)] = exception_idx % BLOCK_SIZE
    patches = (
        high_bits.ravel()[exception_idx].view(np.uint8).reshape(-1, _WORD.itemsize)
    )
    data[concat_ranges(exception_starts + counts, counts * patch_sizes)] = patches[
        _patch_byte_mask(counts, patch_sizes)
    ]
    return data, bounds


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = data[_header_byte_indices(starts)].view(_HEADER_DTYPE)
    widths, counts, patch_sizes = _get_header_sizes(headers)
    blocks = np.zeros((len(starts), BLOCK_SIZE), _WORD)
    body_starts = starts + _HEADER_DTYPE.itemsize
    for bit_width in np.unique(widths[widths > 0]).tolist():
        windows = sliding_window_view(data, _BYTES_PER_BIT * bit_width)
        blocks[widths == bit_width] = _unpack(
            windows[body_starts[widths == bit_width]], bit_width
        )
    exception_starts = body_starts + _BYTES_PER_BIT * widths
    block_idx = np.repeat(np.arange(len(starts)), counts)
    patches = np.zeros((len(block_idx), _WORD.itemsize), np.uint8)
    patches[_patch_byte_mask(counts, patch_sizes)] = data[
        concat_ranges(exception_starts + counts, counts * patch_sizes)
    ]
    high_bits = patches.view(_WORD).ravel() << widths[block_idx].astype(_WORD)
    blocks[block_idx, data[concat_ranges(exception_starts, counts)]] |= high_bits
    return (blocks + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _get_header_sizes(headers: np.ndarray) -> list[np.ndarray]:
    return [headers[name].astype(np.int64) for name in ("width", "exceptions", "patch")]


def _header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _patch_byte_mask(
    exception_counts: np.ndarray, patch_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask selecting the stored bytes of each exception's four-byte patch."""
    return np.arange(_WORD.itemsize) < np.repeat(patch_sizes, exception_counts)[:, None]


def _pack(blocks: np.ndarray, bit_width: int) -> np.ndarray:
    slots = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS, _LANES).swapaxes(0, 1))
    words = np.zeros((bit_width, len(blocks), _LANES), _WORD)
    for slot, values in enumerate(slots):
        word_idx, shift = divmod(slot * bit_width, _WORD_BITS)
        words[word_idx] |= values << shift
        if shift + bit_width > _WORD_BITS:
            words[word_idx + 1] |= values >> (_WORD_BITS - shift)
    return (
        np.ascontiguousarray(words.swapaxes(0, 1))
        .reshape(len(blocks), -1)
        .view(np.uint8)
    )


def _unpack(packed: np.ndarray, bit_width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        packed.view(_WORD).reshape(-1, bit_width, _LANES).swapaxes(0, 1)
    )
    slots = np.empty((_WORD_BITS, len(packed), _LANES), _WORD)
    for slot in range(_WORD_BITS):
        word_idx, shift = divmod(slot * bit_width, _WORD_BITS)
        slots[slot] = words[word_idx] >> shift
        if shift + bit_width > _WORD_BITS:
            slots[slot] |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (slots & ((1 << bit_width) - 1)).swapaxes(0, 1).reshape(-1, BLOCK_SIZE)
