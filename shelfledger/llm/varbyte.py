"""Byte-aligned encoding of unsigned 32-bit integers (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. Widths are stored separately, in control
bytes of four two-bit fields each, so a decoder can compute every offset without reading the data.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the widths of its four values, and which of 16 bytes are stored.
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes. Zeros fill up the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    width_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(width_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    data = (
        groups.ravel()
        .view(np.uint8)
        .compress(_BYTE_MASKS.take(control, axis=0).ravel())
    )
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    byte_indices = np.flatnonzero(
        _BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    )
    if len(byte_indices) != len(data) or len(control) != control_size(count):
        raise ValueError("The control bytes do not describe these data bytes.")
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[byte_indices] = np.frombuffer(data, np.uint8)
    return decoded.view("<u4")[:count]


def control_size(count: int) -> int:
    """The number of control bytes for so many numbers."""
    return -(-count // 4)
