"""Length-delimited records with masked CRC-32C checksums, framed as in TFRecord files.

Record layout (all integers are little-endian)::

    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floortally.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

HEADER_BYTES = 12
FOOTER_BYTES = 4

# The reflected Castagnoli polynomial, and the constant that TFRecord masking adds to the rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8
_BLOCK_BYTES = 64


class Crc32c:
    """Vectorized CRC-32C over a batch of messages.

    The CRC is linear, so the 64-byte blocks of all messages are processed in parallel, and each block's
    remainder is then shifted past the blocks that follow it in its message.
    """

    def __init__(self):
        half_words = np.arange(1 << 16, dtype=np.uint32)
        table = np.stack([half_words, half_words << 16])
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
        # Lookup table i advances the low and high 16 bits of a remainder by 2**i zero bits.
        self._tables = [table]

    def __call__(self, messages: pa.Array) -> np.ndarray:
        lengths = np.diff(to_byte_buffer(messages)[1])
        n_blocks = lengths // _BLOCK_BYTES + 1
        padding = pc.binary_repeat(b"\0", n_blocks * _BLOCK_BYTES - lengths)
        words = to_byte_buffer(pc.binary_join_element_wise(padding, messages, b""))[
            0
        ].view("<u4")
        remainders = np.zeros(n_blocks.sum(), np.uint32)
        for column in words.reshape(-1, _BLOCK_BYTES // 4).T:
            remainders = self._advanced(remainders ^ column, power=5)
        trailing_blocks = -concat_ranges(1 - n_blocks, n_blocks)
        shifted = self._carried(remainders, 8 * _BLOCK_BYTES * trailing_blocks)
        shifted_init = self._carried(
            np.full(len(lengths), 0xFFFFFFFF, np.uint32), 8 * lengths
        )
        return ~(
            np.bitwise_xor.reduceat(shifted, lengths_to_offsets(n_blocks)[:-1])
            ^ shifted_init
        )

    def _carried(self, remainders: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
        for power in range(int(n_bits.max()).bit_length()):
            shift_idx = np.flatnonzero(n_bits & (1 << power))
            remainders[shift_idx] = self._advanced(remainders[shift_idx], power)
        return remainders

    def _advanced(self, remainders: np.ndarray, power: int) -> np.ndarray:
        while len(self._tables) <= power:
            self._tables.append(self._advanced(self._tables[-1], len(self._tables) - 1))
        low, high = self._tables[power]
        return low.take(remainders & 0xFFFF) ^ high.take(remainders >> 16)


class RecordFramer:
    """Frames and unframes batches of records."""

    def __init__(self):
        self._checksums = Crc32c()

    def framed(self, payloads: pa.Array) -> pa.Array:
        """Frame each payload as a record with its length and checksums."""
        lengths = _to_binary_array(np.diff(to_byte_buffer(payloads)[1]).astype("<u8"))
        return pc.binary_join_element_wise(
            lengths, self._masked(lengths), payloads, self._masked(payloads), b""
        )

    def payloads(self, records: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each record's payload and whether its length and both checksums are valid."""
        payloads = pc.binary_slice(records, HEADER_BYTES, -FOOTER_BYTES)
        return payloads, np.asarray(pc.equal(self.framed(payloads), records))

    def _masked(self, messages: pa.Array) -> pa.Array:
        checksums = self._checksums(messages)
        return _to_binary_array(
            (((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_OFFSET)).astype(
                "<u4"
            )
        )


def _to_binary_array(values: np.ndarray) -> pa.Array:
    return from_byte_buffer(values, np.arange(len(values) + 1) * values.itemsize)
