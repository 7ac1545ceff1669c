"""Exact counters of whole-number keys in little space, as sorted counting quotient filters.

Keys of ``bits`` bits are permuted, which spreads them evenly and can be undone.
A filter keeps them in rising order. The upper part of a permuted key, its
quotient, is not written out: a filter only says how many keys share each
quotient. The rest, the remainder, is stored in full, so no two keys are ever
taken for one.
"""

from __future__ import annotations

import struct

import numpy as np

from marketlane.llm.bit_packing import bits_for, pack_bits, unpack_bits

_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that products can be undone
_HEAD = struct.Struct("<IBBIQ")
_MANY = 255  # counts from here on are listed apart


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys below ``2**bits`` over that range; no two share a value."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = keys * np.uint64(_FACTORS[0]) & mask
    return (keys ^ keys >> shift) * np.uint64(_FACTORS[1]) & mask


def restored(values: np.ndarray, bits: int) -> np.ndarray:
    """The keys of :func:`permuted` values."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    first, second = (np.uint64(pow(factor, -1, 1 << 64)) for factor in _FACTORS)
    values = values * second & mask
    return (values ^ values >> shift) * first & mask


def pack_keys(values: np.ndarray) -> bytes:
    """Rising, distinct permuted keys as runs per quotient and remainders."""
    if not len(values):
        return b""
    first, span = int(values[0]), int(values[-1]) - int(values[0]) + 1
    rest = (span // len(values)).bit_length() - 1
    runs = np.bincount(((values >> np.uint64(rest)) - np.uint64(first >> rest)).astype(np.int64))
    run_bits = bits_for(runs.max())
    head = _HEAD.pack(len(values), rest, run_bits, len(runs), first >> rest)
    remainders = pack_bits(values & np.uint64((1 << rest) - 1), rest) if rest else b""
    return head + pack_bits(runs, run_bits) + remainders


def unpack_keys(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.uint64)
    count, rest, run_bits, quotients, first = _HEAD.unpack_from(packed)
    runs = unpack_bits(packed[_HEAD.size :], run_bits, quotients)
    values = np.repeat(np.arange(quotients, dtype=np.uint64) + np.uint64(first), runs) << np.uint64(rest)
    if rest:
        values |= unpack_bits(packed[_HEAD.size + (quotients * run_bits + 7) // 8 :], rest, count).astype(np.uint64)
    return values


def pack_counts(counts: np.ndarray) -> bytes:
    """One byte for each count below ``_MANY``, nine for any other."""
    return np.minimum(counts, _MANY).astype(np.uint8).tobytes() + counts[counts >= _MANY].astype("<u8").tobytes()


def unpack_counts(packed: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(packed, np.uint8, size).astype(np.int64)
    counts[counts == _MANY] = np.frombuffer(packed, "<u8", offset=size).astype(np.int64)
    return counts


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(values, counts) of several filters as one, counts of the same value added up."""
    values = np.concatenate([values for values, _ in filters])
    counts = np.concatenate([counts for _, counts in filters])
    order = np.argsort(values, kind="stable")  # runs that are sorted already are merged
    values = values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.add.reduceat(counts[order], starts)
