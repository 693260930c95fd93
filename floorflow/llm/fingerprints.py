"""Document fingerprints that stay alike under edits.

Spaced byte triplets of a text are hashed into buckets and counted.  The digest holds
the text's length on a logarithmic scale and, for each bucket, the quartile of its count
among all buckets.  Two digests are compared by how far their quartiles and lengths
differ, up to a bound.  Triplets span eight bytes, because neighbouring bytes mostly
tell the language of a text and not the text.  Where a text ends within a triplet, zeros
take the place of what is missing, so that texts of a few bytes have triplets too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from floorflow.llm.words import PIECE_BYTES, mix, text_buffer

BUCKETS = 1024
#: Distances of a triplet's second and third byte from its first.
SECOND, THIRD = 3, 7
LENGTH_STEPS = 4  # per doubling of the length
LENGTH_WEIGHT, MOST_LENGTH_STEPS = 0.017, 12
#: How much quartiles differ that lie none, one, two or three apart.
APART = np.array([0, 1, 2, 6], np.int16)
#: Mean difference per bucket from which texts count as wholly unlike.
MOST_DIFFERENCE = 3.0
#: Short texts fill few buckets; of these, the difference from empty ones counts so often.
SHORT_WEIGHT = 2.0

_QUARTILES = [BUCKETS // 4, BUCKETS // 2, BUCKETS * 3 // 4]
_TABLE = np.random.default_rng(3).integers(0, 1 << 62, (3, 256), dtype=np.uint64)


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of every triplet in a buffer."""
    if len(data) <= THIRD:
        return np.zeros(0, np.int64)
    end = len(data) - THIRD
    hashes = _TABLE[0][data[:end]] + _TABLE[1][data[SECOND : SECOND + end]] + _TABLE[2][data[THIRD:]]
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def _digests(column: pa.Array) -> Iterator[str]:
    data, offsets = text_buffer(column)
    for row in range(len(column)):
        counts = np.zeros(BUCKETS, np.int64)
        for at in range(offsets[row], offsets[row + 1], PIECE_BYTES):
            part = data[at : min(at + PIECE_BYTES + THIRD, offsets[row + 1])]
            missing = min(at + PIECE_BYTES, offsets[row + 1]) + THIRD - at - len(part)
            counts += np.bincount(_buckets(np.pad(part, (0, missing))), minlength=BUCKETS)
        limits = np.partition(counts, _QUARTILES)[_QUARTILES]
        levels = (counts[:, None] > limits).sum(axis=1, dtype=np.uint8).reshape(-1, 4)
        packed = levels @ np.array([64, 16, 4, 1], np.uint8)
        length = min(255, round(LENGTH_STEPS * float(np.log2(1 + offsets[row + 1] - offsets[row]))))
        yield f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The digest of each text in hexadecimal digits; a null text counts as empty."""
    return pa.array(_digests(text), pa.string())


def _levels(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    levels = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return raw[:, 0].astype(np.int16), levels.reshape(len(digests), BUCKETS).astype(np.int8)


@arrow_udf(DoubleType())
def likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1 for equal ones; null if either is null.

    The difference of two digests is measured against that of wholly unlike ones, which
    is less for short texts, as they fill few buckets.
    """
    known = np.flatnonzero(first.is_valid().to_numpy(False) & second.is_valid().to_numpy(False))
    out = np.full(len(first), np.nan)
    for at in np.array_split(known, 1 + len(known) // 1000):
        (length_a, a), (length_b, b) = _levels(first.take(pa.array(at))), _levels(second.take(pa.array(at)))
        most = np.clip(SHORT_WEIGHT * APART[np.maximum(a, b)].sum(axis=1), 1, MOST_DIFFERENCE * BUCKETS)
        apart = APART[np.abs(a - b)].sum(axis=1) / most
        apart += LENGTH_WEIGHT * np.minimum(np.abs(length_a - length_b), MOST_LENGTH_STEPS)
        out[at] = 1 - np.minimum(apart, 1)
    return pa.array(out, from_pandas=True)
