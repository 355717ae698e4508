"""Content hashes for seeded sampling and table fingerprints.

All hashes depend only on the values of a row and a seed, never on row
position or partitioning, so samples and fingerprints repeat exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def row_hash(cols: Sequence[Column | str], seed: int = 42) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_fraction(cols: Sequence[Column | str], seed: int = 42) -> Column:
    """A uniform number in [0, 1) drawn from the row's content and the seed."""
    h = F.xxhash64(F.lit(seed), F.lit("fraction"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit((1 << _FRACTION_BITS) - 1)).cast("double")) / F.lit(float(1 << _FRACTION_BITS))


def row_digest(cols: Sequence[str]) -> Column:
    """md5 of a row's canonical JSON text.

    ``to_json`` leaves out NULL fields, so NULL differs from every value,
    including the text ``nan`` and empty text.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def exact_digest(plain: Sequence[Column], texts: Sequence[str]) -> Column:
    """SHA-256, in 32 bytes, of the values in ``plain``, whose text has no comma, and of ``texts``.

    The length of each text stands before all texts, and ``-`` for NULL, so different
    rows never give the same input to the hash.
    """
    head = [*[c.cast("string") for c in plain], *[F.octet_length(c).cast("string") for c in texts]]
    return F.unhex(F.sha2(F.concat_ws(",", *[F.coalesce(c, F.lit("-")) for c in head], *texts), 256))


def digest_parts(digest: Column) -> list[Column]:
    """The 128-bit digest as four non-negative 32-bit integers (decimal(38,0))."""
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(4)]
