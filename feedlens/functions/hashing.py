"""Keys, digests and partition routing of message records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digest algorithms that can be computed; others are refused by name.
DIGESTS = ("md5", "sha1", "sha256")


def record_key(name: Column, ct: Column) -> Column:
    """Message key: lower-case MD5 hex of ``name`` followed by ``ct`` in decimal."""
    return F.md5(F.concat(name, ct.cast("string")))


def digest(value: Column, algorithm: str) -> Column:
    """Raw digest bytes of ``value`` (16, 20 or 32 bytes); null stays null."""
    algo = algorithm.lower().replace("-", "")
    if algo == "md5":
        hexed = F.md5(value)
    elif algo == "sha1":
        hexed = F.sha1(value)
    elif algo == "sha256":
        hexed = F.sha2(value, 256)
    else:
        raise ValueError(f"unsupported digest algorithm: {algorithm!r}; use one of {DIGESTS}")
    return F.unhex(hexed)


def java_string_hash(text: Column) -> Column:
    """Java's ``String.hashCode`` of an ASCII text, as a signed 32-bit int.

    The fold ``h = 31 * h + code`` runs in bigint modulo 2^32 (no overflow
    under ANSI mode) and is converted to a signed value at the end. Intended for
    MD5 hex digests, whose characters are single UTF-16 code units.
    """
    chars = F.split(text, "")
    folded = F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * 31 + F.ascii(ch).cast("bigint"), F.lit(4294967296)),
    )
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")


def java_abs_mod(h: Column, n: int) -> Column:
    """``Math.abs(h) % n`` with Java int semantics.

    ``abs(-2^31)`` stays ``-2^31`` in Java, and ``%`` keeps the dividend's sign,
    so that one value maps to a negative remainder exactly as Java computes it.
    """
    hb = h.cast("bigint")
    absolute = F.when(hb == -2147483648, hb).otherwise(F.abs(hb))
    return (absolute - (absolute / n).cast("bigint") * n).cast("int")


def route_partition(key_text: Column, value_is_null: Column, n: int) -> Column:
    """Target partition of a record among ``n``: ``|javaHash(md5hex(key))| % n``;
    a record with a null value goes to the last partition."""
    h = java_string_hash(F.md5(key_text))
    return F.when(value_is_null, F.lit(n - 1)).otherwise(java_abs_mod(h, n))
