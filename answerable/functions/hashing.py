"""Stable token hashing as column expressions.

A token's bucket is the integer value of the first eight hexadecimal digits
of the MD5 of its UTF-8 bytes, modulo the bucket count.  MD5 is used instead
of Spark's murmur3 ``HashingTF`` so that buckets are the same in every engine
and every version, and stored model weights stay valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_prefix_value(hex_digest: Column) -> Column:
    """Integer value of the first eight hex digits of an MD5 digest."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long")


def token_bucket(token: Column | str, num_features: int = 1000) -> Column:
    """Bucket in ``[0, num_features)`` of one token."""
    return F.pmod(md5_prefix_value(F.md5(_col(token))), F.lit(num_features)).cast("int")


def token_buckets(tokens: Column | str, num_features: int = 1000) -> Column:
    """Bucket of every token of an array, in order, repeats kept."""
    return F.transform(_col(tokens), lambda t: token_bucket(t, num_features))


def signed_feature(feature: Column, dim: int) -> Column:
    """Index and sign of one feature for signed feature hashing.

    index = first eight hex digits of MD5 modulo ``dim``; sign is +1 when the
    ninth hex digit is 0-7 and -1 otherwise.
    """
    digest = F.md5(feature)
    index = F.pmod(md5_prefix_value(digest), F.lit(dim)).cast("int")
    sign = F.when(F.substring(digest, 9, 1) < F.lit("8"), F.lit(1)).otherwise(F.lit(-1))
    return F.struct(index.alias("index"), sign.alias("sign"))
