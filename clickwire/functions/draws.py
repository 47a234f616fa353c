"""Seeded, repeatable random draws as column expressions.

Every draw hashes (seed, tag, row key) with ``xxhash64``, so a row's values depend only on
its key and never on how rows are split into partitions or tasks; a recomputed partition
gives the same values. Each draw uses its own tag so that columns are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwire.functions.browser import browser_bands

_TWO_POW_MINUS_53 = 1.0 / (1 << 53)

# Salted price bands: (offset, scale). A price is offset + u * k with k uniform in 0..scale-1,
# so it lies in [offset, offset + scale - 1) and its mean is offset + (scale - 1) / 4.
PRICE_BANDS = {"Opera": (270, 370), "Chrome": (180, 280), "Firefox": (90, 190)}
OTHER_PRICE_BAND = (0, 100)
PLAIN_PRICE_SCALE = 40

# Salted latitude bands, [low, high) per family.
LATITUDE_BANDS = {"Opera": (-45.0, 50.0), "Chrome": (-20.0, 10.0), "Firefox": (-20.0, 70.0)}
OTHER_LATITUDE_BAND = (-89.0, 89.0)


def _hash(seed: int, tag: str, keys) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A double uniform on [0, 1): the top 53 bits of the hash."""
    return F.shiftrightunsigned(_hash(seed, tag, keys), 11).cast("double") * F.lit(_TWO_POW_MINUS_53)


def uniform_int(m, seed: int, tag: str, *keys: Column) -> Column:
    """A whole number uniform in 0..m-1 (``m`` a positive int or a Column)."""
    mm = m if isinstance(m, Column) else F.lit(int(m))
    return F.pmod(_hash(seed, tag, keys), mm.cast("bigint"))


def skewed_price(scale, offset, seed: int, *keys: Column, tag: str = "price") -> Column:
    """offset + u * k, u uniform on [0, 1), k uniform in 0..scale-1: right-skewed."""
    off = offset if isinstance(offset, Column) else F.lit(float(offset))
    u = uniform(seed, tag + ":u", *keys)
    k = uniform_int(scale, seed, tag + ":k", *keys)
    return off + u * k.cast("double")


def price_for_browser(agent: Column, seed: int, *keys: Column, tag: str = "price") -> Column:
    """A price from the band of the agent's browser family (others, empty and NULL: 0 + u*k, k < 100)."""
    scale = browser_bands(agent, {f: b[1] for f, b in PRICE_BANDS.items()}, OTHER_PRICE_BAND[1])
    offset = browser_bands(agent, {f: float(b[0]) for f, b in PRICE_BANDS.items()}, float(OTHER_PRICE_BAND[0]))
    return skewed_price(scale, offset, seed, *keys, tag=tag)


def latitude_for_browser(agent: Column, seed: int, *keys: Column, tag: str = "latitude") -> Column:
    """A latitude uniform on the band of the agent's browser family."""
    lo = browser_bands(agent, {f: b[0] for f, b in LATITUDE_BANDS.items()}, OTHER_LATITUDE_BAND[0])
    hi = browser_bands(agent, {f: b[1] for f, b in LATITUDE_BANDS.items()}, OTHER_LATITUDE_BAND[1])
    return uniform_between(lo, hi, seed, tag, *keys)


def uniform_between(lo, hi, seed: int, tag: str, *keys: Column) -> Column:
    """A double uniform on [lo, hi), never equal to hi after rounding."""
    low = lo if isinstance(lo, Column) else F.lit(float(lo))
    high = hi if isinstance(hi, Column) else F.lit(float(hi))
    x = low + uniform(seed, tag, *keys) * (high - low)
    return F.when(x >= high, low).otherwise(x)


def uuid_v4(seed: int, tag: str, *keys: Column) -> Column:
    """A lower-case version-4 UUID built from 122 hashed bits."""
    hi = F.lower(F.lpad(F.hex(_hash(seed, tag + ":hi", keys)), 16, "0"))
    lo = F.lower(F.lpad(F.hex(_hash(seed, tag + ":lo", keys)), 16, "0"))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (uniform_int(4, seed, tag + ":v", *keys) + 1).cast("int"))
    return F.concat(
        F.substring(hi, 1, 8), F.lit("-"),
        F.substring(hi, 9, 4), F.lit("-4"),
        F.substring(hi, 13, 3), F.lit("-"),
        variant, F.substring(lo, 1, 3), F.lit("-"),
        F.substring(lo, 4, 12),
    )


def ipv4(seed: int, tag: str, *keys: Column) -> Column:
    """A dotted IPv4 address of four uniform octets."""
    return F.concat_ws(".", *[uniform_int(256, seed, f"{tag}:{i}", *keys).cast("string") for i in range(4)])
