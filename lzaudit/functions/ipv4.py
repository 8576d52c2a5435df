"""IPv4 addresses and CIDR ranges as Spark column expressions.

Addresses are held as longs (``a*2^24 + b*2^16 + c*2^8 + d``) so that
containment is integer comparison and subnet arithmetic is division.
Everything here is a built-in expression, so it stays inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(\d{1,3})"
# One to three digits, 0 to 255. A line break may close the text.
_VALID_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4_PATTERN = rf"^(?:{_VALID_OCTET}\.){{3}}{_VALID_OCTET}(?:\r?\n|\r)?\z"
CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(\d{{1,2}})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets_value(text: Column) -> Column:
    """Address value of dotted text, NULL unless four decimal octets 0 to 255.

    Each octet is cut out once and without a split: filters and columns on top
    of an address repeat this expression.
    """
    def octet(head: int, tail: int) -> Column:
        return F.substring_index(F.substring_index(text, ".", head), ".", tail).try_cast("long")

    value = octet(1, 1) * 16777216 + octet(2, -1) * 65536 + octet(3, -1) * 256 + octet(4, -1)
    return F.when(text.rlike(IPV4_PATTERN), value)


def ipv4_value(c: Column | str) -> Column:
    """Long value of trimmed IPv4 text; NULL for NULL, IPv6 or malformed text."""
    return _octets_value(F.trim(_col(c)))


def ipv4_text(value: Column | str) -> Column:
    """Dotted text of an address value."""
    v = _col(value)
    return F.concat_ws(
        ".",
        F.shiftright(v, 24).bitwiseAND(255),
        F.shiftright(v, 16).bitwiseAND(255),
        F.shiftright(v, 8).bitwiseAND(255),
        v.bitwiseAND(255),
    )


def is_ipv4(c: Column | str) -> Column:
    """Whether trimmed text is a valid IPv4 address; false for NULL. Cheaper than its value."""
    return F.coalesce(F.trim(_col(c)).rlike(IPV4_PATTERN), F.lit(False))


def valid_ipv4_text(c: Column | str) -> Column:
    """Trimmed text when it is a valid IPv4 address, else NULL."""
    return F.when(is_ipv4(c), F.trim(_col(c)))


def pow2(exponent: Column) -> Column:
    """2^exponent as a long (exact for exponents 0 to 62)."""
    return F.pow(F.lit(2.0), exponent).cast("long")


def parse_cidr(c: Column | str, max_prefix: int = 32) -> Column:
    """Parse trimmed ``a.b.c.d/p`` text into a struct.

    Fields: ``valid`` (octets 0 to 255 and p from 0 to ``max_prefix``),
    ``prefix_len``, ``base`` (host bits cleared), ``last`` (last address),
    ``host_bits`` (bits were set below the prefix) and ``cidr`` (normalised
    text). All but ``valid`` are NULL for invalid text; ``valid`` is false
    for NULL input. Add the struct as its own column before reading several
    fields, so that the parse runs once per row.
    """
    t = F.trim(_col(c))
    halves = F.split(t, "/")
    addr = _octets_value(F.try_element_at(halves, F.lit(1)))
    plen = F.try_element_at(halves, F.lit(2)).try_cast("int")
    ok = F.coalesce(t.rlike(CIDR_PATTERN) & addr.isNotNull() & (plen <= max_prefix), F.lit(False))
    size = pow2(32 - plen)
    base = addr - F.pmod(addr, size)
    return F.struct(
        ok.alias("valid"),
        F.when(ok, plen).alias("prefix_len"),
        F.when(ok, base).alias("base"),
        F.when(ok, base + size - 1).alias("last"),
        F.when(ok, addr != base).alias("host_bits"),
    )


def cidr_text(base: Column, prefix_len: Column) -> Column:
    """Normalised ``a.b.c.d/p`` text."""
    return F.concat(ipv4_text(base), F.lit("/"), prefix_len.cast("string"))


def in_range(value: Column, lo: Column, hi: Column) -> Column:
    """value within [lo, hi]; NULL-safe false."""
    return F.coalesce((value >= lo) & (value <= hi), F.lit(False))
