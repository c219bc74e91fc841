"""Column predicates on entity keys and EVM addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import ED25519_KEY_PREFIX_HEX, EMPTY_KEY_HEX, ZERO_EVM_ADDRESS


def is_ecdsa(public_key: str = "public_key") -> Column:
    """Public key (hex) of a compressed ECDSA key: starts with 02 or 03."""
    pk = F.col(public_key)
    return pk.startswith("02") | pk.startswith("03")


def is_ed25519(key: str = "key") -> Column:
    """Protobuf key whose first two bytes are 0x12 0x20."""
    return F.hex(F.substring(F.col(key), 1, 2)) == F.lit(ED25519_KEY_PREFIX_HEX)


def is_usable_key(key: str = "key") -> Column:
    """Key present and not the empty key list (exactly 0x32 0x00)."""
    return F.col(key).isNotNull() & (F.hex(F.col(key)) != F.lit(EMPTY_KEY_HEX))


def long_zero_address_hex() -> Column:
    """Upper-case hex of the 20-byte address shard (4) + realm (8) + num (8)."""
    return F.concat(
        F.lpad(F.hex("shard"), 8, "0"), F.lpad(F.hex("realm"), 16, "0"), F.lpad(F.hex("num"), 16, "0")
    )


def has_real_evm_address(evm: str = "evm_address") -> Column:
    """An EVM address is set and is not the long-zero form derived from the id."""
    return F.col(evm).isNotNull() & (F.hex(F.col(evm)) != long_zero_address_hex())


def is_real_address(c: Column) -> Column:
    """Neither NULL nor the all-zero EVM address."""
    return c.isNotNull() & (c != F.lit(ZERO_EVM_ADDRESS))
