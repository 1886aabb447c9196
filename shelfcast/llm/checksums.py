"""Checksum and format validators that filter out false positives in credential detection."""

import base64
import hashlib
import json
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 generator coefficients, from BIP 173.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Return whether a ``prefix_body`` token ends with the CRC-32 of the rest of its body as six Base62 digits."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    data = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Return whether the Bech32 checksum over the prefix and data is valid."""
    prefix, _, data = token.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def has_jwt_header(token: str) -> bool:
    """Return whether the first segment is a Base64url-encoded JSON object with an ``alg`` key."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
