"""Checksum validation to filter out false-positive credential and account number matches."""

import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def has_crc32_tail(token: str) -> bool:
    """Check that the last six characters are the base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    checksum = sum(
        _BASE62.index(digit) * 62**position
        for position, digit in enumerate(body[:-7:-1])
    )
    return checksum == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Check a payment card number with the Luhn algorithm."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check an IBAN's two check digits with the mod-97 algorithm."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
