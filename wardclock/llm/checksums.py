"""Checksum and format validators that filter out false positive identifier matches."""

import ipaddress

_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def passes_luhn(text: str) -> bool:
    """Validate the Luhn checksum used by payment cards and Canadian social insurance and health numbers."""
    digits = extract_digits(text)[::-1]
    return (
        sum(digits[0::2]) + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Validate an IBAN checksum (ISO 7064): with the first four characters moved to the end, the value mod 97 is 1."""
    iban = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def is_card_number(text: str) -> bool:
    return 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text)


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_social_security_number(text: str) -> bool:
    """Validate a US SSN, rejecting area, group and serial numbers that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
