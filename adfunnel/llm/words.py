"""Words of letters and digits, the same for every operator that compares texts word by word."""

from __future__ import annotations

#: Bytes that end a word become spaces and A-Z become a-z; bytes of longer characters stay.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def folded_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased; none for a null text."""
    return (text or b"").translate(_FOLD).split()
