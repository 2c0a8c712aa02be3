"""Word splitting shared by the text operators."""

from __future__ import annotations

# ASCII letters and digits and every byte beyond ASCII belong to words, in
# lower case; all else separates them.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text; a null text has none."""
    return (text or b"").translate(_WORD_BYTES).split()
