"""Detect a character's Unicode script from its code point."""

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# The last index is a catch-all for scripts not listed above.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 1

_UNSPACED_SCRIPTS = ("Han", "Kana", "Thai", "Lao", "Khmer", "Myanmar")
_UNSPACED_RANGES = [
    *(block for script in _UNSPACED_SCRIPTS for block in SCRIPT_RANGES[script]),
    (0x1950, 0x19DF),  # Tai Le and New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x1B00, 0x1B7F),  # Balinese
    (0x3100, 0x312F),  # Bopomofo
    (0xA000, 0xA48F),  # Yi
    (0xA980, 0xA9DF),  # Javanese
]


def is_unspaced(char: str) -> bool:
    """Return whether a character's script is written without spaces between words."""
    return any(first <= ord(char) <= last for first, last in _UNSPACED_RANGES)


def script_number(char: str) -> int:
    """Return the index of a character's script in `SCRIPT_RANGES`, or the catch-all index."""
    for index, blocks in enumerate(SCRIPT_RANGES.values()):
        if any(first <= ord(char) <= last for first, last in blocks):
            return index
    return len(SCRIPT_RANGES)
