"""ASCII-only text normalization, independent of locale and Unicode version."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def fold(text: str) -> str:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return ascii_lower(f"trim({text})")


def shape(text: str) -> str:
    """Build a format mask, replacing runs of letters with ``A``, digits with ``9`` and non-ASCII with ``U``."""
    letters_masked = f"regexp_replace({text}, '[A-Za-z]++', 'A')"
    digits_masked = f"regexp_replace({letters_masked}, '[0-9]++', '9')"
    return rf"regexp_replace({digits_masked}, r'[^\x00-\x7F]++', 'U')"
