"""Text and URL column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, for use inside a regex character class. Matches the set used by `bytes.split`.
WHITE_SPACE = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8 with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host: the text between the first `://` and the next `/`, `?` or `#`."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`. Without `://`, host and path are empty."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
