"""Normalize player names into a join key that matches across spelling variants."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    get,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    translate,
    when,
)

# ASCII whitespace, including the four separator control characters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
# Generational suffixes (case-sensitive). At most one is stripped from the end of a name.
NAME_SUFFIX_PATTERN = r"Jr\.?|Sr\.?|II|III|IV"


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Map characters to the ASCII part of their NFKD form, as separate single- and multi-character mappings."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    ascii_map = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in decomposable
    }
    single_char_map = {char: text for char, text in ascii_map.items() if len(text) == 1}
    return single_char_map, {
        char: text for char, text in ascii_map.items() if len(text) > 1
    }


def to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalization and keep only the ASCII characters.

    Spark has no built-in for this. A lookup table runs in the JVM and is deterministic, so it does not
    block predicate pushdown.
    """
    single_char_map, multi_char_map = _build_ascii_mappings()
    compound_chars = "".join(multi_char_map)
    expansions = split(lit("\n".join(multi_char_map.values())), "\n")
    expanded_chars = transform(
        regexp_extract_all(text, lit("(?s)."), 0),
        lambda char: coalesce(
            get(expansions, instr(lit(compound_chars), char) - 1), char
        ),
    )
    expanded = when(
        translate(text, compound_chars, "") != text, array_join(expanded_chars, "")
    ).otherwise(text)
    return regexp_replace(
        translate(
            expanded, "".join(single_char_map), "".join(single_char_map.values())
        ),
        r"\P{ASCII}+",
        "",
    )


def name_key(name: Column) -> Column:
    """Strip accents, other non-ASCII characters and one generational suffix, then lowercase.

    Punctuation and internal whitespace are preserved. An entirely non-Latin name yields an empty key.
    """
    has_non_ascii = octet_length(name) > length(name)
    ascii_name = when(has_non_ascii, to_ascii(name)).otherwise(name)
    trimmed = btrim(ascii_name, lit(WHITESPACE_CHARS))
    without_suffix = regexp_replace(
        trimmed, rf"[\s\x1c-\x1f](?:{NAME_SUFFIX_PATTERN})\z", ""
    )
    return lower(rtrim(without_suffix, lit(WHITESPACE_CHARS)))
