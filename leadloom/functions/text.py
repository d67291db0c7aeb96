"""Normalize and parse names, email addresses, URLs and headlines."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces and the four separator control characters. `trim` removes only U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Maps accented Latin letters to their base letters, derived from their Unicode names.
_BASE_LETTERS = {
    char: base[1].lower()
    for char in map(chr, range(0xC0, 0x250))
    if (base := re.match(r"LATIN SMALL LETTER ([A-Z]) WITH", unicodedata.name(char)))
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def slugify(name: Column | str) -> Column:
    """Build a company ID by trimming the name, removing spaces, commas and periods, and lowercasing it."""
    return F.lower(F.regexp_replace(strip(name), "[ ,.]", ""))


def first_name(name: Column | str) -> Column:
    """Return the name up to its first space, or '' if it is null."""
    return F.coalesce(F.substring_index(name, " ", 1), F.lit(""))


def last_name(name: Column | str) -> Column:
    """Return everything after the name's first space, including titles and further spaces, or '' if there is none."""
    return F.coalesce(F.get(F.split(name, " ", 2), 1), F.lit(""))


def id_text(identifier: Column) -> Column:
    """Cast an identifier of any type to a string, replacing null with ''."""
    return F.coalesce(identifier.cast("string"), F.lit(""))


def email_domain(email: Column | str) -> Column:
    """Return the raw text between the first '@' and the next '@' or end of string, or null if there is no '@'."""
    return F.get(F.split(email, "@", 3), 1)


def normalized_email_domain(email: Column | str) -> Column:
    """Return the trimmed, lowercased email domain, or null if it is empty."""
    return blank_to_null(F.lower(strip(email_domain(email))))


def canonical_link(link: Column | str) -> Column:
    """Trim and lowercase a profile URL, and remove its scheme, 'www.', query, fragment and trailing slashes."""
    host_and_path = F.regexp_extract(
        F.lower(strip(link)), r"\A(?:https?://)?(?:www\.)?([^?#]*)", 1
    )
    return F.rtrim(host_and_path, F.lit("/"))


def extract_employer(occupation: Column | str) -> Column:
    """Extract the company from a headline such as 'Analyst at Some Labs | pricing', or null if there is none."""
    return blank_to_null(
        strip(F.regexp_extract(occupation, r" (?:at|@) ([^|\t\n]*)", 1))
    )


def extract_role(occupation: Column | str) -> Column:
    """Return the headline with the employer removed."""
    return F.regexp_replace(occupation, r" (?:at|@) [^|\t\n]*", " ")


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def parse_follower_count(text: Column | str) -> Column:
    """Parse the count from text such as '1,204 followers'. Abbreviated or localized forms are ambiguous and return null."""
    number = F.regexp_extract(text, r"\A([0-9](?:,*+[0-9]){0,14}) followers?\z", 1)
    return blank_to_null(F.replace(number, F.lit(","))).cast("bigint")


def fold_accents(text: Column) -> Column:
    """Lowercase the text and replace each accented Latin letter with its base letter."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        unaccented
    )
