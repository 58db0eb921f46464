"""String expressions for missing value detection, numeric parsing and pattern profiling."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, substring, translate, when

# Tokens that source feeds use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "null",
    "NULL",
    "nan",
    "NaN",
    "-nan",
    "None",
    "1.#IND",
)

# Label for missing values in frequency tables.
MISSING_LABEL = "NaN"

ASCII_SPACE = " \t\n\x0b\x0c\r"

# All characters with the Unicode property White_Space.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Stricter than Spark's cast, which also accepts '1.5d', '0x1p3' and 'inf'. Possessive
# quantifiers keep matching time linear, even for values with thousands of digits.
NUMBER_PATTERN = (
    r"\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+"
)
INTEGER_PATTERN = r"\s*+[+-]?+[0-9]++\s*+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that homoglyphs such as the Kelvin sign remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, or return null. Overflow yields infinity.

    For strings that start and end with a digit, the only extra format the cast accepts is
    hexadecimal. Nearly all values can therefore skip the regex, which is slower than the cast.
    """
    starts_with_digit, ends_with_digit = (
        substring(text, pos, 1).between("0", "9") for pos in (1, -1)
    )
    can_skip_regex = (
        starts_with_digit
        & ends_with_digit
        & ~(text.startswith("0x") | text.startswith("0X"))
    )
    return when(can_skip_regex | matches(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer (no decimal point or exponent) as a bigint. Returns null if invalid or out of range."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def label_match_key(text: Column) -> Column:
    """Normalize a label to a match key containing only lowercase ASCII letters and digits."""
    return ascii_lower(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def character_mask(text: Column) -> Column:
    """Return a value's character-class mask: 'Very Good' becomes 'LlllsLlll', '61.5' becomes 'DD.D'."""
    char_classes = {
        string.ascii_uppercase: "L",
        string.ascii_lowercase: "l",
        string.digits: "D",
        UNICODE_SPACE: "s",
    }
    symbols = "".join(symbol * len(chars) for chars, symbol in char_classes.items())
    mask = translate(text, "".join(char_classes), symbols)
    return when(is_missing(text), MISSING_LABEL).otherwise(mask)


def infer_mask_type(mask: Column) -> Column:
    """Infer the value type from a character mask."""
    return (
        when(mask == MISSING_LABEL, "missing")
        .when(matches(mask, r"[D-]*+"), "discrete")
        .when(matches(mask, r"[D.-]*+"), "continuous")
        .when(matches(mask, r"[L\p{IsLowercase}]*+"), "alphabetic")
        .when(mask.contains("L") & mask.contains("D"), "alphanumeric")
        .otherwise("unknown")
    )
