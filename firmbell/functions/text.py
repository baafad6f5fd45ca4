"""Text helpers that handle all Unicode whitespace; Spark's built-in ``trim`` removes only spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property, as a string and as a Spark regex character class.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPACE_CLASS = r"\p{IsWhite_Space}"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparing user input."""
    return F.lower(trim_whitespace(text))


def text_or_placeholder(text: ColumnOrName) -> Column:
    """Replace null or empty text with 'none' for display in reports."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit("none"))


def searchable_text(*cols: ColumnOrName) -> Column:
    """Concatenate columns with single spaces and lowercase the result, so a search term can match across columns."""
    return F.lower(F.array_join(F.array(*cols), " ", null_replacement=""))
