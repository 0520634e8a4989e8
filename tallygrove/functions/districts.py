"""District numbers in free text such as `VALMORNE 16E ARRDT` or `Valmorne 7`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from tallygrove.functions.numbers import first_number

FIRST_DISTRICT = 1
LAST_DISTRICT = 20

# Supported district formats: a French ordinal (`16E`, `1er`) and a bare number.
ORDINAL = r"(?U)([0-9]{1,2})\s*[eE]"
BARE_NUMBER = r"(?U)\b([0-9]{1,2})\b"


def _first_match(text: Column | str, pattern: str, first: int, last: int) -> Column:
    number = first_number(text, pattern)
    return when(number.between(first, last), number)


def district(
    text: Column | str, first: int = FIRST_DISTRICT, last: int = LAST_DISTRICT
) -> Column:
    """Return the first ordinal if in range, else the first bare number if in range, else null."""
    return coalesce(
        *(
            _first_match(text, pattern, first, last)
            for pattern in (ORDINAL, BARE_NUMBER)
        )
    )


def district_rule(
    text: Column | str, first: int = FIRST_DISTRICT, last: int = LAST_DISTRICT
) -> Column:
    """Return the format that `district` matched: `ordinal`, `number` or `none`."""
    return (
        when(_first_match(text, ORDINAL, first, last).isNotNull(), "ordinal")
        .when(_first_match(text, BARE_NUMBER, first, last).isNotNull(), "number")
        .otherwise("none")
    )
