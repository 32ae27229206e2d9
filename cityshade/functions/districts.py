"""District codes and the rules for parsing them from each dataset's format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityshade.functions.numbers import parse_double
from cityshade.functions.text import stripped, word_array

CODE_PREFIX = "750"
DISTRICT_NUMBERS = range(1, 21)
DISTRICT_CODES = tuple(f"{CODE_PREFIX}{number:02d}" for number in DISTRICT_NUMBERS)

# Grouping key for subtotal rows that cover all districts or all categories.
ALL = "ALL"

# Prefixes and suffixes around the district number in the tree register, in removal order.
LABEL_AFFIXES = ("PARIS ", "E ARRDT", "ER ARRDT")


def district_codes() -> Column:
    """Return all district codes as a constant array."""
    return word_array(DISTRICT_CODES)


def is_district(code: Column) -> Column:
    """Check whether a code identifies one of the city's districts."""
    return F.array_contains(district_codes(), code)


def district_from_label(label: Column) -> Column:
    """`PARIS 1ER ARRDT`, `PARIS 01E ARRDT` or `1` as `75001`. Case matters and nothing is trimmed."""
    for affix in LABEL_AFFIXES:
        label = F.replace(label, F.lit(affix))
    codes = {
        number_text: code
        for number, code in zip(DISTRICT_NUMBERS, DISTRICT_CODES)
        for number_text in (f"{number}", f"{number:02d}")
    }
    return F.try_element_at(
        F.map_from_arrays(word_array(codes), word_array(codes.values())), label
    )


def district_from_postcode(postcode: Column) -> Column:
    """Return the first five characters if they are a district code: `75012.0` gives `75012`, `75116` gives null."""
    code = F.substring(postcode.cast("string"), 1, 5)
    return F.when(is_district(code), code)


def district_from_any(value: Column) -> Column:
    """Leniently parse a district code from text that starts with one or a number that truncates to one."""
    text = stripped(value.cast("string"))
    return F.coalesce(
        district_from_postcode(text),
        _district_code_from_number(parse_double(text).try_cast("bigint")),
    )


def district_from_number(number: Column) -> Column:
    """Format a district number as a code, e.g. 7 as `75007`. There is no range check, so 21 gives `75021`."""
    return F.when(number.isNotNull(), F.format_string(f"{CODE_PREFIX}%02d", number))


def explode_with_total(group_key: Column) -> Column:
    """Emit each row under both its grouping key and `ALL`, so a single aggregation also computes the total."""
    return F.explode(F.array(group_key, F.lit(ALL)))


def _district_code_from_number(number: Column) -> Column:
    code = number.cast("string")
    return F.when(is_district(code), code)
