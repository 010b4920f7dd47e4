"""Check digit calculation for payment card numbers and IBANs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    pmod,
    reverse,
    substr,
    transform,
    translate,
    when,
)

from kithdex.llm.formats import split_characters


def with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of a digit string with its Luhn check digit."""
    payload = left(number, length(number) - 1)
    terms = transform(
        reverse(split_characters(payload)),
        lambda digit, index: when(index % 2 == 1, digit)
        .otherwise(translate(digit, string.digits, "0246813579"))
        .try_cast("int"),
    )
    return concat(
        payload, pmod(aggregate(terms, lit(0), lambda acc, x: acc - x), lit(10))
    )


def with_iban_digits(iban: Column) -> Column:
    """Recompute the two check digits after the country code. The IBAN must not contain spaces."""
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        split_characters(concat(account, country, lit("00"))),
        lit(0),
        lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
        % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)
