"""Infer the format of a value and generate other values that match it.

A format is a template string in which some characters are *slots*. Each slot is a placeholder for
one item from a list of choices, such as digits, Cyrillic vowels or female given names.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from kithdex.llm.names import GIVEN_NAMES

# For each script, in order of precedence: its letter pattern, the vowels used for matching, and the
# vowels and consonants used for sampling.
_SCRIPTS = {
    "cyrillic": (r"\p{IsCyrillic}", "аеёиоуыэюя", "аеиоуыэюя", "бвгджзклмнпрстфхцчш"),
    "greek": (r"\p{IsGreek}", "αεηιουωάέήίόύώ", "αεηιουω", "βγδζθκλμνξπρστφχψ"),
    "latin": (r"\p{L}", "aeiouà-æè-ïò-öù-ü", "aeiou", "bcdfghjklmnpqrstvwxyz"),
}
# The (female, male) suffixes of synthetic given names, by script.
_SYNTHETIC_NAME_ENDINGS = {
    "latin": ("a", "o"),
    "cyrillic": ("а", "ей"),
    "greek": ("α", "ων"),
}
# Slots are Unicode Private Use Area characters, which never occur in values.
_FIRST_SLOT = 0xE000
_ANY_SLOT = r"\p{Co}"


def _choices_by_name() -> dict[str, Sequence[str]]:
    choices = {"digit": string.digits, "leading digit": string.digits[1:]}
    choices |= {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF"}
    for width, numbers in enumerate(
        [range(256), range(10), range(10, 100), range(100, 256)]
    ):
        choices[f"octet {width or 'any'}"] = list(map(str, numbers))
    for script, (_, _, vowels, consonants) in _SCRIPTS.items():
        kinds = {
            "vowel": vowels,
            "consonant": consonants,
            "letter": vowels + consonants,
        }
        for kind, letters in kinds.items():
            choices |= {
                f"{script} {kind}": letters,
                f"{script} {kind}".upper(): letters.upper(),
            }
    return choices | {
        " ".join(key): names.lower().split() for key, names in GIVEN_NAMES.items()
    }


_CHOICES = _choices_by_name()
SLOTS = {name: chr(_FIRST_SLOT + index) for index, name in enumerate(_CHOICES)}


def split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def infer_text_format(value: Column) -> Column:
    """Replace digits, vowels and consonants with their slots, preserving script and case."""
    for script, (letters, vowels, _, _) in _SCRIPTS.items():
        for to_case, category in ((str.upper, r"\p{Lu}"), (str.lower, r"\p{L}")):
            value = regexp_replace(
                value, f"[{to_case(vowels)}]", SLOTS[to_case(f"{script} vowel")]
            )
            consonant = SLOTS[to_case(f"{script} consonant")]
            value = regexp_replace(value, f"[{letters}&&{category}]", consonant)
    return regexp_replace(value, "[0-9]", SLOTS["digit"])


def infer_hex_format(value: Column) -> Column:
    slot = when(value == lower(value), SLOTS["hex"]).otherwise(SLOTS["HEX"])
    return regexp_replace(value, lit(r"\p{XDigit}"), slot)


def infer_ipv4_format(value: Column) -> Column:
    for width in (3, 2, 1):
        value = regexp_replace(value, rf"\d{{{width}}}", SLOTS[f"octet {width}"])
    return value


def slot_for_script(value: Column, slot: str) -> Column:
    """Return the ``letter``, ``female`` or ``male`` slot for the script ``value`` starts with."""
    matches = {
        script: value.rlike(f"^{letters}") for script, (letters, *_) in _SCRIPTS.items()
    }
    return coalesce(
        *(when(matches[script], SLOTS[f"{script} {slot}"]) for script in matches)
    )


def relax_format(format_: Column) -> Column:
    """Widen a format to allow more values of the same kind, or return it as is if not possible.

    Listed given names become synthetic names, vowels and consonants become any letter, and
    fixed-width octets become any octet.
    """
    replacements = {f"octet {width}": "octet any" for width in (1, 2, 3)}
    for script in _SCRIPTS:
        for kind in ("vowel", "consonant"):
            replacements[f"{script} {kind}"] = f"{script} letter"
            replacements[f"{script} {kind}".upper()] = f"{script} letter".upper()
    old_slots, new_slots = (
        "".join(map(SLOTS.get, names)) for names in zip(*replacements.items())
    )
    format_ = translate(format_, old_slots, new_slots)
    for script, endings in _SYNTHETIC_NAME_ENDINGS.items():
        consonant = SLOTS[f"{script} consonant"]
        vowel = SLOTS[f"{script} vowel"]
        for gender, ending in zip(("female", "male"), endings):
            name_format = (consonant + vowel) * 2 + consonant + ending
            format_ = replace(
                format_, lit(SLOTS[f"{script} {gender}"]), lit(name_format)
            )
    return format_


def extend_format(format_: Column) -> Column:
    """Extend a format by repeating its last slot."""
    return regexp_replace(format_, rf"{_ANY_SLOT}(?=[^{_ANY_SLOT}]*+$)", "$0$0")


def _choices(format_: Column) -> Column:
    """Return the choices for each character. A literal character's only choice is itself."""
    lookup = array(
        *(split(lit(" ".join(choices)), " ") for choices in _CHOICES.values())
    )
    return transform(
        split_characters(format_),
        lambda char: coalesce(get(lookup, F.ascii(char) - _FIRST_SLOT), array(char)),
    )


def count_format_values(format_: Column) -> Column:
    """Count a format's possible values. The caller must ensure the count fits a 64-bit integer."""
    return aggregate(
        _choices(format_), lit(1).cast("long"), lambda acc, choices: acc * size(choices)
    )


def sample_value(format_: Column, random_int: Callable[[Column], Column]) -> Column:
    """Sample a value from the format, using ``random_int`` to get an integer for each position."""
    sampled = transform(
        _choices(format_),
        lambda choices, index: choices[
            pmod(random_int(index), size(choices)).cast("int")
        ],
    )
    return array_join(sampled, "")


def value_at_index(format_: Column, index: Column) -> Column:
    """Map each ``index`` below :func:`count_format_values` to a distinct value of the format."""

    def append_choice(acc: Column, choices: Column) -> Column:
        choice = choices[(acc["rest"] % size(choices)).cast("int")]
        quotient = call_function("div", acc["rest"], size(choices))
        return struct(quotient.alias("rest"), concat(acc["text"], choice).alias("text"))

    initial = struct(index.alias("rest"), lit("").alias("text"))
    return aggregate(_choices(format_), initial, append_choice)["text"]
