"""Detect PII in text: addresses, numbers, credentials, and Latin, Greek and Cyrillic names.

A single constant regex scans each text once for structured values and runs of capitalised words.
All later steps are joins on those tokens, so runtime is linear in the text length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_repeat,
    bool_and,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from kithdex.llm import names, spread
from kithdex.llm.check_digits import with_luhn_digit
from kithdex.llm.corpus import bind, doc_key
from kithdex.llm.names import CAPITALISED, LISTED_NAMES, PARTICLES, SHORT_TITLES
from kithdex.plans.scratch import Stage, materialize

# Latin, Greek and Cyrillic letter ranges, plus digits, for use in regex character classes.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏΆ-ԯ"
_SYMBOL = f"{_LETTER}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET = r"[\w+/.!$%&*#@-]{7,}[\w+/]={0,2}"
_SECRET_NAME = (
    r"(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)"
)

# Street types in English, French, Spanish and German addresses, grouped by position.
_STREET_AFTER_NAME = "Street|Avenue|Boulevard|Drive|Lane|Road|Ave|Blvd|Rd|St"
_STREET_AFTER_NUMBER = "(?:rue|avenue|boulevard|chemin)(?: de la| des| de| du)?"
_STREET_FIRST = "(?:Calle|Avenida|Paseo|Plaza)(?: de la| del| de)?"
_STREET_ENDING = "straße|strasse|allee|gasse|platz|weg"
_PLACE = r"\p{Lu}\p{Ll}{1,30}+(?: \p{Lu}\p{Ll}{1,30}+){0,2}"

STREET_WORD = (
    rf"(?<= )(?:{_STREET_AFTER_NAME})$|(?<= ){_STREET_AFTER_NUMBER}(?= )"
    rf"|^{_STREET_FIRST}(?= )|(?:{_STREET_ENDING})(?= \d)"
)
# Prefixes of payment card numbers and of API keys for well-known services.
CARD_NETWORK = "2[2-7]|[3-6]"
KEY_PREFIX = "AKIA|ASIA|AIza|gh[opsu]_|sk-|sk_(?:live|test)_|xox[abp]-"

# Regex for each PII kind, in order of precedence. Group repetition is bounded so that matching
# takes linear time and constant stack space on any input.
_PII_PATTERNS = {
    "email": rf"[{_SYMBOL}][{_SYMBOL}._%+-]{{0,127}}+@(?:[{_SYMBOL}-]{{1,63}}\.){{1,8}}"
    rf"[{_LETTER}]{{2,24}}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})"
    rf"|(?=\p{{XDigit}}{{0,3}}\d)\p{{XDigit}}{{4}}:(?::{_HEXTET}){{1,6}}",
    "mac": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": rf"(?={CARD_NETWORK})(?<!\d\.)"
    r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,13}",
    "street": rf"(?<!\d\.)\d{{1,5}}"
    rf"(?: {_PLACE} (?:{_STREET_AFTER_NAME})|,? {_STREET_AFTER_NUMBER} {_PLACE})"
    rf"|(?:{_STREET_FIRST} {_PLACE},?|\p{{Lu}}\p{{Ll}}{{4,40}}+(?= \d)(?<={_STREET_ENDING}))"
    r" \d{1,4}(?![.-]\d)",
    "secret": rf"(?:{KEY_PREFIX})(?=[\w-]{{0,64}}[A-Z0-9])[\w-]{{16,}}+",
}
_ANY_PII_PATTERN = f"(?:{'|'.join(_PII_PATTERNS.values())})"
_NAMED_SECRET = rf"""(?<=["'=:]|[=:] )(?<={_SECRET_NAME}["']? ?[=:] ?["']?){_SECRET}"""
# A run is a sequence of capitalised words and titles, with optional initials and particles. It ends
# before a structured value. Single-letter words count as initials only before a full stop.
_RUN_WORD = rf"(?:(?:{SHORT_TITLES})\.|{CAPITALISED})(?![{_SYMBOL}])"
_BETWEEN_WORDS = (
    rf" (?:\p{{Lu}}\.[ -]?|[\p{{Lu}}&&[^AIOY]] |(?:{PARTICLES})[ -]|d['’])*+"
)
_RUN = (
    rf"(?=\p{{Lu}})(?:(?<!\.)\p{{Lu}}\.[ -]){{0,3}}{_RUN_WORD}"
    rf"(?:{_BETWEEN_WORDS}(?=\p{{Lu}})(?!{_ANY_PII_PATTERN}(?![{_SYMBOL}])){_RUN_WORD})*+"
)
_TOKEN = (
    f"(?<![{_SYMBOL}])(?:({_ANY_PII_PATTERN}|{_NAMED_SECRET})(?![{_SYMBOL}])|({_RUN}))"
)
# Delimiter inserted around matches, so that a plain split yields gaps and matches in order.
_MARK = "\0"
_CONTEXT_CHARS = 16
_WORD_BEFORE = r"([\p{L}\d]++)(?: |(?<!\d)[,:]\s{1,2})\z"

# Entity kinds that are compared ignoring separators or ignoring case, respectively.
PUNCTUATED_KINDS = ("phone", "card", "ssn", "iban")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")
# Only North American phone numbers are also detected without their country code.
DEFAULT_COUNTRY_CODE = r"^\+1"


def _tokenise(text: Column) -> Column:
    """Extract each structured value (``shaped``) or ``run``, with the preceding ``gap`` length.
    Runs that may contain a name also get the preceding word as ``context``.
    """
    listed_names = split(
        lit(" ".join([*LISTED_NAMES, *map(str.upper, LISTED_NAMES)])), " "
    )

    def build_tokens(parts: Column) -> Column:
        def build_token(_: Column, index: Column) -> Column:
            gap, structured, run = (parts[3 * index + offset] for offset in range(3))
            context = regexp_extract(right(gap, lit(_CONTEXT_CHARS)), _WORD_BEFORE, 1)
            return struct(
                F.length(gap).alias("gap"),
                octet_length(gap).alias("gap_bytes"),
                structured.alias("shaped"),
                run.alias("run"),
                when(
                    run.contains(" ") | array_contains(listed_names, run), context
                ).alias("context"),
            )

        return transform(
            array_repeat(lit(0), (size(parts) / 3).cast("int")), build_token
        )

    sanitised = replace(text, lit(_MARK), lit("\1"))
    delimited = regexp_replace(sanitised, _TOKEN, f"{_MARK}$1{_MARK}$2{_MARK}")
    return bind(split(delimited, _MARK), build_tokens)


def _names_by_document(docs: DataFrame, tokenised: DataFrame) -> DataFrame:
    """For each ``doc_key``, return the ``stem`` of every word that appears in a person's name."""
    phrase = concat_ws(" ", coalesce(nullif("context", lit("")), lit("-")), "run")
    phrases = Stage.save(
        tokenised.filter("has_phrase")
        .select("doc_key", inline("tokens"))
        .dropna(subset="context")
        .select(
            "doc_key", phrase.alias("phrase"), unhex(md5(phrase)).alias("phrase_id")
        )
        .distinct()
    )
    name_words = materialize(
        names.find_name_words(docs, phrases.rows.drop("doc_key").distinct()).distinct()
    )
    hot_keys = spread.detect_stage_hot_keys(phrases, "phrase_id")
    return materialize(
        hot_keys.join(phrases.rows.drop("phrase"), name_words, "phrase_id")
        .groupBy("doc_key", "stem")
        .agg(
            bool_and("is_given").alias("is_given"),
            F.sum("femininity").alias("femininity"),
        )
    )


def _explode_with_offsets(tokenised: DataFrame) -> DataFrame:
    """Return one row per structured value or word in a run, with its ``value`` and offsets."""
    offset_window = Window.partitionBy("doc_key").orderBy("token_no", "piece_no")

    def compute_offset(gap_col: str, length: Column) -> Column:
        gap_length = when(col("piece_no") == 0, col(gap_col)).otherwise(0)
        return (F.sum(gap_length + length).over(offset_window) - length).cast("int")

    is_structured = col("token.shaped") != ""
    words = regexp_replace("token.run", rf"{CAPITALISED}|\p{{Lu}}", f"{_MARK}$0{_MARK}")
    parts = when(is_structured, array(lit(""), "token.shaped")).otherwise(
        split(words, _MARK)
    )
    return (
        tokenised.select("doc_key", posexplode("tokens").alias("token_no", "token"))
        .select("*", "token.gap", "token.gap_bytes", is_structured.alias("is_shaped"))
        .select("*", posexplode(parts).alias("piece_no", "value"))
        .withColumn("start", compute_offset("gap", F.length("value")))
        .withColumn("start_byte", compute_offset("gap_bytes", octet_length("value")))
        .filter("piece_no % 2 = 1")
        .select("doc_key", "is_shaped", "value", "start", "start_byte")
    )


def _classify_entity(value: Column) -> Column:
    matches = [
        when(value.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PII_PATTERNS.items()
    ]
    return (
        when(col("is_shaped"), coalesce(*matches, lit("secret")))
        .when(F.length(value) == 1, "initial")
        .when(col("is_given") | names.is_listed(col("stem")), "given_name")
        .otherwise("family_name")
    )


def _normalize_identity(kind: Column, value: Column) -> Column:
    return (
        when(
            kind.isin(*PUNCTUATED_KINDS),
            regexp_replace(value, f"{DEFAULT_COUNTRY_CODE}|[^+0-9A-Z]", ""),
        )
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(value))
        .otherwise(coalesce("stem", value))
    )


def find_entities(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention. Null texts yield no rows; duplicate rows count once.

    Each word and initial in a name is a separate mention, as is every other capitalised occurrence
    of that word in the document. Card numbers need a known prefix and a valid Luhn check digit.

    Returns ``doc_id``, ``doc_key``, ``kind``, ``value``, ``identity`` (the canonical form of the
    value), ``femininity`` (names only), and the mention's zero-based offset: ``start`` in code
    points and ``start_byte`` in UTF-8 bytes.
    """
    tokenised = materialize(
        docs.select(
            doc_key(), _tokenise(make_valid_utf8("text")).alias("tokens")
        ).withColumns(
            {
                "has_shape": array_max("tokens.shaped") != "",
                "has_phrase": isnotnull(array_max("tokens.context")),
            }
        )
    )
    name_stems = _names_by_document(docs, tokenised)
    name_doc_keys = Stage.save(name_stems.select("doc_key").distinct())
    _, with_names = spread.split_by_bloom_filter(
        tokenised.filter("has_phrase AND NOT has_shape"), name_doc_keys, "doc_key"
    )
    candidate_docs = (
        tokenised.filter("has_shape").union(with_names).dropDuplicates(["doc_key"])
    )
    kind = col("kind")
    value = col("value")
    identity = col("identity")
    mentions = materialize(
        _explode_with_offsets(candidate_docs)
        .withColumn("stem", when(~col("is_shaped"), names.stem(value)))
        .join(name_stems, ["doc_key", "stem"], "left")
        .filter("is_shaped OR is_given IS NOT NULL")
        .withColumn("kind", _classify_entity(value))
        .withColumn("identity", _normalize_identity(kind, value))
    )
    valid_mentions = mentions.filter(
        (kind != "card") | (identity == with_luhn_digit(identity))
    )
    offset_cols = ["start", "start_byte"]
    return valid_mentions.select(
        "doc_key.doc_id", "doc_key", kind, value, identity, "femininity", *offset_cols
    )
