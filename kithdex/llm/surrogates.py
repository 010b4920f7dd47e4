"""Pseudonymise personal data (PII) with format-preserving surrogates.

Each surrogate is derived from a keyed hash of the entity and preserves its kind, format, script
and, for names, gender. All mentions of an entity in the corpus map to the same surrogate,
regardless of punctuation, case or inflection. Surrogates never collide with a real value or with
another entity's surrogate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    get,
    initcap,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    overlay,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from kithdex.llm import formats, names, spread
from kithdex.llm.allotment import assign_surrogates
from kithdex.llm.corpus import bind, doc_id, doc_key
from kithdex.llm.entities import (
    CARD_NETWORK,
    CASE_INSENSITIVE_KINDS,
    DEFAULT_COUNTRY_CODE,
    KEY_PREFIX,
    PUNCTUATED_KINDS,
    STREET_WORD,
    find_entities,
)
from kithdex.plans.scratch import Stage, materialize

# Prefix and suffix patterns that surrogates preserve, by kind. Check digits are recomputed later.
_PRESERVED_PREFIXES = {
    "iban": "....",
    "card": CARD_NETWORK,
    "phone": r"\+(?:7|..)",
    "secret": KEY_PREFIX,
}
_PRESERVED_SUFFIXES = {"email": r"\.[^.]++", "card": "."}
# Given and family names are one kind of entity, because a word may be both.
_NAME_KINDS = ("given_name", "family_name")


def _extract_preserved_part(patterns: dict[str, str], anchor_template: str) -> Column:
    parts = [
        when(
            col("kind") == kind,
            regexp_extract("identity", anchor_template.format(pattern), 0),
        )
        for kind, pattern in patterns.items()
    ]
    return coalesce(*parts, lit(""))


def _with_formats(entities: DataFrame) -> DataFrame:
    kind = col("kind")
    value = col("identity")
    text_format = col("plain")
    prefix = _extract_preserved_part(_PRESERVED_PREFIXES, "^(?:{})")
    suffix = _extract_preserved_part(_PRESERVED_SUFFIXES, "(?:{})$")
    body_length = length(value) - length(prefix) - length(suffix)
    street_word = regexp_extract(value, STREET_WORD, 0)
    street_format = overlay(
        text_format, street_word, regexp_instr(value, lit(STREET_WORD))
    )
    digit = formats.SLOTS["digit"]
    leading_digit = formats.SLOTS["leading digit"]
    is_hexadecimal = kind.isin("ipv6", "mac") | (kind == "secret") & value.rlike(
        r"^\p{XDigit}+$"
    )
    gender_conditions = {
        "female": names.is_listed(value, "female") | (col("femininity") > 0),
        "male": names.is_listed(value, "male") | (col("femininity") < 0),
    }
    format_ = (
        when(is_hexadecimal, formats.infer_hex_format(value))
        .when(kind == "ipv4", formats.infer_ipv4_format(value))
        .when(
            kind == "street",
            regexp_replace(street_format, f"(?<!{digit}){digit}", leading_digit),
        )
        .when(kind == "initial", formats.slot_for_script(value, "letter"))
    )
    for gender, matches_gender in gender_conditions.items():
        format_ = format_.when(
            (kind == "name") & matches_gender, formats.slot_for_script(value, gender)
        )
    format_ = format_.otherwise(
        concat(prefix, substr(text_format, length(prefix) + 1, body_length), suffix)
    )
    text_formats_df = entities.withColumn("plain", formats.infer_text_format(value))
    return text_formats_df.select("kind", "identity", format_.alias("format"))


def _distinct_entities(mentions: DataFrame) -> DataFrame:
    """Return distinct entities and their formats, identifying given names by majority vote."""
    is_uninflected = bool_and(lower("value") == col("entity.identity"))
    is_given_name = (
        2 * count_if(col("kind") == "given_name") > count("*")
    ) & is_uninflected
    femininity = when(
        is_given_name & ~names.is_listed(col("entity.identity")), F.sum("femininity")
    )
    entities_df = mentions.groupBy("entity").agg(femininity.alias("femininity"))
    return materialize(_with_formats(entities_df.select("entity.*", "femininity")))


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the punctuation, case or inflectional suffix of ``mention`` to ``surrogate``."""
    chars = formats.split_characters(
        concat(regexp_extract(mention, DEFAULT_COUNTRY_CODE, 0), surrogate)
    )
    separators = split(mention, "[+0-9A-Z]")
    punctuated = zip_with(separators, chars, lambda sep, char: concat_ws("", sep, char))
    case_matched = array_join(
        zip_with(formats.split_characters(mention), chars, _match_case), ""
    )
    suffix = substr(mention, length("entity.identity") + 1)
    is_uppercase = (mention == upper(mention)) & (mention != lower(mention))
    return (
        when(kind.isin(*PUNCTUATED_KINDS), array_join(punctuated, ""))
        .when(~kind.isin(*CASE_INSENSITIVE_KINDS, *_NAME_KINDS, "initial"), surrogate)
        .when(is_uppercase, concat(upper(surrogate), suffix))
        .when(names.is_listed(surrogate), concat(initcap(surrogate), suffix))
        .otherwise(concat(case_matched, suffix))
    )


def _apply_edits(text_bytes: Column, edits: Column) -> Column:
    """Apply sorted edits to UTF-8 bytes. Slicing by byte offset avoids rescanning from the start."""

    def decode_slice(start: Column, end: Column) -> Column:
        return substring(text_bytes, start + 1, end - start).cast("string")

    def render_segment(edit: Column, index: Column) -> Column:
        next_start = coalesce(get(edits, index + 1)["start_byte"], length(text_bytes))
        return concat(
            edit["span"]["surrogate"], decode_slice(edit["end_byte"], next_start)
        )

    prefix = decode_slice(lit(0), edits[0]["start_byte"])
    return concat_ws("", prefix, transform(edits, render_segment))


def _derive_corpus_key() -> Column:
    """Derive an order-independent key from every mention and its document's content hash."""
    digest = sha2(concat_ws("\0", "doc_key.content_hash", "value"), 256)
    chunks = [conv(substring(digest, start, 16), 16, 10) for start in (1, 17)]
    return concat_ws(":", *(F.sum(chunk.cast("decimal(28)")) for chunk in chunks))


def _hide_key_from_plans(spark: SparkSession, key: str) -> Column:
    """Wrap the key in a scalar subquery. A literal would leak into query plans and event logs."""
    return spark.sql("VALUES (:key)", {"key": key}).scalar()


def replace_entities(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace the PII in each row's text. Null texts and texts without PII are unchanged.

    The result is deterministic for a given corpus and ``key``. Anyone with the key can test guesses
    of the real values. If ``key`` is omitted, one is derived from all detected PII. Reruns are then
    reproducible, but any change to that data changes every surrogate, and a corpus with very few
    values could be brute-forced as a whole.

    A given name of known gender is replaced with an unused name from the name list or, once that is
    exhausted, a synthetic name with that gender's suffix. Initials are not identifying, so they are
    simply permuted across all letters.

    Every row is returned, including duplicates, and empty input produces no rows. Texts of any
    length are processed in full, in linear time. The output columns are ``doc_id``, the new
    ``text``, ``n_entities`` and ``entities``, which holds each mention's ``kind``, ``start``,
    ``end`` (zero-based code point offsets into the original text, end exclusive), ``surrogate`` and
    ``in_format``. ``in_format`` is false if the corpus exhausted the format's value space, forcing
    a longer surrogate.
    """
    if key == "":
        raise ValueError("the key must not be empty")
    kind, value = col("kind"), col("value")
    entity_kind = when(kind.isin(*_NAME_KINDS), "name").otherwise(kind).alias("kind")
    detected_df = find_entities(docs).withColumn(
        "entity", struct(entity_kind, "identity")
    )
    mentions = Stage.save(
        detected_df.drop("identity"), derived_key=_derive_corpus_key()
    )
    entities_df = _distinct_entities(mentions.rows)
    secret = _hide_key_from_plans(
        docs.sparkSession, key or mentions.measures["derived_key"]
    )
    surrogates_df = assign_surrogates(
        entities_df, entities_df.filter(kind != "initial"), secret
    ).select(struct("kind", "identity").alias("entity"), "surrogate", "in_format")
    span = struct(
        "kind",
        "start",
        (col("start") + length(value)).alias("end"),
        _match_mention_format(kind, value, col("surrogate")).alias("surrogate"),
        "in_format",
    )
    end_byte = col("start_byte") + octet_length(value)
    edit = struct("start_byte", end_byte.alias("end_byte"), span.alias("span"))
    edits = Stage.save(
        spread.detect_stage_hot_keys(mentions, "entity")
        .join(mentions.rows, surrogates_df, "entity")
        .groupBy("doc_key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )
    unmatched_df, candidates_df = spread.split_by_bloom_filter(
        docs.select(doc_id(), doc_key(), "text"), edits, "doc_key"
    )
    joined_df = candidates_df.join(edits.rows, "doc_key", "left")
    rewritten_text = bind(
        make_valid_utf8("text").cast("binary"), lambda b: _apply_edits(b, col("edits"))
    )
    spans = coalesce("edits.span", array())
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True).select(
        "doc_id",
        when(isnull("edits"), col("text")).otherwise(rewritten_text).alias("text"),
        size(spans).alias("n_entities"),
        spans.alias("entities"),
    )
