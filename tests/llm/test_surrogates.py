"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import random
import re
from collections import Counter
from itertools import product

import pytest
import regex

from kithdex.llm import queries
from kithdex.llm.entities import find_entities
from kithdex.llm.names import GIVEN_NAMES
from kithdex.llm.surrogates import replace_entities
from kithdex.plans import scratch
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
)

# Each entry is (preceding text, value, entity kind, regex the surrogate must match).
MENTIONS = [
    (
        "",
        "Jo.Bell7@mail.example.org",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{3}\d@\w{4}\.\w{7}\.org",
    ),
    ("", "иван@пример.рф", "email", r"\p{Cyrillic}{4}@\p{Cyrillic}{6}\.рф"),
    ("", "192.0.2.55", "ipv4", r"[12]\d\d\.\d\.\d\.\d\d"),
    (
        "",
        "2001:db8::8a2e:370",
        "ipv6",
        r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}",
    ),
    ("", "fe80::1", "ipv6", r"[0-9a-f]{4}::[0-9a-f]"),
    ("", "+1 (202) 555-0147", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("", "+49 30 5550 1234", "phone", r"\+49 \d\d \d{4} \d{4}"),
    ("", "4111-1111-1111-1111", "card", r"4\d{3}(-\d{4}){3}"),
    ("", "900-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("", "DE00 1234 0000 5678 0000 90", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ('token = "', "0123456789abcdef" * 2, "secret", r"[0-9a-f]{32}"),
    ("", "sk-MadeUp0000MadeUp0000", "secret", r"sk-([A-Z][a-z]{3}[A-Z][a-z]\d{4}){2}"),
    ('TOKEN = "', "0123456789ABCDEF" * 2, "secret", r"[0-9A-F]{32}"),
    ("", "00:00:5E:00:53:AF", "mac", r"[0-9A-F]{2}(:[0-9A-F]{2}){5}"),
    ("", "27 Old Quill Road", "street", r"[1-9]\d [A-Z][a-z]{2} [A-Z][a-z]{4} Road"),
    ("", "8, rue de la Plumette", "street", r"[1-9], rue de la [A-Z][a-z]{7}"),
    ("", "Calle del Plumero, 14", "street", r"Calle del [A-Z][a-z]{6}, [1-9]\d"),
    ("", "Federkielstraße 120", "street", r"[A-Z][a-z]{8}straße [1-9]\d\d"),
    ("Dr. ", "Quillfeather", "family_name", r"[A-Z][a-z]{11}"),
]
LOOKALIKES = (
    "General Public License 2.0.1, 1.2.3.4.5 on 2020-12-31 at 10:30:15 @x, 3 Road Maps"
)
NOT_PERSONAL = (
    "Peter The Great ruled. The end came. timestamp 20201231103015, no 4111111111111112"
)
WOMEN, MEN = (GIVEN_NAMES["latin", gender].split() for gender in ("female", "male"))


def pseudonymize_texts(spark, texts, key="test key"):
    return (
        replace_entities(make_corpus(spark, list(enumerate(texts))), key)
        .orderBy("doc_id")
        .collect()
    )


def is_valid_card_number(number):
    digits = [
        int(digit) * (1 + position % 2) for position, digit in enumerate(number[::-1])
    ]
    return (
        re.match("2[2-7]|[3-6]", number)
        and sum(sum(divmod(n, 10)) for n in digits) % 10 == 0
    )


def test_surrogates_preserve_kind_format_and_surrounding_text(spark):
    texts = [f"😀 é {prefix}{value}, and so on." for prefix, value, _, _ in MENTIONS]
    by_kind = {}
    for text, row, (_, value, kind, pattern) in zip(
        texts, pseudonymize_texts(spark, texts), MENTIONS
    ):
        (entity,) = row.entities
        assert (entity.kind, text[entity.start : entity.end]) == (kind, value)
        assert regex.fullmatch(pattern, entity.surrogate) and entity.surrogate != value
        assert row.text == text.replace(value, entity.surrogate)
        by_kind[kind] = re.sub("[ -]", "", entity.surrogate)
    assert is_valid_card_number(by_kind["card"])
    rotated_iban = by_kind["iban"][4:] + by_kind["iban"][:4]
    assert int("".join(str(int(char, 36)) for char in rotated_iban)) % 97 == 1
    assert ipaddress.ip_address(by_kind["ipv4"]) and ipaddress.ip_address(
        by_kind["ipv6"]
    )


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Vexley met Peter Vexley and Vexley left",
        "Ольга Лунова и Иван Лунов",
    ]
    texts.append("Ms. Vexley")
    latin, cyrillic, titled = (
        row.text.split() for row in pseudonymize_texts(spark, texts)
    )
    assert latin[1] == latin[4] == latin[6] == titled[1] != "Vexley"
    given_name_pairs = [
        (latin[0], "Anna"),
        (latin[3], "Peter"),
        (cyrillic[0], "Ольга"),
        (cyrillic[3], "Иван"),
    ]
    for (surrogate, original), names in zip(given_name_pairs, GIVEN_NAMES.values()):
        assert surrogate != original and surrogate in names.split()
    assert re.fullmatch(
        "[А-Я][а-я]{2}ова [А-Я][а-я]{2}ов", f"{cyrillic[1]} {cyrillic[4]}"
    )


def test_replaces_full_name_after_title(spark):
    # Map each text (all names are fictional) to the values that must be replaced.
    cases = {
        "Dr. Kevin Vexley came. Then Vexley left": ["Kevin", "Vexley", "Vexley"],
        "Mr. Kevin DeVex and DeVex": ["Kevin", "DeVex", "DeVex"],
        "Prof. Dr. Anna Zoë Quill Quill-Vex-Orm's cat": [
            "Anna",
            "Zoë",
            "Quill",
            "Quill-Vex-Orm",
        ],
        "Dr. J. R. Vexley": ["J", "R", "Vexley"],
        "Mrs. Thảo Vễxley met Anna Quễll": ["Thảo", "Vễxley", "Anna", "Quễll"],
        "Mme Odile de la PLUMETTE": ["Odile", "PLUMETTE"],
        "Herr Kevin Vexley Federkielstraße 120": [
            "Kevin",
            "Vexley",
            "Federkielstraße 120",
        ],
        "Ms." + " Quill" * 5000 + " Orm": ["Quill"] * 5000 + ["Orm"],
    }
    rows = pseudonymize_texts(spark, cases)
    for (text, values), row in zip(cases.items(), rows):
        assert [text[entity.start : entity.end] for entity in row.entities] == values
        assert not any(value in row.text for value in values if len(value) > 1)
        assert all(
            entity.surrogate != value for entity, value in zip(row.entities, values)
        )
    for _, surname, second_mention in (row.entities for row in rows[:2]):
        assert (
            surname.surrogate == second_mention.surrogate
            and second_mention.kind == "family_name"
        )


class TestWholeNames:
    TEXTS = {
        "two women": "Anna Smith met Isabel.",
        "phones": "+1 (202) 555-0147, (202) 555-0147, +12025550147",
        "inflected": "Ольга Лунова и Иван Лунов дали Лунову",
        "titled": "Mrs. Karen Jones and Mr. Kevin Jones",
        "untitled": "we saw Karen Jones",
        "by ending": "we saw Zorvela Quillon and Marvito Quillon and Yeltrin Quillska",
        "middle": "Mary Ann Smith",
        "initial": "John F. Kennedy",
        "capitals": "JOHN SMITH is John Smith",
        "in an address": "Ormund Vexley <ormund.vexley@example.org>",
        "ordinary": "by Orvel Baker for Fresh Bread, since a baker likes fresh bread",
    }

    @pytest.fixture(scope="class")
    @classmethod
    def words(cls, spark):
        rows = pseudonymize_texts(spark, cls.TEXTS.values())
        return {
            name: re.findall(r"\w+", row.text) for name, row in zip(cls.TEXTS, rows)
        }

    def test_surrogates_are_unique_and_disjoint_from_original_names(self, words):
        expected_names = "anna smith isabel karen jones kevin zorvela quillon marvito yeltrin quillska mary "
        expected_names += (
            "ann john kennedy ormund vexley orvel baker ольга лунова иван лунов лунову"
        )
        replacements = {
            (original.lower(), surrogate.lower())
            for name, text in self.TEXTS.items()
            for original, surrogate in zip(
                re.findall(r"\w+", text), words[name], strict=True
            )
            if original != surrogate and original[0].isupper() and len(original) > 1
        }
        originals, surrogates = zip(*replacements)
        assert sorted(originals) == sorted(expected_names.split())
        assert len(set(surrogates)) == len(surrogates) and not set(surrogates) & set(
            originals
        )

    def test_entity_variants_get_consistent_surrogates(self, words):
        assert words["phones"][1:4] == words["phones"][4:7] != ["202", "555", "0147"]
        assert words["phones"][7] == "".join(words["phones"][:4])
        _, feminine, _, _, masculine, _, dative = words["inflected"]
        assert (feminine, dative) == (f"{masculine}а", f"{masculine}у")
        assert words["capitals"][:2] == [word.upper() for word in words["capitals"][3:]]
        assert words["capitals"][3:] == [words["initial"][0], words["middle"][2]]
        assert words["untitled"][2:] == words["titled"][1:3]

    def test_infers_gender_from_titles_adjacent_names_and_suffixes(self, words):
        assert words["titled"][1] in WOMEN and words["titled"][5] in MEN
        assert words["middle"][1] in WOMEN
        zorvela, marvito, yeltrin = words["by ending"][2::3]
        assert zorvela in WOMEN and marvito in MEN and yeltrin in WOMEN

    def test_replaces_initials_but_not_common_words_without_context_cue(self, words):
        assert re.fullmatch("[A-EG-Z]", words["initial"][1])
        assert (
            " ".join(words["ordinary"][3:])
            == "for Fresh Bread since a baker likes fresh bread"
        )


def test_detects_out_of_vocabulary_names_in_corpus(spark, medium_dir):
    profiles = queries.read(spark, medium_dir, "user_profiles")
    full_names = [
        pair
        for pair in collect_columns(profiles, "first_name", "last_name")
        if all(pair)
    ]
    docs = collect_columns(queries.read(spark, medium_dir, "documents"), "text")
    rng = random.Random(0)
    templates = [
        "Signed by {} today.",
        "{} went home.",
        "we wrote to {}, twice",
        "Thanks,\n{}",
    ]
    rows, injected = [], []
    for doc_id, (text,) in enumerate(docs):
        name = [part.strip() for part in rng.choice(full_names)]
        rows.append((doc_id, f"{text}\n{templates[doc_id % 4].format(' '.join(name))}"))
        injected.append({(doc_id, part) for part in name})
    detected = find_entities(make_corpus(spark, rows)).filter("kind LIKE '%name'")
    detected = set(collect_columns(detected, "doc_id", "value"))
    for template_no in range(4):
        assert sum(name <= detected for name in injected[template_no::4]) >= 0.95 * len(
            injected[template_no::4]
        )
    assert len(detected.difference(*injected)) <= 0.005 * len(detected)


def test_many_distinct_names_in_one_document_get_unique_surrogates(spark):
    syllables = ["".join(pair) for pair in product("bdfgklmnprstvz", "aeiou")]
    words = [
        "".join(parts).title()
        for parts in product(syllables, syllables, ["ra", "rn", "ld"])
    ]
    full_names = [
        f"Mrs. {given} {family}" for given, family in zip(words[::2], words[1::2])
    ]
    (row,) = pseudonymize_texts(spark, [", ".join(full_names)])
    surrogates = {entity.surrogate for entity in row.entities}
    assert len(surrogates) == row.n_entities == len(words) and not surrogates & set(
        words
    )
    given_names = {
        entity.surrogate for entity in row.entities if entity.kind == "given_name"
    }
    assert given_names >= set(WOMEN) and all(
        name.endswith("a") for name in given_names - set(WOMEN)
    )


def test_format_is_preserved_until_its_value_space_is_exhausted(spark):
    originals = [
        f"{a}@{b}.io" for a, b in product("abcdefghijklmnopqrstuvwxyz", repeat=2)
    ][:400]
    (row,) = pseudonymize_texts(spark, [" ".join(originals)])
    surrogates = {entity.surrogate: entity.in_format for entity in row.entities}
    assert len(surrogates) == 400 and not set(surrogates) & set(originals)
    assert sum(surrogates.values()) == 26 * 26 - 400
    assert all(
        len(surrogate) == (6 if in_format else 7)
        for surrogate, in_format in surrogates.items()
    )


def test_secret_key_does_not_leak_into_query_plans(spark, monkeypatch):
    plans = []
    write_and_read = scratch._write_and_read

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().toString())
        return write_and_read(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", record_plan_and_write)
    pseudonymize_texts(spark, ["al@example.org"], "made-up key")
    assert "sha2" in "".join(plans) and "made-up key" not in "".join(plans)


def test_surrogates_are_consistent_across_formats_and_vary_by_key(spark):
    texts = ["4111 1111 1111 1111 al@example.org", "4111111111111111 AL@EXAMPLE.ORG"]
    first, second = (row.text for row in pseudonymize_texts(spark, texts))
    assert first.replace(" ", "", 3).upper() == second
    assert pseudonymize_texts(spark, texts[:1])[0].text == first
    assert pseudonymize_texts(spark, texts[:1], "other key")[0].text != first


def test_default_key_is_derived_deterministically_from_input(spark):
    rows = [(n, f"write to someone{n}@example.org") for n in range(5)]
    result = collect_columns(
        replace_entities(make_corpus(spark, rows)), "doc_id", "text"
    )
    rerun_result = collect_columns(
        replace_entities(make_corpus(spark, rows[::-1]).coalesce(1)), "doc_id", "text"
    )
    subset_result = collect_columns(
        replace_entities(make_corpus(spark, rows[:-1])), "doc_id", "text"
    )
    assert result == rerun_result and not set(result) & {*rows, *subset_result}


def test_surrogates_are_unique_in_dense_value_space_and_consistent_for_hot_key(spark):
    originals = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    originals += [f"{a}@{b}.io" for a in "aeiou" for b in "aeiou"]
    all_entities_row, *hot_key_rows = pseudonymize_texts(
        spark, [" ".join(originals), *[originals[0]] * 200]
    )
    surrogates = all_entities_row.text.split()
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert {row.text for row in hot_key_rows} == {surrogates[0]}


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (1, LOOKALIKES), (2, NOT_PERSONAL)]]
)
@pytest.mark.parametrize("key", ["test key", None])
def test_texts_without_pii_are_unchanged(spark, rows, key):
    result = replace_entities(make_corpus(spark, rows), key)
    assert collect_columns(result, *result.columns) == sort_rows(
        (*row, 0, []) for row in rows
    )


@pytest.fixture(params=[-1, 1 << 20])
def with_and_without_broadcasts(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "at 192.0.2.1"),
        (1, "at 192.0.2.1"),
        (1, "192.0.2.1"),
        (None, "192.0.2.1 " * 5000),
    ]
    result = collect_columns(
        replace_entities(make_corpus(spark, rows), "test key"), "doc_id", "text"
    )
    (surrogate,) = {word for _, text in result for word in text.split()} - {
        "at",
        "192.0.2.1",
    }
    assert result == sort_rows(
        (doc_id, text.replace("192.0.2.1", surrogate)) for doc_id, text in rows
    )


def find_reference_matches(text, doc_freqs):
    """Match the sample data's PII patterns and every occurrence of an inferred name.

    Names are inferred from pairs of adjacent title-case words that rarely appear in lowercase.
    """

    def is_proper_noun(word):
        return (
            word.istitle()
            and 2 * doc_freqs[word.lower()] <= doc_freqs[word] + doc_freqs[word.upper()]
        )

    pii_pattern = r"\w[\w.]*@[\w.]+\w|\b\d{16}\b|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}|\b[0-9a-f]{40}\b"
    matches = [
        m
        for m in re.finditer(pii_pattern, text)
        if not m[0].isdigit() or is_valid_card_number(m[0])
    ]
    pairs = regex.findall(
        r"(?<!the )\b(\p{Lu}\w+) (\p{Lu}\w+)\b(?! \p{Lu})(?<!License)", text
    )
    names = {
        word
        for a, b in pairs
        if a != b and is_proper_noun(a) and is_proper_noun(b)
        for word in (a, b)
    }
    matches += [match for match in re.finditer(r"\w+", text) if match[0] in names]
    return sorted(matches, key=re.Match.start)


def test_query_replaces_same_spans_as_reference_implementation(spark, medium_dir):
    docs = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    doc_freqs = Counter(
        word for _, text in docs for word in set(re.findall(r"(?<!\S)\w+", text))
    )
    rows = queries.pseudonymised_documents(spark, medium_dir).collect()
    result = {row.doc_id: row for row in rows}
    replacements = set()
    for doc_id, text in docs:
        matches, entities = (
            find_reference_matches(text, doc_freqs),
            result[doc_id].entities,
        )
        assert [(entity.start, entity.end) for entity in entities] == [
            m.span() for m in matches
        ]
        for match, entity in reversed([*zip(matches, entities)]):
            text = text[: match.start()] + entity.surrogate + text[match.end() :]
            replacements.add((match[0], entity.surrogate))
        assert result[doc_id].text == text
    originals, surrogates = map(set, zip(*replacements))
    assert (
        len(originals) == len(surrogates) == len(replacements)
        and not originals & surrogates
    )
