"""Detect person names in capitalised phrases written in Latin, Cyrillic or Greek script.

Each word is tagged with a one-letter class, and a regex over a phrase's classes matches the names.
Most names are not in the lookup lists. They are detected from a preceding title or cue word, and
from being *proper nouns*: words that rarely appear in lowercase in the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    lag,
    lead,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from kithdex.llm import spread
from kithdex.plans.scratch import Stage

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima "
    "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia "
    "Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Andreas Antonio Carlos Daniel David François Hans James Javier John "
    "José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul Peter Pierre "
    "Richard Robert Stefan Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
LISTED_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

SHORT_TITLES = "Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra"
PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|la|las|le|los|ten|ter|van|von|zu"
CAPITALISED = r"\p{Lu}(?:[\p{Lu}\p{Ll}\p{M}]|['’-]\p{Lu})++"

# Closed word classes for English, German, French and Spanish, in order of precedence.
_CLOSED_WORD_CLASSES = {
    # Female, male and gender-neutral titles.
    "f": "mrs ms miss mme mlle madame frau sra señora",
    "m": "mr sir monsieur herr sr señor",
    "t": "dr prof doctor professor",
    # Cue words, which often precede a name.
    "c": "by dear hi hello thanks regards sincerely signed author name named called contact "
    "said says liebe lieber cher chère querido querida",
    # Articles, which rarely precede a person's name. Numbers are treated as articles.
    "a": "the a an this its der die das ein eine le la les un une el los las una",
    # Other function words, which often start a sentence.
    "w": "and or but if then when while as at for from in of on to with is was are not no yes "
    "he she it we you they his her my our your their that there here after before so also "
    "und oder aber mit von zu ist et ou mais avec pour dans est con por para que en es de",
    # Head nouns that end the name of an organisation, place or other non-person entity.
    "h": "license licence foundation inc ltd gmbh corporation company university institute "
    "school college hospital museum bank group association committee council department ministry "
    "commons city county state states kingdom republic river island street road avenue",
}
# The open classes are G for a listed given name, P for a proper noun, U for an all-caps proper noun
# and O for an ordinary word. I is an initial, and p is a particle such as "von".
_NAME = "|".join(
    [
        "[fmt]++[GPUOhIp]++",
        # An article after a given name starts an epithet, as in a ruler's name or a book title.
        "I{0,3}G(?!a)(?:[Ip]*+G)*+(?:[Ip]*+[PUO](?:[Ip]*+[GPU])*+)?+",
        "(?<=c)(?=[OUIp]{0,3}P)[PUOI](?:p{0,2}[GPUOI]){1,3}+(?![GPUOh])",
        # A single letter before a full stop may just be the end of a sentence.
        "(?<![aPUIh])(?:I?P|I{2,3}+(?=P))(?:I*+[GPU])++(?!h)",
    ]
)
_PHRASE_WORD = rf"^\S*+|{CAPITALISED}|\p{{L}}++"
# Matches a word in prose, excluding parts of addresses, paths and identifiers.
_CORPUS_WORD = r"(?<!\S)[\p{L}\p{M}]++(?:-[\p{L}\p{M}]++)*+(?![@_\d]|[./:]\S)"
# Minimum ratio of capitalised to lowercase document frequency for a word to be a proper noun.
_PROPER_NOUN_RATIO = 2

# Suffixes of Slavic and Greek family names that inflect for gender or grammatical case.
_FEMININE_ENDING = "(?:[оеё]в|ин)(?:а|ой)|ск(?:ая|ой|ую)|ου|[oe]v[aá]|ska"
_MASCULINE_ENDING = "(?:[оеё]в|ин)(?:у|ым|е)?|ск(?:ий|ого|ому|им)|ος|ης|ας|[oe]v|ski"
ENDING = f"(?iu)(?<=...)(?:{_FEMININE_ENDING}|{_MASCULINE_ENDING})$"


def is_listed(lower_word: Column, gender: str | None = None) -> Column:
    """Check whether a lowercase word is a listed given name, optionally of a specific gender."""
    name_lists = [
        names
        for (_, list_gender), names in GIVEN_NAMES.items()
        if gender in (list_gender, None)
    ]
    return array_contains(split(lit(" ".join(name_lists).lower()), " "), lower_word)


def stem(word: Column) -> Column:
    """Lowercase a word and, unless it is a listed given name, strip its inflectional suffix."""
    lower_word = lower(word)
    return when(is_listed(lower_word), lower_word).otherwise(
        regexp_replace(lower_word, ENDING, "")
    )


def _count_case_usage(docs: DataFrame, vocabulary: Stage) -> DataFrame:
    """Compute the lowercase and capitalised document frequencies of each ``folded`` word."""
    words = regexp_extract_all(make_valid_utf8("text"), lit(_CORPUS_WORD), 0)
    occurrences = docs.select(explode(array_distinct(words)).alias("word"))
    is_lower = col("word") == col("folded")
    _, candidates = spread.split_by_bloom_filter(
        occurrences.withColumn("folded", lower("word")), vocabulary, "folded"
    )
    return candidates.groupBy("folded").agg(
        count_if(is_lower).alias("n_lower"), count_if(~is_lower).alias("n_capital")
    )


def _classify_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return the open class that each ``folded`` word takes when capitalised."""
    vocabulary = Stage.save(words.filter("place > 0").select("folded").distinct())
    n_lower = col("n_lower")
    n_capital = col("n_capital")
    open_class = (
        when(
            is_listed(col("folded"))
            & (n_lower <= _PROPER_NOUN_RATIO * (n_capital + 1)),
            "G",
        )
        .when(_PROPER_NOUN_RATIO * n_lower <= n_capital, "P")
        .otherwise("O")
    )
    case_counts = vocabulary.rows.join(
        _count_case_usage(docs, vocabulary), "folded", "left"
    ).fillna(0)
    return case_counts.select("folded", open_class.alias("open_class"))


def _class_in_phrase() -> Column:
    word = col("word")
    lower_word = col("folded")
    open_class = col("open_class")
    closed_class = coalesce(
        *(
            when(array_contains(split(lit(class_words), " "), lower_word), word_class)
            for word_class, class_words in _CLOSED_WORD_CLASSES.items()
        )
    )
    context_class = coalesce(closed_class, when(word.rlike(r"\d"), "a"), lit("w"))
    phrase_window = Window.partitionBy("phrase_id").orderBy("place")
    is_repeat = (word == lag(word).over(phrase_window)) | (
        word == lead(word).over(phrase_window)
    )
    return (
        when(col("place") == 0, context_class)
        .when(word == lower_word, "p")
        .when(length(word) == 1, "I")
        .when(closed_class.isNotNull(), closed_class)
        .when(is_repeat, "O")
        .when((open_class == "P") & (word == upper(word)), "U")
        .otherwise(open_class)
    )


def _filter_name_words(classified: DataFrame) -> DataFrame:
    """Return the words that belong to a name, with ``name_no`` identifying it within its phrase."""
    words = sort_array(collect_list(struct("place", "class", "folded"))).alias("words")
    # Wrap each match in spaces and split, so segments alternate between non-names and names.
    segments = split(regexp_replace(array_join("words.class", ""), _NAME, " $0 "), " ")
    segment_ids = transform(
        segments, lambda segment, index: array_repeat(index, length(segment))
    )
    return (
        classified.groupBy("phrase_id")
        .agg(words)
        .select(
            "phrase_id",
            inline(arrays_zip("words", flatten(segment_ids).alias("name_no"))),
        )
        .filter("name_no % 2 = 1")
        .select("phrase_id", "name_no", "words.*")
    )


def _feminine_score() -> Column:
    """Score a word's gender (positive for female), weighting title > listed name > suffix."""

    def score_gender(is_female: Column, is_male: Column, weight: int) -> Column:
        return when(is_female, weight).when(is_male, -weight)

    def score_suffix(feminine: str, masculine: str, weight: int) -> Column:
        return score_gender(
            *(lower_word.rlike(f"..(?:{suffix})$") for suffix in (feminine, masculine)),
            weight,
        )

    word_class = col("class")
    lower_word = col("folded")
    listed_score = score_gender(
        is_listed(lower_word, "female"), is_listed(lower_word, "male"), 100
    )
    given_name_score = coalesce(listed_score, score_suffix("[aаяαη]", "[oйς]", 1))
    family_name_score = score_suffix(_FEMININE_ENDING, _MASCULINE_ENDING, 10)
    word_score = when(col("is_last"), family_name_score).otherwise(given_name_score)
    return coalesce(
        score_gender(word_class == "f", word_class == "m", 1000), word_score, lit(0)
    )


def find_name_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Extract name words from ``phrases`` using capitalisation statistics from all of ``docs``.

    ``phrases`` holds distinct ``phrase_id, phrase`` rows. A phrase consists of the preceding
    context word, a space, and a run of capitalised words.

    Returns one row per name word or initial, with ``phrase_id``, ``stem``, ``is_given`` and the
    name's ``femininity``: positive for female, negative for male, and larger in magnitude for
    stronger evidence.
    """
    exploded_words = posexplode(regexp_extract_all("phrase", lit(_PHRASE_WORD), 0))
    words = phrases.select("phrase_id", exploded_words.alias("place", "word"))
    words = Stage.save(words.withColumn("folded", lower("word")))
    classes = _classify_words(docs, words.rows)
    classified = spread.detect_stage_hot_keys(words, "folded").join(
        words.rows, classes, "folded", "left"
    )
    name_words = _filter_name_words(classified.withColumn("class", _class_in_phrase()))
    name_window = Window.partitionBy("phrase_id", "name_no")
    is_word = col("class").isin(*"GPUOh")
    last_word_pos = F.max(when(is_word, col("place"))).over(name_window)
    return (
        name_words.withColumn("is_last", col("place") == last_word_pos)
        .withColumn("femininity", F.sum(_feminine_score()).over(name_window))
        .filter(is_word | (col("class") == "I"))
        .withColumns({"stem": stem(col("folded")), "is_given": ~col("is_last")})
        .select("phrase_id", "stem", "is_given", "femininity")
    )
