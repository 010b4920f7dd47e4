"""Expected query results for the edge-case tables, computed in pure Python without SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, groupby, product
from statistics import correlation, fmean, median

from tests import brute_force
from tests.odd_tables import TABLES

EXPECTED_RESULTS = {}


def answer(function):
    """Register a function as the reference implementation of the query with the same name."""
    EXPECTED_RESULTS[function.__name__] = function
    return function


def fields(text: str) -> list[str]:
    return [] if set(text) == {","} else text.rstrip(",").split(",")


def integers(texts: list[str]) -> list[int] | None:
    numbers = [int(text) for text in texts if re.fullmatch(" *[+-]?[0-9]+ *", text)]
    return (
        numbers if sum(-(2**63) <= n < 2**63 for n in numbers) == len(texts) else None
    )


def try_parse_date(text: str | None) -> date | None:
    try:
        month, day, year = integers((text or "").split("/")[:3])
        return date(year, month, day)
    except (TypeError, ValueError):
        return None


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def sort_by_count(counts: Counter) -> list:
    return sorted(counts, key=lambda value: (-counts[value], value))


LINKS = {link for link in TABLES["friend_links"] if link[1] is not None}
FRIENDS = brute_force.build_adjacency(LINKS)
EDGES = [(user, friend) for user, neighbors in FRIENDS.items() for friend in neighbors]
PEOPLE = {
    user: {
        "names": (first, last),
        "city": city,
        "province": province,
        "name": name,
        "dob": dob,
    }
    for _, user, first, last, _, city, province, _, _, name, dob in TABLES[
        "user_profiles"
    ]
}
BIRTH_DATES = {
    user: born
    for user, profile in PEOPLE.items()
    if (born := try_parse_date(profile["dob"]))
}
AGES = {
    user: int((20201231 - int(f"{dob.year}{dob:%m%d}")) / 10000)
    for user, dob in BIRTH_DATES.items()
}
PLAUSIBLE_AGES = {user: age for user, age in AGES.items() if 0 <= age <= 120}
EVENTS = sorted(
    {
        (event_time, event_id, user, friend, op)
        for event_id, user, friend, op, event_time, _ in TABLES["link_events"]
        if friend is not None and event_time and op in ("add", "remove")
    }
)
LINES = {
    line_no: fields(row[2])
    for line_no, row in enumerate(sorted(TABLES["record_lines"]), 1)
}
WORDS = {
    line_no: [token for token in tokens if token] for line_no, tokens in LINES.items()
}
COUNTS = Counter(token for tokens in WORDS.values() for token in tokens)
SEARCHES = [
    (
        search_id,
        *([term for term in terms or [] if term is not None] for terms in term_lists),
    )
    for search_id, *term_lists in TABLES["saved_searches"]
]
REQUESTS = [request for request in TABLES["pair_requests"] if None not in request]


def get_listed_friends(user: int) -> set[int]:
    return {friend for owner, friend in LINKS if owner == user}


def format_list(values) -> str:
    return f"[{', '.join('null' if value is None else str(value) for value in values)}]"


def parse_exported_lists():
    """Yield the file name, offset, user and friends of each valid friend line."""
    for *location, line in TABLES["friend_lines"]:
        user, friends_text, *_ = [*line.split("\t"), ""]
        if (ids := integers([user, *fields(friends_text)])) and ids[1:]:
            yield *location, ids[0], ids[1:]


def parse_exported_birth_dates() -> dict[int, str]:
    rows = (fields(line) for *_, line in sorted(TABLES["user_lines"]))
    return {int(row[0]): row[9] for row in rows if len(row) >= 10 and integers(row[:1])}


def parse_archived_postings():
    """Yield the file name, offset, token and postings of each valid index line."""
    for *location, line in TABLES["index_lines"]:
        if match := re.fullmatch(r"(.*)\t\[([^\t]*)\]", line):
            postings = integers(match[2].split(",") if match[2] else [])
            if postings is not None:
                yield *location, match[1], postings


def get_friends(user: int) -> set[int]:
    return FRIENDS.get(user, set())


def replay_link_events():
    """Yield each event time, its events, and snapshots of the links before and after them."""
    links = set(LINKS)
    for event_time, group in groupby(EVENTS, lambda event: event[0]):
        before, events = set(links), list(group)
        for _, _, user, friend, op in events:
            (links.add if op == "add" else links.discard)((user, friend))
        yield event_time, events, before, set(links)


@answer
def boolean_search():
    for (search_id, terms, excluded_terms), (line_no, tokens) in product(
        SEARCHES, LINES.items()
    ):
        if (
            terms
            and set(terms) <= set(tokens)
            and not set(excluded_terms) & set(tokens)
        ):
            yield search_id, line_no


@answer
def phrase_search():
    for (search_id, terms, _), (line_no, tokens) in product(SEARCHES, LINES.items()):
        starts = [
            pos for pos in range(len(tokens)) if tokens[pos : pos + len(terms)] == terms
        ]
        if terms and starts:
            yield search_id, line_no, len(starts), starts[0]


@answer
def ranked_search():
    doc_freqs = Counter(token for tokens in WORDS.values() for token in set(tokens))

    def bm25_score(term, tokens):
        doc_freq = doc_freqs[term]
        term_freq = tokens.count(term)
        length_ratio = len(tokens) * len(WORDS) / COUNTS.total()
        idf = math.log(1 + (len(WORDS) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * length_ratio))

    for search_id, terms, _ in SEARCHES:
        scores = {
            line_no: sum(bm25_score(term, tokens) for term in set(terms))
            for line_no, tokens in WORDS.items()
        }
        ranked = sorted(
            filter(scores.get, scores),
            key=lambda line_no: (-round(scores[line_no], 6), line_no),
        )
        yield from (
            (search_id, rank, line_no, scores[line_no])
            for rank, line_no in enumerate(ranked[:10], 1)
        )


def edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@answer
def search_term_corrections():
    for term in {term for _, terms, _ in SEARCHES for term in terms if term} - set(
        COUNTS
    ):
        distance, _, token = min(
            (edit_distance(term, t), -n, t) for t, n in COUNTS.items()
        )
        yield (
            (term, token, distance, COUNTS[token])
            if distance <= 2
            else (term, None, None, None)
        )


@answer
def mutual_friends_at_add_time():
    for _, events, before, _ in replay_link_events():
        friend_lists = group_by_key(before)
        for _, event_id, user, friend, op in events:
            if op == "add" and user != friend:
                mutual = set(friend_lists[user]) & set(friend_lists[friend]) - {
                    user,
                    friend,
                }
                yield event_id, len(mutual), (friend, user) in before


@answer
def friendship_periods():
    def get_reciprocal_pairs(links):
        return {(a, b) for a, b in links if a < b and (b, a) in links}

    transitions = group_by_key((pair, None) for pair in get_reciprocal_pairs(LINKS))
    for event_time, _, before, after in replay_link_events():
        for pair in get_reciprocal_pairs(before) ^ get_reciprocal_pairs(after):
            transitions[pair].append(event_time)
    for pair, times in transitions.items():
        for period_no, period in enumerate(zip(times[::2], [*times[1::2], None]), 1):
            yield *pair, period_no, *period


@answer
def friend_list_audit():
    for user, entries in group_by_key(TABLES["friend_links"]).items():
        friend_ids = set(entries) - {None}
        n_null = entries.count(None)
        entry_counts = n_null, len(friend_ids), len(entries) - n_null - len(friend_ids)
        unmatched_counts = len(friend_ids - get_friends(user) - {user}), len(
            friend_ids - set(PEOPLE)
        )
        yield user, *entry_counts, user in friend_ids, *unmatched_counts, user in PEOPLE


@answer
def friend_export_diff():
    exported = set()
    for *_, line in TABLES["friend_lines"]:
        user, friends_text, *_ = [*line.split("\t"), ""]
        if ids := integers([user, *fields(friends_text)]):
            exported |= {(ids[0], friend) for friend in ids[1:]}
    for link in exported ^ LINKS:
        yield *link, "gained" if link in exported else "lost", link[0] in dict(exported)


@answer
def export_clean_friend_lists():
    friend_lists = group_by_key(
        edge for edge in sorted(EDGES) if set(edge) <= set(PEOPLE)
    )
    for line_no, user in enumerate(sorted(friend_lists, key=str), 1):
        yield user, line_no, f"{user}\t{','.join(map(str, friend_lists[user]))}"


@answer
def profile_field_summary():
    columns = group_by_key(
        field for row in TABLES["user_lines"] for field in enumerate(fields(row[2]))
    )
    for field_index, values in columns.items():
        counts = Counter(filter(None, values))
        top_value = next(iter(sort_by_count(counts)), None)
        yield field_index, len(values), values.count(""), len(
            counts
        ), top_value, counts[top_value]


@answer
def duplicate_accounts():
    def dedup_key(user):
        return (
            *((name or "").strip(" ").lower() for name in PEOPLE[user]["names"]),
            BIRTH_DATES[user],
        )

    for key, (primary, *duplicates) in group_by_key(
        (dedup_key(user), user) for user in sorted(BIRTH_DATES)
    ).items():
        for user in duplicates if all(key) else []:
            same_city = (
                bool(PEOPLE[user]["city"])
                and PEOPLE[user]["city"] == PEOPLE[primary]["city"]
            )
            yield user, primary, same_city, len(
                get_friends(user) & get_friends(primary)
            )


@answer
def friend_suggestions():
    return brute_force.suggest_friends(FRIENDS)


@answer
def suggestion_backtest():
    targets = {(a, b) for _, _, a, b, op in EVENTS if op == "add" and a != b} - set(
        EDGES
    )
    for k in range(1, 11):
        suggested = {row[:2] for row in friend_suggestions() if row[3] <= k}
        n_hits = len(suggested & targets)
        yield k, len(suggested), n_hits, len(targets), n_hits / len(
            suggested
        ), n_hits / len(targets)


@answer
def approx_similar_friend_lists():
    return brute_force.find_similar_lists(FRIENDS)


@answer
def requested_pair_scores():
    for request_id, a, b in REQUESTS:
        mutual, union = get_friends(a) & get_friends(b), get_friends(a) | get_friends(b)
        if a != b:
            jaccard = len(mutual) / max(len(union), 1)
            adamic_adar = math.fsum(
                1 / math.log(len(get_friends(user))) for user in mutual
            )
            yield request_id, b in get_friends(a), len(mutual), jaccard, adamic_adar


@answer
def requested_pair_separation():
    for request_id, a, b in REQUESTS:
        hops = brute_force.bfs_distances(FRIENDS, a).get(b, math.inf)
        yield request_id, hops if hops <= 3 else None


@answer
def graph_summary():
    n_links = sum(a != b for a, b in LINKS)
    n_triangles = sum(len(get_friends(a) & get_friends(b)) for a, b in EDGES) // 6
    n_wedges = sum(math.comb(len(neighbors), 2) for neighbors in FRIENDS.values())
    assortativity = correlation(
        *zip(*((len(get_friends(a)), len(get_friends(b))) for a, b in EDGES))
    )
    sizes = n_links, len(FRIENDS), len(EDGES) // 2
    yield *sizes, len(
        EDGES
    ) / n_links, n_triangles, 3 * n_triangles / n_wedges, assortativity


@answer
def degree_distribution():
    degrees = {user: len(get_friends(user)) for user, _ in TABLES["friend_links"]}
    for n, users in group_by_key((n, user) for user, n in degrees.items()).items():
        friend_degrees = [
            degrees[friend] for user in users for friend in get_friends(user)
        ]
        yield n, len(users), fmean(d >= n for d in degrees.values()), (
            fmean(friend_degrees) if n else None
        )


@answer
def unfriending_by_mutual_count():
    removed = {frozenset((a, b)) for _, _, a, b, op in EVENTS if op == "remove"}
    removal_flags = group_by_key(
        (len(get_friends(a) & get_friends(b)), {a, b} in removed)
        for a, b in EDGES
        if a < b
    )
    return [
        (n, len(flags), sum(flags), fmean(flags)) for n, flags in removal_flags.items()
    ]


@answer
def friend_age_stats():
    for user, neighbors in FRIENDS.items():
        friends_with_age, summary = sorted(neighbors & set(AGES)), [None] * 5
        if ages := [AGES[friend] for friend in friends_with_age]:
            youngest = max(friends_with_age, key=BIRTH_DATES.get)
            summary = min(ages), max(ages), fmean(ages), float(median(ages)), youngest
        yield user, len(neighbors), len(ages), *summary


@answer
def oldest_friend_groups():
    ages = group_by_key((a, PLAUSIBLE_AGES[b]) for a, b in EDGES if b in PLAUSIBLE_AGES)
    province_users = (
        (profile["province"], user)
        for user, profile in PEOPLE.items()
        if len(ages[user]) >= 5
    )
    for province, users in group_by_key(
        pair for pair in province_users if pair[0]
    ).items():
        for rank, user in enumerate(
            sorted(users, key=lambda u: (-fmean(ages[u]), u))[:10], 1
        ):
            profile_fields = PEOPLE[user]["name"], PEOPLE[user]["city"]
            yield province, rank, user, *profile_fields, len(ages[user]), fmean(
                ages[user]
            )


@answer
def age_mixing_matrix():
    bands = {user: age // 10 * 10 for user, age in PLAUSIBLE_AGES.items()}
    links = [(bands[a], bands[b]) for a, b in EDGES if a in bands and b in bands]
    totals = Counter(band for band, _ in links)
    for (band, friend_band), n in Counter(links).items():
        yield band, friend_band, n, n / totals[band], n / totals[band] / (
            totals[friend_band] / len(links)
        )


@answer
def upcoming_friend_birthdays():
    for user, friend in EDGES:
        dob = BIRTH_DATES.get(friend, date.max)
        birthday = date(
            2021, *((3, 1) if (dob.month, dob.day) == (2, 29) else (dob.month, dob.day))
        )
        if dob.year < 2021 and date(2021, 2, 25) <= birthday <= date(2021, 3, 3):
            yield user, friend, birthday, 2021 - dob.year


@answer
def city_friendship_counts():
    locations = {
        user: (profile["province"], profile["city"]) for user, profile in PEOPLE.items()
    }
    cities = {
        user: "/".join(location)
        for user, location in locations.items()
        if all(location)
    }
    sizes = Counter(cities.values())
    city_pairs = [
        sorted((cities[a], cities[b]))
        for a, b in EDGES
        if a < b and a in cities and b in cities
    ]
    for (a, b), n in Counter(map(tuple, city_pairs)).items():
        yield a, b, n, n / (math.comb(sizes[a], 2) if a == b else sizes[a] * sizes[b])


@answer
def friends_top_city():
    cities = {
        user: profile["city"] for user, profile in PEOPLE.items() if profile["city"]
    }
    for user, neighbors in FRIENDS.items():
        counts = Counter(cities[friend] for friend in neighbors if friend in cities)
        for city, n in counts.items():
            if n == max(counts.values()):
                is_own_city = city == cities[user] if user in cities else None
                yield user, city, n, counts.total(), is_own_city


@answer
def token_frequencies():
    counts = Counter(token for tokens in LINES.values() for token in tokens)
    for token, n in counts.items():
        n_lines = sum(token in tokens for tokens in LINES.values())
        yield token, n, n_lines, 1 + sum(other > n for other in counts.values())


@answer
def token_completions():
    for prefix in {token[:length] for token in COUNTS for length in (1, 2, 3, 4)}:
        top_tokens = [
            token for token in sort_by_count(COUNTS) if token.startswith(prefix)
        ][:5]
        yield from (
            (prefix, rank, token, COUNTS[token])
            for rank, token in enumerate(top_tokens, 1)
        )


@answer
def token_cooccurrence():
    lines = [sorted(set(tokens)) for tokens in WORDS.values() if tokens]
    doc_freqs = Counter(token for tokens in lines for token in tokens)
    for (a, b), n in Counter(
        pair for tokens in lines for pair in combinations(tokens, 2)
    ).items():
        if n >= 5:
            yield a, b, n, doc_freqs[a], doc_freqs[b], n * len(lines) / (
                doc_freqs[a] * doc_freqs[b]
            )


@answer
def token_spelling_variants():
    for normalized, tokens in group_by_key(
        (t.strip(" ").lower(), t) for t in sort_by_count(COUNTS)
    ).items():
        for token in tokens if normalized and len(tokens) > 1 else []:
            yield token, tokens[0], COUNTS[token], sum(map(COUNTS.get, tokens))


@answer
def drop_friendless():
    return parse_exported_lists()


@answer
def distinct_lists():
    return [
        (*key, list(dict.fromkeys(friend_ids)))
        for *key, friend_ids in parse_exported_lists()
    ]


@answer
def collect_friend_birthdates():
    birth_dates = parse_exported_birth_dates()
    return [
        (*key, list(map(birth_dates.get, friend_ids)))
        for *key, friend_ids in parse_exported_lists()
    ]


@answer
def friend_birthdate_lists():
    for *key, birth_dates in collect_friend_birthdates():
        yield *key, format_list(birth_dates), len(birth_dates), birth_dates.count(None)


@answer
def pair_neighborhoods():
    for a, b in {tuple(sorted(link)) for link in LINKS}:
        friends_a = get_listed_friends(a)
        friends_b = get_listed_friends(b)
        yield a, b, b in get_friends(a), len(friends_a), len(friends_b), len(
            friends_a & friends_b
        )


@answer
def select_pairs():
    requested_pairs = {tuple(sorted(request[1:])) for request in REQUESTS}
    entries = (link for link in TABLES["friend_links"] if link in LINKS)
    for (a, b), sources in group_by_key(
        (tuple(sorted(link)), link[0]) for link in entries
    ).items():
        sides = {frozenset([a]): "a", frozenset([b]): "b"}.get(
            frozenset(sources), "both"
        )
        if (a, b) in requested_pairs:
            yield a, b, len(sources), "self" if a == b else sides


@answer
def requested_mutual_friends():
    for a, b, _, sides in select_pairs():
        yield a, b, format_list(
            sorted(get_listed_friends(a) & get_listed_friends(b))
            if sides == "both"
            else []
        )


@answer
def top_mutual_friend_pairs():
    counts = {(a, b): len(get_friends(a) & get_friends(b)) for a, b in EDGES if a < b}
    for pair, n in counts.items():
        rank = 1 + sum(other > n for other in counts.values())
        if n and rank <= 100:
            yield *pair, n, rank, *(PEOPLE.get(user, {}).get("name") for user in pair)


@answer
def closest_friends():
    def score_overlap(a, b):
        n_mutual = len(get_friends(a) & get_friends(b))
        union = (get_friends(a) | get_friends(b)) - {a, b}
        return b, n_mutual, n_mutual / max(len(union), 1)

    for user, neighbors in FRIENDS.items():
        ranked = sorted(
            (score_overlap(user, friend) for friend in sorted(neighbors)),
            key=lambda row: -row[2],
        )
        yield from ((user, *row, rank) for rank, row in enumerate(ranked[:3], 1))


@answer
def user_clustering():
    for user, neighbors in FRIENDS.items():
        closed_flags = [b in get_friends(a) for a, b in combinations(neighbors, 2)]
        yield user, len(neighbors), sum(closed_flags), fmean(closed_flags or [0])


@answer
def widest_reach_users():
    return brute_force.greedy_max_coverage(FRIENDS, 100)


@answer
def merge_duplicate_accounts():
    primary_ids = {
        user: primary
        for user, primary, _, n_mutual in duplicate_accounts()
        if n_mutual >= 2
    }
    assert primary_ids
    remapped = {
        link: tuple(primary_ids.get(user, user) for user in link) for link in LINKS
    }
    merged = Counter(
        new for old, new in remapped.items() if len(set(old)) == len(set(new))
    )
    return [(*link, n, link in LINKS) for link, n in merged.items()]


@answer
def sort_postings():
    return [(*key, sorted(postings)) for *key, postings in parse_archived_postings()]


@answer
def records_from_index():
    records = group_by_key(
        (line_no, token)
        for *_, token, postings in parse_archived_postings()
        for line_no in postings
    )
    return [
        (line_no, sorted(tokens), len(tokens)) for line_no, tokens in records.items()
    ]


@answer
def rising_tokens():
    archived_counts = Counter(
        token for *_, token, postings in parse_archived_postings() for _ in postings
    )
    growth = {
        token: (n + 1) / (archived_counts[token] + 1)
        for token, n in COUNTS.items()
        if n >= 5
    }
    for rank, token in enumerate(sort_by_count(growth)[:100], 1):
        yield rank, token, COUNTS[token], archived_counts[token], growth[token]


@answer
def document_word_index():
    documents = (
        (doc_id, re.findall("[^ \t\r\n,]+", text or ""))
        for doc_id, text in TABLES["documents"]
    )
    for word, ids in group_by_key(
        (word, doc_id) for doc_id, words in documents for word in words
    ).items():
        yield word, len(ids), len(set(ids)), format_list(sorted(set(ids)))
