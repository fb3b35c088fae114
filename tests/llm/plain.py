"""Brute-force reference implementations of the corpus operators, in pure Python."""

import hashlib
import html
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(tokens, length):
    return list(zip(*(tokens[offset:] for offset in range(length))))


def overlaps(docs, benchmark_items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        for window in make_ngrams(tokenize(text), min(10, len(tokenize(text)))):
            item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(make_ngrams(tokenize(text), length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids_by_window[window] - {None}
                    )
        yield doc_id, len(tokenize(text)), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(hit_positions)


def _extract_digits(value):
    return [int(character) for character in value if character in string.digits]


def _passes_luhn_check(digits):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19
        and _passes_luhn_check(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def personal_data(docs):
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rank, pii_type, match.end())
            for rank, (pii_type, (pattern, is_valid)) in enumerate(PII_RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        type_counts = Counter(pii_type for _, _, pii_type, _ in spans)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
        )
        yield doc_id, *(type_counts[pii_type] for pii_type in PII_RULES), sha256(
            serialized_spans
        )


def find_repeated_ngram_positions(tokens, length):
    ngrams = make_ngrams(tokens, length)
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def quality_measures(docs):
    for doc_id, text in docs:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        n_repeated = len(find_repeated_ngram_positions(tokens, 3))
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
        yield doc_id, len(tokens), sum(map(len, tokens)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def shingles(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return frozenset(make_ngrams(tokens, min(5, len(tokens))))


def near_duplicates(docs, percent=85):
    shingle_sets = [shingles(text) for _, text in docs]
    rows_by_shingle = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            rows_by_shingle[shingle].append(row)
    clusters = [{row} for row in range(len(docs))]
    for a, b in {
        pair
        for rows in set(map(tuple, rows_by_shingle.values()))
        for pair in combinations(rows, 2)
    }:
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if clusters[a] is clusters[b] or 100 * min_size < percent * max_size:
            continue
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if 100 * n_shared >= percent * (min_size + max_size - n_shared):
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    for (doc_id, _), shingle_set, cluster in zip(docs, shingle_sets, clusters):
        component = min(
            (docs[row][0] for row in cluster if docs[row][0] is not None), default=None
        )
        yield doc_id, len(shingle_set), component, doc_id == component


def license_names(docs):
    for doc_id, text in docs:
        tokens = tokenize(text)
        matches = [
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start, ngram in enumerate(make_ngrams(tokens, len(name)))
            if ngram == name
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(tokens), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def remove_boilerplate(docs, min_sites=10, keep_first=True):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, site in docs:
        for line in (text or "").split("\n"):
            if content := line.strip(" \t\v\f\r"):
                sites_by_line[content].add(site)
                doc_ids_by_line[content].add(doc_id)
    first_doc_ids = {
        line: min(doc_ids_by_line[line] - {None}, default=None)
        for line in sites_by_line
        if len(sites_by_line[line]) >= min_sites
    }
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        contents = [line.strip(" \t\v\f\r") for line in lines]
        retained_lines = [
            line
            for line, c in zip(lines, contents)
            if c not in first_doc_ids or (keep_first and first_doc_ids[c] == doc_id)
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)


def extract_article_text(page):
    """Return the text of the page's single ``<article>`` element."""
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))).split()
    )
