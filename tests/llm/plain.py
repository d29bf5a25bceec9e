"""Naive pure-Python reference implementations that compute the operators' expected results."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def _repeated_positions(ngrams: list[tuple], counts: Counter) -> set[int]:
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(len(ngram))
    }


def quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeated = len(
        _repeated_positions(word_ngrams(words, 3), Counter(word_ngrams(words, 3)))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def remove_repeated_ngrams(texts: list[str | None], n: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by an n-gram that occurs more than once in the corpus."""
    tokenized_texts = list(map(words_of, texts))
    counts = Counter(
        ngram for words in tokenized_texts for ngram in word_ngrams(words, n)
    )
    repeated_by_text = [
        _repeated_positions(word_ngrams(words, n), counts) for words in tokenized_texts
    ]
    return [
        [word for index, word in enumerate(words) if index not in repeated]
        for words, repeated in zip(tokenized_texts, repeated_by_text)
    ]


def shingle_set(text: str | None, n: int = 5) -> set[tuple]:
    words = words_of((text or "").translate(_TO_LOWER))
    return set(word_ngrams(words, min(n, len(words)))) if words else set()


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= labels[src] != labels[dst]
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def near_duplicate_clusters(
    rows: list[tuple], n: int = 5, min_jaccard_percent: int = 80
) -> list[tuple]:
    """Return the document ID, shingle count and connected component ID for each row."""
    shingle_sets = [shingle_set(text, n) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    intersection_sizes = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    )
    edges = [
        (rows[a][0], rows[b][0])
        for (a, b), n_shared in intersection_sizes.items()
        if 100 * n_shared
        >= min_jaccard_percent
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]
    labels = components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def _digits(match: re.Match) -> list[int]:
    return list(map(int, re.findall("[0-9]", match[0])))


def _passes_luhn(digits: list[int]) -> bool:
    weighted_digits = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}

SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text: str | None, detectors: dict) -> list[tuple]:
    detected_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(detected_spans, key=lambda span: span[1])


def span_report(text: str | None, detectors: dict) -> tuple:
    detected_spans = spans(text, detectors)
    counts = Counter(kind for kind, _, _ in detected_spans)
    return *(counts[kind] for kind in detectors), sha256(
        ",".join("%s:%d:%d" % span for span in detected_spans)
    )
