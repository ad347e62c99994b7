"""Brute-force reference implementations of the operators, on ``{doc_id: text}`` dictionaries."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

END = None


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicates(texts, width, threshold=Fraction(4, 5)):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if 0 < threshold * max(len(set_a), len(set_b)) <= min(len(set_a), len(set_b))
        and (overlap := len(set_a & set_b))
        >= threshold * (len(set_a) + len(set_b) - overlap)
    ]
    return sorted(
        (doc, len(shingle_sets[doc]), root, doc == root)
        for doc, root in components(shingle_sets, edges).items()
    )


def remove_repeated_substrings(texts, min_length):
    seen_windows, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                mask[start : start + min_length] = b"x" * min_length
        seen_windows.update(windows)
        removed_spans = [match.span() for match in re.finditer(b"x+", mask)]
        rows.append(
            (
                doc_id,
                len(data),
                removed_spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return rows


def unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in [*words(text), END])
    total = counts.total() + len(counts) + 1
    rows = []
    for doc_id, text in texts:
        freqs = [counts[token] for token in [*words(text), END]]
        rows.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((count + 1) / total) for count in freqs),
            )
        )
    return rows


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for diagonal, upper, text_char in zip(prev_row, prev_row[1:], text):
            row.append(
                min(diagonal + (text_char != pattern_char), upper + 1, row[-1] + 1)
            )
    return min(row)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    """Return PII spans found by unoptimized regexes as ``(kind, start, end)``, ordered by start and then by kind."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(
            float(octet) <= 255 for octet in value.split(".")
        ),
        "card": lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
