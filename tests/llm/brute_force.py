"""Pure Python reference implementations of the corpus operators, for inputs small enough for all-pairs comparison."""

import math
import re
import string
from collections import Counter
from itertools import combinations, groupby

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(items, width=5):
    return set(windows(items, width)) or ({tuple(items)} if items else set())


def get_covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def merge_into_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 8))
    repeated = get_covered_positions(
        [start for start, window in enumerate(windows(words, 8)) if counts[window] > 1],
        8,
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_duplicate_passages(rows, width):
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in windows(split_words(text), width) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = windows(words, width) if doc_id is not None else []
        removed = get_covered_positions(
            [
                start
                for start, ngram in enumerate(ngrams)
                if min_doc_ids[ngram] < doc_id
            ],
            width,
        )
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), tuple(
            merge_into_spans(removed)
        ), deduplicated_text


def without_repeats(rows, width):
    def get_byte_ngrams(doc_id, data):
        return [
            data[start : start + width]
            for start in range(len(data) - width + 1)
            if doc_id is not None
        ]

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(ngram for row in encoded for ngram in get_byte_ngrams(*row))
    for doc_id, data in encoded:
        removed = get_covered_positions(
            [
                start
                for start, ngram in enumerate(get_byte_ngrams(doc_id, data))
                if counts[ngram] > 1
            ],
            width,
        )
        yield doc_id, tuple(merge_into_spans(removed)), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def find_near_duplicate_groups(rows, threshold_pct=75, width=5):
    shingle_sets = {
        doc_id: shingles(split_words(lower(text)), width) for doc_id, text in rows
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def find_contained_items(rows, items, threshold, width=5):
    item_ngrams = [
        (item_id, shingles(split_normalized_words(text), width))
        for item_id, text in items
    ]
    lengths = {len(ngram) for _, ngrams in item_ngrams for ngram in ngrams}
    for doc_id, text in rows:
        words = split_normalized_words(text)
        doc_ngrams = {ngram for length in lengths for ngram in windows(words, length)}
        yield from (
            (doc_id, item_id)
            for item_id, ngrams in item_ngrams
            if ngrams and len(ngrams & doc_ngrams) / len(ngrams) >= threshold
        )


def ngram_counts(texts, order):
    return Counter(
        ngram
        for text in texts
        for n in range(1, order + 1)
        for ngram in windows(split_words(lower(text)), n)
    )


def backoff_score(text, counts, order, backoff=0.4):
    words = split_words(lower(text))
    total = sum(n for ngram, n in counts.items() if len(ngram) == 1)

    def score(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 1) / (total + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score(ngram[1:])
        )

    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )
