"""Brute-force reference implementations of the matching rules, for small inputs."""

import re
from functools import cache


@cache
def trigrams(text):
    padded = [f"  {word} " for word in re.findall(r"[^\W_]+", text.lower())]
    return frozenset(
        word[start : start + 3] for word in padded for start in range(len(word) - 2)
    )


def jaccard_similarity(left, right):
    left_trigrams = trigrams(left or "")
    right_trigrams = trigrams(right or "")
    overlap = len(left_trigrams & right_trigrams)
    return overlap / max(len(left_trigrams) + len(right_trigrams) - overlap, 1)


def contains_like(text, like_pattern):
    if text is None or like_pattern is None:
        return None
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\.|.", f"%{like_pattern.lower()}%", re.S)
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(regex, text.lower(), re.S))


def linked_in_batches(books, editions, batch_size, claimed_ids=()):
    """Link editions to books in sequential batches and return ``(l2_id, batch_no, l1_id, sim)`` tuples."""
    sorted_editions = sorted(
        editions,
        key=lambda row: (row["book_title"] is None, row["book_title"] or "", row["id"]),
    )
    claimed_ids, result = set(claimed_ids), []
    for batch_no, start in enumerate(range(0, len(sorted_editions), batch_size), 1):
        for edition in sorted_editions[start : start + batch_size]:
            candidates = [
                (score, book["id"])
                for book in books
                if book["id"] not in claimed_ids
                and (score := jaccard_similarity(book["title"], edition["book_title"]))
                > 0.9
                and contains_like(book["authors"], edition["book_author"])
            ]
            score, best_id = max(
                candidates,
                key=lambda candidate: (candidate[0], -candidate[1]),
                default=(None, None),
            )
            result.append((edition["id"], batch_no, best_id, score))
        claimed_ids.update(row[2] for row in result)
    return result
