import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_overlap, col, concat, explode, lit, md5

from shelfweld.functions.signatures import (
    fingerprint,
    may_exceed_threshold,
    prefix_tokens,
)
from shelfweld.operators import author_rules, similarity_join, skew
from shelfweld.operators.author_rules import ContainmentRule, SimilarityRule, verified
from shelfweld.operators.similarity_join import TrigramJoin
from shelfweld.plans import linking, linking_sql
from tests import brute_force
from tests.odd_tables import AUTHOR_LISTS, AUTHORS, TITLES
from tests.support import collect_multiset, create_df, run_sql, write_tables

COMMON_PREFIX = "proceedingsoftheinternationalsymposiumonquantumhydrologyvolumex"


def generate_variants(rng, originals, max_edits_fn):
    """Return three variants of each text with random character substitutions, deletions and insertions."""
    variants = []
    for text in originals * 3:
        for _ in range(rng.randint(0, max_edits_fn(len(text)))):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *ascii_lowercase])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.append(text)
    return variants


def run_similarity_join(spark, join, left, right):
    left = create_df(spark, list(enumerate(left)), "a_id bigint, a string")
    right = create_df(spark, list(enumerate(right)), "b_id bigint, b string")
    return collect_multiset(
        join.rows(left, right, "a", "b").select("a_id", "b_id", "sim")
    )


def find_similar_pairs(left, right, threshold):
    scored = (
        (i, j, brute_force.jaccard_similarity(a, b))
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
    )
    return Counter(pair for pair in scored if pair[2] > threshold)


@pytest.mark.parametrize("threshold", [0.3, 2 / 3, 0.8, 0.85, 0.9, 0.97])
def test_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    originals = [
        "".join(rng.choices(ascii_lowercase + " é𝐀", k=size))
        for size in [*range(1, 120), 400, 3000]
    ]
    left, right = (
        [
            *generate_variants(
                rng, originals, lambda n: 1 + int(n * (1 - threshold) / 8)
            ),
            *TITLES,
        ]
        for _ in "ab"
    )
    expected = find_similar_pairs(left, right, threshold)
    assert run_similarity_join(spark, TrigramJoin(threshold), left, right) == expected
    assert any(sim < threshold + 0.01 for _, _, sim in expected)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.8, 0.85, 0.9, 0.95])
def test_pairs_just_above_threshold_always_share_a_signature(spark, threshold):
    """Build exact overlaps: a one-character word adds two trigrams, and doubling the character adds one more."""
    rng = random.Random(17)
    characters = [chr(code) for code in range(0x4E00, 0x5E00)]

    def build_text(words, n_trigrams):
        return " ".join(words[: n_trigrams // 2]) + (
            words[n_trigrams // 2 - 1] if n_trigrams % 2 else ""
        )

    pairs = []
    for n_shared in [*range(2, 200)] * 10:
        max_extra = max(
            n_extra
            for n_extra in range(n_shared + 1)
            if n_shared / (n_shared + n_extra) > threshold
        )
        words, left_extra = rng.sample(characters, 300), rng.choice(
            [0, max_extra, rng.randint(0, max_extra)]
        )
        suffixes = [
            build_text(words[offset:], size) if size > 1 else ""
            for offset, size in ((100, left_extra), (200, max_extra - left_extra))
        ]
        pairs.append(
            tuple(f"{build_text(words, n_shared)} {suffix}" for suffix in suffixes)
        )
    assert (
        threshold
        < min(brute_force.jaccard_similarity(*pair) for pair in pairs)
        < threshold + 0.002
    )

    fingerprints = {
        "a": fingerprint("a", "left", threshold),
        "b": fingerprint("b", "right", threshold),
    }
    is_candidate = arrays_overlap(
        "a.signatures", "b.signatures"
    ) & may_exceed_threshold(threshold, "a", "b")
    assert collect_multiset(
        create_df(spark, pairs, "a string, b string")
        .withColumns(fingerprints)
        .select(is_candidate)
    ) == {(True,): len(pairs)}


def generate_volume_titles(seed, count):
    rng = random.Random(seed)
    return [f"{COMMON_PREFIX}{rng.randrange(10**8):08d}" for _ in range(count)]


@pytest.fixture
def meetings(monkeypatch):
    """Count the input rows (``entries``) and output candidate pairs (``pairs``) of the bucket joins."""
    counts = Counter()
    original_join = similarity_join._meet

    def join_and_count(left, right, heavy):
        candidates = original_join(left, right, heavy)
        counts.update(entries=left.count() + right.count(), pairs=candidates.count())
        return candidates

    monkeypatch.setattr(similarity_join, "is_broadcast", lambda *args: False)
    monkeypatch.setattr(similarity_join, "_meet", join_and_count)
    return counts


def test_skewed_bucket_is_split_without_losing_pairs(spark, monkeypatch, meetings):
    monkeypatch.setattr(skew, "TILE_SIDE", 8)
    monkeypatch.setattr(similarity_join, "_TEXTS_PER_SLICE", 100)
    rng = random.Random(5)
    prefix = "the collected poems of the northern coast "
    numbers = [rng.randrange(10**7, 10**8) for _ in range(900)]
    left, right = (
        [f"{prefix}{number + rng.randrange(2)}" for number in numbers] for _ in "ab"
    )
    assert run_similarity_join(spark, TrigramJoin(), left, right) == find_similar_pairs(
        left, right, 0.9
    )
    assert meetings["pairs"] < 900**2 / 20


def test_common_prefix_yields_few_candidates_and_approximate_join_uses_fewer_entries(
    spark, meetings
):
    left = generate_volume_titles(1, 16_000)
    right = generate_volume_titles(2, 16_000)
    exact = run_similarity_join(spark, TrigramJoin(), left, right)
    exact_metrics = meetings.copy()
    assert exact_metrics["pairs"] < 16_000**2 / 50
    assert Counter(pair for pair in exact if pair[0] < 100) == find_similar_pairs(
        left[:100], right, 0.9
    )
    approximate = run_similarity_join(spark, TrigramJoin(approximate=True), left, right)
    assert not approximate - exact and len(approximate) >= 0.95 * len(exact)
    assert (meetings - exact_metrics)["entries"] < exact_metrics["entries"]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_similar_texts_always_share_a_prefix_token(threshold):
    rng = random.Random(20)
    originals = [
        "".join(rng.choices("abcdefgh", k=size))
        for size in [*range(1, 60), *range(230, 290, 4)]
    ]
    left, right = (
        [
            *filter(
                None,
                generate_variants(
                    rng, originals, lambda n: 1 + int(n * (1 - threshold) / 6)
                ),
            )
        ]
        for _ in "ab"
    )
    padded = {
        "left": pa.array([f"  {text} " for text in left]),
        "right": pa.array([f"  {text} " for text in right]),
    }
    tokens = {
        side: prefix_tokens(texts, side, padded["left"][::9], threshold)
        for side, texts in padded.items()
    }

    def get_tokens(side, row_index):
        row_indices, values = tokens[side]
        return set(values[row_indices == row_index])

    assert all(
        get_tokens("left", a) & get_tokens("right", b)
        for a, b, _ in find_similar_pairs(left, right, threshold)
    )


def test_signature_collisions_are_rare_for_unrelated_texts(spark):
    texts = spark.range(20_000).select(
        concat(lit("the book of "), md5(col("id").cast("string"))).alias("text")
    )
    signatures = texts.select(
        explode(fingerprint("text", "left")["signatures"]).alias("signature")
    )
    n_collisions = (
        signatures.groupBy("signature")
        .count()
        .selectExpr("sum(count * (count - 1) / 2)")
        .first()[0]
    )
    assert n_collisions < 1000


def test_approximate_join_has_high_recall_on_long_texts(spark):
    rng = random.Random(6)
    originals = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(80, 600)))
        for _ in range(150)
    ]
    left, right = (
        generate_variants(rng, originals, lambda size: 1 + size // 80) for _ in "ab"
    )
    actual = run_similarity_join(spark, TrigramJoin(approximate=True), left, right)
    expected = find_similar_pairs(left, right, 0.9)
    assert not actual - expected
    assert all(sim < 1 for _, _, sim in expected - actual)
    assert len(expected - actual) <= 0.05 * sum(sim < 1 for _, _, sim in expected)


def test_approximate_job_on_sample_tables(spark, sample_data, meetings):
    data_dir = str(sample_data / "sf0.01")
    expected = Counter(
        tuple(row.values())
        for row in run_sql(linking_sql.SIMILAR_TITLE_PAIRS, data_dir).to_pylist()
    )
    actual = collect_multiset(linking.similarity_join_approx(spark, data_dir))
    assert not actual - expected and len(expected - actual) <= 2
    approximate_entries = meetings.pop("entries")
    linking.similarity_join(spark, data_dir)
    assert approximate_entries < 0.8 * meetings["entries"]


@pytest.mark.parametrize("threshold", [0, 1, 1.5])
def test_fingerprint_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        fingerprint("text", "left", threshold)


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentRule(),
        ContainmentRule(wildcards=False),
        SimilarityRule(0.8),
        verified(0.9),
    ],
    ids=["like", "literal", "similar", "verified"],
)
def test_accepted_authors_always_share_a_token(spark, rule):
    pairs = create_df(
        spark,
        list(product(AUTHOR_LISTS, AUTHORS)),
        "l1_author string, l2_author string",
    )
    accepted = rule.accepted(rule.prepare(rule.prepare(pairs, "l1"), "l2"))
    assert set(
        collect_multiset(
            accepted.select(arrays_overlap(rule.tokens("l1"), rule.tokens("l2")))
        )
    ) == {(True,)}


def test_short_author_names_with_same_title_yield_no_extra_candidates(
    spark, tmp_path, monkeypatch
):
    names = [
        chr(0x4E00 + number // 50) + chr(0x5E00 + number % 50) for number in range(2000)
    ]
    data_dir = write_tables(
        tmp_path,
        l1_books=[
            {"id": i, "title": "詩集", "authors": f"['{name}']"}
            for i, name in enumerate(names)
        ],
        l2_books=[
            {"id": i, "book_title": "詩集", "book_author": name}
            for i, name in enumerate(names)
        ],
    )
    joins = []
    monkeypatch.setattr(
        author_rules,
        "pair_join",
        lambda *args: joins.append(skew.pair_join(*args)) or joins[-1],
    )
    assert collect_multiset(
        linking.best_match_exact(spark, data_dir).select("l1_id", "l2_id")
    ) == {(i, i): 1 for i in range(2000)}
    assert [candidates.count() for candidates in joins] == [2000]


@pytest.mark.parametrize("threshold", [0.2, 0.4])
def test_tiled_join_matches_brute_force_at_low_thresholds(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity_join, "TEXTS_PER_TILE", 25)
    rng = random.Random(23)
    # Synthetic test data: random strings with typos.
    originals = ["".join(rng.choices("abcdef ", k=length)) for length in range(1, 40)]
    left, right = (
        [None, "", "?!", *generate_variants(rng, originals, lambda length: length // 2)]
        for _ in range(2)
    )
    input_dfs = (
        create_df(spark, [(text,) for text in texts], f"{name} string")
        for texts, name in ((left, "a"), (right, "b"))
    )
    expected = {
        (left[i], right[j], score)
        for i, j, score in find_similar_pairs(left, right, threshold)
    }
    assert collect_multiset(
        similarity_join.find_similar_texts_tiled(*input_dfs, "a", "b", threshold)
    ) == Counter(expected)
