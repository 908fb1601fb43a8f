"""Join tokens for similarity and containment joins. Matching texts are guaranteed to share a token.

The tokens turn a condition that would need a cross join into an equi-join, with no false negatives.

*Partition signatures* (Arasu, Ganti and Kaushik, VLDB 2006; Deng, Li, Wen and Feng, VLDB 2015). If the
Jaccard index of two sets exceeds ``t`` and the left set has ``n`` elements, they differ in fewer than
``n * (1 - t) / t`` elements. When the elements are hashed into that many parts, at least one part is
identical in both sets. At ``t = 0.9`` a part holds about nine trigrams, so unrelated texts rarely collide.

*Covering LSH* (Pagh, SODA 2016). At lower thresholds these parts would be too small to be selective, so
``k`` times fewer are used, and at least one has fewer than ``k`` differences. Its elements are hashed to
the ``2**k - 1`` non-zero bit vectors. Each vector defines a signature over the elements whose vectors
share an odd number of set bits with it. Fewer than ``k`` homogeneous linear equations always have a
non-zero solution, so one signature excludes all the differences.

*Bitmap sketches* (Sandes, Teodoro and Melo, 2017). Each element flips one of 64 bits. The Hamming distance
between two sketches is a lower bound on the number of differences, which prunes a pair in nanoseconds.

*Prefix filtering* (Xiao, Wang, Lin and Yu, WWW 2008; Wang, Li and Feng, SIGMOD 2012). Elements are sorted
rarest first. If a set has at most ``d`` elements missing from the other set, their two rarest shared elements
are among its first ``d + 2``. Unlike partitioning, this stays selective for texts dominated by a common stem.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    bit_count,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfweld.functions.similarity import pad_words
from shelfweld.functions.text import Text, as_column, bind_once
from shelfweld.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lengths of the anchor substrings used as keys in containment joins, longest first.
ANCHOR_LENGTHS = (20, 8, 3, 2, 1)

# Allowed part counts: 1 to 8, 10, 12, 14, 16, 20, 24 and so on. The gaps grow so that long texts need only a few.
_PART_COUNTS = np.unique(np.arange(1, 8) << np.arange(40)[:, None])
_TARGET_TRIGRAMS_PER_SIGNATURE = 6.5
_MAX_COVERING_DEPTH = 5
# For a pair at the threshold, each MinHash signature matches with a probability slightly above 50%.
_SAMPLES, _SURVIVAL, _LARGEST_SAMPLE = 4, 0.53, 12
# Above this many possible differences, a prefix would yield too many trigram pairs, so single trigrams are used.
_MAX_DIFFERENCES_FOR_PAIRS = 20
# Left and right texts per block when counting shared trigrams, sized so that the bitmaps fit in the CPU cache.
_LEFT_BLOCK, _RIGHT_BLOCK = 384, 4096


def fingerprint(
    text: Text, side: str | None = None, threshold: float = 0.9, sampled: bool = False
) -> Column:
    """Return a struct with the ``size``, ``sketch`` and ``signatures`` of a text's trigram set.

    On the ``left`` side, signatures use the part count for the text's own size. On the ``right``, they use
    every part count that a similar left text could have. Without a side, no signatures are generated.
    If ``sampled``, each text instead gets four MinHash signatures, which can miss similar pairs. Null is
    treated as an empty string.

    This is the only column expression that runs outside the JVM. Spark lambdas are interpreted per element,
    which makes the same arithmetic several times slower than vectorizing it over Arrow batches.
    """
    ratio = _threshold_to_ratio(threshold)
    depth = _covering_depth(threshold)

    @arrow_udf("struct<size: int, sketch: bigint, signatures: array<bigint>>")
    def fingerprint_trigrams(padded: pa.Array) -> pa.Array:
        rows, hashes = _trigram_hashes(padded)
        sizes = np.bincount(rows, minlength=len(padded))
        sketches = np.zeros(len(padded), np.uint64)
        np.bitwise_xor.at(sketches, rows, np.uint64(1) << (hashes >> 58))
        if sampled:
            chunks = _minhash_signatures(rows, hashes, sizes, threshold)
        else:
            part_counts = (
                _part_counts(sizes, side, ratio, depth)
                if side
                else [np.zeros_like(sizes)]
            )
            chunks = [
                _part_signatures(rows, hashes, parts, depth) for parts in part_counts
            ]
        signatures = _to_list_array(
            *map(np.concatenate, zip(*chunks, strict=True)), n_rows=len(padded)
        )
        fields = {
            "size": sizes.astype(np.int32),
            "sketch": sketches.view(np.int64),
            "signatures": signatures,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return fingerprint_trigrams(pad_words(text))


def may_exceed_threshold(
    threshold: float, left: Column | str, right: Column | str
) -> Column:
    """Prefilter a pair by fingerprint ``size`` and ``sketch``. False only if it cannot exceed the threshold."""
    numerator, denominator = _threshold_to_ratio(threshold)
    left, right = as_column(left), as_column(right)
    left_size = left["size"].cast("long")
    right_size = right["size"].cast("long")
    differences = greatest(
        F.abs(left_size - right_size),
        bit_count(left["sketch"].bitwiseXOR(right["sketch"])),
    )
    return differences * (denominator + numerator) < (left_size + right_size) * (
        denominator - numerator
    )


def prefix_tokens(
    padded: pa.Array, side: str, sample: pa.Array, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indexes and values of the prefix-filter tokens for ``pad_words`` texts.

    Similar left and right texts share a token. Trigrams are ranked by ascending document frequency in ``sample``,
    which must be the same for both sides. The smaller set of a pair can have only half as many differences as the
    larger one, so each text gets a short prefix for matching larger sets and a long one for matching smaller sets.
    """
    numerator, denominator = _threshold_to_ratio(threshold)
    rows, hashes = _trigram_hashes(padded)
    sample_hashes = np.sort(_trigram_hashes(sample)[1])
    frequencies = np.searchsorted(sample_hashes, hashes, "right") - np.searchsorted(
        sample_hashes, hashes
    )
    hashes = hashes[np.lexsort((hashes, frequencies, rows))]
    sizes = np.bincount(rows, minlength=len(padded))
    offsets = np.cumsum(sizes) - sizes

    # The size of the left text determines whether two texts join on trigram pairs or on single trigrams.
    bounds = -(-denominator // numerator), _MAX_DIFFERENCES_FOR_PAIRS * denominator // (
        denominator - numerator
    )
    lower, upper = _left_size_bounds(sizes, side, (numerator, denominator))
    use_pairs = (upper >= bounds[0]) & (lower <= bounds[1])
    use_singles = (lower < bounds[0]) | (upper > bounds[1])
    as_smaller = 2 * numerator * sizes // (numerator + denominator)
    as_larger = numerator * sizes // denominator
    tokens = []
    for case, overlap_cutoff in enumerate(
        (as_smaller, as_larger) if side == "left" else (as_larger, as_smaller)
    ):
        prefix_lengths = sizes - overlap_cutoff
        token_rows, positions = expand_counts(prefix_lengths * use_singles)
        tokens.append(
            (token_rows, hashes[offsets[token_rows] + positions].view(np.int64) ^ case)
        )
        token_rows, second_pos = expand_counts(
            np.minimum(prefix_lengths + 1, sizes) * use_pairs
        )
        indexes, first_pos = expand_counts(second_pos)
        starts = offsets[token_rows[indexes]]
        pair_hashes = hashes[starts + first_pos] + hashes[starts + second_pos[indexes]]
        tokens.append((token_rows[indexes], pair_hashes.view(np.int64) ^ case))
    token_rows, values = map(np.concatenate, zip(*tokens, strict=True))
    return token_rows, values


def iter_similar_pairs(
    left: pa.Array, right: pa.Array, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left rows, right rows, Jaccard scores) for similar pairs of ``pad_words`` texts.

    A bitmap index maps each trigram to the right texts that contain it. Summing the bitmaps of a left text's
    trigrams gives its intersection size with each right text.
    """
    (left_rows, left_hashes), (right_rows, right_hashes) = _trigram_hashes(
        left
    ), _trigram_hashes(right)
    encoded = pa.array(np.concatenate([left_hashes, right_hashes])).dictionary_encode()
    left_trigrams, right_trigrams = np.split(
        encoded.indices.to_numpy() + 1, [len(left_rows)]
    )
    left_blocks = list(_blocks_by_size(left_rows, left_trigrams, _LEFT_BLOCK))
    for right_ids, right_sizes, right_block in _blocks_by_size(
        right_rows, right_trigrams, _RIGHT_BLOCK
    ):
        bitmap_ids, bitmaps = _build_trigram_bitmaps(
            right_block, len(encoded.dictionary)
        )
        for left_ids, left_sizes, left_block in left_blocks:
            bit_slices = _bit_sliced_sum(
                bitmaps.take(ids, axis=0) for ids in bitmap_ids.take(left_block)
            )
            # The tolerance prevents floating-point error from pruning a pair before it is scored.
            overlap_cutoff = int(
                (left_sizes[0] + right_sizes[0]) * threshold / (1 + threshold) - 1e-6
            )
            positions, overlaps = _counts_above(bit_slices, overlap_cutoff)
            left_pos, right_pos = np.divmod(positions, 8 * bitmaps.shape[1])
            scores = overlaps / (
                left_sizes[left_pos] + right_sizes[right_pos] - overlaps
            )
            is_match = scores > threshold
            yield left_ids[left_pos[is_match]], right_ids[right_pos[is_match]], scores[
                is_match
            ]


def container_tokens(text: Text) -> Column:
    """Hash every substring that could be the anchor of a contained text."""
    ngrams = [
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."))
        for length in ANCHOR_LENGTHS
    ]
    return transform(
        array_distinct(concat(*ngrams, array(lit("")))), lambda ngram: xxhash64(ngram)
    )


def anchor_token(part: Text, wildcards: bool = True) -> Column:
    """Hash the middle of ``part`` (or of its longest segment without LIKE wildcards) into a one-element array.

    The empty anchor, which matches every container, is used only when ``part`` has no literal characters.
    """
    longest = as_column(part)
    if wildcards:
        escaped = regexp_extract_all(part, lit(r"(?s)(?:[^%_\\]++|\\.)*+"), 0)
        literals = transform(
            escaped, lambda text: regexp_replace(text, r"(?s)\\(.)", "$1")
        )
        longest = array_max(
            transform(literals, lambda text: struct(F.length(text), text.alias("text")))
        )["text"]

    def extract_anchor(text: Column) -> Column:
        size = F.length(text)
        length = coalesce(
            *(when(size >= length, length) for length in ANCHOR_LENGTHS), lit(0)
        )
        return substr(text, shiftright(size - length, 1) + 1, length)

    return array(xxhash64(bind_once(longest, extract_anchor)))


def _threshold_to_ratio(threshold: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio. Truncating to six decimals can only add candidates."""
    if not 0.01 <= threshold < 1:
        raise ValueError(
            f"a similarity threshold must be at least 0.01 and below 1, not {threshold}"
        )
    return Fraction(int(Fraction(str(threshold)) * 10**6), 10**6).as_integer_ratio()


def _trigram_hashes(padded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct trigram in each ``pad_words`` text.

    Windows that span two texts end in two spaces, so they are dropped like those that span two words.
    """
    texts = padded.fill_null("").to_pylist()
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])[:-2]
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    is_trigram = (second != ord(" ")) | (third != ord(" "))
    trigrams = pa.array(
        (first << 42 | second << 21 | third)[is_trigram]
    ).dictionary_encode()
    occurrences = np.sort(rows[is_trigram] << 32 | trigrams.indices.to_numpy())
    distinct = occurrences[np.diff(occurrences, prepend=-1) != 0]
    return (
        distinct >> 32,
        _splitmix64(trigrams.dictionary.to_numpy())[distinct & 0xFFFFFFFF],
    )


def _blocks_by_size(
    rows: np.ndarray, trigrams: np.ndarray, block_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of non-empty texts, smallest first: rows, sizes and one zero-padded trigram column per text."""
    nonempty_rows, offsets, sizes = np.unique(
        rows, return_index=True, return_counts=True
    )
    order = np.argsort(sizes)
    for start in range(0, len(order), block_size):
        block = order[start : start + block_size]
        columns, positions = expand_counts(sizes[block])
        matrix = np.zeros((sizes[block[-1]], len(block)), trigrams.dtype)
        matrix[positions, columns] = trigrams[offsets[block][columns] + positions]
        yield nonempty_rows[block], sizes[block], matrix


def _build_trigram_bitmaps(
    block: np.ndarray, n_trigrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's bitmap ID and the bitmaps, with one bit per text. Absent trigrams map to bitmap 0."""
    trigrams = block[block > 0]
    texts = block.nonzero()[1]
    present = np.bincount(trigrams, minlength=n_trigrams + 1) > 0
    bitmap_ids = np.cumsum(present) * present
    bitmaps = np.zeros((present.sum() + 1, -(-block.shape[1] // 8)), np.uint8)
    np.add.at(
        bitmaps.ravel(),
        bitmap_ids[trigrams] * bitmaps.shape[1] + texts // 8,
        (1 << texts % 8).astype(np.uint8),
    )
    return bitmap_ids, bitmaps


def _bit_sliced_sum(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count the set bits per position as bit slices, least significant first. Overwrites the input arrays."""
    levels: list[list[np.ndarray]] = []

    def carry_save_add(bits: np.ndarray, power: int) -> None:
        for level in levels[power:]:
            if len(level) == 1:
                level.append(bits)
                return
            total, pending = level[0], level.pop()
            pending ^= total
            total ^= bits
            bits ^= pending
            total |= pending
            total ^= bits
            level[0], bits = bits, total
        levels.append([bits])

    for bits in bitmaps:
        carry_save_add(bits, 0)
    for power, level in enumerate(levels):
        if len(level) == 2:
            carry_save_add(np.zeros_like(level[0]), power)
    return [total.ravel() for (total,) in levels]


def _counts_above(
    bit_slices: list[np.ndarray], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions whose ``_bit_sliced_sum`` count exceeds ``limit``, along with their counts."""
    limit = min(limit, 2 ** len(bit_slices) - 1)
    mask = np.zeros_like(bit_slices[0])
    for power, bit_slice in enumerate(bit_slices):
        (np.bitwise_and if limit >> power & 1 else np.bitwise_or)(
            mask, bit_slice, out=mask
        )
    hits = np.flatnonzero(mask != 0)
    hit_indexes, bits = np.divmod(
        np.flatnonzero(np.unpackbits(mask[hits], bitorder="little").view(bool)), 8
    )
    hits = hits[hit_indexes]
    return 8 * hits + bits, sum(
        (bit_slice[hits] >> bits & 1) << power
        for power, bit_slice in enumerate(bit_slices)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash the values with SplitMix64 (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _left_size_bounds(
    sizes: np.ndarray, side: str, ratio: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """For each set, return the minimum and maximum size of the left set in any similar pair that includes it."""
    numerator, denominator = ratio
    if side == "left":
        return sizes, sizes
    return sizes * numerator // denominator + 1, (sizes * denominator - 1) // numerator


def _part_counts(
    sizes: np.ndarray, side: str, ratio: tuple[int, int], depth: int
) -> list[np.ndarray]:
    """Return the part counts to build signatures for. Array ``i`` holds each row's ``i``-th count, or 0 if none."""
    numerator, denominator = ratio
    first, last = (
        np.searchsorted(
            _PART_COUNTS,
            -(-left_sizes * (denominator - numerator) // (numerator * depth)),
        )
        for left_sizes in _left_size_bounds(sizes, side, ratio)
    )
    offsets = range((last - first).max(initial=0) + 1)
    return [
        np.where(
            (sizes > 0) & (first + offset <= last), _PART_COUNTS[first + offset], 0
        )
        for offset in offsets
    ]


def _part_signatures(
    rows: np.ndarray, hashes: np.ndarray, parts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's row index and value: the sum of the hashes it covers, tagged with its position."""
    vectors = np.arange(1, 2**depth)
    covering = (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.uint64)

    # Each part has one bucket per bit vector. The buckets of all rows are stored in one flat array.
    n_buckets = parts * len(vectors)
    offsets = np.cumsum(n_buckets) - n_buckets
    rows, hashes = rows[parts[rows] > 0], hashes[parts[rows] > 0]
    bucket_ids = (hashes & 0xFFFFFFFF).astype(np.int64) * n_buckets[rows] >> 32
    bucket_sums = np.zeros(n_buckets.sum(), np.uint64)
    np.add.at(bucket_sums, offsets[rows] + bucket_ids, hashes)

    signature_rows = np.repeat(np.arange(len(parts)), n_buckets)
    positions = np.arange(len(signature_rows)) - offsets[signature_rows]
    covered_sums = (
        (bucket_sums.reshape(-1, len(vectors)) @ covering).ravel().view(np.int64)
    )
    return signature_rows, covered_sums ^ (n_buckets[signature_rows] << 32 | positions)


def _minhash_signatures(
    rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, threshold: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute bottom-k MinHash signatures from a row's next ``k`` hashes at evenly spaced points on the hash ring."""
    k = min(max(int(math.log(_SURVIVAL, threshold)), 1), _LARGEST_SAMPLE)
    hashes = hashes[np.lexsort((hashes, rows))]
    nonempty_rows = np.flatnonzero(sizes)
    offsets = (np.cumsum(sizes) - sizes)[nonempty_rows, None]
    signatures = []
    for sample in range(_SAMPLES):
        n_before = np.bincount(
            rows[hashes < sample * 2**64 // _SAMPLES], minlength=len(sizes)
        )
        bottom_k = hashes[
            offsets
            + (n_before[nonempty_rows, None] + np.arange(k))
            % sizes[nonempty_rows, None]
        ]
        signatures.append((nonempty_rows, bottom_k.sum(axis=1).view(np.int64) ^ sample))
    return signatures


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the 0-based position of each repetition."""
    indexes = np.repeat(np.arange(len(counts)), counts)
    return indexes, np.arange(len(indexes)) - (np.cumsum(counts) - counts)[indexes]


def _to_list_array(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = np.cumsum(np.bincount(rows + 1, minlength=n_rows + 1), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.argsort(rows, kind="stable")])


def _covering_depth(threshold: float) -> int:
    """Return the smallest covering depth ``k`` that makes signatures selective."""
    for depth in range(1, _MAX_COVERING_DEPTH):
        covered_fraction = 2 ** (depth - 1) / (2**depth - 1)
        if (
            depth * covered_fraction * threshold / (1 - threshold)
            >= _TARGET_TRIGRAMS_PER_SIGNATURE
        ):
            return depth
    return _MAX_COVERING_DEPTH
