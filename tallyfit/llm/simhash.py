"""Near-duplicate detection using a meet-in-the-middle search over SimHash fingerprints.

Two fingerprints within Hamming distance ``radius`` share a bit-flipped variant halfway between
them. Each distinct fingerprint therefore emits its variants within half the radius. The variants
are shuffled, and colliding pairs are deduplicated and verified. Only a bounded number of
fingerprints can produce a given variant, so duplicates and near-duplicates can't create a hot key.

Each fingerprint has hundreds of variants, so those that provably have no match are pruned first.
"""

import math
from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    expr,
    isnull,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tallyfit.llm.components import connected_components, relabel
from tallyfit.llm.documents import (
    join_decisions_deduplicated,
    text_bytes,
    unpack,
    whole_row_key,
)
from tallyfit.sources.workspace import materialize_as_parquet

BITS = 64
HASH_SEED = 42
MAX_RADIUS = 5
_SHINGLE_BATCH_SIZE = 1 << 15
_VARIANTS_PER_TASK = 500_000
_FORMS_PER_TASK = 250_000


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer column.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, after
    ASCII lowercasing. Text with fewer than ``shingle_words`` words forms a single shingle, and null
    or blank text has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(hashes, np.uint64)
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter((hash_text(text.as_py()) for text in texts), np.int64)
        )

    return arrow_udf(simhash, "long")(text_bytes())


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, passes: int = 2
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all ``fingerprint`` values within ``radius``.

    Fingerprints that share a variant are linked to one representative, the hub, rather than
    pairwise. This gives the same connected components with a linear number of edges.

    An odd radius can't be split evenly, so one side of a pair at the maximum distance must flip an
    extra bit. One of the two has most of the differing bits set and can reach the shared variant
    just by clearing bits. Only those extra variants are emitted: 504 instead of 2,016 for radius 3.
    Large variant sets are shuffled in up to ``passes`` passes to reduce peak disk usage.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    distinct = materialize_as_parquet(fingerprints.distinct(), "distinct")
    distinct = materialize_as_parquet(_drop_isolated(distinct, radius), "candidates")
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    # Each task builds a hash table of its hubs, so scale the task count with the number of hubs.
    max_hubs = distinct.count() * sum(
        math.comb(BITS, flips) for flips in range(radius // 2 + 1)
    )
    passes = max(
        1, min(passes, max_hubs // (parallelism * _VARIANTS_PER_TASK // passes))
    )
    tasks = max(parallelism, math.ceil(max_hubs / passes / _VARIANTS_PER_TASK))
    pass_id = pmod(xxhash64("variant"), passes)
    pass_results = (
        materialize_as_parquet(
            _collisions(distinct, radius, pass_id == n, tasks), "links"
        )
        for n in range(passes)
    )
    candidate_pairs = reduce(DataFrame.union, pass_results).distinct()
    return candidate_pairs.filter(bit_count(expr("a ^ b")) <= radius)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicates.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its IDs are null. Null and blank texts have fingerprint 0 and are matched like any others.
    """
    members = materialize_as_parquet(
        _assign_groups(docs, struct("doc_id"), shingle_words, radius), "members"
    )
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = members.join(materialize_as_parquet(component_ids, "groups"), "group")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the smallest ID.

    Ties between rows with equal or null IDs are broken by a hash of their columns.
    """
    key = whole_row_key(docs)
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    canonical_keys = (
        _assign_groups(docs, key, shingle_words, radius)
        .groupBy("group")
        .agg(min_key)
        .select("key")
    )
    return unpack(join_decisions_deduplicated(docs, key, canonical_keys).select("doc"))


def _assign_groups(
    docs: DataFrame, key: Column, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (a representative fingerprint)."""
    fingerprints = docs.select(
        key.alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize_as_parquet(fingerprints, "fingerprints")
    components = connected_components(
        find_fingerprint_edges(fingerprints.select("fingerprint"), radius)
    )
    return relabel(
        fingerprints.withColumn("group", col("fingerprint")), "group", components
    )


def _drop_isolated(distinct: DataFrame, radius: int) -> DataFrame:
    """Prefilter to fingerprints with a neighbor within ``radius``, allowing a few false positives.

    When split into bit blocks, two neighbors differ in at most ``radius`` blocks, so masking out
    those blocks gives the same blocking key (``form``). A fingerprint with no shared blocking key
    therefore has no neighbor. Keys are only counted, never expanded into pairs, so a large group of
    near-duplicates needs no extra memory.
    """
    count = distinct.count()
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    masks = _block_masks(_choose_block_count(count, radius), radius)
    tasks = max(parallelism, math.ceil(count * len(masks) / _FORMS_PER_TASK))
    # Filter nulls first and add the form column last, so both sides of the join reuse one shuffle.
    partitioned = distinct.filter("fingerprint IS NOT NULL").repartition(
        tasks, "fingerprint"
    )
    blocking_key = expr("fingerprint & ~mask")
    masked = (
        partitioned.withColumn("mask", _explode_masks(masks))
        .repartition(tasks, blocking_key)
        .withColumn("form", blocking_key)
    )
    shared_keys = (
        masked.groupBy("form").count().filter("count > 1").hint("shuffle_hash")
    )
    return (
        masked.join(shared_keys, "form", "left_semi").select("fingerprint").distinct()
    )


def _choose_block_count(num_fingerprints: int, radius: int) -> int:
    """Return the block count that minimizes the estimated number of shuffled rows.

    More blocks mean more blocking keys per fingerprint but fewer chance collisions. The choice
    never affects the resulting edges.
    """
    half_radius = radius // 2
    num_variants = sum(math.comb(BITS, flips) for flips in range(half_radius + 1))
    if radius % 2:
        num_variants += math.comb(BITS, half_radius + 1) / 2 ** (half_radius + 1)

    def estimate_rows_per_fingerprint(num_blocks: int) -> float:
        num_keys = math.comb(num_blocks, radius)
        key_bits = BITS * (num_blocks - radius) / num_blocks
        return num_keys + num_variants * min(
            1, num_keys * num_fingerprints / 2**key_bits
        )

    return min(range(radius + 1, BITS + 1), key=estimate_rows_per_fingerprint)


def _collisions(
    distinct: DataFrame, radius: int, wanted: Column, tasks: int
) -> DataFrame:
    """Return distinct pairs of a hub ``a`` and another fingerprint ``b`` that share a variant.

    Only variants that satisfy the ``wanted`` predicate are considered.
    """
    partitioned = distinct.repartition(tasks, "fingerprint")
    half_radius = radius // 2

    def generate_variants(masks: list[int], predicate: str = "true") -> DataFrame:
        exploded = partitioned.withColumn("mask", _explode_masks(masks))
        variants = exploded.filter(predicate).selectExpr(
            "fingerprint ^ mask AS variant", "fingerprint"
        )
        return variants.filter(wanted).repartition(tasks, "variant")

    base_variants = generate_variants(
        [mask for flips in range(half_radius + 1) for mask in _bit_flip_masks(flips)]
    )
    hubs = (
        base_variants.groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
        .hint("shuffle_hash")
    )
    matches = base_variants.join(hubs, "variant")
    if radius % 2:
        extra_variants = generate_variants(
            _bit_flip_masks(half_radius + 1), "(fingerprint & mask) = mask"
        )
        matches = matches.unionByName(extra_variants.join(hubs, "variant"))
    return (
        matches.selectExpr("hub AS a", "fingerprint AS b").filter("a != b").distinct()
    )


def _explode_masks(masks: list[int]) -> Column:
    """Return an expression that explodes ``masks`` into one row per mask."""
    return expr(f"explode(array({'L,'.join(map(str, masks))}L))")


def _block_masks(num_blocks: int, num_masked: int) -> list[int]:
    """Split 64 bits into near-equal blocks and return a mask per combination of ``num_masked``."""
    bits = _bit_flip_masks(1)
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    single_block_masks = [sum(bits[start:end]) for start, end in pairwise(bounds)]
    return [
        sum(combination) for combination in combinations(single_block_masks, num_masked)
    ]


def _bit_flip_masks(num_flips: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_flips`` bits set."""
    bits = [*(1 << bit for bit in range(BITS - 1)), -(1 << (BITS - 1))]
    return [sum(combination) for combination in combinations(bits, num_flips)]
