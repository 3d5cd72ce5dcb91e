"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. A single scan computes each document's MinHash signature and stores its LSH band keys and an
   odd sketch: a bitmap in which every MinHash value flips one bit (Mitzenmacher, Pagh and Pham, 2014).
2. Documents with identical shingle sets are deduplicated to one representative.
3. Representatives that share a band key are compared by sketch. Shared values cancel in the XOR of two
   sketches, so the Hamming distance estimates their difference, most precisely when it is small.
4. Text is fetched once, for candidate documents only, to verify links by exact Jaccard similarity.

There are no false positives. The false negative rate is below 1 in 100,000 for a pair exactly at the
threshold, and far lower for more similar pairs. Shingles are compared by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.llm.arrays import lengths_to_offsets, distinct, factorize, mix64
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    Columns,
    semi_join_documents,
    annotate,
    select_texts,
    filter_by_ids,
    anti_join_documents,
)
from riskloom.llm.linking import Likeness, spanning_links
from riskloom.llm.words import Words, binary_array, text_bytes
from riskloom.operators.joins import join_lookup
from riskloom.storage import materialize, stage_parquet

BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 500_000

_NUM_PERMUTATIONS = 192
_SKETCH_BITS = 512
_BAND_FALSE_NEGATIVE_RATE = 5e-6
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLE_BATCH_SIZE = 1024
_MULTIPLIERS = (mix64(np.arange(1, _NUM_PERMUTATIONS + 1)) | 1).astype(np.uint32)[
    :, None
]
_SHINGLE_SET_COLUMNS = ("n_shingles", "set_hash", "sketch")


@dataclass(frozen=True)
class Similarity:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text forms a single shingle. A text with no words has an empty set and is never linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be from 0.1 to 1"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective LSH ``(bands, rows per band)`` that meets the target false negative rate."""
        return next(
            (bands, rows)
            for rows in range(_NUM_PERMUTATIONS, 0, -1)
            for bands in range(1, _NUM_PERMUTATIONS // rows + 1)
            if (1 - self.threshold**rows) ** bands <= _BAND_FALSE_NEGATIVE_RATE
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """The Hamming distance cutoff that meets the target false negative rate for a pair at the threshold."""
        distances = np.arange(_SKETCH_BITS + 1)
        conditional_pmf = (distances == 0).astype(float)
        distance_pmf = np.zeros(len(distances))
        for mismatches in range(_NUM_PERMUTATIONS + 1):
            combinations = float(math.comb(_NUM_PERMUTATIONS, mismatches))
            distance_pmf += (
                combinations
                * (1 - self.threshold) ** mismatches
                * self.threshold ** (_NUM_PERMUTATIONS - mismatches)
                * conditional_pmf
            )
            # Each mismatched MinHash value flips one random bit in each of the two sketches.
            for _ in range(2):
                clear_probs = conditional_pmf * distances / _SKETCH_BITS
                conditional_pmf = np.roll(clear_probs, -1) + np.roll(
                    conditional_pmf - clear_probs, 1
                )
        return int(
            np.searchsorted(np.cumsum(distance_pmf), 1 - _SKETCH_FALSE_NEGATIVE_RATE)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        words = Words.of(texts)
        hashes = words.hashes()
        remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
        shingles = mix64(hashes)
        for offset in range(1, self.shingle_words):
            np.copyto(
                shingles[:-offset],
                mix64(shingles[:-offset] + hashes[offset:]),
                where=remaining[:-offset] > offset,
            )
        return [
            distinct(
                shingles[start : min(max(end - self.shingle_words, start) + 1, end)]
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set hash, odd sketch and LSH band keys."""
        sets = self.shingle_sets(texts)
        signatures = mix64(
            np.stack([_minhash_signature(shingles) for shingles in sets])
            | np.arange(_NUM_PERMUTATIONS) << 32
        )
        bands, rows = self.banding
        band_keys = signatures[:, : bands * rows].reshape(-1, rows).sum(axis=1)
        bit_indices = np.arange(len(sets))[:, None] * _SKETCH_BITS + (
            signatures & (_SKETCH_BITS - 1)
        )
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(sets) * _SKETCH_BITS) & 1
        )
        row_offsets = np.arange(len(sets) + 1, dtype=np.int32)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_hash": np.array([shingles.sum() for shingles in sets]),
            "sketch": binary_array(
                np.packbits(parities), row_offsets * (_SKETCH_BITS // 8)
            ),
            "bands": pa.ListArray.from_arrays(row_offsets * bands, band_keys),
        }

    def by_sketch(self, batch: pa.RecordBatch) -> Likeness:
        """Return a predicate that selects candidate pairs by set size and odd sketch distance."""
        sketches = np.frombuffer(
            text_bytes(batch["sketch"])[0].tobytes(), np.uint64
        ).reshape(len(batch), -1)
        sizes = batch["n_shingles"].to_numpy()

        def is_candidate(row, other_rows):
            within_distance = (
                np.bitwise_count(sketches[other_rows] ^ sketches[row]).sum(axis=1)
                <= self.max_sketch_distance
            )
            return within_distance & self._reached(
                np.minimum(sizes[other_rows], sizes[row]),
                sizes[other_rows] + sizes[row],
            )

        return is_candidate

    def by_full_set(self, batch: pa.RecordBatch) -> Likeness:
        """Return a predicate that checks exact Jaccard similarity for pairs that pass the sketch filter."""
        is_candidate = self.by_sketch(batch)
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, codes = factorize(np.concatenate(sets))
        codes_by_row = np.split(codes.astype(np.int64), lengths_to_offsets(sizes)[1:-1])
        shingle_mask = np.zeros(len(unique_shingles), bool)

        def is_similar(row, other_rows):
            matches = is_candidate(row, other_rows)
            candidates = other_rows[matches]
            shingle_mask[codes_by_row[row]] = True
            intersection_sizes = np.array(
                [
                    np.count_nonzero(shingle_mask[codes_by_row[other]])
                    for other in candidates.tolist()
                ],
                np.int64,
            )
            shingle_mask[codes_by_row[row]] = False
            matches[matches.copy()] = self._reached(
                intersection_sizes, sizes[candidates] + sizes[row]
            )
            return matches

        return is_similar

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _reached(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            self._fraction.denominator * intersection_sizes
            >= self._fraction.numerator * (size_sums - intersection_sizes)
        )


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, kept)`` for every input row, including duplicates.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    that share an id count as one document, linked through any of their texts. Rows with a null id
    are never linked and are kept, as are null, empty and blank texts.
    """
    signature_schema = (
        "n_shingles bigint, set_hash bigint, sketch binary, bands array<bigint>"
    )
    signatures = stage_parquet(
        annotate(documents, similarity.sign, signature_schema, IDENTITY_COLUMNS),
        "signatures",
    )
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    set_counts = aggregate(
        linkable, _SHINGLE_SET_COLUMNS, {"root": "min(doc_id)", "copies": "count(*)"}
    )
    duplicate_sets = materialize(set_counts.filter("copies > 1"))
    set_members = join_lookup(
        linkable.select(*_SHINGLE_SET_COLUMNS, "doc_id"),
        duplicate_sets,
        _SHINGLE_SET_COLUMNS,
        fact_count="copies",
        salt_by=["doc_id"],
    )
    duplicates = materialize(
        set_members.filter("doc_id != root").select("doc_id", "set_hash", "root")
    )
    representatives = linkable.join(
        duplicates, ["doc_id", "set_hash"], "left_anti"
    ).distinct()

    verified_links = _find_verified_links(
        documents, stage_parquet(representatives, "representatives"), similarity
    )
    components = connected_components(
        duplicates.select("doc_id", "root").union(verified_links)
    )
    joined = join_lookup(
        signatures.select(*IDENTITY_COLUMNS, "n_shingles"), components, ["doc_id"]
    )
    grouped = project(
        joined,
        [*IDENTITY_COLUMNS, "n_shingles"],
        {"component_id": "coalesce(root, doc_id)"},
    )
    return assign(grouped, {"kept": "doc_id <=> component_id"})


def remove_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all columns and no duplicate rows."""
    groups = find_near_duplicates(documents, similarity)
    row_counts = aggregate(groups, [*IDENTITY_COLUMNS, "kept"], {"copies": "count(*)"})
    duplicate_keys = materialize(row_counts.filter("NOT kept OR copies > 1"))
    unique_documents = anti_join_documents(documents, duplicate_keys)
    retained_keys = duplicate_keys.filter("kept")
    if retained_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        semi_join_documents(documents, retained_keys).dropDuplicates(["doc_id", "text"])
    )


def _find_verified_links(
    documents: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    sketches = signatures.select(*IDENTITY_COLUMNS, "n_shingles", "sketch")
    buckets = project(signatures, ["doc_id"], {"grp": "explode(bands)", "weight": "1L"})
    candidate_components = connected_components(
        spanning_links(buckets, sketches, similarity.by_sketch, BLOCK_DOCUMENTS)
    )

    candidate_ids = materialize(
        candidate_components.union(
            candidate_components.select("root", "root").distinct()
        )
    )
    candidate_texts = select_texts(
        filter_by_ids(documents, candidate_ids), IDENTITY_COLUMNS
    ).distinct()
    candidates = stage_parquet(
        candidate_texts.join(
            sketches.join(candidate_ids, "doc_id"), list(IDENTITY_COLUMNS)
        ),
        "suspects",
    )
    weight = f"n_shingles + {BLOCK_SHINGLES // BLOCK_DOCUMENTS}"
    members = project(candidates, ["doc_id"], {"grp": "root", "weight": weight})
    return spanning_links(
        members, candidates.drop("root"), similarity.by_full_set, BLOCK_SHINGLES
    )


def _minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum under each permutation, implemented as multiplication of odd 32-bit integers."""
    odd_hashes = (shingles | 1).astype(np.uint32)
    signature = np.full(_NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (_MULTIPLIERS * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=signature,
        )
    return signature
