"""Build word shingle sets as sorted 64-bit hashes and compute their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfledger.llm.batches import lengths_to_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's shingles of ``shingle_size`` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    indices = encoded.indices.to_numpy()
    is_word = indices != encoded.dictionary.index(b"").as_py()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(
        indices[is_word]
    )
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(end - start, 1))
            )
        else:
            doc_shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
    return shingle_sets


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's minimum hash under each of ``n_permutations`` permutations.

    Shingles are already hashed, so multiplying by an odd number is an adequate permutation.
    An empty set gets an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(shingle_sets), n_permutations), np.uint64)
    permuted = np.empty_like(hashes)
    for permutation in range(n_permutations):
        np.multiply(
            hashes, np.uint64(xxh3_64_intdigest(b"", permutation) | 1), out=permuted
        )
        signatures[sizes > 0, permutation] = np.minimum.reduceat(permuted, starts)
    return signatures


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes *= _MULTIPLIER
    return hashes ^ hashes >> 32
