"""Brute-force reference implementations of the operators. Input texts must be ordered by document ID."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash
from tokenizers import Tokenizer

from ordermart.llm.tokens import get_tokenizer_path

Texts = Sequence[str | None]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def repeated_words(texts: Texts, window: int = 20) -> list[list[bool]]:
    """Flag each word covered by a previously seen n-gram of ``window`` words."""
    seen, masks = set(), []
    for words in map(words_of, texts):
        masks.append(mask := [False] * len(words))
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                mask[start : start + window] = [True] * window
            seen.add(ngram)
    return masks


def repeated_bytes(texts: Texts, window: int = 400) -> list[list[bool]]:
    """Flag each byte covered by a sequence of ``window`` bytes that occurs more than once."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    masks = []
    for data, hashes in zip(encoded, hashes_per_text):
        masks.append(mask := [False] * len(data))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[start : start + window] = [True] * window
    return masks


def find_true_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def without(items: Sequence, mask: Sequence[bool]) -> list:
    return [item for item, is_removed in zip(items, mask) if not is_removed]


def token_ids(
    texts: Texts, tokenizer_name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def component_labels(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels.tolist()


def fingerprint_adjacency(fingerprints: Sequence[int], max_distance: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.array(
        [np.bitwise_count(values ^ value) <= max_distance for value in values]
    )


def cosine_adjacency(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def base_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = words_of(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(words_of(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mix_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_copies: int = 3
) -> dict:
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        remaining_budget = share * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if allocations[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
