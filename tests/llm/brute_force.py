"""Brute-force reference implementations of the operators."""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

from tests.llm.corpora import lower_ascii, split_words

Texts = Mapping[int, str | None]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def remove_repeated_spans(texts: Texts, window_words: int = 20) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            if window in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_near_duplicate_components(
    texts: Texts, threshold_percent: int = 75
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for s in shingles for other_id in inverted_index[s]
        ).items():
            if 100 * n_shared >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return find_connected_components(texts, edges)


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_benchmark_overlaps(
    texts: Texts, items: Iterable[tuple]
) -> dict[int, tuple[int, int, list[int]]]:
    """Return each document's word count, number of words covered by benchmark 10-grams, and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words = split_alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return result
