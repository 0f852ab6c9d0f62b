"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import groupby

import xxhash


def encode_utf8(text):
    return (text or "").encode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def nulls_last_key(doc_id):
    return doc_id is None, doc_id or 0


def find_covered_spans(mask):
    """Return the maximal runs of true values as spans, in the format Spark returns."""
    spans, position = [], 0
    for is_covered, run in groupby(mask):
        size = len(list(run))
        if is_covered:
            spans.append({"start": position, "end": position + size})
        position += size
    return spans


def mark_repeated_bytes(contents, window_size):
    """Yield a mask for each text, marking the bytes in any window that occurs more than once."""
    counts = Counter(
        c[i : i + window_size]
        for c in contents
        for i in range(len(c) - window_size + 1)
    )
    for content in contents:
        mask = [False] * len(content)
        for i in range(len(content) - window_size + 1):
            if counts[content[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
        yield mask


def remove_covered_bytes(content, mask):
    return bytes(byte for byte, is_covered in zip(content, mask) if not is_covered)


def fingerprint(text, shingle_size=4):
    tokens = tokenize_lowercase(text)
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if tokens
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_reachable_docs(start, fingerprints, max_distance):
    visited, frontier = {start}, [start]
    while frontier:
        current = frontier.pop()
        neighbours = {
            other
            for other in fingerprints
            if (current ^ other).bit_count() <= max_distance
        } - visited
        visited |= neighbours
        frontier += neighbours
    return visited


def compute_quality_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )
