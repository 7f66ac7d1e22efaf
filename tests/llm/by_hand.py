"""Brute-force reference implementations of the corpus operators over lists of `(id, text)`."""

import re
import struct
import zlib
from collections import defaultdict
from hashlib import sha256
from html import unescape

import numpy as np
import xxhash
from tokenizers import Tokenizer

from snapflow.llm.tokenizing import resolve_tokenizer_path
from tests.by_hand import find_connected_components

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(lower(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_pairs_within_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    candidates = np.array(fingerprints, np.uint64)
    return {
        (left, right)
        for left in fingerprints
        for right in candidates[
            np.bitwise_count(candidates ^ np.uint64(left)) <= max_distance
        ].tolist()
        if left < right
    }


def reference_simhash_groups(docs: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    distinct_hashes = list({simhash for _, simhash in doc_hashes})
    roots = find_connected_components(
        distinct_hashes, find_pairs_within_hamming_distance(distinct_hashes, 2)
    )
    members = defaultdict(list)
    for doc_id, simhash in doc_hashes:
        members[roots[simhash]].append(doc_id)
    min_id_by_root = {root: min(ids, key=nulls_last) for root, ids in members.items()}
    return [
        (doc_id, f"{simhash:016x}", min_id_by_root[roots[simhash]])
        for doc_id, simhash in doc_hashes
    ]


def reference_exact_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), nulls_last(doc[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest(content))
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def remove_repeated_passages(docs: list[tuple], window: int = 50) -> list[tuple]:
    """Return each document's `doc_id`, word count, removed word count and remaining text."""

    def hash_windows(words: list[str]) -> list[bytes]:
        starts = range(len(words) - window + 1)
        return [xxhash.xxh128_digest(" ".join(words[i : i + window])) for i in starts]

    first_doc_by_hash, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last(doc[0])):
        words, removed_positions = split_words(text), set()
        for start, window_hash in enumerate(
            hash_windows(words) if doc_id is not None else []
        ):
            if first_doc_by_hash.setdefault(window_hash, doc_id) < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_base_license_mentions(docs: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        words = tokenize_license_text(text)
        matches = [
            (start, label)
            for phrase, label in (
                (name.split(), label) for name, label in BASE_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        results.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    return results


def url_verdicts(pages: list[tuple], rules: list[tuple]) -> list[tuple]:
    results = []
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = lower(host), slash + rest
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        results.append(
            (page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:])
        )
    return results


def pieces(docs: list[tuple], capacity: int = 1024) -> list[tuple]:
    """Return `doc_id`, `piece`, `start`, `length` and the CRC-32 of the token IDs for each piece."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    results = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            piece_tokens = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            results.append(
                (doc_id, piece, end - len(piece_tokens), len(piece_tokens), checksum)
            )
    return results


def extract_article_text(html: str | None) -> str:
    """Extract the article text, assuming a single `article` element of headings and paragraphs."""
    article = (html or "").partition("<article>")[2].partition("</article>")[0]
    blocks = [
        unescape(re.sub("<.*?>", "", block))
        for block in re.split("</?(?:p|h1)>", article)
    ]
    return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
