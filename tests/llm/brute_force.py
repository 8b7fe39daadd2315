"""Brute-force reference implementations of the built-in jobs, over (doc_id, text) pairs with unique IDs."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

Documents = list[tuple[int, str | None]]

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def contamination(docs: Documents, benchmark: Documents) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := tokenize(text):
            for ngram in windows(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    widths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256_hex(",".join(sorted(item_ids))),
                contaminated,
            )
        )
    return rows


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_components(docs: Documents) -> list[tuple]:
    ids = sorted(doc_id for doc_id, _ in docs)
    fingerprints = np.array(
        [compute_simhash(text) for _, text in sorted(docs)], np.uint64
    )
    component_ids = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += np.flatnonzero(
                    np.bitwise_count(fingerprints ^ fingerprints[node]) <= 2
                ).tolist()
    return [
        (
            doc_id,
            f"{fingerprints[node]:016x}",
            component_ids[node],
            component_ids[node] == doc_id,
        )
        for node, doc_id in enumerate(ids)
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    candidates = [
        (kind, match)
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_pii_rows(docs: Documents) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        spans = find_pii_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        rows.append(
            (
                doc_id,
                *(counts[kind] for kind in _PII_PATTERNS),
                sha256_hex(serialized_spans),
            )
        )
    return rows


def remove_repeated_bytes(docs: Documents, length: int = 200) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, data in encoded_docs for window in windows(data, length)
    )
    rows = []
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows(data, length)):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = True
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        rows.append(
            (
                doc_id,
                len(data),
                int(duplicate_mask.sum()),
                n_spans,
                sha256_hex(retained_bytes),
            )
        )
    return rows


def group_exact_duplicates(docs: Documents, select_id=max) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {text: select_id(ids) for text, ids in ids_by_text.items()}
    return [
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            sha256_hex(text),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def remove_repeated_windows(docs: Documents, width: int = 20) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        words, removed_positions = tuple((text or "").encode().split()), set()
        for start, window in enumerate(windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append(
            (doc_id, len(words), len(removed_positions), sha256_hex(retained_text))
        )
    return rows


def match_licenses(
    text: str | None, templates: dict[frozenset, str]
) -> list[tuple[str, float]]:
    """Return (license, Dice score) pairs, best first. `templates` maps each template's `bigrams` to its license."""
    text = text or ""
    passages = {
        text,
        *re.split(r"\n(?:[^\w\n]|_)*\n", text),
        *text.split("\n"),
        *re.split(r"(?<=[.!?])\s", text),
    }
    best_scores = {}
    for passage in map(bigrams, passages):
        scores = [
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for template, name in templates.items()
        ]
        neg_dice, name = min(scores)
        if -neg_dice >= 0.8:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def bigrams(text: str) -> frozenset:
    return frozenset(
        windows(
            tuple(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))), 2
        )
    )
