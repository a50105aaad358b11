"""Brute-force reference implementations of the operators, over lists of ``(doc_id, text)``."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

from wardcast.llm.documents import NULL_RANK


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rank(doc_id: int | None) -> int:
    return NULL_RANK if doc_id is None else doc_id


def windows(items, width: int) -> list:
    items = items if isinstance(items, bytes | str) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def get_coverage_mask(items, width: int, predicate) -> list[bool]:
    mask = [False] * len(items)
    for start, window in enumerate(windows(items, width)):
        if predicate(window):
            mask[start : start + width] = [True] * width
    return mask


def spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(indices)
        for is_covered, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def components(items, is_similar) -> dict:
    """Map each item to its connected component, where ``is_similar`` defines the edges."""
    groups = {item: frozenset([item]) for item in items}
    for a, b in combinations(list(groups), 2):
        if groups[a] is not groups[b] and is_similar(a, b):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def compute_contamination(rows, benchmark_items, width: int = 13) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    results = []
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        match_mask, matched_ids = [False] * len(doc_tokens), set()
        for item_id, item_text in benchmark_items:
            if ngram_size := min(len(tokenize(item_text)), width):
                item_mask = get_coverage_mask(
                    doc_tokens,
                    ngram_size,
                    set(windows(tokenize(item_text), ngram_size)).__contains__,
                )
                match_mask = [a or b for a, b in zip(match_mask, item_mask)]
                matched_ids |= (
                    {str(item_id)} if any(item_mask) and item_id is not None else set()
                )
        results.append(
            (
                doc_id,
                len(doc_tokens),
                sum(match_mask),
                sorted(matched_ids),
                spans(match_mask),
                any(match_mask) and 20 * sum(match_mask) >= len(doc_tokens),
            )
        )
    return results


def without_repeated_windows(rows, width: int) -> list[tuple]:
    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_rank_by_window.update(
            dict.fromkeys(windows(words(text), width), rank(doc_id))
        )
    results = []
    for doc_id, text in rows:
        removed_mask = get_coverage_mask(
            words(text), width, lambda window: min_rank_by_window[window] < rank(doc_id)
        )
        deduped_text = " ".join(
            word for word, removed in zip(words(text), removed_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(removed_mask),
                sum(removed_mask),
                spans(removed_mask),
                deduped_text,
            )
        )
    return results


def without_repeated_bytes(rows, width: int) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in encoded_rows for window in windows(text, width)
    )
    results = []
    for doc_id, text in encoded_rows:
        removed_mask = get_coverage_mask(text, width, lambda window: counts[window] > 1)
        deduped_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        results.append(
            (doc_id, len(text), sum(removed_mask), spans(removed_mask), deduped_bytes)
        )
    return results


def compute_text_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(doc_words, 5))
    n_repeated = sum(get_coverage_mask(doc_words, 5, lambda window: counts[window] > 1))
    metrics = (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        n_repeated,
        len(doc_words) < 10 or 100 * n_repeated > 20 * len(doc_words),
    )


def compute_unigram_scores(rows, is_held_out) -> list[tuple]:
    tokenized_docs = [[*words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            score,
        )
        for (doc_id, _), doc_tokens in zip(rows, tokenized_docs)
        for score in [
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            )
        ]
    ]


def find_pii(text: str | None) -> list[dict]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    pii_spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(pii_spans, key=lambda span: span["start"])
