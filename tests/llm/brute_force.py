"""Brute-force reference implementations of the corpus operators over ``(doc_id, text)`` rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def find_phrase_positions(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_words, n_matches, first, last, labels)`` for the top 3 license phrases."""
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    result = []
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        matches = {
            i: label
            for phrase, label in phrases.items()
            for i, ngram in enumerate(ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        result.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted({*matches.values()})),
            )
        )
    return result


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for assignments, access keys and hex strings, by offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_ngrams(rows: list[tuple], ngram_size: int = 13) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, remaining_words)`` for each document."""
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            ngrams(spaced_words(text), ngram_size) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    result = []
    for doc_id, text in rows:
        words, removed_positions = spaced_words(text), set()
        for i, ngram in enumerate(ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + ngram_size))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), remaining_words))
    return result


def compute_ngram_overlap(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text)
        for ngram in ngrams(words, min(ngram_size, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    result = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize_lowercase(text), set(), set()
        for i, ngram in [
            entry for length in lengths for entry in enumerate(ngrams(words, length))
        ]:
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(i, i + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return result


def exact_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, keep_id, group_size, kept, sha256)`` for each document."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(spaced_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (doc_id, min(members)[2], len(members), rank == 0, sha256(content))
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


def simhash(text: str | None) -> int:
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    words = spaced_words(lower_ascii(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes: set, are_adjacent) -> list[set]:
    """Find connected components by pairwise comparison."""
    result, unvisited = [], set(nodes)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {other for other in unvisited if are_adjacent(member, other)}
            unvisited -= neighbors
            members += neighbors
        result.append(set(members))
    return result


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, hex_fingerprint, component_id)`` for each document."""
    fingerprints, component_ids = [(doc_id, simhash(text)) for doc_id, text in rows], {}
    for component in components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    ):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]


def ranked(rows: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    """Score every document for every item and return the top ``(item_id, rank, doc_id, score)``."""
    docs = [
        (doc_id, Counter(words))
        for doc_id, text in rows
        if (words := tokenize_lowercase(text))
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_length = sum(counts.total() for _, counts in docs)
    result = []

    def score_term(term: str, tf: int, doc_length: int) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * tf
            // (1000 * tf + 12 * (75 + 25 * doc_length * len(docs) // total_length))
        )

    for item_id, text in set(items):
        terms, scores = tokenize_lowercase(text), []
        for doc_id, counts in docs:
            doc_length = counts.total()
            score = sum(
                score_term(term, counts[term], doc_length)
                for term in terms
                if term in counts
            )
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        top_docs = enumerate(sorted(scores)[:top], start=1)
        result += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_docs
        ]
    return result


def base_statistics(text: str | None) -> tuple:
    """Count words, word code points, symbols, repeated lines and repeated words.

    The last element of the result is true if the text fails a quality threshold.
    """
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    trigram_counts = Counter(ngrams(words, 3))
    repeat_starts = [
        i for i, trigram in enumerate(ngrams(words, 3)) if trigram_counts[trigram] > 1
    ]
    n_repeated = len({i + offset for i in repeat_starts for offset in range(3)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def repair_conversation(turns: list[tuple]) -> tuple:
    """Align ``(turn, role, text)`` rows with every valid role sequence.

    Return the defect counts and the cost, audit string and digest of the minimum-cost repair.
    """
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    messages = [turn[1:] for turn in turns]
    defects = []
    for i, (_, text) in enumerate(messages):
        checks = {
            "blank": not spaced_words(text),
            "duplicate": messages[i] in messages[:i],
            "truncated": not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text),
        }
        defects.append(
            next((name for name, detected in checks.items() if detected), None)
        )

    @cache
    def align(i: int, target_roles: str) -> tuple[int, str, tuple]:
        steps = []
        role = {"u": "user", "a": "assistant"}.get(target_roles[:1])
        if role:
            steps.append((5, "I", (f"{role}:",), align(i, target_roles[1:])))
        if i < len(turns):
            steps.append((2, "D", (), align(i + 1, target_roles)))
            if target_roles and defects[i] not in ("blank", "duplicate"):
                penalty = 5 * (defects[i] == "truncated")
                rest = align(i + 1, target_roles[1:])
                if messages[i][0][:1] == target_roles[0]:
                    steps.append((penalty, "K", (":".join(messages[i]),), rest))
                if role:
                    steps.append(
                        (penalty + 1, "R", (f"{role}:{messages[i][1]}",), rest)
                    )
        candidates = [
            (cost + tail[0], edit + tail[1], line + tail[2])
            for cost, edit, line, tail in steps
        ]
        return min(candidates, default=(10**9 * len(target_roles), "", ()))

    role_sequences = [
        prefix + "ua" * n for prefix in ("", "s") for n in range(1, len(turns) + 1)
    ]
    cost, audit, lines = min(
        align(0, target_roles) for target_roles in ["", *role_sequences]
    )
    turn_numbers = {turn[0] for turn in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au")
        for a, b in zip(messages, messages[1:])
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        n_gaps,
        *defect_counts,
        n_invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines)),
    )


def forward_log_probs(
    word: bytes, piece_log_probs: dict[bytes, np.ndarray]
) -> np.ndarray:
    """Return a word's log probability over all segmentations, using a byte-level forward pass."""
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            i for i in range(max(end - 64, 0), end) if word[i:end] in piece_log_probs
        ]
        path_log_probs = [
            forward[i] + piece_log_probs[word[i:end]].astype(float) for i in starts
        ]
        forward.append(np.logaddexp.reduce(path_log_probs))
    return forward[-1]


def chain_marginals(log_odds: np.ndarray, transitions: np.ndarray) -> list[float]:
    """Return the marginal probability of label 1 at each chain position, using forward-backward."""
    emissions = [np.array([0, odds]) for odds in log_odds]
    forward, backward = emissions[:1], [np.zeros(2)]
    for emission in emissions[1:]:
        forward.append(
            emission + np.logaddexp.reduce(forward[-1][:, None] + transitions)
        )
    for emission in emissions[:0:-1]:
        backward.append(
            np.logaddexp.reduce(transitions + emission + backward[-1], axis=1)
        )
    log_scores = [alpha + beta for alpha, beta in zip(forward, backward[::-1])]
    return [math.exp(scores[1] - np.logaddexp(*scores)) for scores in log_scores]


def find_license_matches(text: str | None, rules: list) -> list:
    """Return the matching rules after overlap resolution, without the keyword prefilter."""
    normalized_text = f" {' '.join(tokenize_lowercase(text))} "
    accepted = []
    matches = [
        (-rule.priority, -match[0].count(" "), rule_index, *match.span())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    ]
    for *_, rule_index, start, end in sorted(matches):
        rule = rules[rule_index]
        overlaps = [
            (low, high, other)
            for low, high, other in accepted
            if low < end and start < high
        ]
        is_contained = any(low <= start and end <= high for low, high, _ in overlaps)
        if rule.pinned or not (
            is_contained
            or any(other.priority > rule.priority for *_, other in overlaps)
        ):
            accepted.append((start, end, rule))
    return [rule for *_, rule in accepted]
