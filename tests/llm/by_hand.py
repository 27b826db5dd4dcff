"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable
from fractions import Fraction
from math import log

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def figures(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    counts = Counter(windows)
    repeated = {
        n + k
        for n, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def byte_ngrams(text: str | None, order: int) -> list[bytes]:
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xfe"
    return [data[n : n + order] for n in range(len(data) - order + 1)]


def fit_kneser_ney(texts: list[str | None], order: int) -> Callable[[bytes], float]:
    """Return a function for P(last byte | context) of an n-gram. Singletons are fully discounted."""
    counts = {
        order: Counter(gram for text in texts for gram in byte_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    frequency = Counter(
        gram[n:] for gram in counts[order].elements() for n in range(order)
    )
    discount_by_count = {}
    discounts = Counter()
    grams_by_context = defaultdict(list)
    for length, grams in counts.items():
        count_of_counts = Counter(grams.values())
        for k in (1, 2, 3):
            estimate = 0
            if count_of_counts[k] and count_of_counts[1] + count_of_counts[2]:
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimate = (
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                )
            discount_by_count[k] = estimate if 0 < estimate < k else k / 2
        for gram, count in grams.items():
            discounts[gram] = (
                discount_by_count[min(count, 3)] if frequency[gram] > 1 else count
            )
            grams_by_context[gram[:-1]].append(gram)

    def probability(gram: bytes) -> float:
        if not gram:
            return 1 / 255
        lower_order_prob = probability(gram[1:])
        siblings = grams_by_context.get(gram[:-1])
        if not siblings:
            return lower_order_prob
        discounted_count = counts[len(gram)][gram] - discounts[gram]
        backoff_mass = sum(map(discounts.get, siblings))
        return (discounted_count + backoff_mass * lower_order_prob) / sum(
            map(counts[len(gram)].get, siblings)
        )

    return probability


def log_perplexity(
    probability: Callable[[bytes], float], text: str | None, order: int
) -> float:
    grams = byte_ngrams(text, order)
    return -sum(n * log(probability(gram)) for gram, n in Counter(grams).items()) / len(
        grams
    )


def dedup_lines(
    texts: list[str | None], threshold: Fraction = Fraction(4, 5)
) -> list[str | None]:
    """Drop lines whose Jaccard similarity to any earlier line, in input order, meets the threshold."""
    seen, deduplicated = set(), []
    numerator, denominator = threshold.as_integer_ratio()
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            word_set = frozenset(words(line))
            matches = (
                len(word_set & other) * denominator >= len(word_set | other) * numerator
                for other in seen
            )
            if not word_set or not (word_set in seen or any(matches)):
                kept_lines.append(line)
            seen.add(word_set)
        deduplicated.append(None if text is None else "\n".join(kept_lines))
    return deduplicated


def compute_target_volumes(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    """Allocate the volume by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(map(weights.get, uncapped))
        shares = {
            name: total_weight and remaining * weights[name] / total_weight
            for name in uncapped
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in uncapped
            if shares[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_words + 1, 1 if tokens else 0))
    shingles = [" ".join(tokens[n : n + shingle_words]).encode() for n in starts]
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_connected_components(nodes, is_linked: Callable) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {other for other in unvisited if is_linked(member, other)}
            unvisited -= neighbors
            members += neighbors
        components.append(set(members))
    return components


def top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return hits


def find_base_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_token_digests(processor, text: str | None) -> tuple[int, str, str]:
    ids = processor.encode(text or "", add_bos=True, add_eos=True)
    return (
        len(ids),
        sha256(struct.pack(f"<{len(ids)}I", *ids)),
        sha256(processor.decode(ids)),
    )
