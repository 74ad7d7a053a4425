"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow.parquet as pq
import regex

from starsift.sources.tables import table_path


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def group_by(rows: Iterable, key_fn: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def polarity(row: dict) -> str | None:
    rating = row["star_rating"]
    if rating is None or not regex.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", rating):
        return None
    return (
        "positive" if float(rating) >= 4 else "negative" if float(rating) < 3 else None
    )


def words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower())


def raw_sentences(body: str) -> list[str]:
    return body.strip().split(".")


def trimmed_sentences(body: str) -> list[str]:
    return [sentence.strip() for sentence in body.split(".") if sentence.strip()]


def top_product_reviews(data_dir: str) -> list[dict]:
    reviews = table(data_dir, "reviews")
    counts = Counter(
        row["product_id"] for row in reviews if row["product_id"] is not None
    )
    top_product = min(counts, key=lambda product: (-counts[product], product))
    return [row for row in reviews if row["product_id"] == top_product]


def sentence_weights(
    reviews: list[dict], split_fn: Callable[[str], list[str]]
) -> Counter:
    """Count the occurrences of each (polarity, sentence) pair."""
    return Counter(
        (polarity(row), sentence)
        for row in reviews
        if polarity(row) and row["review_body"] is not None
        for sentence in split_fn(row["review_body"])
    )


def load_encoder_weights(data_dir: str) -> dict[str, np.ndarray]:
    return {
        row["token"]: np.array(row["weights"])
        for row in table(data_dir, "encoder_weights")
    }


def encode(text: str | None, model: dict[str, np.ndarray]) -> np.ndarray | None:
    word_vectors = [model[word] for word in words(text) if word in model]
    return np.mean(word_vectors, axis=0) if word_vectors else None


def usable_vectors(data_dir: str) -> list[dict]:
    """Return the rows with a finite, nonzero, 512-dimensional embedding, sorted by vector ID."""
    valid_rows = []
    for row in table(data_dir, "review_vectors"):
        vector = np.array(row["embedding"] or [], dtype=float)
        if len(vector) == 512 and np.isfinite(vector).all() and vector.any():
            valid_rows.append(row)
    return sorted(valid_rows, key=lambda row: row["vector_id"])


def tag_uses(data_dir: str) -> list[tuple[str, str, str]]:
    """Return one (tag, owner, photo ID) tuple per tag occurrence."""
    records = (
        row["line"].strip().split("\t") for row in table(data_dir, "photo_lines")
    )
    photos = (fields for fields in records if len(fields) == 6 and fields[1].strip())
    return [
        (tag, fields[1].strip(), fields[0])
        for fields in photos
        for tag in fields[2].split()
    ]


def units(vectors) -> np.ndarray:
    matrix = np.array(vectors, dtype=float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def distance_matrix(vectors) -> np.ndarray:
    return 1 - units(vectors) @ units(vectors).T


def k_medoids(vectors, k: int) -> list[tuple[int, float]]:
    """Return each vector's medoid index and distance to it, using the full distance matrix."""
    exact_distances = distance_matrix(vectors)
    distances = exact_distances.round(9)
    indices = range(len(exact_distances))

    def find_medoid(members):
        return min(
            members, key=lambda i: (exact_distances[i, members].mean().round(9), i)
        )

    def find_nearest(i, medoids):
        return min(medoids, key=lambda m: (distances[i, m], m))

    medoids = {find_medoid(list(indices))}
    for _ in range(k - 1):
        neg_distance, farthest = min(
            (-distances[i, find_nearest(i, medoids)], i) for i in indices
        )
        if neg_distance < 0:
            medoids.add(farthest)
    for _ in range(20):
        clusters = group_by(
            indices, lambda i, current=medoids: find_nearest(i, current)
        )
        medoids = {find_medoid(members) for members in clusters.values()}
    return [
        (find_nearest(i, medoids), float(distances[i, find_nearest(i, medoids)]))
        for i in indices
    ]


def has_rank_near(
    value: int, values: list[int], target_rank: float, tolerance: float
) -> bool:
    """Return whether ``value`` has a 1-based rank within ``tolerance`` of ``target_rank``."""
    return any(
        v == value and abs(rank - target_rank) <= tolerance
        for rank, v in enumerate(sorted(values), 1)
    )
