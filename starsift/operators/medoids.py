"""Per-group k-medoids clustering by cosine distance.

The first medoid is the group's most central member, and each subsequent one is the member farthest
from its nearest medoid. Each iteration assigns every member to its nearest medoid, then makes each
cluster's most central member its new medoid. Distances are rounded before comparison and ties are
broken by smallest id, so the in-memory and distributed implementations give the same result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_list,
    desc,
    get,
    struct,
)

from starsift import settings
from starsift.functions.vectors import SCORE_DECIMALS, rounded
from starsift.operators.arrays import extend
from starsift.operators.batches import (
    VectorBatch,
    cluster_by_keys,
    map_whole_groups,
    build_schema,
    unit_vectors,
)
from starsift.operators.centrality import distances_to_anchors, mean_distances
from starsift.operators.encoding import Vectors
from starsift.operators.ranking import first_per_group
from starsift.operators.skew import HotGroups
from starsift.sources.scratch import cached, materialize


def k_medoids(
    df: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    id_column: str,
    k: int,
    max_iterations: int = 20,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each row the ``medoid_id`` of its nearest medoid and the rounded ``distance`` to it.

    ``id_column`` must be unique. A group with fewer than ``k`` distinct directions gets fewer
    medoids.
    """
    columns = [*keys, id_column, *keep]

    def solve_groups(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            medoid_ids, distances = [], []
            for group in batch.groups(keys):
                medoid_indices, distance = _solve_in_memory(
                    group.units, k, max_iterations
                )
                medoid_ids.append(group.rows[id_column].take(medoid_indices))
                distances.append(distance)
            yield extend(
                batch.rows,
                medoid_id=pa.concat_arrays(medoid_ids),
                distance=np.hstack(distances),
            )

    large_groups = HotGroups.find(df, keys, settings.IN_MEMORY_ROWS)
    small_df = cluster_by_keys(large_groups.outside(df), keys, order=[id_column])
    result_fields = f"medoid_id {dict(df.dtypes)[id_column]}, distance double"
    schema = build_schema(df, columns, result_fields)
    assigned = map_whole_groups(
        small_df, keys, vectors, [id_column, *keep], solve_groups, schema
    )
    if not large_groups:
        return assigned
    large_df = materialize(large_groups.inside(df).select(vectors.along_with(columns)))
    search = _DistributedMedoidSearch(large_df, large_groups, vectors, id_column, k)
    return assigned.unionByName(search.assign(search.medoids(max_iterations), keep))


def _solve_in_memory(
    units: np.ndarray, k: int, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's medoid and the distance to it. Rows must be sorted by id."""

    def cosine_distances(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.abs(np.round(1 - rows @ targets.T, SCORE_DECIMALS))

    def find_medoid(member_indices: np.ndarray) -> int:
        member_units = units[member_indices]
        return member_indices[
            cosine_distances(member_units, member_units.mean(axis=0)).argmin()
        ]

    medoids = [find_medoid(np.arange(len(units)))]
    for _ in range(k - 1):
        min_distances = cosine_distances(units, units[medoids]).min(axis=1)
        if min_distances.max() > 0:
            medoids = sorted([*medoids, min_distances.argmax()])
    distances = cosine_distances(units, units[medoids])
    for _ in range(max_iterations):
        labels = distances.argmin(axis=1)
        new_medoids = sorted(
            find_medoid(np.flatnonzero(labels == i)) for i in np.unique(labels)
        )
        if new_medoids == medoids:
            break
        medoids = new_medoids
        distances = cosine_distances(units, units[new_medoids])
    return np.array(medoids)[distances.argmin(axis=1)], distances.min(axis=1)


@dataclass(frozen=True)
class _DistributedMedoidSearch:
    """Runs k-medoids as iterative Spark jobs. Medoid DataFrames hold group keys and member ids."""

    members: DataFrame
    groups: HotGroups
    vectors: Vectors
    id_column: str
    k: int

    def medoids(self, max_iterations: int) -> DataFrame:
        keys, id_column = self.groups.keys, self.id_column
        medoids = self._most_central(self.members, keys)
        for _ in range(self.k - 1):
            candidates = self.assign(medoids).filter(col("distance") > 0)
            farthest = first_per_group(candidates, keys, [desc("distance"), id_column])
            medoids = materialize(medoids.unionByName(farthest.select(medoids.columns)))
        for _ in range(max_iterations):
            with cached(self.assign(medoids, [self.vectors.column])) as assigned:
                new_medoids = self._most_central(assigned, [*keys, "medoid_id"])
            id_counts = new_medoids.unionByName(medoids).groupBy(id_column).count()
            if id_counts.filter(col("count") == 1).isEmpty():
                break
            medoids = new_medoids
        return medoids

    def assign(self, medoids: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        keys, id_column = self.groups.keys, self.id_column
        medoid_indices = range(self.k)
        medoid_rows = self.members.join(
            medoids.select(id_column), id_column, "left_semi"
        )
        anchors = (
            unit_vectors(medoid_rows, self.vectors, [*keys, id_column])
            .groupBy(*keys)
            .agg(collect_list(struct(id_column, "unit")).alias("medoids"))
            .select(
                *keys,
                col("medoids")[id_column].alias("_ids"),
                *(
                    get("medoids", i)["unit"].alias(f"_unit_{i}")
                    for i in medoid_indices
                ),
            )
        )
        columns = [*keys, id_column, *keep]
        distances = distances_to_anchors(
            self.members,
            anchors,
            self.groups,
            self.vectors,
            [*columns, "_ids"],
            {f"_to_{i}": f"_unit_{i}" for i in medoid_indices},
        )
        candidates = arrays_zip(
            array(*(rounded(f"_to_{i}") for i in medoid_indices)).alias("distance"),
            col("_ids").alias("medoid_id"),
        )
        nearest = array_min(F.slice(candidates, 1, array_size("_ids")))
        return distances.withColumn("_nearest", nearest).select(
            *columns, "_nearest.medoid_id", "_nearest.distance"
        )

    def _most_central(
        self, members: DataFrame, cluster_keys: Sequence[str]
    ) -> DataFrame:
        scored = mean_distances(members, cluster_keys, self.vectors, [self.id_column])
        medoids = first_per_group(
            scored, cluster_keys, [rounded("mean_distance"), self.id_column]
        )
        return materialize(medoids.select(*self.groups.keys, self.id_column))
