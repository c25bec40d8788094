"""Community detection on the co-occurrence graph of diagnosis codes, without relying on fixed code ranges.

Two codes share an edge when they co-occur significantly more often than expected by chance. Co-occurrence is counted
per stay rather than per patient: a stay has at most three codes, and a placeholder patient cannot connect every code
to every other.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardline.functions import clinical
from wardline.operators.joins import join_lookup
from wardline.schema import DIAGNOSIS_COLUMNS
from wardline.storage import materialize


def code_communities(
    bronze: DataFrame, min_stays: int = 3, min_z: float = 3.0
) -> DataFrame:
    """Return one row per code with its cohesion and its ``community``, named after the most frequent member.

    ``n_links`` is the code's degree, and ``cohesion`` is the fraction of its edge weight within the community.
    An isolated code forms a singleton community with null cohesion.
    """
    normalized_codes = array(*map(clinical.diagnosis_code, DIAGNOSIS_COLUMNS))
    stay_codes = sort_array(array_distinct(array_compact(normalized_codes))).alias(
        "codes"
    )
    code_sets = materialize(bronze.groupBy(stay_codes).count(), "code-sets")
    code_counts = (
        code_sets.select(explode("codes").alias("code"), "count")
        .groupBy("code")
        .agg(F.sum("count").alias("n"))
    )
    code_counts = materialize(code_counts, "codes")
    edges = materialize(
        _build_edges(code_sets, code_counts, min_stays, min_z), "code-links"
    )
    labels = propagate_labels(edges)

    members = code_counts.join(
        _compute_cohesion(edges, labels), "code", "left"
    ).withColumn("label", coalesce("label", "code"))
    members = materialize(members, "members")
    communities = members.groupBy("label").agg(
        min_by("code", struct(-col("n"), "code")).alias("community"),
        count("*").alias("community_size"),
    )
    return join_lookup(members, communities, ["label"], "inner").select(
        col("code").alias("diag_code"),
        clinical.diagnosis_group("code").alias("diag_group"),
        col("n").alias("n_encounters"),
        "community",
        "community_size",
        zeroifnull("n_links").alias("n_links"),
        "cohesion",
    )


def _build_edges(
    code_sets: DataFrame, code_counts: DataFrame, min_stays: int, min_z: float
) -> DataFrame:
    """Return each edge in both directions, weighted by observed minus expected co-occurrences."""
    pair_structs = [
        struct(get("codes", i).alias("a"), get("codes", j).alias("b"))
        for i, j in combinations(range(len(DIAGNOSIS_COLUMNS)), 2)
    ]
    pairs = (
        code_sets.select(inline(array(*pair_structs)), "count")
        .dropna()
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n"))
    )
    pairs = materialize(pairs.filter(col("n") >= min_stays), "code-pairs")
    for endpoint in ("a", "b"):
        pairs = join_lookup(
            pairs, code_counts.toDF(endpoint, f"n_{endpoint}"), [endpoint], "inner"
        )
    n_coded_stays = code_sets.filter(size("codes") > 0).agg(F.sum("count")).scalar()
    expected = col("n_a") / n_coded_stays * col("n_b")
    excess = col("n") - expected
    significant_pairs = pairs.filter(excess >= min_z * sqrt(expected)).withColumn(
        "weight", ceil(excess)
    )
    return significant_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (code, other)", "weight"
    )


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Run weighted label propagation to convergence: each code adopts the highest-weight label in its neighbourhood.

    Each code has a self-loop with its maximum edge weight, and ties go to the smaller label. Updates are synchronous
    and can oscillate, so once a state repeats, adjacent codes no longer update in the same iteration. Every update
    then increases the intra-community weight or lowers a label, which guarantees termination.
    """
    self_loops = edges.groupBy("code").agg(
        col("code").alias("other"), F.max("weight").alias("weight")
    )
    adjacency = materialize(edges.unionByName(self_loops), "voters")
    votes = adjacency.withColumn("label", col("other"))
    seen_states = set()
    cycle_detected = False
    label_changed = col("label") != col("held")
    while True:
        label_weights = votes.groupBy("code", "label").agg(
            F.sum("weight").alias("weight"),
            F.max(col("code") == col("other")).alias("is_own"),
        )
        best_label = min_by("label", struct(-col("weight"), "label"))
        current_label = max_by("label", "is_own")
        assignments = materialize(
            label_weights.groupBy("code").agg(
                best_label.alias("label"), current_label.alias("held")
            ),
            "labels",
        )
        n_changed, state_hash = assignments.agg(
            count_if(label_changed), bit_xor(xxhash64("code", "label"))
        ).first()
        if not n_changed:
            return assignments.drop("held")
        cycle_detected = cycle_detected or state_hash in seen_states
        seen_states.add(state_hash)
        if cycle_detected:
            assignments = _defer_conflicting_updates(
                assignments, assignments.filter(label_changed), edges
            )
        votes = join_lookup(
            adjacency,
            assignments.select(col("code").alias("other"), "label"),
            ["other"],
            "inner",
        )


def _defer_conflicting_updates(
    assignments: DataFrame, updates: DataFrame, edges: DataFrame
) -> DataFrame:
    """Keep a code's current label if a neighbour that precedes it in hash order has a pending update."""
    code_key, neighbour_key = (
        struct(xxhash64(name).alias("hash"), col(name).alias("name"))
        for name in ("code", "other")
    )
    conflicts = join_lookup(
        edges.filter(neighbour_key < code_key),
        updates.select(col("code").alias("other")),
        ["other"],
        "left_semi",
    )
    deferred = materialize(
        conflicts.select("code", lit(True).alias("waits")).distinct(), "waiting"
    )
    label = when(col("waits"), col("held")).otherwise(col("label"))
    return materialize(
        join_lookup(assignments, deferred, ["code"]).select(
            "code", label.alias("label")
        ),
        "labels",
    )


def _compute_cohesion(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each connected code's label, degree, and fraction of edge weight within its community."""
    labelled_edges = join_lookup(
        edges, labels.toDF("other", "other_label"), ["other"], "inner"
    )
    internal_weight = when(col("label") == col("other_label"), col("weight")).otherwise(
        0
    )
    return (
        join_lookup(labelled_edges, labels, ["code"], "inner")
        .groupBy("code", "label")
        .agg(
            count("*").alias("n_links"),
            (F.sum(internal_weight) / F.sum("weight")).alias("cohesion"),
        )
    )
