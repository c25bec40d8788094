import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
    split_words,
)
from wardline.llm import queries
from wardline.llm.chosen_path import ChosenPath
from wardline.llm.group_links import GroupLinks, SpanningLinks
from wardline.llm.jaccard_join import JaccardJoin


def brute_force_clusters(rows):
    """Compute each row's document id, cluster id and link count from all-pairs Jaccard similarity."""
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in (split_words(t) for _, t in rows)
    ]
    clusters = [{row} for row in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if 0 < 4 * max_size <= 5 * min_size and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * (min_size + max_size):
            n_links.update((a, b))
            for row in (merged := clusters[a] | clusters[b]):
                clusters[row] = merged
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in clusters
    ]
    return Counter(zip(ids, cluster_ids, (n_links[row] for row in range(len(rows)))))


def summarize_clusters(result):
    return Counter((row.doc_id, row.class_id, row.n_links) for row in result)


def make_single_group(spark, texts):
    rows = [
        (b"group", b"%d" % rank, rank, 1, len(text), text)
        for rank, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(
        rows,
        "group binary, node binary, rank int, copies long, n_bytes int, text string",
    )
    return members_df.coalesce(2)


def make_edge_case_corpus():
    rng = random.Random(3)
    unique_words = [f"u{n}" for n in range(104)]
    chain = [random_words(rng, 200)]
    for _ in range(5):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Sharing 80 of 100 shingles is exactly at the threshold, and 79 is just below it.
    texts = [unique_words, unique_words[:84], unique_words[21:], *chain]
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), *enumerate(map(" ".join, texts), 100)]
    rows += [(None, "one"), (None, "only nulls"), (None, "only  nulls")]
    return rows + [(50, "twice"), (50, "twice"), (50, "else")]


def test_clustering_handles_edge_cases_transitive_links_and_threshold_boundary(spark):
    rows = make_edge_case_corpus()
    result = (
        JaccardJoin()
        .with_classes(
            with_conflicting_columns(documents(spark, rows), "class_id", "n_links")
        )
        .collect()
    )
    assert summarize_clusters(result) == brute_force_clusters(rows)
    assert {
        (100, 100, 1),
        (101, 100, 1),
        (102, 102, 0),
        (108, 103, 1),
        (9, 9, 0),
    } <= set(summarize_clusters(result))
    assert preserves_conflicting_columns(result)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_corpus()), "class_id"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*range(12), 100, 102, 103, None, 50, 50]
    )


def test_skewed_groups_are_split_without_losing_links(spark, small_blocks, as_if_large):
    rng = random.Random(4)
    base = random_words(rng, 120)
    boilerplate = random_words(rng, 40)
    boilerplate_texts = [boilerplate + random_words(rng, 40) for _ in range(60)]
    texts = (
        [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(100)]
        + [base] * 40
        + boilerplate_texts
    )
    texts += [apply_random_edits(rng, text, 1) for text in boilerplate_texts[:20]]
    rows = list(enumerate(" ".join(text) for text in rng.sample(texts, len(texts))))
    assert summarize_clusters(
        JaccardJoin(bucket_size=8).with_classes(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows)


def test_highly_similar_documents_are_counted_without_pairwise_comparison(spark):
    rng = random.Random(6)
    base = random_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, base, n_edits))
        for n_edits in [1] * 300 + [3] * 4
    ]
    links = (
        GroupLinks(threshold=0.8, shingle_words=5, slice_bytes=16_000)
        .find(make_single_group(spark, texts))
        .collect()
    )
    n_links = Counter()
    for link in links:
        n_links[link.rank] += link.n_links
    assert n_links == Counter(
        {doc_id: n for doc_id, _, n in brute_force_clusters(list(enumerate(texts)))}
    )
    # Each core member is counted once and compared with the one non-core slice, versus 17 slices without the core.
    assert max(Counter(link.rank for link in links if link.rank < 300).values()) == 2


def test_loosely_similar_documents_are_connected_without_all_pairs_comparison(spark):
    rng = random.Random(7)
    base = random_words(rng, 400, 10**9)
    # Excerpts that start far apart have no direct link, so they are only connected through intermediate excerpts.
    texts = [
        " ".join(apply_random_edits(rng, base[start : start + 300], 1))
        for start in rng.choices(range(100), k=400)
    ]
    links = (
        SpanningLinks(threshold=0.8, shingle_words=5, slice_bytes=130_000)
        .find(make_single_group(spark, texts))
        .collect()
    )
    assert sorted((link.rank, link.root) for link in links) == [
        (rank, 0) for rank in range(400)
    ]


def test_deduplicate_keeps_one_row_per_cluster_in_large_loosely_similar_group(
    spark, small_blocks
):
    rng = random.Random(8)
    base = random_words(rng, 120)
    variant = apply_random_edits(rng, base, 5)
    texts = [
        apply_random_edits(rng, rng.choice([base, base, variant]), rng.randrange(1, 4))
        for _ in range(150)
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:10])))
    retained_ids = sorted(
        row.doc_id
        for row in JaccardJoin().deduplicate(documents(spark, rows)).collect()
    )
    assert (
        retained_ids
        == sorted({cluster_id for _, cluster_id, _ in brute_force_clusters(rows)})
        and 2 < len(retained_ids) < 120
    )


def test_pairs_at_threshold_meet_configured_recall(spark):
    rng = random.Random(5)
    originals = [random_words(rng, 104, 10**9) for _ in range(1000)]
    rows = enumerate(
        " ".join(words[:length]) for words in originals for length in (104, 84)
    )
    assert (
        JaccardJoin(recall=0.9)
        .with_classes(documents(spark, rows))
        .filter("n_links = 1")
        .count()
        >= 0.9 * 2000
    )


def test_required_runs_increase_with_recursion_depth():
    search = ChosenPath(threshold=0.8, recall=0.999, bucket_size=8)
    # One level misses a pair with probability 0.75 * 0.2 + 0.25 * 0.04 = 0.16, and 0.16 ** 4 is just under 0.001.
    assert search.runs_needed(1) == 4 < search.runs_needed(9) < search.runs_needed(30)
    assert ChosenPath(threshold=1.0, recall=0.999, bucket_size=8).runs_needed(9) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert summarize_clusters(
        JaccardJoin().with_classes(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows)


def test_near_duplicate_job_matches_brute_force(spark, medium_data, given_documents):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in given_documents]
    )
    assert (
        summarize_clusters(queries.near_duplicate_classes(spark, medium_data).collect())
        == expected
    )
