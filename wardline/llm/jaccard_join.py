"""A self-join of documents on the Jaccard similarity of their word shingles, with results reported per document.

Exact duplicates are collapsed into one text before the join. The Chosen Path recursion produces candidate groups, and
the links within each group are then verified against the full shingle sets.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from wardline.errors import UsageError
from wardline.llm.chosen_path import ChosenPath, compute_signatures
from wardline.llm.group_links import GroupLinks, SpanningLinks
from wardline.llm.shingles import shingle_hashes
from wardline.llm.tasks import (
    BLOCK_BYTES,
    pack_columns,
    materialize_and_join,
    map_texts,
    unpack_columns,
)
from wardline.operators.components import connected_components
from wardline.operators.joins import join_shuffled
from wardline.operators.reshape import union_all
from wardline.storage import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace and not normalized; a text with fewer words is a single shingle. There are no
    false positives, and a true link is found with probability at least ``recall``, much higher above the threshold.
    ``bucket_size`` is the largest bucket that is compared by brute force instead of being split again.

    Null, empty and blank texts have no links. Every row is a document, so duplicate rows are linked to each other. Rows
    with a null id are included, but a cluster's id is null only if all of its ids are. Texts are never truncated.
    Other columns are preserved unless an output column has the same name, and empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 1024

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.bucket_size > 1
        ):
            raise UsageError(
                "Need 0 < threshold <= 1, 0 < recall < 1, shingle_words > 0 and bucket_size > 1"
            )

    def with_classes(self, docs: DataFrame) -> DataFrame:
        """Add ``n_links``, the number of linked documents, and ``class_id``, the smallest id in the cluster."""
        output_cols = {name: col(name) for name in ("class_id", "n_links")}
        return unpack_columns(
            self._classify(docs, GroupLinks), docs.columns, output_cols
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster. Links that cannot change the clusters are skipped."""
        clustered = self._classify(docs, SpanningLinks)
        min_id_rows = clustered.filter(
            col("component").isNotNull() & col("doc_id").eqNullSafe(col("class_id"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("component").orderBy("node", to_json("carried"))
        )
        representatives = (
            min_id_rows.withColumn("place", row_number)
            .filter(col("place") == 1)
            .drop("place")
        )
        return unpack_columns(
            clustered.filter(col("component").isNull()).union(representatives),
            docs.columns,
            {},
        )

    def _classify(
        self, docs: DataFrame, link_finder_cls: type[GroupLinks]
    ) -> DataFrame:
        text = col("text").cast("string")
        key_cols = [
            col("doc_id").cast("long").alias("doc_id"),
            _hash_text(text).alias("node"),
        ]
        rows = docs.select(
            *key_cols, octet_length(text).alias("n_bytes"), text.alias("text")
        )
        texts = self._distinct_texts(rows)
        candidates = ChosenPath(
            self.threshold, self.recall, self.bucket_size
        ).candidate_links(texts)
        groups = connected_components(candidates).withColumnRenamed(
            "component", "group"
        )
        groups = join_shuffled(
            groups, texts.select("node", "rank", "copies"), ["node"], "inner"
        )
        members = materialize(
            materialize_and_join(rows.drop("doc_id"), groups, "node").dropDuplicates(
                ["node"]
            ),
            "members",
        )
        link_finder = link_finder_cls(
            self.threshold, self.shingle_words, BLOCK_BYTES.value(docs.sparkSession)
        )
        clusters = _assign_clusters(
            texts, materialize(link_finder.find(members), "links")
        )
        return materialize_and_join(
            docs.select(*key_cols, pack_columns(docs)), clusters, "node", "left"
        ).withColumns(
            {
                "class_id": coalesce("class_id", "doc_id"),
                "n_links": coalesce("n_links", lit(0)),
            }
        )

    def _distinct_texts(self, rows: DataFrame) -> DataFrame:
        """Materialize one row per distinct non-blank text, with its ``copies``, ``signature`` and ``rank``.

        Ranks order the texts by their smallest id, so the smallest rank in a cluster contains the cluster id.
        """

        def compute_text_signatures(texts: pa.Array) -> pa.Array:
            return compute_signatures(*shingle_hashes(texts, self.shingle_words))

        with_signatures = rows.withColumn(
            "signature",
            map_texts(
                rows.sparkSession, col("text"), compute_text_signatures, "binary"
            ),
        )
        rank = struct(
            F.min("doc_id").isNull().alias("lacks_id"),
            F.min("doc_id").alias("first_id"),
            "node",
        )
        texts = with_signatures.groupBy("node").agg(
            count("*").alias("copies"),
            rank.alias("rank"),
            first("signature").alias("signature"),
        )
        return materialize(texts.filter(col("signature").isNotNull()), "texts")


def _hash_text(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(substring(sha2(text, 256), 1, 32))


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component``, ``class_id`` and ``n_links`` for each text that has a link or an exact duplicate."""
    duplicate_counts = texts.select("rank", (col("copies") - 1).alias("n_links"))
    components = connected_components(links.select("rank", "root")).withColumnRenamed(
        "node", "rank"
    )
    root_rank = coalesce(F.min("component"), "rank")
    members = (
        union_all([duplicate_counts, links.drop("root"), components])
        .groupBy("rank")
        .agg(
            root_rank["node"].alias("component"),
            root_rank["first_id"].alias("class_id"),
            F.sum("n_links").alias("n_links"),
        )
    )
    return members.filter(col("n_links") > 0).select(
        "rank.node", "component", "class_id", "n_links"
    )
