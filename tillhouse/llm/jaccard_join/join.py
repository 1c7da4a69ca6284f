"""The grouped prefix join (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

With shingles sorted by ascending document frequency, two similar sets must share a shingle in their prefixes
(their first few shingles). Sets with the same size and prefix are grouped, pairs of groups are filtered, and
the remaining candidates are expanded into member pairs and verified.

Large clusters of duplicates are never expanded into pairs of rows. Identical sets are deduplicated first. Near
duplicates are batched into tiles, Spark joins only tiles with overlapping prefixes, and each tile pair emits
one row per linked member. When link counts are not needed, tiles in the same family (a large cluster already
known to be connected) are not paired at all.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    inline,
    octet_length,
    sha2,
    when,
    zeroifnull,
)

from tillhouse.llm.jaccard_join.shingles import (
    JaccardThreshold,
    build_ordered_sets,
    set_sizes,
)
from tillhouse.llm.jaccard_join.tiles import (
    FINDINGS_SCHEMA,
    TILES_SCHEMA,
    compare_tiles,
    cut_tiles,
)
from tillhouse.llm.support.corpus import Corpus, materialize_and_clean_up
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.tasks import (
    SLICE_BYTES,
    with_computed_columns,
    map_slices,
    to_utf8_bytes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import salted_lookup
from tillhouse.scratch import materialize


def link_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    A shingle is ``width`` consecutive words with ASCII letters lowercased, or all the words of a shorter text.
    Null or blank text has no shingles and no links. Duplicate rows are linked like any other copies. Adds:

    * ``n_shingles``: the number of distinct shingles in the document;
    * ``component_id``: the minimum ``doc_id`` in its connected component (null only if all the ids are null);
    * ``n_links``: the number of other documents it links to directly. Counting costs one matrix product per
      pair of tiles in a near-duplicate cluster; without ``count_links``, the cost is linear in cluster size.

    ``tile`` limits the number of sets a task compares at once and does not affect the result.
    """
    corpus = Corpus.of(docs)
    linked = _JaccardJoin(JaccardThreshold(width, percent), tile).linked_documents(
        corpus, count_links
    )
    if corpus.keys_are_ids:
        linked = linked.withColumn("component_id", col("component"))
    else:
        id_lookup = corpus.rows.select(
            col("key").alias("component"), col("doc_id").alias("component_id")
        )
        linked = salted_lookup(linked, id_lookup, "component", "key")
    with_sizes = with_computed_columns(
        corpus.rows, partial(set_sizes, width), "n_shingles long", to_utf8_bytes()
    )
    return corpus.restore(
        with_sizes.join(linked, "key", "left"),
        n_shingles=col("n_shingles"),
        component_id=coalesce("component_id", "doc_id"),
        **({"n_links": zeroifnull("links")} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, tile: int = 1024
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per component found by ``link_near_duplicates``."""
    corpus = Corpus.of(docs)
    linked = _JaccardJoin(JaccardThreshold(width, percent), tile).linked_documents(
        corpus, count_links=False
    )
    return corpus.restore(
        corpus.join(linked.where(col("key") != col("component")), "anti")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    similarity: JaccardThreshold
    tile: int

    def linked_documents(self, corpus: Corpus, count_links: bool) -> DataFrame:
        """Return ``key``, ``component`` (minimum key) and, if counted, ``links`` for each candidate document."""
        return materialize_and_clean_up(
            corpus.rows.sparkSession, partial(self._link, corpus, count_links)
        )

    def _link(self, corpus: Corpus, count_links: bool) -> DataFrame:
        # A set containing a shingle unique to its document cannot be an exact duplicate of another set.
        all_shared = octet_length("shingles") == 8 * col("size")
        dedup_key = when(all_shared, sha2("shingles", 256)).otherwise(
            col("key").cast("string")
        )
        sets = materialize(
            build_ordered_sets(corpus, self.similarity).withColumn(
                "identity", dedup_key
            )
        )
        distinct_sets = materialize(
            sets.groupBy("identity", "anchor", "size", "prefix").agg(
                F.min("key").alias("key"),
                count("*").alias("copies"),
                any_value("shingles").alias("shingles"),
            )
        )

        families = (
            _empty_families(distinct_sets)
            if count_links
            else self._large_families(distinct_sets)
        )
        tiles = self._tiles(distinct_sets, families)
        findings = self._findings(tiles, self._pairs_across_families(tiles))
        components = _find_components(
            distinct_sets, findings.select("key", "root").union(families)
        )
        set_results = distinct_sets.join(components, "key").select(
            "identity", "component", "key", "copies"
        )
        if count_links:
            link_counts = findings.groupBy("key").agg(F.sum("links").alias("links"))
            set_results = set_results.join(link_counts, "key").withColumn(
                "links", col("links") + col("copies") - 1
            )
        set_results = set_results.drop("key", "copies")
        return salted_lookup(
            sets.select("key", "identity"), set_results, "identity", "key"
        ).drop("identity")

    def _large_families(self, distinct_sets: DataFrame) -> DataFrame:
        """Return ``key`` and ``family`` for sets in clusters that exceed one tile and are cheap to prove connected.

        For each of its probes (prefix shingles), a tile is compared only with the first tile containing that probe.
        """
        exceeds_tile = (count("*") > self.tile) | (8 * F.sum("size") > SLICE_BYTES)

        def filter_to_large_groups(df: DataFrame, group_col: str) -> DataFrame:
            large_groups = (
                df.groupBy(group_col).agg(exceeds_tile.alias("large")).where("large")
            )
            return df.join(materialize(large_groups), group_col, "semi")

        candidates = filter_to_large_groups(distinct_sets, "anchor")
        if candidates.isEmpty():
            return _empty_families(distinct_sets)
        tiles = self._tiles(candidates, _empty_families(distinct_sets))
        probes = tiles.select(explode("probes").alias("probe"), "tile")
        first_tiles = probes.groupBy("probe").agg(F.min("tile").alias("other"))
        pairs = salted_lookup(probes, first_tiles, "probe", "tile").where(
            col("tile") != col("other")
        )
        components = _find_components(
            candidates, self._findings(tiles, pairs).select("key", "root")
        )
        with_components = materialize(
            candidates.select("key", "size").join(components, "key")
        )
        return filter_to_large_groups(with_components, "component").select(
            "key", col("component").alias("family")
        )

    def _tiles(self, distinct_sets: DataFrame, families: DataFrame) -> DataFrame:
        sort_cols = ["family", "anchor", "size", "prefix", "key"]
        sets = distinct_sets.join(families, "key", "left").select(
            "shingles", *sort_cols, "copies"
        )
        sorted_sets = sets.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return materialize(
            map_slices(
                sorted_sets,
                partial(cut_tiles, self.similarity, self.tile),
                TILES_SCHEMA,
            )
        )

    def _pairs_across_families(self, tiles: DataFrame) -> DataFrame:
        """Return (``tile``, ``other``) pairs from different families that share a probe and pass the size filter.

        Tiles are joined to the other families on each probe first, and only then to those families' tiles.
        """
        family = coalesce("family", "tile").alias("family")
        probes = tiles.select(
            explode("probes").alias("probe"), family, "tile", "smallest", "largest"
        )
        other_probes = probes.toDF(
            "probe", "other_family", "other", "other_smallest", "other_largest"
        )
        return (
            probes.join(
                other_probes.select("probe", "other_family").distinct(), "probe"
            )
            .where(col("family") < col("other_family"))
            .join(other_probes, ["probe", "other_family"])
            .where(
                100 * col("largest") >= self.similarity.percent * col("other_smallest")
            )
            .where(
                100 * col("other_largest") >= self.similarity.percent * col("smallest")
            )
        )

    def _findings(self, tiles: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compare the given tile pairs and combine their matches with those found within each tile."""
        contents = tiles.select("tile", "content")
        pair_contents = pairs.select("tile", "other").distinct().join(contents, "tile")
        pair_contents = pair_contents.join(
            contents.toDF("other", "other_content"), "other"
        )
        # Compressed tiles are small but expensive to compare, so fix the partition count to prevent coalescing by size.
        num_partitions = int(
            tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = pair_contents.repartition(
            num_partitions, "tile", "other"
        ).select("content", "other_content")
        cross_tile_findings = map_slices(
            repartitioned, partial(compare_tiles, self.similarity), FINDINGS_SCHEMA
        )
        all_findings = cross_tile_findings.union(tiles.select(inline("findings")))
        return materialize(
            all_findings.groupBy("key", "root").agg(F.sum("links").alias("links"))
        )


def _empty_families(distinct_sets: DataFrame) -> DataFrame:
    return distinct_sets.select("key", col("key").alias("family")).limit(0)


def _find_components(distinct_sets: DataFrame, key_pairs: DataFrame) -> DataFrame:
    edges = key_pairs.toDF("a", "b").where(col("a") != col("b"))
    return connected_components(
        distinct_sets.select(col("key").alias("node")), edges
    ).toDF("key", "component")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, near-duplicate component at 80% similarity, and link count."""
    linked = link_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return linked.drop("text")
