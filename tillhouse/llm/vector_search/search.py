"""Two-phase similarity search with vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

1. Filter: vectors are hash-partitioned into blocks, and each block is quantised once, to a few bits per component.
   Every query is scanned against these approximations, which give a lower and an upper bound on each distance.
   The query's k-th smallest upper bound over all blocks is a pruning threshold that no result can exceed.
2. Refine: a query probes only the blocks that have a lower bound within its threshold, usually a few times k.
   In each, exact vectors are read in lower-bound order until no remaining vector can beat the k-th result.

Only the approximations are compared with every query, so the exact vectors are not replicated per query batch.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.llm.support.corpus import materialize_and_clean_up
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.tasks import prepare_workers
from tillhouse.llm.vector_search.blocks import (
    FILES_SCHEMA,
    SCANS_SCHEMA,
    quantise,
    refine_candidates,
    scan_approximations,
)
from tillhouse.operators.ranking import keep_first, top_n_per_group
from tillhouse.scratch import materialize, materialize_with_metrics

# A quantised component is an eighth the size of an exact one, so one task scans a group of this many files.
_FILES_PER_GROUP = 8


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 8,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, breaking ties by smaller id.

    Both inputs have ``vec_id`` and ``embedding``; a vector with the query's own id is excluded. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Integer embeddings are scored exactly, as longs
    that saturate on overflow, and others as doubles.

    Rows with a null id, a null embedding or a null or non-finite component are dropped. Shorter embeddings are
    treated as zero-padded, and duplicate ids keep only the embedding that sorts first. Other columns are
    ignored, and an empty input returns no rows. A task holds about ``block_values`` vector components and as
    many query components; neither that nor ``bits`` (1 to 8 per component) affects the result.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k is at least 1, and cells have 1 to 8 bits")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    prepare_workers(vectors.sparkSession)
    return materialize_and_clean_up(
        vectors.sparkSession,
        partial(
            InnerProductSearch(k, bits, block_values, sql_type).run, vectors, queries
        ),
    )


@dataclass(frozen=True)
class InnerProductSearch:
    """The steps of ``top_inner_products``. ``kind`` is the SQL type of components and scores."""

    k: int
    bits: int
    block_values: int
    kind: str

    def run(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        vectors, _, vector_dim = _prepare_embeddings(vectors, self.kind)
        queries, num_queries, query_dim = _prepare_embeddings(queries, self.kind)
        queries = materialize(queries.withColumnRenamed("vec_id", "query_id"))
        queries_per_task = max(
            self.block_values // max(vector_dim, query_dim, self.k), 1
        )

        vectors, num_blocks = self.in_blocks(vectors, vector_dim)
        scans = self.scans(
            vectors,
            num_blocks,
            queries,
            max(math.ceil(num_queries / queries_per_task), 1),
        )
        candidates = self.winners(
            vectors, queries, self.visits(scans), queries_per_task
        )
        ranked = top_n_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], self.k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def in_blocks(self, vectors: DataFrame, dim: int) -> tuple[DataFrame, int]:
        """Assign each candidate vector to a ``block``, and return the vectors and the number of blocks.

        Identical vectors tie, so only the ``k`` with the smallest ids can be returned, plus one in case the
        query is among them. Further duplicates would only make their queries probe every block.
        """
        candidates = top_n_per_group(
            vectors, ["embedding"], ["vec_id"], self.k + 1, "copy"
        ).drop("copy")
        materialized, (num_vectors,) = materialize_with_metrics(candidates, count("*"))
        num_blocks = max(
            math.ceil(num_vectors * dim / self.block_values),
            _get_default_parallelism(vectors),
        )
        return (
            materialized.withColumn("block", _hash_partition_id(num_blocks, "vec_id")),
            num_blocks,
        )

    def scans(
        self, vectors: DataFrame, num_blocks: int, queries: DataFrame, batches: int
    ) -> DataFrame:
        """Scan each query batch against each group of approximation files, returning ``SCANS_SCHEMA`` rows."""

        def quantise_block(block: pa.Table) -> pa.Table:
            return quantise(block, self.bits)

        def scan_file_group(file_group: pa.Table, batch: pa.Table) -> pa.Table:
            return scan_approximations(file_group, batch, self.k)

        num_groups = math.ceil(
            max(
                num_blocks / _FILES_PER_GROUP,
                _get_default_parallelism(vectors) / batches,
            )
        )
        files = vectors.groupBy("block").applyInArrow(quantise_block, FILES_SCHEMA)
        keyed_files = files.withColumns(
            {
                "shelf": col("block") % num_groups,
                "batch": _explode_partition_ids(batches),
            }
        )
        keyed_queries = queries.withColumns(
            {
                "shelf": _explode_partition_ids(num_groups),
                "batch": _hash_partition_id(batches, "query_id"),
            }
        )
        cogrouped = keyed_files.groupBy("shelf", "batch").cogroup(
            keyed_queries.groupBy("shelf", "batch")
        )
        return materialize(cogrouped.applyInArrow(scan_file_group, SCANS_SCHEMA))

    def visits(self, scans: DataFrame) -> DataFrame:
        """Return one row per ``query_id`` and candidate ``block``, with the pruning threshold as ``limit``."""
        upper_bounds = scans.select("query_id", explode("uppers").alias("limit"))
        thresholds = top_n_per_group(
            upper_bounds, ["query_id"], ["limit"], self.k, "place"
        ).where(col("place") == self.k)
        block_bounds = scans.join(thresholds, "query_id").select(
            "query_id", "limit", inline(arrays_zip("block", "lower"))
        )
        return materialize(
            block_bounds.where(col("lower") <= col("limit")).drop("lower")
        )

    def winners(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        probes: DataFrame,
        queries_per_task: int,
    ) -> DataFrame:
        """Return the exact top matches per query and block. Hot blocks are replicated and their queries salted."""

        def refine_block(block: pa.Table, block_queries: pa.Table) -> pa.Table:
            return refine_candidates(block, block_queries, self.k, self.bits)

        num_replicas = ceil(count("*") / queries_per_task).cast("int")
        replica_counts = materialize(
            probes.groupBy("block").agg(num_replicas.alias("copies"))
        )
        replicated_vectors = vectors.join(replica_counts, "block").withColumn(
            "copy", _explode_partition_ids(col("copies"))
        )
        salted_queries = probes.join(replica_counts, "block").withColumn(
            "copy", _hash_partition_id(col("copies"), "query_id")
        )
        salted_queries = salted_queries.drop("copies").join(queries, "query_id")
        cogrouped = replicated_vectors.groupBy("block", "copy").cogroup(
            salted_queries.groupBy("block", "copy")
        )
        return cogrouped.applyInArrow(
            refine_block, f"query_id long, vec_id long, score {self.kind}"
        )


def _all_finite(embedding: Column) -> Column:
    return forall(
        embedding,
        lambda value: coalesce(F.abs(value.cast("double")) < math.inf, lit(False)),
    )


def _prepare_embeddings(df: DataFrame, sql_type: str) -> tuple[DataFrame, int, int]:
    """Return the valid embeddings deduplicated by id, their count and their maximum dimension."""
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{sql_type}>")
    )
    valid = typed.where(col("vec_id").isNotNull() & _all_finite(col("embedding")))
    num_rows, num_ids, max_dim = valid.agg(
        count("*"), count_distinct("vec_id"), F.max(size("embedding"))
    ).first()
    return (
        (valid if num_rows == num_ids else keep_first(valid, ["vec_id"])),
        num_ids,
        max_dim or 1,
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _hash_partition_id(num_partitions: Column | int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: Column | int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions) - 1))


def fixed_point(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Replace each component ``x`` with ``floor(scale * x)``, so that scores are reproducible across machines.

    An embedding with a null or non-finite component becomes null.
    """
    embedding = col("embedding")
    scaled = transform(embedding, lambda value: floor(value.cast("double") * scale))
    return embeddings.withColumn("embedding", when(_all_finite(embedding), scaled))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by fixed-point inner product for each ``vec_id`` divisible by 50."""
    vectors = fixed_point(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return top_inner_products(vectors, vectors.where(col("vec_id") % 50 == 0))
