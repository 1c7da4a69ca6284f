"""Detection of purchases charged twice under different transaction ids."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.clock import period_index
from tillhouse.operators.frames import salted_lookup, union_all, filter_not_null
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.sources.tables import single_partition
from tillhouse.streaming.runner import LiveTable, StreamRunner, batch_id_column
from tillhouse.streaming.windows import LATENESS_LIMIT

_PURCHASE_KEYS = ("id_cliente", "sucursal", "producto", "total_gtq")
_CHARGE_COLUMNS = ("id_transaccion", "evento_ts", *_PURCHASE_KEYS)
_GROUP_KEYS = (*_PURCHASE_KEYS, "periodo")
_PAIR_SCHEMA = (
    "id_primera long, ts_primera timestamp, id_segunda long, ts_segunda timestamp, "
    "id_cliente long, sucursal string, producto string, total_gtq double, lote long"
)


def find_double_charges(
    charges: DataFrame, max_gap: timedelta, tile: int = 512
) -> DataFrame:
    """Return pairs of distinct charges for the same purchase, at most ``max_gap`` apart, with at least one ``nuevo``.

    Charges are bucketed by transaction id, and only bucket pairs with different ids are exploded, so retries
    that reuse an id are never compared with each other. If a till generates a new id per retry, the group's
    self-join is split into tiles of about ``tile`` by ``tile`` buckets, distributed across the cluster.
    """
    buckets = _bucket_charges(_find_candidate_charges(charges, max_gap), tile)

    def build_join_side(
        suffix: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return buckets.select(
            *_GROUP_KEYS,
            *(col(name).alias(f"{name}_{suffix}") for name in ("id", "haz", "cobros")),
            _hash_bucket("lado", "id", "haz").alias(hashed_axis),
            explode(sequence(lit(1), "lado")).alias(replicated_axis),
        )

    # Set the partition count explicitly: tiles and buckets are small in bytes but expand into many pairs.
    num_partitions = int(charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*_GROUP_KEYS, "fila", "columna"]
    first_ts = col("ts_primera")
    second_ts = col("ts_segunda")
    return (
        build_join_side("primera", "fila", "columna")
        .repartition(num_partitions, *join_keys)
        .join(
            build_join_side("segunda", "columna", "fila").hint("shuffle_hash"),
            join_keys,
        )
        .where(col("id_primera") != col("id_segunda"))
        .repartition(
            num_partitions, "id_primera", "haz_primera", "id_segunda", "haz_segunda"
        )
        .select("*", inline("cobros_segunda").alias("ts_segunda", "segunda_nueva"))
        .where(col("periodo") == period_index("ts_segunda", max_gap))
        .select("*", inline("cobros_primera").alias("ts_primera", "primera_nueva"))
        .where(second_ts.between(first_ts, first_ts + max_gap))
        .where((first_ts < second_ts) | (col("id_primera") < col("id_segunda")))
        .where(col("primera_nueva") | col("segunda_nueva"))
        .select("id_primera", "ts_primera", "id_segunda", "ts_segunda", *_PURCHASE_KEYS)
    )


def _hash_bucket(num_buckets_col: str, *hash_cols: str) -> Column:
    return pmod(xxhash64(*hash_cols), col(num_buckets_col)) + 1


def _bucket_charges(candidates: DataFrame, tile: int) -> DataFrame:
    """Collect each id's charges into ``cobros`` arrays of about ``tile``; ``lado`` is the group's tiles per axis."""
    charges = candidates.withColumnRenamed("id_transaccion", "id")
    transaction_keys = [*_GROUP_KEYS, "id"]
    bucket_counts = materialize(
        charges.groupBy(*transaction_keys).agg(ceil(count("*") / tile).alias("haces"))
    )
    grid_sizes = bucket_counts.groupBy(*_GROUP_KEYS).agg(
        ceil(F.sum("haces") / tile).alias("lado")
    )
    return materialize(
        charges.join(
            salted_lookup(bucket_counts, grid_sizes, _GROUP_KEYS, spread_by="id"),
            transaction_keys,
        )
        .groupBy(
            *transaction_keys, "lado", _hash_bucket("haces", "evento_ts").alias("haz")
        )
        .agg(collect_list(struct("evento_ts", "nuevo")).alias("cobros"))
    )


def _find_candidate_charges(charges: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign each charge to its own period and the next, keeping purchase groups with multiple transaction ids.

    Grouping by period spreads a hot customer key across tasks and leaves very few candidates to pair.
    """
    period = period_index("evento_ts", max_gap)
    replicated = charges.withColumn("periodo", explode(array(period, period + 1)))
    has_multiple_ids = (F.min("id_transaccion") < F.max("id_transaccion")).alias(
        "varios"
    )
    candidate_groups = materialize(
        replicated.groupBy(*_GROUP_KEYS).agg(has_multiple_ids).where("varios")
    )
    return materialize(
        replicated.join(candidate_groups, list(_GROUP_KEYS), "left_semi")
    )


def monitor_double_charges(
    events: DataFrame,
    runner: StreamRunner,
    max_gap: timedelta = timedelta(minutes=1),
    lateness_limit: timedelta = LATENESS_LIMIT,
) -> LiveTable:
    """Start a query that records each pair of matching charges once.

    A stream-stream join would put every charge in the state store and could not deduplicate a retry storm
    before the shuffle. Instead, each micro-batch is joined to itself and to a state table of charges recent
    enough to match; older charges are evicted. Two state tables alternate so that a replayed batch reads the
    same state as its first attempt. Charges more than ``lateness_limit`` behind the latest event time can no
    longer be matched and are written to ``quarantine/cobros_tardios``.
    """
    charges = (
        filter_not_null(events, *_CHARGE_COLUMNS)
        .where(col("total_gtq") > 0)
        .select(*_CHARGE_COLUMNS, lit(True).alias("nuevo"))
    )
    state_tables = [
        runner.table(f"cobros_recientes_{slot}", single_partition()).create_if_missing(
            charges
        )
        for slot in (0, 1)
    ]
    pairs = runner.table("cobros_dobles", ["lote"]).create_if_missing(_PAIR_SCHEMA)
    quarantine = runner.warehouse.table("quarantine/cobros_tardios", ["lote"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = state_tables[(batch_id + 1) % 2].read()
        is_late = (
            col("evento_ts")
            < previous_state.agg(F.max("evento_ts") - lateness_limit).scalar()
        )
        if batch_id:
            quarantine.replace_partitions(
                batch_df.where(is_late).select(
                    *_CHARGE_COLUMNS, batch_id_column(batch_id)
                )
            )
        combined = union_all(
            [previous_state, batch_df.where(~is_late.eqNullSafe(True))]
        )
        deduplicated = materialize(
            combined.groupBy(*_CHARGE_COLUMNS).agg(bool_and("nuevo").alias("nuevo"))
        )
        pairs.replace_partitions(
            find_double_charges(deduplicated, max_gap).select(
                "*", batch_id_column(batch_id)
            )
        )
        should_retain = (
            col("evento_ts")
            >= deduplicated.agg(F.max("evento_ts") - lateness_limit - max_gap).scalar()
        )
        state_tables[batch_id % 2].rewrite(
            deduplicated.where(should_retain).withColumn("nuevo", lit(False))
        )

    return LiveTable(runner.each_batch("cobros_dobles", charges, process_batch), pairs)


@job
def stream_double_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the same purchase charged twice within a minute under different transaction ids."""
    live_table = monitor_double_charges(
        TILL_EVENTS.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    )
    return live_table.result().drop("lote")
