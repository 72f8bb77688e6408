"""Joins between fact tables with potentially skewed keys and dimension tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowlens.functions.columns import fill_missing
from flowlens.functions.text import clean_code, country_code, short_name, strip

Keys = str | Sequence[str]

GROUP_SIZE = "_group_size"

# Maximum number of hot keys to salt. Any remaining key accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_CODE_LIST_BYTES = 8 * 2**20


def as_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a stored table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, bounded: bool = False) -> bool:
    """Whether Spark's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    A ``bounded`` table is a list of codes, which does not grow with the data and has a fixed limit instead.
    """
    limit = (
        _MAX_CODE_LIST_BYTES
        if bounded
        else df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= limit


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str,
    bounded: bool = False,
    hot: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, otherwise fall back to ``salted_join``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Each join key must have the same type on both
    sides, or be integral on both: the caller must decide whether ``'01'`` equals ``1``.
    """
    if fits_broadcast(dimension, bounded):
        return fact.join(
            F.broadcast(dimension), _validate_join_keys(fact, dimension, on), how
        )
    return salted_join(fact, dimension, on, how, hot)


def salted_join(
    fact: DataFrame, dimension: DataFrame, on: Keys, how: str, hot: Column | None = None
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    ``hot`` is a predicate on the join key that matches hot keys. If omitted, ``detect_hot_keys`` computes it
    eagerly. Only dimension rows with hot keys are replicated, once per salt. The salt comes from the input
    partition ID rather than a random number, so task retries route rows deterministically.
    """
    keys = _validate_join_keys(fact, dimension, on)
    num_salts = F.when(
        detect_hot_keys(fact, keys) if hot is None else hot,
        _get_shuffle_partitions(fact),
    ).otherwise(1)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = fact.withColumn("_salt", F.spark_partition_id() % num_salts)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def detect_hot_keys(fact: DataFrame, on: Keys) -> Column:
    """Return a predicate matching keys whose row count exceeds both half a partition and 0.1% of the table.

    The first pass finds candidates with ``freqItems``. A second pass counts them to remove false positives.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(_key_type(fact, key)) for key in as_list(on))
    )
    freq_items = fact.select(key_hash.alias("key")).freqItems(
        ["key"], 1 / _MAX_HOT_KEYS
    )
    candidates = F.broadcast(
        freq_items.select(F.explode(freq_items[0]).alias("_proposed"))
    )
    counts = dict(
        fact.join(candidates, key_hash == F.col("_proposed"), "left")
        .groupBy("_proposed")
        .count()
        .collect()
    )
    threshold = sum(counts.values()) / min(
        2 * _get_shuffle_partitions(fact), _MAX_HOT_KEYS
    )
    return key_hash.isin(
        [
            key
            for key, row_count in counts.items()
            if key is not None and row_count > threshold
        ]
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _validate_join_keys(fact: DataFrame, dimension: DataFrame, on: Keys) -> list[str]:
    for key in as_list(on):
        if (fact_type := _key_type(fact, key)) != (
            dim_type := _key_type(dimension, key)
        ):
            raise TypeError(
                f"Cannot join on {key}: it is {fact_type} in the fact and {dim_type} in the dimension"
            )
    return as_list(on)


def _key_type(df: DataFrame, key: str) -> str:
    data_type = df.select(key).schema[0].dataType
    return "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()


def join_groups(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to their rows using null-safe equality. Assumes no group is large."""
    renames = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(renamed)) for key, renamed in renames.items()
    ]
    return df.join(
        group_stats.withColumnsRenamed(renames), join_condition, "left"
    ).drop(*renames.values())


def join_skewed_groups(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a skew-tolerant ``join_groups``. ``group_stats`` must include ``GROUP_SIZE`` from ``summarize_groups``.

    Aggregates for a fixed number of the largest groups are broadcast, and the rest use a shuffle join. Rows
    matched by the broadcast need no match in the shuffle join, so they are salted to distribute them evenly.
    """
    agg_columns = [
        name for name in group_stats.columns if name not in (*keys, GROUP_SIZE)
    ]
    packed = group_stats.select(
        *keys, F.struct(GROUP_SIZE, *agg_columns).alias("_figures")
    )
    largest_groups = packed.orderBy(F.desc(f"_figures.{GROUP_SIZE}")).limit(
        _MAX_HOT_KEYS
    )
    enriched = join_groups(
        df, F.broadcast(largest_groups.withColumnRenamed("_figures", "_served")), keys
    )
    salted = enriched.withColumn(
        "_salt", F.when(F.isnull("_served"), -1).otherwise(F.spark_partition_id())
    )
    # A literal salt would be folded into a filter and removed from the join key.
    joined = join_groups(
        salted,
        packed.withColumn("_salt", F.explode(F.array(F.lit(-1)))),
        [*keys, "_salt"],
    )
    aggregates = F.coalesce("_served", "_figures")
    return joined.select(
        *df.columns, *(aggregates[name].alias(name) for name in agg_columns)
    )


def summarize_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group with its ``GROUP_SIZE`` and ``aggregates``, ready to be joined back."""
    return df.groupBy(*keys).agg(F.count("*").alias(GROUP_SIZE), *aggregates)


def attach_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row. Unlike a window, this does not force a group into one task."""
    return join_skewed_groups(df, summarize_groups(df, keys, *aggregates), keys)


def left_enrich(
    fact: DataFrame,
    dimension: DataFrame,
    on: Keys,
    indicator: str | None = None,
    bounded: bool = False,
    hot: Column | None = None,
) -> DataFrame:
    """Left join the dimension to the fact table. ``indicator`` names a boolean column that flags matched rows."""
    if indicator is None:
        return join_dimension(fact, dimension, on, "left", bounded, hot)
    joined = join_dimension(
        fact, dimension.withColumn(indicator, F.lit(True)), on, "left", bounded, hot
    )
    return joined.withColumn(indicator, fill_missing(indicator, False))


def inner_enrich(
    fact: DataFrame,
    dimension: DataFrame,
    on: Keys,
    bounded: bool = False,
    hot: Column | None = None,
) -> DataFrame:
    """Inner join the dimension to the fact table, dropping unmatched fact rows."""
    return join_dimension(fact, dimension, on, "inner", bounded, hot)


def enrich_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent_name`` and the short ``country_name``, joining on codes normalized on both sides.

    A code listed under two continents produces two rows.
    """
    country_dim = countries.select(
        clean_code("three_letter_country_code").alias("country"),
        "continent_name",
        short_name("country_name").alias("country_name"),
    )
    return left_enrich(
        fact.withColumn("country", country_code("country")),
        country_dim,
        "country",
        bounded=True,
    )


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    fields: Sequence[str],
    latest: str | None = None,
) -> DataFrame:
    """Look up ``fields`` in the dimension, deduplicated by key to avoid fan-out. Unmatched rows get nulls.

    Deduplication keeps the row with the highest ``latest``, breaking ties by the highest field values.
    """
    precedence = [F.col(latest).alias("_latest")] if latest else []
    deduplicated = dimension.groupBy(key).agg(
        F.max(F.struct(*precedence, *fields)).alias("winner")
    )
    return left_enrich(
        df, deduplicated.select(key, *(f"winner.{name}" for name in fields)), key
    )


def semi_filter(
    fact: DataFrame, dimension: DataFrame, key: str, bounded: bool = False
) -> DataFrame:
    """Semi join the fact table to the dimension on trimmed keys. The output contains the trimmed key."""
    dim_keys = dimension.select(strip(key).alias(key))
    return join_dimension(
        fact.withColumn(key, strip(key)), dim_keys, key, "left_semi", bounded
    ).select(*fact.columns)


def unmatched_keys(
    fact: DataFrame, dimension: DataFrame, key: Keys, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null fact key missing from the dimension, with its ``row_count`` and summed ``measures``."""
    keys = as_list(key)
    key_totals = fact.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *(F.sum(m).alias(m) for m in measures)
    )
    return key_totals.dropna(subset=keys).join(dimension, keys, "left_anti")


def align_series(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Inner join two series, each with one row per key, keeping only the periods present in both."""
    return left.join(right, as_list(keys))
