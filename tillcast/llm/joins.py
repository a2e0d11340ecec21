"""Join helpers that salt skewed keys and use Bloom filters to avoid shuffling most texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillcast.runtime import get_shuffle_partitions, materialize_as_parquet

ROWS_PER_SALT = 128
# Row limits for the broadcast hot-key and Bloom filter tables. Each row holds two integers.
MAX_SALTED_KEYS = 20_000
SCREEN_WORDS = 1 << 20


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join an arbitrarily skewed ``df`` to a ``lookup_df`` with few rows per key.

    Rows with a hot key, including null, are salted by a hash of ``salt_by``, and the matching
    lookup rows are replicated for each salt. An unsalted key has at most ``ROWS_PER_SALT`` rows,
    or at most one in ``MAX_SALTED_KEYS`` of all rows. The join keys of ``df`` are scanned twice
    and must have the same types on both sides.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    hot_keys = (
        df.groupBy(key_hash)
        .count()
        .where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .select("_key_hash", least(ceil(col("count") / ROWS_PER_SALT), max_salts))
        .toDF("_key_hash", "_salts")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_bloom_flag(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_wanted``, which is false only if the row's key is definitely not in ``wanted``.

    Applies a fixed-size Bloom filter without shuffling ``df``. The false positive rate climbs
    beyond roughly ten million keys, so an exact join must follow.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(shiftright(key_hash, 12), lit(SCREEN_WORDS))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), part.bitwiseAND(63).cast("int"))
        for part in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    wanted = wanted.select(col(key).cast(df.schema[key].dataType.simpleString()))
    bloom_filter = wanted.groupBy(word_idx.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_idx).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.select(*df.columns, might_contain.alias("maybe_wanted"))


def bloom_prefilter(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus the Bloom filter's false positives."""
    return with_bloom_flag(df, wanted, key).where("maybe_wanted").drop("maybe_wanted")


def join_on_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Inner join ``df`` to ``ids`` after a Bloom prefilter. Keys in ``ids`` must be unique."""
    return bloom_prefilter(df, ids, key).join(ids, key)


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is not in ``ids``. Bloom filter negatives skip the shuffle."""
    flagged_df = with_bloom_flag(df, ids, key)
    # Use a left join and a null check, as Spark would push an anti-join below the Bloom filter.
    excluded_ids = ids.select(key, lit(True).alias("_listed"))
    false_positives = (
        flagged_df.where("maybe_wanted")
        .join(excluded_ids, key, "left")
        .where("_listed IS NULL")
    )
    true_negatives = flagged_df.where("NOT maybe_wanted")
    return true_negatives.select(df.columns).union(false_positives.select(df.columns))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", ids: DataFrame | None = None
) -> DataFrame:
    """Drop rows with a null id and keep the greatest row for each id.

    Rows are compared column by column. Only the id column is scanned to find duplicates. Pass
    ``ids`` if it holds the same ids and is cheaper to scan.
    """
    df = df.where(col(key).isNotNull())
    duplicate_ids = (
        (df if ids is None else ids).groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = materialize_as_parquet(duplicate_ids, "repeated-ids")
    max_per_id = (
        join_on_ids(df, duplicate_ids, key).groupBy(key).agg(F.max(struct(*df.columns)))
    )
    return exclude_ids(df, duplicate_ids, key).union(
        max_per_id.toDF(key, "row").select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` to long, fill null ``text`` with "", and apply :func:`deduplicate_by_id`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )
