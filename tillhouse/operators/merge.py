"""Deduplicate a batch by key and merge it into a target table.

The merges expect non-null keys, unique on each side and of the same types on both. The ``action``
column records how a row got its current values, and is preserved on unchanged rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "action"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"

DELETE = "delete"
OPERATIONS = ("add", "change", DELETE)

# Maximum key count for ``merge_small_batch``, which broadcasts a bitmap with several bits per key.
FEW_UPDATES = 2_000_000
_BITS_PER_UPDATE = 8

Version = Sequence[str | Column]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def latest_by_key(df: DataFrame, keys: Sequence[str], version: Version) -> DataFrame:
    """Return the row with the highest version for each key. Null keys are treated as equal.

    This is an aggregation, so each task reduces a hot key to one row before the shuffle. The result
    is partitioned and sorted by key, which a subsequent merge can reuse.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*version)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )


def latest_changes(
    changes: DataFrame, keys: Sequence[str], version: Version
) -> DataFrame:
    """Return the latest change event per key, ignoring those with a null key or unknown ``op``."""
    valid_changes = changes.filter(F.col("op").isin(*OPERATIONS)).dropna(
        subset=list(keys)
    )
    return latest_by_key(valid_changes, keys, version)


def upsert_newer(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version: Version
) -> DataFrame:
    """Insert new keys, and update existing keys only if the incoming version is strictly higher."""
    joined = _align_by_key(
        target, updates, keys, F.struct(*version), F.struct(*version)
    )
    is_newer = F.col("_old").isNull() | (F.col("_new_tag") > F.col("_old_tag"))
    return _resolve_merge(joined, target, keys, is_newer, UPDATED)


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert every batch row, overwriting the matching target row regardless of version."""
    joined = _align_by_key(target, batch, keys, F.lit(None), F.lit(None))
    return _resolve_merge(joined, target, keys, F.col("_new").isNotNull(), REPLACED)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Apply the output of ``latest_changes``: deletes remove their key, other events are upserted.

    Existing rows keep their values for the columns in ``preserve``.
    """
    joined = _align_by_key(target, changes, keys, F.lit(None), F.col("op"))
    not_deleted = joined.filter(~F.col("_new_tag").eqNullSafe(DELETE))
    return _resolve_merge(
        not_deleted, target, keys, F.col("_new").isNotNull(), UPDATED, preserve
    )


def find_changed_keys(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
) -> DataFrame:
    """Return the keys that a merge would insert, delete or modify. Each appears once or twice."""
    matched = target.join(updates.select(*keys), list(keys), "left_semi")
    before_and_after = matched.drop(ACTION).unionByName(
        merge_fn(matched, updates).drop(ACTION)
    )
    row_counts = before_and_after.groupBy(*before_and_after.columns).agg(
        F.count("*").alias("_sides")
    )
    return row_counts.filter("_sides = 1").select(*keys)


def merge_small_batch(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    merge_fn: MergeFunction,
    expected: int = FEW_UPDATES,
) -> DataFrame:
    """Apply ``merge_fn`` to at most ``FEW_UPDATES`` updates without shuffling the whole target.

    The update keys are hashed into a bitmap (a single-hash Bloom filter) sized for ``expected``
    keys. Only target rows whose bit is set enter the merge. False positives, about one row in
    eight, match no update and pass through unchanged.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(max(expected, 1) * _BITS_PER_UPDATE))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset))
    bitmap = F.broadcast(
        updates.groupBy(word_index.alias("_word")).agg(mask.alias("_mask"))
    )
    is_bit_set = (word_index == F.col("_word")) & (F.bit_get("_mask", bit_offset) == 1)
    merged = merge_fn(target.join(bitmap, is_bit_set, "left_semi"), updates)
    return merged.select(target.columns).union(
        target.join(bitmap, is_bit_set, "left_anti")
    )


def _value_columns(target: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in target.columns if name not in (*keys, ACTION)]


def _align_by_key(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    old_tag: Column,
    new_tag: Column,
) -> DataFrame:
    """Full outer join target and incoming rows by key, tagging each side for conflict resolution."""
    values = F.struct(*_value_columns(target, keys))
    action = F.col(ACTION) if ACTION in target.columns else F.lit(KEPT).alias(ACTION)
    old = target.select(*keys, values.alias("_old"), old_tag.alias("_old_tag"), action)
    new = incoming.select(*keys, values.alias("_new"), new_tag.alias("_new_tag"))
    return old.join(new, list(keys), "full_outer")


def _resolve_merge(
    joined: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    use_new: Column,
    overwrite_action: str,
    preserve: Sequence[str] = (),
) -> DataFrame:
    old, new = F.col("_old"), F.col("_new")

    def resolve_column(name: str) -> Column:
        use_new_value = old.isNull() if name in preserve else use_new
        return F.when(use_new_value, new[name]).otherwise(old[name]).alias(name)

    write_action = F.when(old.isNull(), INSERTED).otherwise(overwrite_action)
    action = F.when(use_new, write_action).otherwise(F.col(ACTION)).alias(ACTION)
    return joined.select(
        *keys, *map(resolve_column, _value_columns(target, keys)), action
    )
