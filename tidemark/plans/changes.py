"""What a refresh changed in the training table.

Every refresh publishes a new version and keeps the one before, so the two can be
compared before a model is trained on the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import layers
from tidemark.plans.model import KEYS, TARGET
from tidemark.sources.versions import VersionedTable


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """(keys, change, changed_features, label_changed) of every key whose rows differ between two tables.

    ``change`` is added, removed or changed. A key's rows have the same features and
    one ``label`` each; ``changed_features`` joins the names of differing features
    with commas, in column order, where NULL equals NULL and NaN equals NaN, and
    ``label_changed`` tells whether the labels differ, in whatever order they come.
    Both are NULL for added and removed keys. Keys are never NULL.
    """
    features = [c for c in new.columns if c not in (*keys, label)]

    def per_key(df: DataFrame, side: str) -> DataFrame:
        values, labels = F.min(F.struct(*features)), F.sort_array(F.collect_list(F.struct(label)))
        return df.groupBy(*keys).agg(values.alias(f"{side}_values"), labels.alias(f"{side}_labels"))

    both = per_key(old, "old").join(per_key(new, "new"), list(keys), "full")
    names = F.concat_ws(",", *[F.when(~F.col(f"old_values.{c}").eqNullSafe(F.col(f"new_values.{c}")), F.lit(c)) for c in features])
    change = F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed").otherwise("changed")
    changed = F.col("change") == "changed"
    return (
        both.withColumn("change", change)
        .select(
            *keys, "change", F.when(changed, names).alias("changed_features"),
            F.when(changed, F.col("old_labels") != F.col("new_labels")).alias("label_changed"),
        )
        .where("change <> 'changed' OR changed_features <> '' OR label_changed")
    )


def training_table_changes(spark: SparkSession, root: str, old: int | None = None, new: int | None = None) -> DataFrame:
    """The applications that differ between two versions of the training table under ``root``.

    ``new`` is the current version by default and ``old`` the one before it.
    """
    table = VersionedTable(layers.table_path(root, layers.GOLD, "ml_ready_dataset"))
    new = new if new is not None else table.current(spark)
    return changed_keys(table.read(spark, old if old is not None else new - 1), table.read(spark, new), KEYS, TARGET)
