"""Type 2 dimension history, computed for many batches at once.

Per batch, a key's passing row is compared with the key's current version.
The current version always carries the hash of the key's latest passing row
(an equal row changes nothing), so "differs from the current version" is
"differs from the previous passing row": one ``lag`` over the key's rows in
batch order.  Each key has at most one row per batch, so a key's window holds
at most as many rows as there are batches, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..specs import USERS, DomainSpec
from .keys import assign_surrogate_keys

# Separator and null marker of the hashed tracked values.
HASH_SEPARATOR = "\u001f"


def _printable(col: Column, dtype: str) -> Column:
    if dtype == "double":
        # Doubles are compared after rounding to 6 decimals, larger ones as they are.
        return F.coalesce(col.try_cast("decimal(38,6)").cast("string"), col.cast("string"))
    return col.cast("string")


def hash_diff(df: DataFrame, tracked: tuple[str, ...]) -> Column:
    """MD5 over the tracked columns; NULL and every value are distinct.

    A separator inside a text is doubled, so no text reads like two values.
    """
    types = dict(df.dtypes)
    doubled = lambda text: F.replace(text, F.lit(HASH_SEPARATOR), F.lit(2 * HASH_SEPARATOR))
    parts = [F.coalesce(F.concat(F.lit("v"), doubled(_printable(F.col(c), types[c]))), F.lit("n"))
             for c in tracked]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))


def dimension_rows(kept: DataFrame, spec: DomainSpec) -> DataFrame:
    """Passing kept rows shaped as dimension columns, with batch and hash."""
    passing = kept.where(F.col("dq_passed"))
    cols = []
    for c in spec.dim_columns:
        if spec is USERS and c == "city_zone":
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    shaped = passing.select(*cols, "_seq", "_as_of")
    return shaped.withColumn("_hash", hash_diff(shaped, spec.tracked))


def new_versions(rows: DataFrame, spec: DomainSpec,
                 prior_current: DataFrame | None = None) -> DataFrame:
    """Rows that open a version: the first row of a key, or a row whose
    tracked values differ from the key's previous passing row.

    ``prior_current`` (key, _hash, _seq) seeds each key with its current
    version from earlier runs.  ``_closes`` tells whether a version was open.
    """
    key = spec.key
    cand = rows.withColumn("_seed", F.lit(False))
    if prior_current is not None:
        seeds = (prior_current.select(key, "_hash", "_seq")
                 .join(rows.select(key).distinct(), key, "left_semi")
                 .withColumn("_seed", F.lit(True)))
        cand = cand.unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy("_seq")
    prev = F.lag("_hash").over(w)
    flagged = cand.withColumn("_prev", prev)
    return (flagged.where(~F.col("_seed") & (F.col("_prev").isNull()
                                             | (F.col("_prev") != F.col("_hash"))))
            .withColumn("_closes", F.col("_prev").isNotNull())
            .drop("_prev", "_seed"))


def with_validity(versions: DataFrame, spec: DomainSpec) -> DataFrame:
    """effective_from/to, is_current and the batch range each version covers."""
    w = Window.partitionBy(spec.key).orderBy("_seq")
    return (versions
            .withColumn("_end_seq", F.lead("_seq").over(w))
            .withColumn("effective_to", F.lead("_as_of").over(w))
            .withColumn("effective_from", F.col("_as_of"))
            .withColumn("is_current", F.col("effective_to").isNull()))


def build_dimension(kept: DataFrame, spec: DomainSpec, sk_start: int = 1) -> DataFrame:
    """Whole version history from the kept rows of every batch.

    Keys are dense and increase with the batch, then the natural key, so later
    versions always get larger keys.
    """
    versions = with_validity(new_versions(dimension_rows(kept, spec), spec), spec)
    return assign_surrogate_keys(versions, spec.sk, [F.col("_seq"), F.col(spec.key)],
                                 start=sk_start)


def dimension_output(dim: DataFrame, spec: DomainSpec) -> DataFrame:
    """The published dimension columns."""
    return dim.select(spec.sk, *spec.dim_columns, "effective_from", "effective_to", "is_current")


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))
