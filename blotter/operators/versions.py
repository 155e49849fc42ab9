"""Record versions: exact repeats, the latest version of each id, and the correction merge.

All three are single aggregations keyed by the record or change id.  The winner of an id
is taken with ``max_by`` over an explicit ordering key, which Spark computes with a
partial aggregate in every task before the shuffle, so an id delivered very often (a hot
key) is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.sources.tables import CHANGE_RECORD_COLUMNS

# Stand-in for an unparseable update time or a missing receipt: earlier than any real one.
_EARLIEST_TEXT = "0001-01-01 00:00:00"


def _earliest(kind: str = "timestamp_ntz") -> Column:
    return F.lit(_EARLIEST_TEXT).cast(kind)


def update_time_key(col: str = "updated_on") -> Column:
    """Ordering key of an update time text: parsed time, unparseable as the earliest."""
    return F.coalesce(parse_export_time(col), _earliest())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and every column must be equal."""
    return df.distinct()


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (repeated deliveries of a change are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_versions(records: DataFrame, key: str = "id") -> DataFrame:
    """The latest version of every id by its ``updated_on`` time, all columns as given.

    Versions with equal id and update time are identical copies; the update text breaks
    any remaining tie so the result does not depend on row order.
    """
    cols = records.columns
    order = F.struct(update_time_key().alias("t"), F.col("updated_on").alias("text"))
    winner = F.max_by(F.struct(*cols), order).alias("w")
    return records.groupBy(key).agg(winner).select("w.*")


def record_candidates(records: DataFrame, receipt_type: str = "timestamp_ntz",
                      columns: tuple[str, ...] = CHANGE_RECORD_COLUMNS) -> DataFrame:
    """Exported records as merge candidates: (id, order, v) with ``v.op = 'base'``.

    Every version of an id may be passed: among versions the order is the update time,
    then the update text, exactly as in ``latest_versions``, so the merge needs no
    separate latest-version step.  ``receipt_type`` is the type of the feed's
    ``received_at``, so that records and changes share one ordering key.
    """
    cols = [c for c in columns if c != "id"]
    order = F.struct(
        update_time_key().alias("t"), F.lit(0).alias("src"),
        _earliest(receipt_type).alias("rcv"), F.lit(-(2**63)).cast("bigint").alias("cid"),
        F.col("updated_on").alias("text"),
    )
    return records.select(
        F.col("id"), order.alias("order"),
        F.struct(F.lit("base").alias("op"), *[F.col(c) for c in cols]).alias("v"),
    )


def receipt_type(changes: DataFrame) -> str:
    """Type name of the feed's ``received_at`` (kept as delivered, no zone conversion)."""
    return changes.schema["received_at"].dataType.simpleString()


def change_candidates(changes: DataFrame, columns: tuple[str, ...] = CHANGE_RECORD_COLUMNS) -> DataFrame:
    """Deliveries of the correction feed as merge candidates: (id, order, v)."""
    cols = [c for c in columns if c != "id"]
    kind = receipt_type(changes)
    order = F.struct(
        update_time_key().alias("t"), F.lit(1).alias("src"),
        F.coalesce(F.col("received_at"), _earliest(kind)).alias("rcv"),
        F.coalesce("change_id", F.lit(-(2**63))).cast("bigint").alias("cid"),
        F.col("updated_on").alias("text"),
    )
    return changes.select(
        F.col("id"), order.alias("order"),
        F.struct(F.col("op").alias("op"), *[F.col(c) for c in cols]).alias("v"),
    )


def winners(candidates: DataFrame) -> DataFrame:
    """The winning candidate of every id (deletes included): the largest ``order``.

    ``order`` is (update time, change over exported record, receipt time, change id,
    update text); taking a maximum makes the merge order-independent and idempotent.
    """
    return candidates.groupBy("id").agg(
        F.max_by("order", "order").alias("order"), F.max_by("v", "order").alias("v"))


def resolve(state: DataFrame, columns: tuple[str, ...] = CHANGE_RECORD_COLUMNS) -> DataFrame:
    """Records of a merge state: deleted ids removed, values of the winning candidate."""
    cols = [c for c in columns if c != "id"]
    return state.where(F.col("v.op") != "delete").select(
        "id", *[F.col(f"v.{c}").alias(c) for c in cols])


def merge_changes(current: DataFrame, changes: DataFrame,
                  columns: tuple[str, ...] = CHANGE_RECORD_COLUMNS) -> DataFrame:
    """Apply the correction feed to the records: one row per surviving id.

    ``current`` may hold every exported version (its latest version per id takes part,
    in the same aggregation) or the latest versions only; the result is the same.
    Candidates of an id are its current record and every change.  The winner has the
    latest ``updated_on`` (unparseable earliest); ties go to a change over the current
    record, then to the later ``received_at``, then to the larger ``change_id``.  A winning
    delete removes the id, a winning upsert gives the change's values.  Repeated deliveries
    of one change are equal candidates, so each change is applied once.  Only ``columns``
    (``id`` and ``updated_on`` among them) take part and are returned.
    """
    stacked = record_candidates(current.select(*columns), receipt_type(changes), columns).unionByName(
        change_candidates(changes, columns))
    return resolve(winners(stacked), columns)


def version_spans(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each id with the time span (valid_from, valid_to) in which it was current.

    A version starts at its update time; those whose time does not parse are left out.  Of
    versions with one start the one that wins a merge stays.  A delete ends the version
    before it and has no row; the last version's valid_to is NULL.
    """
    dated = parse_export_time("updated_on").isNotNull()
    candidates = record_candidates(records.where(dated), receipt_type(changes)).unionByName(
        change_candidates(changes.where(dated)))
    versions = candidates.groupBy("id", F.col("order.t").alias("valid_from")).agg(F.max_by("v", "order").alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return (
        versions.withColumn("valid_to", following).where(F.col("v.op") != "delete")
        .select("id", "valid_from", "valid_to", *[F.col(f"v.{c}").alias(c) for c in CHANGE_RECORD_COLUMNS if c != "id"])
    )


def effects_of_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change: change_id, id, effect, fields; changes take effect in the order they arrive.

    A change older than the version current at its arrival is ``outdated``.  Any other
    becomes the current version: the incident is ``added``, ``deleted`` or ``changed`` (in
    the record columns ``fields``), or nothing happens (``none``, a delete without an
    incident).  The version before a change is the last one that took effect, and changes
    take effect exactly if none before them is newer; so two running values over an
    incident's rows in order replace a join of its versions.
    """
    values = [c for c in CHANGE_RECORD_COLUMNS if c not in ("id", "updated_on")]
    version = F.struct("op", *values).alias("v")
    kind = receipt_type(changes)
    rows = changes.select("id", "change_id", "received_at", update_time_key().alias("t"), version).unionByName(
        current.withColumn("op", F.lit("base")).select(
            "id", F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast(kind).alias("received_at"),
            update_time_key().alias("t"), version))
    before = Window.partitionBy("id").orderBy(
        F.col("change_id").isNotNull(), "received_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("t").over(before)
    rows = rows.withColumn("counts", newest.isNull() | (F.col("t") >= newest))
    rows = rows.withColumn("old", F.last(F.when(F.col("counts"), F.col("v")), ignorenulls=True).over(before))
    was, stays = F.coalesce(F.col("old.op") != "delete", F.lit(False)), F.col("v.op") != "delete"
    effect = (F.when(~F.col("counts"), "outdated").when(was & stays, "changed").when(stays, "added")
              .when(was, "deleted").otherwise("none"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]))
    return rows.where("change_id IS NOT NULL").withColumn("effect", effect).select(
        "change_id", "id", "effect",
        F.when(F.col("effect") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"))
