"""The keyed company store: upserts, first values, change audits and export.

An update is a partial record: a NULL field is absent and leaves the stored
value alone, any other value (an empty string or an empty array included)
replaces the stored one whole. For each company and field the newest present
value by ``seq`` wins, so the result does not depend on arrival order and
applying the same updates twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regharvest.operators.visits import json_text, nested_as_json
from regharvest.schema import NESTED_FIELDS, RECORD_FIELDS, SCALAR_FIELDS, VALUE_FIELDS


def latest_values(updates: DataFrame, seq: str = "seq", key: str = "company_id") -> DataFrame:
    """Per key and field, the present value of the update with the largest ``seq``.

    ``max_by`` aggregates map-side (partial aggregation), so a company with a
    great many updates is reduced in every task before the shuffle. Exact
    copies of an update do not change a maximum, so they need no separate
    de-duplication pass.
    """
    aggs = [
        F.expr(f"max_by(`{f}`, `{seq}`) FILTER (WHERE `{f}` IS NOT NULL)").alias(f)
        for f in VALUE_FIELDS
    ]
    return updates.groupBy(key).agg(*aggs, F.max(seq).alias("last_seq"))


def upsert_records(store: DataFrame, updates: DataFrame, seq: str = "seq") -> DataFrame:
    """The store after applying ``updates``: new companies are inserted,
    present fields overwrite, absent ones keep the stored value, nothing is
    deleted. Keys are exact strings."""
    new = latest_values(updates, seq).alias("n")
    old = store.select(*RECORD_FIELDS).alias("o")
    joined = old.join(new, F.col("o.company_id") == F.col("n.company_id"), "full")
    return joined.select(
        F.coalesce(F.col("n.company_id"), F.col("o.company_id")).alias("company_id"),
        *[F.coalesce(F.col(f"n.{f}"), F.col(f"o.{f}")).alias(f) for f in VALUE_FIELDS],
    )


def take_first(updates: DataFrame, seq: str = "seq") -> DataFrame:
    """Per company and field, the earliest value by ``seq`` that is neither
    NULL nor, for text, the empty string. Arrays and structs count even when
    empty."""
    aggs = []
    for f in VALUE_FIELDS:
        cond = f"`{f}` IS NOT NULL" + (f" AND `{f}` <> ''" if f in SCALAR_FIELDS else "")
        aggs.append(F.expr(f"min_by(`{f}`, `{seq}`) FILTER (WHERE {cond})").alias(f))
    return updates.groupBy("company_id").agg(*aggs)


def value_json(df: DataFrame, field: str):
    """Any record value as JSON text; NULL stays NULL."""
    col = F.col(field)
    if isinstance(df.schema[field].dataType, StringType):
        listed = F.to_json(F.array(col))  # a JSON list of one text; its brackets go
        return F.when(col.isNotNull(), F.substr(listed, F.lit(2), F.length(listed) - 2))
    return json_text(col)


def record_changes(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Fields whose value differs between the store and the merged store, with
    old and new values as JSON text; ``is_new`` marks companies new to the store."""
    old = store.select(
        "company_id", *[F.col(f).alias(f"old_{f}") for f in VALUE_FIELDS], F.lit(True).alias("known")
    )
    both = merged.join(old, "company_id", "left")
    entries = []
    for f in VALUE_FIELDS:
        changed = ~F.col(f).eqNullSafe(F.col(f"old_{f}"))
        entries.append(
            F.when(
                changed,
                F.struct(
                    F.lit(f).alias("field"),
                    value_json(both, f"old_{f}").alias("old_value"),
                    value_json(both, f).alias("new_value"),
                ),
            )
        )
    return both.select(
        "company_id",
        F.col("known").isNull().alias("is_new"),
        F.explode(F.array_compact(F.array(*entries))).alias("c"),
    ).select("company_id", "c.field", "c.old_value", "c.new_value", "is_new")


def index_map(arr):
    """An array as a map from each element's 0-based position, as decimal text, to the element."""
    return F.map_from_entries(F.transform(arr, lambda x, i: F.struct(i.cast("string"), x)))


def export_shape(records: DataFrame) -> DataFrame:
    """Records in the fixed 16-field order with repeated groups as position-keyed maps."""
    pn = F.col("previous_names")
    ad = F.col("addresses")
    di = F.col("directors")
    shaped = {
        "previous_names": F.when(
            pn.isNotNull(),
            F.struct(index_map(pn["names"]).alias("names"), pn["start_date"].alias("start_date"), pn["end_date"].alias("end_date")),
        ),
        "business_activities": index_map(F.col("business_activities")),
        "number_of_employees": F.col("number_of_employees"),
        "parent_company": F.col("parent_company"),
        "addresses": F.when(
            ad.isNotNull(),
            F.struct(
                ad["physical_office_addresses"].alias("physical_office_addresses"),
                index_map(ad["historic_office_addresses"]).alias("historic_office_addresses"),
                ad["postal_office_address"].alias("postal_office_address"),
                index_map(ad["historic_postal_office_addresses"]).alias("historic_postal_office_addresses"),
            ),
        ),
        "directors": F.when(
            di.isNotNull(),
            F.struct(
                index_map(di["current_directors"]).alias("current_directors"),
                index_map(di["former_directors"]).alias("former_directors"),
            ),
        ),
    }
    return records.select(
        "company_id", *SCALAR_FIELDS, *[shaped[f].alias(f) for f in NESTED_FIELDS]
    )


def export_records(records: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Write records in the fixed field order, in the format chosen at run time.

    JSON and Parquet keep the nesting; CSV writes each nested field as one
    JSON text cell. An existing ``path`` is an error unless the caller asks
    for another save ``mode``.
    """
    shaped = export_shape(records)
    if fmt == "json":
        shaped.write.mode(mode).json(path, ignoreNullFields=False)
    elif fmt == "parquet":
        shaped.write.mode(mode).parquet(path)
    elif fmt == "csv":
        nested_as_json(shaped).write.mode(mode).option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")



# -- incremental merge state --------------------------------------------------------
#
# A stream cannot rely on updates arriving in ``seq`` order, so the merge keeps,
# per company and field, the newest present value *with its seq*:
# ``struct(seq, v)``. Structs order by their first member, so ``greatest`` of
# two states (and ``max`` over updates) keeps the value with the larger seq,
# whatever the arrival order. Applying a batch twice changes nothing.

def field_state(updates: DataFrame, seq: str = "seq", since: int = 0) -> DataFrame:
    """Per company, each field's newest present value as ``struct(seq, v)``, and ``since``, the batch that brought the updates."""
    aggs = [
        F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(seq).alias("seq"), F.col(f).alias("v")))).alias(f)
        for f in VALUE_FIELDS
    ]
    return updates.groupBy("company_id").agg(*aggs).withColumn("since", F.lit(since).cast("long"))


def stored_state(store: DataFrame) -> DataFrame:
    """A store's values as field state; any update is newer than they are."""
    old = F.lit(None).cast("long")
    fields = [F.when(F.col(f).isNotNull(), F.struct(old.alias("seq"), F.col(f).alias("v"))).alias(f) for f in VALUE_FIELDS]
    return store.select("company_id", *fields, old.alias("since"))


def merge_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two field states; the larger seq wins per field, and the smaller ``since`` per company."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.company_id") == F.col("n.company_id"), "full")
    return joined.select(
        F.coalesce(F.col("n.company_id"), F.col("o.company_id")).alias("company_id"),
        *[F.greatest(F.col(f"o.{f}"), F.col(f"n.{f}")).alias(f) for f in VALUE_FIELDS],
        F.least(F.col("o.since"), F.col("n.since")).alias("since"),
    )


def state_values(state: DataFrame) -> DataFrame:
    """The records that a field state holds."""
    return state.select("company_id", *[F.col(f"{f}.v").alias(f) for f in VALUE_FIELDS])
