"""The company store as typed flat tables for SQL users.

Dates and counts that don't convert become NULL in the tables and are listed, as text, among the values set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regharvest.functions.text import is_blank
from regharvest.schema import SCALAR_FIELDS

DATE_FIELDS = ["incorporation_date", "re_registration_date", "tax_registration_date", "annual_return_last_filed_on"]
# Column names of the four employee counts, with their names in the record.
COUNT_FIELDS = {
    "male_employees": "male",
    "female_employees": "female",
    "national_employees": "number_of_cambodian_employees",
    "foreign_employees": "number_of_foreign_employees",
}


def as_date(text: Column) -> Column:
    """A real calendar date written exactly ``dd/mm/yyyy``, else NULL."""
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & ~text.endswith("/0000"), iso.try_cast("date"))


def as_count(text: Column) -> Column:
    """1 to 18 digits as a number, else NULL."""
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def _typed_fields() -> dict[str, tuple[Column, Column]]:
    """Each typed column's text and its converted value."""
    texts = {f: F.col(f) for f in DATE_FIELDS} | {c: F.col("number_of_employees")[f] for c, f in COUNT_FIELDS.items()}
    return {name: (text, as_date(text) if name in DATE_FIELDS else as_count(text)) for name, text in texts.items()}


def _is_bad(text: Column, value: Column) -> Column:
    return ~is_blank(text) & value.isNull()


def company_table(store: DataFrame) -> DataFrame:
    """One typed row per company, with how many of its values were set aside."""
    typed = _typed_fields()
    bad = sum((_is_bad(*pair).cast("bigint") for pair in typed.values()), F.lit(0).cast("bigint"))
    people = {name: F.col("directors")[name] for name in ("current_directors", "former_directors")}
    return store.select(
        "company_id",
        *[typed[f][1].alias(f) if f in typed else F.col(f) for f in SCALAR_FIELDS],
        *[typed[c][1].alias(c) for c in COUNT_FIELDS],
        F.col("parent_company").isNotNull().alias("is_overseas"),
        F.col("parent_company.country_of_registration_of_parent_company").alias("parent_country"),
        *[F.when(p.isNull(), 0).otherwise(F.size(p)).cast("bigint").alias(name) for name, p in people.items()],
        bad.alias("bad_values"),
    )


def values_set_aside(store: DataFrame) -> DataFrame:
    """The dates and counts that don't convert: company, column and text."""
    found = [
        F.when(_is_bad(text, value), F.struct(F.lit(name).alias("field"), text.alias("value")))
        for name, (text, value) in _typed_fields().items()
    ]
    return store.select("company_id", F.inline(F.array_compact(F.array(*found))))


def _numbered(store: DataFrame, items: Column) -> DataFrame:
    """One row per element of ``items`` with the company and the element's position from 0."""
    return store.select("company_id", F.posexplode(items).alias("position", "item"))


def name_table(store: DataFrame) -> DataFrame:
    """Previous names, in order."""
    return _numbered(store, F.col("previous_names.names")).withColumnRenamed("item", "name")


def activity_table(store: DataFrame) -> DataFrame:
    """Business activities, in order."""
    return _numbered(store, F.col("business_activities")).select("company_id", "position", "item.*")


def address_table(store: DataFrame) -> DataFrame:
    """Physical and postal addresses, current and former; positions count within each kind."""
    a = F.col("addresses")
    parts = [
        ("physical", "current", F.array(a["physical_office_addresses"]), "Physical_registered_office_address"),
        ("physical", "former", a["historic_office_addresses"], "physical_registered_office_address"),
        ("postal", "current", F.array(a["postal_office_address"]), "postal_registered_office_address"),
        ("postal", "former", a["historic_postal_office_addresses"], "postal_registered_office_address"),
    ]

    def rows(kind, status, items, text):
        ended = (lambda x: x["end_date"]) if status == "former" else (lambda x: F.lit(None).cast("string"))
        return F.transform(
            F.coalesce(F.array_compact(items), F.array()),
            lambda x, i: F.struct(
                i.alias("position"), F.lit(kind).alias("kind"), F.lit(status).alias("status"),
                x[text].alias("address"), x["start_date"].alias("start_date"), ended(x).alias("end_date"),
            ),
        )

    return store.select("company_id", F.inline(F.concat(*[rows(*p) for p in parts])))


def director_table(store: DataFrame) -> DataFrame:
    """Current and former directors, in order within each list."""
    current = _numbered(store, F.col("directors.current_directors")).select(
        "company_id", "position", F.lit("current").alias("status"), "item.*"
    )
    former = _numbered(store, F.col("directors.former_directors")).select(
        "company_id", "position", F.lit("former").alias("status"), "item.*"
    )
    return current.unionByName(former, allowMissingColumns=True)
