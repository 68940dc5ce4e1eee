"""Declared schemas of the input tables and of the nested company record."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The nine scalar record fields, in export order.
SCALAR_FIELDS = [
    "company_name_in_khmer",
    "company_name_in_english",
    "original_entity_identifier",
    "company_status",
    "incorporation_date",
    "re_registration_date",
    "tax_identification_number_tin",
    "tax_registration_date",
    "annual_return_last_filed_on",
]
# The six nested record fields, in export order.
NESTED_FIELDS = [
    "previous_names",
    "business_activities",
    "number_of_employees",
    "parent_company",
    "addresses",
    "directors",
]
# Every field after the key, in export order.
VALUE_FIELDS = SCALAR_FIELDS + NESTED_FIELDS
RECORD_FIELDS = ["company_id"] + VALUE_FIELDS

EMPLOYEE_FIELDS = ["male", "female", "number_of_cambodian_employees", "number_of_foreign_employees"]
PARENT_FIELDS = [
    "full_name_of_parent_company",
    "address_of_parent_company",
    "start_date",
    "commercial_registration_number_of_parent_company",
    "date_of_registration_of_parent_company",
    "country_of_registration_of_parent_company",
    "criminal_conduct_and_consent",
    "further_details_of_jurisdiction_of_parent_company",
]
DIRECTOR_FIELDS = [
    "name_khmer",
    "name_english",
    "postal_registered_office_address",
    "telephone",
    "chairman_of_the_board_of_directors",
]

_S = "STRING"
PREVIOUS_NAMES_T = f"STRUCT<names: ARRAY<{_S}>, start_date: {_S}, end_date: {_S}>"
ACTIVITIES_T = f"ARRAY<STRUCT<objective: {_S}, main_business_activities: {_S}>>"
EMPLOYEES_T = "STRUCT<" + ", ".join(f"{f}: {_S}" for f in EMPLOYEE_FIELDS) + ">"
PARENT_T = "STRUCT<" + ", ".join(f"{f}: {_S}" for f in PARENT_FIELDS) + ">"
ADDRESSES_T = (
    f"STRUCT<physical_office_addresses: STRUCT<Physical_registered_office_address: {_S}, start_date: {_S}>, "
    f"historic_office_addresses: ARRAY<STRUCT<physical_registered_office_address: {_S}, start_date: {_S}, end_date: {_S}>>, "
    f"postal_office_address: STRUCT<postal_registered_office_address: {_S}, start_date: {_S}, "
    f"contact_email: {_S}, contact_telephone_number: {_S}>, "
    f"historic_postal_office_addresses: ARRAY<STRUCT<postal_registered_office_address: {_S}, start_date: {_S}, end_date: {_S}>>>"
)
_DIRECTOR = ", ".join(f"{f}: {_S}" for f in DIRECTOR_FIELDS)
DIRECTORS_T = (
    f"STRUCT<current_directors: ARRAY<STRUCT<{_DIRECTOR}>>, "
    f"former_directors: ARRAY<STRUCT<{_DIRECTOR}, ceased: {_S}>>>"
)
NESTED_TYPES = {
    "previous_names": PREVIOUS_NAMES_T,
    "business_activities": ACTIVITIES_T,
    "number_of_employees": EMPLOYEES_T,
    "parent_company": PARENT_T,
    "addresses": ADDRESSES_T,
    "directors": DIRECTORS_T,
}

RECORD_DDL = ", ".join(
    ["company_id STRING"]
    + [f"{f} STRING" for f in SCALAR_FIELDS]
    + [f"{f} {NESTED_TYPES[f]}" for f in NESTED_FIELDS]
)

TABLE_DDL = {
    "captures": (
        "capture_id BIGINT, visit_id BIGINT, request_key STRING, tab STRING, page_no INT, "
        "url STRING, html STRING, captured_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
    "id_lists": "list_id BIGINT, file_name STRING, exported_at TIMESTAMP, company_ids STRING",
    "done_log": "line_no BIGINT, ledger STRING, line STRING",
    "store_records": RECORD_DDL,
    "record_feed": "update_id BIGINT, seq BIGINT, emitted_at TIMESTAMP, " + RECORD_DDL,
    "allowed_hosts": "host_suffix STRING, note STRING",
}

TABS = ["listing", "search", "general", "parent", "addresses", "directors"]


def table_schema(name: str) -> StructType:
    """The declared schema of one input table."""
    return StructType.fromDDL(TABLE_DDL[name])
