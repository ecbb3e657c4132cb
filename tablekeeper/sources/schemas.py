"""Schema definitions and validation for the shop's tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

_AUDIT_COLUMNS = "in_date timestamp_ntz, in_user string, last_edit_date timestamp_ntz, last_edit_user string"
_PROMOTION_COLUMNS = """
    transaction_number bigint, promotion_code string, item_number string, discount_amount decimal(18,2),
    in_date timestamp_ntz, payload string"""

SCHEMAS = {
    "customers": "customer_number bigint, entered_date timestamp_ntz",
    "memberships": """
        customer_number bigint, status string, country_code string,
        enrolled_date timestamp_ntz, start_date timestamp_ntz, expiration_date timestamp_ntz""",
    "contacts": "customer_number bigint, merchant_id bigint",
    "invoices": """
        invoice_number bigint, customer_number bigint, invoice_amount decimal(18,2),
        invoice_date timestamp_ntz, so_number bigint, rma_number bigint""",
    "award_tracker": f"""
        customer_number bigint, merchant_id bigint, entered_date timestamp_ntz, enrolled_date timestamp_ntz,
        qualify_invoice_number bigint, invoice_date timestamp_ntz, so_number bigint, country_code string,
        point_status string, active_date date, point_trans_no bigint, memo string, {_AUDIT_COLUMNS}""",
    "point_ledger": f"""
        transaction_number bigint, account_id bigint, customer_number bigint,
        init_points bigint, left_points bigint, available_balance bigint,
        so_number bigint, item_number string, combo_id bigint, qty bigint, status string, so_date timestamp_ntz,
        invoice_number bigint, invoice_date date, event_type string, steps bigint,
        country_code string, company_code bigint, memo string, activate_date date, expire_date date, {_AUDIT_COLUMNS}""",
    "point_profiles": f"""
        customer_number bigint, country_code string, company_code bigint,
        pending_points bigint, active_points bigint, points_last_expire_date timestamp_ntz, {_AUDIT_COLUMNS}""",
    "promo_items": _PROMOTION_COLUMNS,
    "promo_items_history": _PROMOTION_COLUMNS,
    "retired_codes": "promotion_code string",
    "mail": "id bigint, data_variables string, delivery_time timestamp_ntz",
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "pilot_merchants": "merchant_id bigint, campaign string, entered_date timestamp_ntz, enrolled_date timestamp_ntz",
    "pilot_awards": "customer_number bigint, merchant_id bigint, point_status string, in_date timestamp_ntz",
}
SCHEMAS |= {
    "pilot_contacts": SCHEMAS["contacts"],
    "pilot_invoices": SCHEMAS["invoices"],
}


def get_schema(table: str) -> StructType:
    """Return a table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table])


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return get_schema(table).names


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def validate_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a :class:`SchemaError` that lists every missing, mistyped or unexpected column.

    Unexpected columns are errors too, because rewriting the table would silently drop them.
    """
    actual, expected = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual_schema, expected_schema)
    )
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual.get(name, dtype) != dtype
    ]
    errors += [f"{name} is not expected" for name in actual if name not in expected]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
