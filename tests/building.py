"""Builders for small test tables and spreadsheet files. All data is synthetic."""

from __future__ import annotations

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeeper.sources.schemas import SCHEMAS, get_schema

NOW = datetime(2021, 3, 20, 6)
TODAY = NOW.date()


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema: str, rows: list):
    return spark.createDataFrame(
        _to_arrow_table(rows, StructType.fromDDL(schema)), schema
    )


def write_rows(path: Path, table: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, get_schema(table)), path)


def write_tables(folder: Path, **rows: list) -> str:
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"no such table: {list(rows)}"
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def delivery(text: str, name: str = "#DV_DeliveryDate#") -> dict:
    return {"Name": name, "Value": f"Delivery Date: {text}"}


class RawCell(str):
    """Raw XML inserted after a cell's address, for cells that have no equivalent Python value."""


def _build_cell_xml(address: str, value) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _row(row_number: int, values: list) -> str:
    cells = "".join(
        _build_cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def workbook(*sheets: list[list], shared: str = "", settings: str = "") -> bytes:
    """Build an ``.xlsx`` file with sheets ``tab0``, ``tab1``, etc., whose zip members are numbered in reverse order.

    Style 1 is a built-in date format, 2 a custom date format, and 3 a number format whose literals resemble date codes.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="tab{index}" r:id="r{index}"/>' for index in range(len(sheets))
    )
    parts = [("worksheet", path) for path in paths] + [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    formats = '<numFmt numFmtId="164" formatCode="d\\.m\\.yy"/><numFmt numFmtId="165" formatCode=\'[Red]0 "days"\'/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 22, 164, 165))
    members = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(*parts),
        "xl/styles.xml": f"<styleSheet {main_xmlns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/strings.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    for path, rows in zip(paths, sheets):
        row_elements = (
            _row(row_number, row) for row_number, row in enumerate(rows, start=1) if row
        )
        members[f"xl/{path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def generate_skewed_shop(seed: int, customers: int = 90) -> dict[str, list]:
    """Generate random low-cardinality rows with frequent collisions. Customer, merchant and code 0 are hot keys."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def skewed_key(cardinality: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    def random_timestamp(*days_ago: int) -> datetime | None:
        second_of_day = pick(
            0, 0, 6 * 3600, 6 * 3600 + 1e-6, 86399.999999, rng.randrange(86400)
        )
        return maybe_null(
            datetime(2021, 3, 20)
            - timedelta(days=pick(*days_ago), seconds=-second_of_day)
        )

    def random_date(*days_ago: int) -> date | None:
        return maybe_null(TODAY - timedelta(days=pick(*days_ago)))

    def random_country() -> str | None:
        return pick(*["USB"] * 12, "CAN", "usb", None)

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_invoice(invoice_number: int) -> tuple:
        amount = maybe_null(
            Decimal(
                pick(
                    "500.00", "500.01", "250.00", "0.00", "-300.00", "19.99", "1200.50"
                )
            )
        )
        invoice_date = random_timestamp(-2, 0, 1, 1, 2, *rng.sample(range(70), 4))
        return (
            invoice_number,
            maybe_null(skewed_key(customers + 3)),
            amount,
            invoice_date,
            maybe_null(skewed_key(40)),
            pick(None, 0, 7),
        )

    def make_ledger_entry(transaction_number: int) -> dict:
        return {
            "transaction_number": transaction_number,
            "account_id": pick(410, 926, None),
            "customer_number": skewed_key(customers // 2),
            "init_points": pick(2500, 100, 50, -100, -150, -4000, 0, None),
            "left_points": pick(2500, 2500, 100, 0, -20, None),
            "status": pick("P", "P", "A", "A", "A", "a", None),
            "invoice_number": maybe_null(rng.randrange(6)),
            "event_type": pick("CourtesyPoint", "Order", "Order", None),
            "country_code": random_country(),
            "memo": maybe_null("memo"),
            "activate_date": random_date(0, 5),
            "expire_date": random_date(-40, 0, 1, 30),
            "in_date": random_timestamp(3, 3, 9, 40),
        }

    def make_award() -> dict:
        ledger_entry = pick(*ledger[: len(ledger) // 3])
        return {
            "customer_number": pick(
                ledger_entry["customer_number"],
                ledger_entry["customer_number"],
                skewed_key(customers // 2),
            ),
            "merchant_id": maybe_null(skewed_key(customers // 4)),
            "qualify_invoice_number": maybe_null(rng.randrange(6)),
            "invoice_date": random_timestamp(30, 30, 4),
            "country_code": random_country(),
            "point_status": pick("P", "P", "P", None, None, "A", "E"),
            "active_date": random_date(0, 0, 0, 1, 9, 40, -1),
            "point_trans_no": pick(*[ledger_entry["transaction_number"]] * 5, -1, None),
            "memo": pick(
                "; Insert Pending Point",
                ";Cust Not Qualify;Pr; Profile data erro",
                ";;",
                None,
            ),
        }

    def make_membership() -> tuple:
        enrolled_at = random_timestamp(4, 5, 12, 20, 25, 30, 31, 33, 34)
        return (
            skewed_key(customers + 3),
            pick("A", "A", "A", "I", None),
            random_country(),
            enrolled_at,
            random_timestamp(0, 9, 41, 300),
            random_timestamp(-9, 0, 9, 41),
        )

    def make_promotion(promo_id: int) -> tuple:
        code = pick(*[f"C{skewed_key(9)}"] * 9, "c1", "C1 ", "", None)
        return (
            promo_id,
            code,
            pick("a", "b", "", None),
            maybe_null(Decimal(pick(1, 2))),
            random_timestamp(0, 50),
            pick("x", "", None),
        )

    def make_mail(mail_id: int) -> tuple:
        delivery_date = TODAY - timedelta(days=rng.randrange(4))
        pairs = [
            delivery(
                pick(
                    f"{delivery_date}",
                    f"{delivery_date:%m/%d/%Y} 3:15 PM",
                    f"{delivery_date}T23:30:00-08:00",
                    "1700-01-01",
                    "soon",
                )
            ),
            delivery(f"{delivery_date:%A, %B %d, %Y}", "#dv_deliverydate#"),
            {
                "Name": "#DV_SONumber#",
                "Value": pick(skewed_key(40), f" {skewed_key(40)} ", "n/a"),
            },
            {"name": "#DV_ShipMethod#", "VALUE": pick("Ground", " air", "", None)},
            {"Name": "#DV_OrderTotal#", "Value": pick("$1,234.50", "1.005", "-3")},
            pick(
                None,
                {"Value": "x"},
                {"Name": "#DV_DeliveryDate#", "Value": "short"},
                *[{"Name": "#DV_Item#"}] * 9,
            ),
        ]
        payload = json.dumps(rng.choices(pairs, k=rng.randrange(9)))
        return (
            mail_id,
            pick(*[payload] * 20, payload[:-1], "{}", "[1]", "null", "", None),
            pick(None, None, None, NOW),
        )

    ledger = [
        make_ledger_entry(number)
        for number in rng.sample(range(customers * 9), customers * 3)
    ]
    live_promos = [make_promotion(number) for number in range(150)]
    accounts = {
        (rng.randrange(customers // 2), pick("USB", "USB", "USB", "CAN"))
        for _ in range(customers)
    }
    return {
        "customers": [
            (number, random_timestamp(4, 5, 12, 20, 25, 33, 33, 34))
            for number in range(customers)
        ],
        "memberships": with_duplicates(
            [make_membership() for _ in range(customers * 4)]
        ),
        "contacts": with_duplicates(
            [
                (rng.randrange(customers + 3), maybe_null(skewed_key(customers)))
                for _ in range(customers * 2)
            ]
        )
        + [(0, merchant) for merchant in range(0, customers, 5)],
        "invoices": with_duplicates(
            [make_invoice(number) for number in range(customers * 6)]
        ),
        "award_tracker": with_duplicates([make_award() for _ in range(customers * 3)]),
        "point_ledger": ledger,
        "point_profiles": [
            (
                *account,
                1003,
                pick(2500, 5000, 9000, 2499, -1, None),
                pick(0, 100, 9000, -1, None),
            )
            for account in sorted(accounts)
        ],
        "promo_items": live_promos,
        "promo_items_history": with_duplicates(
            [make_promotion(300 - skewed_key(200)) for _ in range(120)]
        )
        + live_promos[:9],
        "retired_codes": [("C0",), ("C0",), ("C1",), ("C2",), ("unused",), (None,)],
        "mail": [make_mail(number) for number in range(301)],
    }
