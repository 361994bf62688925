"""Two small test datasets. All rows are synthetic, and the malformed files are intentional."""

from __future__ import annotations

import json
import random

from tests.support import change, sale

# Eight sales whose metrics can be checked by hand. They cover a null cost, a loss, orphaned product and
# customer keys, a null region and channel, a leap day, a missing year and a tie for third place.
SHOP_DATASET = {
    "sales_transactions": [
        (1, "P01", "C01", "2020-01-01", 2, "100.00", "North America", "Online"),
        (2, "P02", "C02", "2020-02-29", 10, "10.00", "Europe", "Retail Store"),
        (3, "P03", "C03", "2020-12-31", 4, "25.00", "Asia", "Partner"),
        (4, "P04", "C01", "2021-03-31", 3, "100.00", "North America", "Online"),
        (5, "P01", "C02", "2021-04-01", 3, "100.00", "Europe", "Online"),
        (6, "P09", "C03", "2021-07-15", 1, "50.00", "Asia", "Partner"),
        (7, "P02", "C09", "2023-01-01", 5, "20.00", None, "Retail Store"),
        (8, "P03", "C01", "2023-10-01", 8, "12.50", "Europe", None),
    ],
    "product_master": [
        ("P01", "Laptop", "Electronics", "Computers", "60.00"),
        ("P02", "Cable", "Electronics", "Accessories", "5.00"),
        ("P03", "Belt", "Apparel", "Accessories", None),
        ("P04", "Chair", "Home Goods", "Furniture", "120.00"),
        ("P05", "Quilt", "Home Goods", "Bedding", "20.00"),
    ],
    "customer_demographics": [
        ("C01", "One", "High-Value", "Boston", "USA"),
        ("C02", "Two", "Regular", "Lyon", "France"),
        ("C03", "Three", "New", "Osaka", "Japan"),
        ("C04", "Four", "Regular", "Köln", "Germany"),
    ],
}


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_edge_case_sales() -> list[tuple]:
    """Generate low-cardinality sales with many ties, zero sums, gaps and duplicates, plus boundary values."""
    choice = random.Random(7).choice
    random_rows = [
        sale(
            1000 - i,
            product_id=choice(
                ["P0000017"] * 9
                + ["p1", "P1", "Ṕ1", "P1 ", " P1", "", "gone", "lost"]
                + _FILLER_IDS
            ),
            customer_id=choice(
                ["C00000042"] * 4
                + ["C1", "c1", "Ç1 ", "C2", "C3", "C4", "C5", "nobody", ""]
            ),
            sale_date=f"{choice([2020, 2023, 2023, 2024, 2024])}-{choice(['01-01', '02-28', '03-31', '04-01', '12-31'])}",
            quantity=choice([1, 1, 1, 2, -1, 0]),
            unit_price=choice(["10.00", "10.00", "10.00", "0.00", "10.01"]),
            region=choice(
                ["Norvessa"] * 3
                + ["Tessary", "norvessa", "Nórvessa ", " Tessary", "", " ", None]
            ),
            sales_channel=choice(
                ["Web Shop"] * 3
                + ["Reseller", "Showroom", "web shop", "a | b", "", None]
            ),
        )
        for i in range(600)
    ]
    boundary_rows = [
        sale(
            -5,
            product_id="P1",
            quantity=2_147_483_647,
            unit_price="99999999.99",
            region="GRAND TOTAL",
        ),
        sale(
            -4,
            product_id="P1",
            quantity=2_147_483_647,
            unit_price="99999999.99",
            region="GRAND TOTAL",
        ),
        sale(
            2**63 - 1,
            product_id="F1",
            quantity=-2_147_483_648,
            unit_price="-99999999.99",
            sales_channel="Bulk",
        ),
        sale(
            1,
            product_id="F2",
            unit_price="0.00",
            region="Nowhere",
            sales_channel="Giveaway",
            sale_date="2019-06-30",
        ),
        sale(2, product_id="P0000017", unit_price="100000.00"),
        sale(3, product_id="P0000017", unit_price="1000.00"),
        sale(4, product_id="P0000017", unit_price="1000.00"),
        sale(5, product_id="P0000017", unit_price="0.10"),
    ]
    return random_rows + boundary_rows


def _make_sale_line(
    transaction_id: int | str, trailing_fields: str = "2024-01-15,1,10.00,North,Online"
) -> str:
    return f"{transaction_id},P1,C1,{trailing_fields}"


def _make_customer(customer_id, **fields) -> dict:
    return {
        "CustomerID": customer_id,
        "CustomerName": "Name",
        "CustomerSegment": "Steady",
        **fields,
    }


_FILLER_IDS = [f"F{i}" for i in range(14)]

EDGE_CASE_DATASET = {
    "sales_transactions": _make_edge_case_sales(),
    "product_master": [
        ("P0000017", 'Drill, 6" 🧭', "Workshop", "Spares", "7.77"),
        ("P1", "Twin", "Gadgetry", "Spares", "99999999.99"),
        ("p1", "Twin", "Gadgetry ", None, "0.00"),
        ("", "", "", "", "10.00"),
        ("unsold", None, None, None, None),
        *[
            (
                name,
                name,
                ["Travel Gear", None][index % 2],
                "Trunks",
                [None, "3.33", "12.00"][index % 3],
            )
            for index, name in enumerate(_FILLER_IDS)
        ],
    ],
    "customer_demographics": [
        ("C00000042", "Till", "Steady", "Port", "Drelmark"),
        ("C1", "Name", "Key Account", "Port", "Évrandor"),
        ("c1", None, "steady", None, "Drelmark"),
        ("C2", "Name", "Steady", None, None),
        ("C3", "", None, "", ""),
        ("C4", "Four", "Casual", "Port", None),
        ("C5", "Five", "Steady", "Bay", "Free State, The"),
        ("idle", "Idle", "", "Bay", None),
    ],
    "transaction_csv_lines": to_line_rows(
        {
            "a first.csv": [
                _make_sale_line(9000),
                _make_sale_line(2001),
                _make_sale_line(2002),
                "",
            ],
            "b%20overlaps+a.csv": [
                "header",
                _make_sale_line("+02002"),
                _make_sale_line(2003),
            ],
            "c overlaps only b.csv": [
                "",
                _make_sale_line(2003),
                _make_sale_line(2004, '1000-1-1,-1,1.005,"a,""b""",\\N'),
            ],
            "Z sorts first.csv": [
                "header",
                '"2010","P1","C1","9999-12-31","1","-0.005","","\\N"',
            ],
            "é/_sorts last.gz": ["header", _make_sale_line(2010)],
            "copies.csv": [
                "header",
                _make_sale_line(2020),
                _make_sale_line(2020, "2024-1-15,+1,10,North,Online"),
            ],
            "stored.csv": [
                "header",
                _make_sale_line(1),
                _make_sale_line(2030, "2024-02-29,1,10.00, back\\slash ,#x"),
            ],
            "header only.csv": ["header"],
            "blank-looking line.csv": ["header", _make_sale_line(2040) + "\r", " "],
            "bad.csv": [
                "header",
                "id,product,customer,day,units,price,region,channel",
                "END OF EXPORT",
                ",,,,,,,",
                ",short",
                _make_sale_line(3001) + ",",
                _make_sale_line(2**63),
                _make_sale_line(" 3002"),
                _make_sale_line("３"),
                _make_sale_line(3003, "2023-02-29,1.5,123456789.00,North,Online"),
                _make_sale_line(
                    3004, "0999-01-01,2147483648,99999999.995,North,Online"
                ),
                _make_sale_line(3005, "2024-01-15 10:00,1e2,1e2,North,Online"),
                _make_sale_line(3006, "2024-001-15,1,.5,North,Online"),
                _make_sale_line(3007, f"2024-01-15,1,5.,{'x' * 51},{'🧭' * 50}"),
                "3008,P0123456789,\\N,2024-01-15,1,10.00,North,Online",
                _make_sale_line(2001, "2024-01-15,2,10.00,North,Online"),
            ],
        }
    ),
    "product_csv_lines": to_line_rows(
        {
            "one.csv": [
                "header",
                "P1,Twin,Gadgetry,Spares,4.445",
                "p1,,,,",
                'Ṕ1 ,"a,b",\\N,"",0',
                " P1,x,y,z,1",
            ],
            "two.csv": [
                "header",
                "P1,Twin,Gadgetry,Spares,4.45",
                "P2,a,b,c,1",
                "P2,a,b,,1",
                "P3,a,b,c,ask",
                "\\N,a",
            ],
        }
    ),
    "customer_json_files": [
        ("empty.json", ""),
        ("empty array.json", " [ ]\n"),
        (
            "cut off.json",
            json.dumps([_make_customer("X1"), _make_customer("X2")])[:-20],
        ),
        ("object.json", json.dumps({"customers": [_make_customer("X3")]})),
        ("string.json", json.dumps(json.dumps([_make_customer("X4")]))),
        ("trailing text.json", json.dumps([_make_customer("X5")]) + " and more"),
        ("two arrays.json", json.dumps([_make_customer("X6")]) + ",[]"),
        ("closed twice.json", json.dumps([_make_customer("X7")]) + "]"),
        ("single quotes.json", "[{'CustomerID': 'X8'}]"),
        (
            "bad keys é.json",
            json.dumps(
                [_make_customer(key) for key in ({"id": 1}, ["C1"], "x" * 11, "K1")]
            ),
        ),
        (
            "mixed.json",
            json.dumps(
                [
                    _make_customer("C2"),
                    _make_customer("C2"),
                    _make_customer("C1", City="Port"),
                    _make_customer(
                        "ç1 ",
                        City={"name": "Port"},
                        Country=[],
                        Extra={"CustomerID": "X9"},
                    ),
                    _make_customer("C4"),
                    _make_customer("C4", City="Bay"),
                    _make_customer(
                        12,
                        CustomerName=False,
                        CustomerSegment="x" * 51,
                        City=-7,
                        Country="🧭" * 100,
                    ),
                    _make_customer("", CustomerName="", City="\\N", Country="null"),
                    _make_customer(
                        "#7",
                        CustomerName=' a,"b"\\\nc ',
                        City='{"not": "nested"}',
                        Country="[x\r\ny\r",
                    ),
                    _make_customer(None, City=[1]),
                    {"customerid": "X10"},
                    json.dumps(_make_customer("X11")),
                    [_make_customer("X12")],
                    None,
                    0,
                    {},
                ],
                indent=2,
            ),
        ),
    ],
    "transaction_feed": [
        change(
            12,
            5000,
            "2026-01-01T23:59:59.999999Z",
            sale_date="2026-01-01",
            product_id="P1",
            region="Moved",
        ),
        change(
            10,
            5000,
            "2026-01-02T00:00Z",
            sale_date="2025-11-30",
            product_id="F1",
            sales_channel="Vanishes",
        ),
        change(
            12,
            5000,
            "2026-01-01T23:59:59.999999Z",
            sale_date="2026-01-01",
            product_id="P1",
            region="Moved",
        ),
        change(11, 5000, "2026-03-01T00:00Z", sale_date="2018-01-01"),
        change(
            20,
            1,
            "2026-01-03T00:00Z",
            product_id="F2",
            customer_id="C1",
            region=None,
            sales_channel=None,
        ),
        change(
            30,
            1000,
            "1969-12-31T23:59:59.5Z",
            quantity=0,
            product_id="gone",
            region="Zero",
        ),
        *[
            change(40 + index, 6000 + index, product_id=name)
            for index, name in enumerate(_FILLER_IDS)
        ],
    ],
    "product_revisions": [
        (
            3,
            "P0000017",
            'Drill, 6" 🧭',
            "Workshop",
            "Spares",
            None,
            "2026-01-01T00:00Z",
        ),
        (2, "P0000017", "Drill", "Workshop", "Spares", "1.00", "2026-02-01T00:00Z"),
        (4, "gone", "Found", None, None, "2.00", "2026-01-01T00:00Z"),
        (4, "gone", "Found", None, None, "2.00", "2026-01-01T00:00Z"),
        (5, "unsold", None, None, None, None, "2026-01-01T00:00Z"),
        (6, "F0", "F0", "Travel Gear", "Trunks", "0.00", "2026-01-01T00:00Z"),
        (7, "blank", None, None, None, None, "2026-01-01T00:00Z"),
    ],
    "product_cost_history": [
        (9, "P0000017", "2023-02-28", None),
        (1, "P0000017", "2023-02-28", "1.00"),
        (2, "P0000017", "2024-01-01", "2.00"),
        (2, "P0000017", "2024-01-01", "2.00"),
        (3, "gone", "1000-01-01", "3.00"),
        (4, "P1", "2020-12-31", "99999999.99"),
        (5, "F1", "9999-12-31", "5.00"),
    ],
    "transaction_feed_batches": [
        (
            delivery,
            batch,
            *change(delivery % 3, 1, region=[None, "", " a"][delivery % 3]),
        )
        for delivery, batch in enumerate([24, 2, 2, 10, 24])
    ],
    "saved_views": [
        (1, None, None, None, None, None, None, None, None),
        (2, "Open", [], [], [], [], [], "Year", 1),
        (
            3,
            "Nulls",
            [2020, 2024, 2024, None],
            [None, ""],
            None,
            [None],
            [None, "Workshop"],
            "year",
            99,
        ),
        (4, "No year", [None], None, None, None, None, "Month", 5),
        (5, "Nothing", None, ["Atlantis"], None, None, None, "Quarter", 5),
        (
            6,
            "Narrow",
            [2023],
            ["Norvessa", "Norvessa"],
            ["Web Shop"],
            ["Steady"],
            ["Travel Gear"],
            "Quarter",
            3,
        ),
    ],
}
