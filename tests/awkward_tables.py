"""Source tables with edge-case rows. All names, values and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HEADER, RECORD, TABLES, make_line, record

EDGE_CASE_VALUES = {
    "invoice_number": [None, "", "1", "01", "1 ", "C1", "c1"],
    "stock_code": [
        None,
        "",
        "A",
        "a",
        "A ",
        "\N{GRINNING FACE}",
        "\N{REPLACEMENT CHARACTER}",
    ],
    "detail": [
        *(
            None,
            "",
            " ",
            "NULL",
            r"\N",
            r"\\N",
            '"',
            '""',
            "\\",
            "#1",
            ",",
            "a\nb",
            "a\r\nb",
            "\r",
        ),
        *("Tin  Box ", "tin box", "TIN BOXES", "TIN\tBOX"),
        *("CAFÉ 茶", "CAFE\N{COMBINING ACUTE ACCENT}"),
    ],
    "quantity": [None, 0, 1, 3, 3, -1, -2, 50_000],
    "invoice_date": [
        None,
        # Timestamps around the DST gap and overlap in the test session's time zone.
        datetime(2023, 3, 12, 1, 59, 59, 999999),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 3, 0),
        datetime(2023, 3, 12, 3, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 0, 500000),
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 15),
    ],
    "unit_price": [
        None,
        *map(Decimal, ("0", "-1", "0.075", "1.005", "0.125", "99999.999")),
    ],
    "customer_id": [None, 0, -1, 7, 2**40],
    "country": [None, "", "France", "France ", "france", "Åland"],
    "batch_date": [
        date(2023, 2, 20),
        date(2023, 3, 12),
        date(2023, 8, 26),
        date(2024, 2, 21),
    ],
}

EDGE_CASE_RECORDS = [
    *("", "   ", "\t", ",", ",,,,,,,", '"', '"","","","","","","",""', HEADER, HEADER),
    *(
        RECORD,
        RECORD,
        RECORD + ",",
        RECORD + ",x,y",
        RECORD.rpartition(",")[0],
        '1,2,"CUT, OF',
    ),
    *(
        record(detail=text)
        for text in ('"7"" FRAME, OAK"', 'a""b', ' "a', "\\", " pad ", '""""')
    ),
    *(
        record(quantity=text)
        for text in (" +3 ", "\t3", "3.0", "3.5", "2147483648", "two", " ")
    ),
    *(
        record(unit_price=text)
        for text in (".5", "5.", "1.2345", "-0.0005", "99999.9995", '"1,2"')
    ),
    *(
        record(customer_id=text)
        for text in ("101.0", "101.00", "-2147483648", "0000000000007")
    ),
    record(invoice_number="\N{GRINNING FACE}" * 10),
    record(invoice_number="12345678901", quantity="x"),
    record(country="x" * 21),
    *(
        record(invoice_date=text)
        for text in (
            *(
                "2024-03-10 02:30:00",
                " 2024-01-07 08:26:00.5 ",
                "2024-01-07 08:26:00.1234567",
            ),
            *("2023-02-29 10:00:00", "2024-01-07 25:00:00", "2024-01-07", "2024"),
            *("1/7/2024 8:26", "12/31/2024 23:59", "13/1/2024 8:26"),
        )
    ),
]

EDGE_CASE_UPLOADS = [
    ("user_purchase1000_01022024.csv", HEADER, EDGE_CASE_RECORDS),
    ("user_purchase1000_02022024.csv", "", [RECORD, "", RECORD]),
    ("user_purchase1000_03022024.csv", HEADER, [RECORD]),
    ("user_purchase1000_03022024.csv", "quantity,unit_price,quantity", ["1,2.5,3"]),
    (
        "user_purchase1000_04022024.csv",
        HEADER + ',Quantity,"a,b",Channel,id,,row_index,a.b',
        [RECORD + ",9,x,y,z,0,1,2", RECORD + ",,,,,,,"],
    ),
    ("user_purchase1000_05022024.csv", HEADER + ",only_in_a_header", []),
    # Strings that Spark's schema inference treats as numbers or timestamps.
    (
        "user_purchase1000_08022024.csv",
        HEADER,
        [
            RECORD,
            record(quantity='"1,250"'),
            record(invoice_date="2024-02", unit_price="NaN"),
        ],
    ),
    (
        "user_purchase1000_09022024.csv",
        HEADER,
        [RECORD.replace(":00,", ":00.123456789,")],
    ),
    ("user_purchase1000_31032024.csv", HEADER, EDGE_CASE_RECORDS),
    ("../user_purchase1000_06022024.csv", HEADER, [RECORD]),
    ("user_purchase1000_07022024.csv\n", HEADER, [RECORD]),
    ("user_purchase1000_01010000.csv", HEADER, [RECORD]),
    ("..", HEADER, [RECORD]),
    ("", HEADER, [RECORD]),
    ("a b:[c]*%", HEADER, [RECORD]),
]

EDGE_CASE_EXPORTS = [
    *(
        (f"odd_{i}.csv", [HEADER, RECORD, text])
        for i, text in enumerate(EDGE_CASE_RECORDS)
    ),
    ("blank header", ["", RECORD]),
    ("record as header", [RECORD, RECORD]),
    ("_hidden/../a+b%.csv", [HEADER, RECORD]),
    ("", [HEADER, RECORD]),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with edge-case rows prepended."""
    rng = random.Random(7)
    line_ids = count(10**9, 3)

    def make_edge_case_line() -> dict:
        return {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}

    boundary_lines = [make_line(quantity=2**31 - 1), make_line(quantity=-(2**31))] * 2
    lines = [make_edge_case_line() for _ in range(400)] + boundary_lines
    redelivered = [row | {"batch_date": date(2023, 8, 26)} for row in lines[:60]]
    uploads = dict(enumerate(EDGE_CASE_UPLOADS, 9000))
    rows_by_table = {
        "user_purchase": lines + lines[:40] + redelivered,
        "purchase_resends": [
            row | {"resend_no": rng.choice([-1, 0]), "batch_date": date(2023, 3, 12)}
            for row in lines[:100]
        ],
        "landing_files": [
            {
                "upload_id": upload_id,
                "file_name": name,
                "landed_at": datetime(2024, 3, 10, 2, 30)
                + timedelta(hours=upload_id // 4 % 3),
                "header_line": header,
            }
            for upload_id, (name, header, _) in uploads.items()
        ],
        "landing_lines": [
            {"line_id": next(line_ids), "upload_id": upload_id, "raw_line": raw_line}
            for upload_id, (_, _, raw_lines) in uploads.items()
            for raw_line in raw_lines
        ],
        "export_lines": [
            {"line_id": next(line_ids), "export_name": name, "raw_line": raw_line}
            for name, raw_lines in EDGE_CASE_EXPORTS
            for raw_line in raw_lines
        ],
    }
    for name in TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table[name], sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
