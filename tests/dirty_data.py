"""Generate synthetic source extracts with far more data quality issues than production data.

Values are drawn from small pools to produce duplicate keys and version ties. The data is skewed:
a single order, product, customer and seller each account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from bateia.sources.schemas import FEED_SCHEMAS, LOADED_AT, SOURCE_FILE

AMOUNTS = [
    *(
        "12.50",
        "12,50",
        "0",
        "0.00",
        "-3.75",
        "-0.005",
        "0.005",
        "7.125",
        "+4",
        "5.",
        ".5",
        "1e2",
        "2E-2",
        " 8.10 ",
    ),
    *(
        "1.234,50",
        "R$ 12,50",
        "r$9",
        "1 000",
        "1,2,3",
        "n/d",
        "",
        "  ",
        "3.30\t",
        "4.40\u00a0",
        "١٢",
        "NaN",
        None,
    ),
    *("9999999999999999.99", "9999999999999999.995", "99999999999999999999"),
]
QUANTITIES = [
    "0",
    "-2",
    "+3",
    " 7 ",
    "007",
    "3.0",
    "1e1",
    "4\t",
    "dois",
    "",
    "2147483647",
    "2147483648",
    None,
]
BAD_DATES = [
    "3/1/2025",
    "2025-02-30",
    "31/04/2025",
    " 2025-01-05",
    "2025-01-05 00:00",
    "2025-01-05\n",
    "",
    "x",
    None,
]
BOUNDARY_DATES = ["2015-06-01", "2023-12-31", "2026-12-31", "2027-01-01", "29/02/2024"]
BAD_TIMES = [
    "2025-01-31T10:00:00Z",
    "2025-01-31T10:00:00.5",
    "2025-01-31T25:00:00",
    "1/2/2025 3:04",
    "",
    "x",
    None,
]
# The first value falls in a DST gap in the test session's time zone.
BOUNDARY_TIMES = ["2025-03-09T02:30:00", "2023-12-29T23:00:00", "2027-01-03"]
UPDATE_TIMESTAMPS = [
    *(
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-08T23:30:00-03:00",
        "2025-05-01T10:00:00.250Z",
    ),
    *(
        "2024-01-01",
        "2025-05-01",
        "2025-10-20T01:00:00+05:30",
        "2025-14-02T08:00:00",
        "today",
        None,
    ),
]
ATTRIBUTES = [
    '{"cor": "azul", "peso_g": 12, "fragil": true, "tags": ["a", "b"]}',
    '{"cor": null, "tags": [], "nota": "[1, 2]", "Cor": " com \\"aspas\\" e \\u00e9 "}',
    ' {"medidas": [1, null, false, "x"]} ',
    *(
        '{"cor": "az',
        '{"a": 1} {"b": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "{}",
        "7",
        "",
        None,
    ),
]
STATES = [
    "SC",
    " sc ",
    "S. Catarina",
    "Paraná",
    "Parana\u0301",
    "São Paulo",
    "S. Paulo",
    "Minas Gerias",
    "BA",
    "",
    " ",
]
REGIONS = [
    "S",
    "Sul",
    " ne",
    "Nordeste",
    "SE",
    "Sudest",
    "Centro-Oeste",
    "XX",
    "zz",
    "não informado",
    "",
    None,
]
CHANNELS = [
    ("CN1", "Loja"),
    (" cn2", "D'Água ${x} \\"),
    ("CN2", "Balcão"),
    ("CN3", ""),
    ("CN4", "Balcao"),
    ("", "Sem"),
]


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, alternatives: list, alternative_rate: float = 0.25
    ) -> object:
        return (
            self.pick(alternatives)
            if self.random.random() < alternative_rate
            else default
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        clean = f"{prefix}{self.mostly(self.random.randrange(cardinality), [0], 1 / 3)}"
        return self.mostly(
            clean,
            [clean.lower(), f" {clean}  ", f"{clean}\t", "", " ", None, None],
            0.2,
        )

    def label(self, *values: str) -> str | None:
        value = self.pick(values)
        return self.mostly(
            value, [value.upper(), f" {value} ", f"{value}\u00a0", "", "  ", None]
        )

    def moment(self) -> datetime:
        base_date = self.pick(
            [
                date(2025, 3, 28),
                date(2025, 6, 27),
                date(2025, 10, 28),
                date(2025, 11, 27),
                date(2024, 6, 27),
            ]
        )
        return datetime.fromordinal(
            base_date.toordinal() + self.random.randrange(12)
        ).replace(hour=self.pick([0, 0, 23]))

    def day_text(self) -> str | None:
        formatted = self.moment().strftime(
            self.pick(["%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d"])
        )
        return self.mostly(formatted, BAD_DATES + BOUNDARY_DATES)

    def time_text(self, timestamp: datetime) -> str | None:
        formatted = timestamp.strftime(
            self.pick(["%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M", "%Y-%m-%d"])
        )
        return self.mostly(formatted, BAD_TIMES + BOUNDARY_TIMES)

    def amount(self) -> str | None:
        return self.mostly(f"{self.random.randrange(5000) / 100:.2f}", AMOUNTS, 0.4)

    def erp_order_items(self) -> list:
        quantity = self.mostly(str(self.random.randrange(1, 9)), QUANTITIES)
        status = self.label("Faturado", "Faturado", "Cancelado", "Cancelada")
        return [
            self.key("O", 150),
            self.key("P", 16),
            quantity,
            self.amount(),
            self.amount(),
            status,
        ]

    def erp_order_headers(self) -> list:
        return [
            self.key("O", 160),
            self.day_text(),
            self.key("C", 50),
            self.key("V", 18),
        ]

    def deliveries(self) -> list:
        shipped_at = self.moment()
        delivered_at = shipped_at + timedelta(hours=self.random.randrange(-30, 200))
        carrier = {
            "mode": self.label("Aéreo", "Fluvial"),
            "name": self.label("Alfa", "Beta; Irmãos"),
        }
        timestamps = {
            "shipped_at": self.time_text(shipped_at),
            "delivered_at": self.time_text(delivered_at),
        }
        status = self.label("Delivered", "In Transit")
        carrier, timestamps = (
            self.mostly(record, [None], 0.05) for record in (carrier, timestamps)
        )
        return [
            self.key("E", 5),
            self.key("O", 160),
            carrier,
            self.amount(),
            status,
            timestamps,
        ]

    def support_tickets(self) -> list:
        labels = (
            self.label("Delay", "Billing"),
            self.label("Low", "High", "Urgent"),
            self.label("Open", "Closed"),
        )
        return [
            self.key("T", 40),
            self.key("O", 160),
            self.key("C", 50),
            *labels,
            self.time_text(self.moment()),
        ]

    def product_dump(self) -> list:
        product = {
            "product_id": self.key("P", 14),
            "name": self.label('Cabo 10"', "Café 1,5 L", "Linha\nDupla"),
            "category": self.label("Bebidas", "Eletrônicos"),
            "subcategory": self.label("Cafés", "Cabos"),
            "status": self.label("Ativo", "Inativo"),
        }
        pricing = {
            "list_price": self.amount(),
            "currency": self.label("BRL", "brl", "USD"),
        }
        product, pricing = (
            self.mostly(record, [None], 0.05) for record in (product, pricing)
        )
        return [product, pricing, self.pick(ATTRIBUTES), self.pick(UPDATE_TIMESTAMPS)]

    def sellers(self) -> list:
        name = self.label("Ana Exemplo", 'Exemplo, "Beto"', "Duas\r\nLinhas", "Barra\\")
        return [
            self.key("V", 16),
            name,
            self.key("CN", 6),
            self.label("Ativo"),
            self.pick(REGIONS),
            self.day_text(),
        ]

    def legacy_regions(self) -> list:
        name = self.label("Região Sul", "Consultas", "Sudeste", "Norte|Nordeste")
        return [
            self.pick(REGIONS),
            self.label("S", "N"),
            name,
            self.label("Ana", "Beto"),
            self.pick([*STATES, None]),
        ]

    def crm_customers(self) -> list:
        name = "Loja " + "".join(self.random.choices("aãb", k=self.random.randrange(4)))
        cells = [
            self.key("C", 45),
            self.label(name),
            self.label("Varejo", "Governo"),
            self.label("Micro", "Médio"),
        ]
        return [
            cell or ""
            for cell in (*cells, self.label("Vila Um", "Vila Dois"), self.pick(STATES))
        ]

    def record(self, feed: str) -> dict:
        return dict(zip(FEED_SCHEMAS[feed].names, getattr(self, feed)()))

    def raw_table(self, feed: str, count: int) -> list[dict]:
        rows = [{**self.record(feed), LOADED_AT: self.moment()} for _ in range(count)]
        duplicates = self.random.sample(rows, count // 10)
        return [
            *rows,
            *duplicates,
            *({**row, LOADED_AT: self.moment()} for row in duplicates),
        ]

    def workbook_row(self, row_number: int) -> dict:
        cells = {
            name: cell or None for name, cell in self.record("crm_customers").items()
        }
        credit_limit = self.pick(
            [
                Decimal("0.50"),
                Decimal("-1250.00"),
                Decimal("0.00"),
                Decimal("9999999999.99"),
                None,
            ]
        )
        registration_date = self.pick([date(2021, 6, 4), None])
        return {
            "sheet_row": row_number,
            **cells,
            "data_cadastro": registration_date,
            "limite_credito": credit_limit,
        }

    def delimited_lines(self, feed: str) -> list[str]:
        separator = "|" if feed == "legacy_regions" else self.pick(",;")
        columns = [*FEED_SCHEMAS[feed].names, "observacao"]
        columns = self.random.sample(columns, len(columns) - self.random.randrange(3))

        def format_line(values: list) -> str:
            fields = [
                (value or "").replace("\r", "").replace("\n", "") for value in values
            ]
            must_quote = [
                separator in field or '"' in field or self.random.random() < 0.1
                for field in fields
            ]
            return separator.join(
                '"' + f.replace('"', '""') + '"' if q else f
                for f, q in zip(fields, must_quote)
            )

        count = self.pick([0, 1, 8])
        records = [
            [self.record(feed).get(name, 'no "anexo", fundos') for name in columns]
            for _ in range(count)
        ]
        return [
            format_line(columns),
            *(
                format_line(self.mostly(values, [values[:2], [*values, "x"], columns]))
                for values in records
            ),
        ]

    def json_lines(self, feed: str) -> list[str]:
        lines = []
        for _ in range(8):
            payload = json.dumps(
                {**self.record(feed), "origem": {"versao": 2}},
                ensure_ascii=self.pick([True, False]),
            )
            payload = (
                payload.replace('"12.50"', "12.50")
                .replace('"1e2"', "1e2")
                .replace('"n/d"', "true")
            )
            variants = [
                payload[:-9],
                f"{payload} x",
                f"[{payload}]",
                f"  {payload} ",
                "erro",
                "{}",
                "\t",
            ]
            lines.append(self.mostly(payload, variants))
        return lines

    def landed_file(self, file_index: int) -> dict:
        feed = self.pick([name for name in FEED_SCHEMAS if name != "sales_channels"])
        is_json = feed in ("deliveries", "support_tickets", "product_dump")
        lines = self.json_lines(feed) if is_json else self.delimited_lines(feed)
        lines.insert(self.random.randrange(len(lines) + 1), self.pick(["", "  "]))
        content = self.mostly("", ["\ufeff"]) + self.pick(["\n", "\r\n"]).join(lines)
        name = (
            self.mostly("part", ["with space+50%", "_hidden", "são[1]"])
            + f"-{file_index}.txt"
        )
        return {
            "file_name": name,
            "feed": feed,
            "landed_at": self.moment(),
            "content": self.mostly(content, ["", "\n"], 0.1),
        }


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract. The output is deterministic for a given seed."""
    generator = _DirtyDataGenerator(seed)
    row_counts = {
        "erp_order_items": 1200,
        "erp_order_headers": 400,
        "deliveries": 400,
        "support_tickets": 200,
        "product_dump": 90,
        "sellers": 50,
        "legacy_regions": 30,
        "crm_customers": 200,
    }
    tables = {
        feed: generator.raw_table(feed, count) for feed, count in row_counts.items()
    }
    for feed, rows in tables.items():
        for index, row in enumerate(rows):
            row[SOURCE_FILE] = f"landing/{feed}/{row[LOADED_AT]:%Y-%m}_{index % 2}"
    files = [generator.landed_file(index) for index in range(80)]
    duplicate_files = [
        {**file, "file_name": f"again-{copy}-{file['file_name']}"}
        for file in files[:6]
        for copy in range(2)
    ]
    return {
        **tables,
        "sales_channels": [
            {"id_canal": code, "nome_canal": name} for code, name in CHANNELS
        ],
        "crm_workbook": [generator.workbook_row(index) for index in range(60)],
        "landing_files": files + duplicate_files,
    }
