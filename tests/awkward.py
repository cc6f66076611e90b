"""Generators for a small dataset made up mostly of edge cases.

All data is synthetic, and much of it is deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from lobbyledger import schemas
from tests import rows

COMPANIES = [
    "Acme",
    "ACME",
    "Acme ",
    "",
    "Straße & Co",
    "𝔸lpha",
    "ﬁrst",
    "Zed",
    "Ünion",
    "Q, Inc",
]
FIRMS = ["F1", "F2", "F3", "f1", "F4", "F5", "Acme", " ", "", None]
CLIENTS = [
    "ACME INC",
    "ACME",
    "Acme, Inc.",
    "ACNE",
    "ACMEE CO",
    "CME",
    "THE CO",
    "Z*D ~É",
    "",
    " ",
]
CODES = ["TRD", "TEC", "TAX", "trd", "DEF", "HSP", "", None]
AGENCIES = [
    *"ABCDEFG",
    " A ",
    "B\t",
    "\xa0C\u2003",
    "a",
    "Z, Dept of",
    "nan",
    " nan",
    "",
    None,
]
AGENCY_JSON_TEXTS = [
    '{"name":"A"}',
    '{"id":0}',
    '{"name":" H"}',
    '{"name":"I"',
    '{"name":"J"} x',
    "{",
]
PERIODS = ["Q1", "Q2", "Q3", "Q4"] * 4 + ["q3", "mid_year", "", None]
YEARS = [2019, *range(2020, 2026), *range(2020, 2026), 2026, 2**31 - 1, None]
YEAR_TEXTS = [*map(str, range(2019, 2026))] * 4 + [
    "2021.0",
    " 2022 ",
    "2.023e3",
    "2021.5",
    "FY21",
]
AMOUNTS = [
    "100",
    "545000",
    "575000",
    "40000.50",
    "8000000",
    "250000",
    "0",
    "-100",
    "-40000.50",
]
AMOUNT_TEXTS = AMOUNTS * 2 + [
    "1.2e5",
    " 25 ",
    "+.5",
    "7.",
    "0.004",
    "0.005",
    "-0.005",
    "1e17",
]
AMOUNT_TEXTS += [
    "",
    " ",
    "n/a",
    "$40,000",
    "NaN",
    "\t5",
    "5\n",
    "٥",
    "1_0",
    None,
    None,
    None,
]
SENTENCES = [
    "Tariffs on INDIA.",
    "A squadron in Indiana",
    "lethal aid",
    "halt",
    "H.R. 12 and hr012; S.7, s 99999, S. 123456, U.S. 2030, it's 5, éS 4",
    'He said "no", twice\\',
    " line\r\nbreak\rand\ttab\n ",
    "Said AI first; CAFÉ R&D under 88(k); airport port",
    "𝔸port, port𝔸, port9, 88(k)s, 𝔸S 3 and 🚀S 8",
    "🚀 電池 " * 130 + "rupee",
    "N/A",
    "",
    None,
]
TERMS = rows.terms(
    ("tech", "keyword", "ai "),
    ("tech", "keyword", "電池"),
    ("tech", "keyword", "R&D"),
    ("tech", "keyword", "r&d"),
    ("tech", "keyword", ""),
    ("tech", "issue_code", "TEC"),
    ("tech", "issue_code", "TEC"),
    ("tax", "keyword", "88(k)"),
    ("tax", "keyword", "CAFÉ"),
    ("tax", "issue_code", "TAX"),
    ("tax", "issue_code", "TRD"),
    ("ports", "keyword", "port"),
    ("ports", "keyword", "squadron in indiana"),
    ("blank", "keyword", " "),
    ("blank", "issue_code", ""),
    ("care", "issue_code", "HSP"),
    ("ice", "keyword", "squadron on ice"),
    ("ice", "other", "halt"),
)


class EdgeCaseRowGenerator(random.Random):
    def hot(self, values):
        """Simulate a hot key: pick the first value a third of the time, otherwise a random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def several(self, values, max_count):
        return self.or_null(self.choices(values, k=self.randint(0, max_count)))

    def uuid(self):
        return self.choice(
            [None, "", "u0", *(f"u{self.randrange(900)}" for _ in range(17))]
        )

    def moment(self):
        offset = timedelta(
            days=self.randrange(8) * 30, seconds=self.choice([0, 0, 1, 86399])
        )
        return self.or_null(datetime(2024, 1, 1) + offset)

    def filing(self):
        return {
            "filing_uuid": self.uuid(),
            "filing_year": self.choice(YEARS),
            "filing_period": self.choice(PERIODS),
            "company": self.or_null(
                self.hot([*COMPANIES, f"Rare {self.randrange(20)}"])
            ),
            "client_name_raw": self.or_null(self.choice(CLIENTS)),
            "registrant_name": self.hot(FIRMS),
            "lobbying_spend": self.or_null(Decimal(self.choice(AMOUNTS))),
            "issue_codes": self.several(CODES, 4),
            "specific_issues": self.choice(SENTENCES),
            "agencies": self.several(AGENCIES, 6),
            "posted_at": self.moment(),
        }

    def nested(self, entities):
        activities = [
            rows.activity(
                self.choice(CODES), self.choice(SENTENCES), self.several(entities, 7)
            )
            for _ in range(3)
        ]
        return {
            "filing_uuid": self.uuid(),
            "filing_year": self.or_null(self.choice(YEAR_TEXTS)),
            "filing_period": self.hot(PERIODS),
            "filing_type": self.hot(
                ["report", "amendment", "termination", "registration", None]
            ),
            "income": self.choice(AMOUNT_TEXTS),
            "expenses": self.choice(AMOUNT_TEXTS),
            "client": self.or_null({"name": self.or_null(self.hot(CLIENTS))}),
            "registrant": self.or_null({"name": self.choice(FIRMS)}),
            "lobbying_activities": self.several([*activities, None], 3),
        }

    def raw_filing(self, seq):
        client_id = self.or_null(self.hot([1, 2, 3, self.randrange(4, 300)]))
        metadata = {
            "ingest_seq": seq,
            "posted_at": self.moment(),
            "client_id": client_id,
        }
        return {**self.nested(AGENCIES + AGENCY_JSON_TEXTS), **metadata}

    def result(self):
        payload = self.nested(
            [*AGENCIES, {"id": 1, "name": "A"}, {"name": "K"}, {"id": 0}]
        )
        income = self.choice([1250.5, 1.005, 1e-7, 1e22, 40000, float("nan"), True])
        payload |= self.choice(
            [{}, {}, {"filing_year": 2021, "income": income}, {"extra": [1]}]
        )
        return self.or_null(
            {name: value for name, value in payload.items() if self.random() > 0.03}
        )

    def body(self):
        next_link = self.choice(["more"] * 6 + ["", None])
        valid = rows.page(
            *(self.result() for _ in range(self.randrange(4))), link=next_link
        )
        edge_cases = [
            "{}",
            json.dumps({"next": next_link, "results": None}),
            f" {valid}\n",
        ]
        malformed = [
            valid[:-1],
            valid[: len(valid) // 2],
            f"{valid} x",
            f"[{valid}]",
            "<html>",
            "",
            None,
        ]
        return self.choice([valid] * 30 + edge_cases + malformed)

    def response(self):
        return rows.response(
            name=self.hot(CLIENTS[:3] + CLIENTS[7:9]),
            year=self.choice(YEARS[:-1]),
            page_no=self.choice([0, 1, 1, 1, 2, 2, 3, 5, 2**31 - 1]),
            status=self.choice([200] * 9 + [429] * 4 + [500, None]),
            body=self.body(),
            fetched_at=rows.START
            + timedelta(seconds=self.randrange(90) * 30 + self.randrange(2)),
        )

    def record(self):
        fields = self.filing() | {
            "filing_year": self.or_null(self.choice(YEAR_TEXTS)),
            "lobbying_spend": self.choice(AMOUNT_TEXTS),
            "issue_codes": self.choice(["TRD|TAX", "|", ""]),
            "agencies": self.choice(["A|B", " A ||nan|Z, Dept of", ""]),
        }
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            fields[name] for name in schemas.FILING_COLUMNS
        )
        valid = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            f"{valid},extra",
            f"{valid}\n",
            f'x"{valid}',
            f'"x"{valid}',
            valid[:9],
            "",
        ]
        return {
            "csv_text": self.choice(
                [valid] * 30 + malformed + [",".join(schemas.FILING_COLUMNS)]
            )
        }


def generate_edge_case_tables(seed):
    generator = EdgeCaseRowGenerator(seed)
    raw_filings = [generator.raw_filing(seq) for seq in range(-5, 400)]
    return {
        "filings": [generator.filing() for _ in range(700)],
        "raw_filings": raw_filings + generator.choices(raw_filings, k=40),
        "api_responses": [generator.response() for _ in range(400)],
        "pull_records": [generator.record() for _ in range(300)],
        "company_aliases": rows.aliases(
            ("Acme", "ACME INC"),
            ("Zed", "ACME INC"),
            ("Acme", "ACME"),
            ("Acme", "ACME"),
            ("Zed", "Z*D ~É"),
            ("Ünion", ""),
            ("Q, Inc", "NEVER 100% FILED (Q+1)"),
        ),
        "company_sectors": rows.sectors(
            **dict.fromkeys(COMPANIES[:7], "Tech"),
            **{f"Rare {n}": "Small" for n in range(15)},
            Zed=None,
            Absent="Other",
        ),
        "brief_texts": [
            {"company": "Acme", "brief": "First 100%.\n\nSecond {paragraph}."},
            {"company": "Zed", "brief": None},
            {"company": "Absent", "brief": "Unused."},
        ],
        "topic_terms": TERMS,
        "agency_directory": [
            {"agency": agency, "focus": "trade" if agency < "C" else "health"}
            for agency in "ABCDE"
        ],
    }
