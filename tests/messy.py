"""Small input tables full of edge cases. All data is synthetic, including the malformed dates, numbers and JSON."""

import csv
import io
import random
from datetime import date

from tests.support import make_timestamp, make_delivery

BLANKS = [None, "", "  "]
# To simulate skew, a third of all rows use the first value of each list.
COUNTRIES = [
    "Valdoria",
    " valdoria ",
    "Élovarre",
    "élovarre",
    "Élovarre",
    "\tValdoria",
    "Minus",
    "Nodata",
    "Alone",
]
NURSE_TITLE_VARIANTS = ["Nurse", "nurse ", "Nurxe", "Nurs", "Nursse"]
TITLES = [
    *NURSE_TITLE_VARIANTS,
    "Cook",
    "Café Cook",
    "Cafe Cook",
    "🙂 Host",
    "x Host",
    "\t",
    "ｚ",
]
WORK_TYPES = [
    "Full-Time",
    *["Part-Time", "Contract", "Temporary", "Intern"] * 4,
    "full-time",
    "Intern ",
    None,
]
SALARIES = [
    *["$40K-$50K", " $1K-$4K ", "$7K-$7K", "$999999K-$999999K"],
    *["$1K-$1000000K", "$9K-$2K", "$4K-$5K\n", "\t", "$5K+"],
]
DATES = [
    "2024-01-15",
    *(f"{year}-{month}-9" for year in (2023, 2024) for month in range(1, 13)),
    *["  2024-02-29T08:00", "1970-01-01", "2099-12-31x"],
    *["2023-02-29", "2024-01-011", "09/04/2023", "\t2024-01-01", None],
]
PROFILES = [
    '{"Sector":"Care","Website":"hub.example"}',
    *(
        f'{{"Website": " Site{n}.example", "Sector": "S\\u0026{n % 7}"}}'
        for n in range(40)
    ),
    *[
        '{"Sector":7,"Website":["a.example"]}',
        '{"Sector":" ","Website":""}',
        '{"x":{"Sector":"Deep"}}',
    ],
    *["{}", "[]", None, '{"Sector":"Cut","Website":"a', '{"Sector":"Tail"} x'],
    *["{'Sector':'Single'}", '[{"Sector":"List"}]', '{"sector":"a"}'],
]
RARE_SKILLS = ",".join(f"rare{n}" for n in range(6))
SKILLS = [
    "a, b, c, d",
    "A ,a,, b",
    "b,c,é",
    "d , c,b",
    "e",
    " , ",
    "\ta,b",
    RARE_SKILLS,
    None,
]
COUNTS = [
    "1200",
    " 7 ",
    "12.5",
    "1.2e+03",
    "-1",
    ".5",
    "+3.",
    "1 200",
    "3,5",
    "12d",
    "NaN",
    "n.d.",
    "5\n",
    *BLANKS,
]
PERIODS = [
    "2024-T1",
    *(f"{year}-T{quarter}" for year in (2023, 2024) for quarter in range(1, 5)),
    "2024",
    None,
]
LOAD_DATES = [
    date(2024, 6, 1),
    date(2023, 12, 31),
    date(2024, 1, 15),
    date(2024, 6, 2),
    date(2025, 1, 1),
]
TEXTS = [
    "plain",
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    " padded ",
    "#1",
    "経験 🙂",
    '"',
    "",
]
INTEGERS = [
    "7",
    "-7",
    "+7",
    "007",
    " 7",
    "7.0",
    "2147483648",
    "9223372036854775808",
    "1e3",
    "x",
    "",
]
HEADER = [
    " Job Id",
    "Job Posting\n Date",
    "Job (Title)",
    "Country",
    "{Work Type}",
    "Salary;",
    "a=b",
    "",
    "A B",
    "a_b",
]
TOWNS = [
    ("Port", "Valdoria", "Coast"),
    ("TWIN ", "valdoria", None),
    ("Twin", "Valdoria", "Lost"),
    ("Hill", "Alone", "Up"),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_jobseeker_row() -> dict:
        champ = sample([*COUNTRIES[:4], "Minus", "Nodata", "Elsewhere", *BLANKS])
        return {
            "date_periode": sample(PERIODS),
            "champ": champ,
            "categorie": sample(["A"] * 6 + ["a", "B", None]),
            "sexe": sample(["Total"] * 6 + ["total", None]),
            "tranche_age": sample(["Total"] * 4 + ["50+", None]),
            "nb_demandeurs": {"Minus": "-1", "Nodata": "n.d."}.get(champ)
            or sample(COUNTS),
        }

    def random_capture(job_id: int, hours: int) -> dict:
        return {
            "job_id": job_id,
            "collected_at": make_timestamp(hours=hours),
            "ingest_date": sample(LOAD_DATES),
            "job_posting_date": sample(DATES),
            "job_title": sample(TITLES * 2 + BLANKS),
            "country": sample(COUNTRIES * 3 + BLANKS),
            "work_type": sample(WORK_TYPES),
            "salary_range": sample(SALARIES * 3 + BLANKS),
            "experience": sample(["2 to 5 Years", "Any", None]),
            "location": sample(["Port", " port", "Hill", "Twin", "Remote", None]),
            "company": sample(
                ["Acme", " acme", *(f"Firm {n}" for n in range(150)), *BLANKS]
            ),
            "company_profile": sample(PROFILES),
            "job_portal": sample(["one.example", "One.example", None]),
            "skills": sample(SKILLS),
            "job_description": sample([*TEXTS, None]),
        }

    def random_csv(n_records: int) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(HEADER)
        for _ in range(n_records):
            pools = [
                INTEGERS,
                DATES,
                TITLES,
                COUNTRIES,
                WORK_TYPES,
                SALARIES,
                TEXTS,
                INTEGERS,
                TEXTS,
                TEXTS,
                TEXTS,
            ]
            writer.writerow(
                [sample(pool) for pool in pools][: sample([10, 10, 10, 11, 6, 1, 0])]
            )
        return buffer.getvalue() + rng.choice(["", "\n", "END", " \n"])

    keys = sorted({(sample(range(300)), 12 * sample(range(700))) for _ in range(700)})
    captures = [random_capture(*key) for key in keys]
    return {
        "job_postings": captures + [sample(captures) for _ in range(100)],
        "posting_files": [
            make_delivery("empty.csv", ""),
            *(
                make_delivery(f"{n}.csv", random_csv(n), make_timestamp(days=n))
                for n in (0, 1, 2, 3, 5, 20, 150)
            ),
        ],
        "jobseeker_series": [random_jobseeker_row() for _ in range(300)],
        "series_releases": [
            {
                "release_id": n,
                "published_at": make_timestamp(days=sample(range(0, 360, 15))),
                **random_jobseeker_row(),
            }
            for n in range(300)
        ],
        "towns": [
            dict(zip(["town_id", "town", "country", "region"], (n, *town)))
            for n, town in enumerate(TOWNS)
        ],
        "page_requests": [
            {
                "request_id": n,
                "requested_at": make_timestamp(),
                "page": sample([None, 1, 2, 3, 0, -1, 2**31 - 1, -(2**31)]),
                "page_size": sample([None, 1, 7, 100, 0, 101]),
                "country": sample([*BLANKS, *COUNTRIES, "Unknown"]),
            }
            for n in range(200)
        ],
    }
