"""Small tables of edge-case rows. All content, including the corrupted text, is synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from sparkmine.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table

NAN = float("nan")

COUNTRIES = [
    "Aria",
    "aria",
    " Aria",
    "NA",
    "Total",
    "Bo, Republic of",
    'C ("Free")',
    "Élan",
    "E\u0301lan",
    "",
    None,
]
SALARIES = [
    *[
        "52000",
        "52,000",
        "4333.75",
        "100.005",
        "0",
        "0,",
        "0.00",
        "00",
        " 0",
        "-1",
        "-250.75",
        "+7",
        ".5",
        "5.",
    ],
    *[
        "1e+05",
        "2.5E6",
        "1e15",
        "1e999",
        "999999999999999",
        " 52000 ",
        "52000\t",
        "52000\n",
        "50,000,000,000",
    ],
    *[
        "NA",
        "N,A",
        "NaN",
        "Infinity",
        "45k",
        "4f",
        "4d",
        "0x10",
        "1.2.3",
        "١٢٣",
        ",",
        "",
        None,
    ],
]
SALARY_TYPES = ["Yearly", "Monthly", "Weekly", "monthly", "Weekly ", "NA", "", None]

EDGE_CASE_IDS = ["", None, " u1", "U1", "-_", "\uffee", "😀"]
EDGE_CASE_STARS = [None, NAN, 0.0, -1.0, 45.0, 5.01]

ITEMS = [
    "a",
    "b",
    "c",
    "10",
    "2",
    "A",
    "a ",
    "(x)",
    "3:y",
    "null",
    "\uffee",
    "😀",
    "z" * 600,
    "",
    None,
]

WORDS = [
    "the",
    "a",
    "A",
    "b,",
    '"q"',
    "back\\slash",
    "tab\there",
    "no\u00a0break",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
]
EDGE_CASE_TEXTS = [
    "\ufeffmarked start",
    None,
    "",
    " ",
    "   ",
    " lead",
    "trail  ",
    "two  spaces",
    "same text",
    "same text",
]

SURVEY_FILES = {
    "a.csv": [
        "Id,Country,Salary,SalaryType",
        '1,Aria,"1,000",Monthly',
        '2,"C (""Free"")", 5 ,',
        '3,"",NA,"Weekly"',
        '4,mid"quote,1,Yearly',
        '5,"unclosed,1,Yearly',
        '6,"closed"x,1,Yearly',
        '7, "a,b",1,Yearly',
        "8,Aria,1",
        "9,Aria,1,Yearly,extra",
        "",
        ",,,",
        "Id,Country,Salary,SalaryType",
        '10,"' + 'long "" ' * 2000 + '",1,Yearly',
    ],
    "b.csv": [
        '"Salary",Country',
        "7,Bo",
        "Id,Country,Salary,SalaryType",
        "7,Bo",
        '"""",',
    ],
    "c.csv": ["", "only", ""],
}
RATING_FILES = {
    "a.csv": [
        "u,b,stars",
        "u1,b1,4",
        "u1,b1,4",
        " u1,b1, 4.5 ,x",
        "u,b,stars",
        "u1,,3",
        "u1,b1",
        "",
        "u1,b1,",
    ],
    "b.csv": [
        "u9,b9,5",
        "u,b,stars",
        "u1,b1,four",
        'u1,b1,"5"',
        "u1,b1,45e-1",
        "u1,b1,4f",
        "u1,b1,NaN",
        "u9,b9,5",
    ],
}
BASKET_FILES = {
    "a.txt": ["k1,a,extra", " k1,a", "k1,a"],
    "b.txt": ["", "k1", "k1,", ",a", "k;a"],
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every table in ``SCHEMAS`` to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    late_items = [
        f"k{rng.randrange(90, 190)},{rng.choice(ITEMS[:6])}" for _ in range(250)
    ]
    tables = {
        "survey_responses": [
            (
                rng.randrange(200),
                rng.choice(COUNTRIES),
                rng.choice(SALARIES),
                rng.choice(SALARY_TYPES),
            )
            for _ in range(300)
        ],
        "train_ratings": _assign_ids(
            rng, [_generate_rating(rng, 25, 20) for _ in range(400)]
        ),
        "test_ratings": _assign_ids(
            rng, [_generate_rating(rng, 32, 24) for _ in range(120)]
        ),
        "rating_feed": _generate_feed(rng),
        "basket_items": [
            (basket, rng.choice(ITEMS[: rng.choice([4, 9, len(ITEMS)])]))
            for basket in ["", None, *(f"k{i}" for i in range(120))]
            for _ in range(rng.randrange(1, 20))
        ],
        "watched_sets": _assign_ids(
            rng,
            [
                (None,),
                ([],),
                ([None, ""],),
                (["unseen"],),
                *((rng.choices(ITEMS, k=3),) for _ in range(30)),
            ],
        ),
        "review_texts": _generate_reviews(rng),
        "embeddings": _generate_embeddings(rng),
        "survey_lines": _build_line_rows(SURVEY_FILES),
        "rating_lines": _build_line_rows(RATING_FILES),
        "basket_lines": _build_line_rows(BASKET_FILES | {"late.txt": late_items}),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), table_path(str(output_dir), name)
        )


def _assign_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend increasing, non-consecutive 64-bit IDs to the rows, including negative ones."""
    ids = sorted(rng.sample(range(-(2**40), 2**40), len(rows)))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_rating(rng: random.Random, num_users: int, num_businesses: int) -> tuple:
    """Generate a rating whose stars depend on business and user biases, so that a model has a signal to learn."""
    user_idx = rng.randrange(num_users)
    business_idx = rng.randrange(num_businesses)
    user_id = rng.choice(EDGE_CASE_IDS) if rng.random() < 0.1 else f"u{user_idx}"
    business_id = (
        rng.choice(EDGE_CASE_IDS) if rng.random() < 0.05 else f"b{business_idx}"
    )
    stars = 1 + business_idx % 4 + user_idx % 2 / 2 + rng.choice([0, 0.5])
    return (
        user_id,
        business_id,
        rng.choice(EDGE_CASE_STARS) if rng.random() < 0.08 else stars,
    )


def _generate_feed(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 1)
    event_times = [
        None,
        *(start + timedelta(hours=12 * step, seconds=-(step % 2)) for step in range(8)),
    ]
    events = _assign_ids(
        rng,
        [(*_generate_rating(rng, 28, 6), rng.choice(event_times)) for _ in range(150)],
    )
    return [
        (*event, start + timedelta(minutes=rng.randrange(9999)))
        for event in events + events[::5]
    ]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    vocabulary = WORDS + [f"w{i}" for i in range(40)]
    zipf_weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    texts = EDGE_CASE_TEXTS + [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randrange(1, 30)))
        for _ in range(90)
    ]
    return _assign_ids(
        rng,
        [(text, rng.choice([1, 2, 5, 5, None])) for text in texts]
        + [("  ", 3), ("alone here", 4)],
    )


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    valid_vectors = [[rng.gauss(i % 4, 0.3) for _ in range(64)] for i in range(60)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([value] + [0.0] * 63 for value in (None, NAN, float("inf"))),
    ]
    return _assign_ids(
        rng,
        [(vector,) for vector in valid_vectors + valid_vectors[:5] + invalid_vectors],
    )


def _build_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(3 * i - 5, *row) for i, row in enumerate(file_lines)]
