"""A small synthetic registry made up mostly of edge cases.

Every nullable column contains nulls, and names have exact and near duplicates. IDs include very
large values, negative values and orphaned foreign keys. One hot key of each kind accounts for
about a third of the rows, and some export text is deliberately malformed.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.helpers import csv_record

SPONSORS = [
    None,
    "",
    " ",
    "Acme",
    "acme",
    " ACME ",
    "Acne",
    "Acnes",
    "Äcnes",
    "x",
    "𝛼",
    "～ Labs",
]
CLASSES = [None, "", "INDUSTRY", "OTHER"]
STATUSES = [None, "", "COMPLETED", "TERMINATED", "WITHDRAWN", "RECRUITING", "completed"]
PHASES = [
    None,
    "",
    "NA",
    "PHASE1",
    "PHASE2",
    "PHASE3 ",
    "PHASE4",
    "PHASE1, PHASE3",
    "Phase 2",
]
STUDY_TYPES = [None, "", "INTERVENTIONAL", "INTERVENTIONAL", "OBSERVATIONAL"]
CONDITIONS = [
    "",
    "Flu",
    "flu",
    "FLU\t",
    "\u00a0flu",
    "Gout, Acute",
    "e\u0301",
    "é",
    "𝛼",
    "～",
]
INTERVENTIONS = ["", "Placebo", "placebo", "Diet", "Drug 𝛼", "Drug ～", "Rest\n"]
PROSE = [
    None,
    "",
    " ",
    "NA",
    "\\N",
    'say "when"',
    "a,b\n\nc\\",
    "Pain score",
    "Sleep hours",
]
START_TEXTS = [
    *(
        None,
        "",
        "Unknown",
        "2020",
        "2020-3-4",
        " 2020-03",
        "2020-03\n",
        "２０２０-０３",
    ),
    *("2020-03", "2020-02-29", "2021-02-29", "2020-13", "2020-00", "2020-01-00"),
    *("0000-01-01", "0001-01", "1582-10-10", "9999-12-31"),
]
START_DATES = [
    None,
    date(1900, 1, 1),
    date(2099, 12, 31),
    date(2014, 12, 31),
    date(2015, 1, 1),
]
FIRST_POSTING = datetime(2026, 1, 1, tzinfo=UTC)
HUGE_ID = 2**53 + 1
WIDE_TRIAL_LINKS = 150


def make_edge_case_registry(seed: int = 0) -> dict[str, list]:
    """Generate rows for every registry table."""
    rng = Random(seed)
    records = [make_edge_case_record(rng) for _ in range(120)]
    records += [records[0]] * 10
    records.append(
        {
            **records[1],
            "conditions": ";".join(f"Condition {n}" for n in range(WIDE_TRIAL_LINKS)),
            "interventions": ";".join(f"Drug {n}" for n in range(WIDE_TRIAL_LINKS)),
        }
    )
    return {
        "staging_trials": [
            {"source_row": row, **record}
            for row, record in zip(_ids(rng, len(records)), records)
        ],
        "staging_feed": _make_feed(rng),
        "export_lines": _make_export_lines(rng),
        **_make_model(rng),
    }


def make_edge_case_record(rng: Random) -> dict:
    """Generate the 16 text fields of one export record."""

    def make_delimited_list(names: list[str]) -> str | None:
        values = [_skewed_choice(rng, names, names[1]) for _ in range(rng.randrange(4))]
        return (
            rng.choice([";", "; ", " ;"]).join(values) if rng.random() < 0.9 else None
        )

    return {
        "organization_full_name": _skewed_choice(rng, SPONSORS, "Acme"),
        "organization_class": rng.choice(CLASSES),
        "responsible_party": rng.choice([None, "SPONSOR"]),
        "brief_title": _random_title(rng),
        "full_title": rng.choice(PROSE),
        "overall_status": rng.choice(STATUSES),
        "start_date": rng.choice(START_TEXTS),
        "standard_age": None,
        "conditions": make_delimited_list([*CONDITIONS, "Unheard of"]),
        "primary_purpose": rng.choice([None, "TREATMENT"]),
        "interventions": make_delimited_list([*INTERVENTIONS, "Untried"]),
        "intervention_description": rng.choice(PROSE[:4]),
        "study_type": rng.choice(STUDY_TYPES),
        "phases": rng.choice(PHASES),
        "outcome_measure": rng.choice(PROSE),
        "medical_subject_headings": make_delimited_list(
            ["", "Lungs", "Joints", "lungs"]
        ),
    }


def _skewed_choice(rng: Random, values: list, hot_value):
    return hot_value if rng.random() < 1 / 3 else rng.choice(values)


def _random_title(rng: Random) -> str | None:
    return _skewed_choice(
        rng, [None, "", *(f"Study {n}" for n in range(25))], "Study 0"
    )


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample([*range(-20, count), *range(HUGE_ID, HUGE_ID + count)], count)


def _make_feed(rng: Random) -> list[dict]:
    rows = []
    for submission_id in _ids(rng, 200):
        submitted_at = FIRST_POSTING + timedelta(
            hours=12 * rng.randrange(8), microseconds=-1
        )
        delay = timedelta(
            hours=rng.choice([-5, 168, 168, 900]), microseconds=rng.randrange(2)
        )
        timestamps = {
            "submitted_at": submitted_at if rng.random() < 0.8 else None,
            "posted_at": submitted_at + delay,
        }
        rows.append(
            {"submission_id": submission_id, **timestamps, **make_edge_case_record(rng)}
        )
    rows += rng.choices(rows, k=20) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _make_export_lines(rng: Random) -> list[tuple]:
    def make_valid_records(count: int, quote_all: bool = False) -> list[str]:
        return [csv_record(make_edge_case_record(rng), quote_all) for _ in range(count)]

    blank = "," * 15
    files = {
        "plain.csv": ["a,b", *make_valid_records(60), blank, blank + "\r"],
        "all quoted+100%.csv": [
            '\ufeffodd " header',
            *make_valid_records(10, quote_all=True),
        ],
        "header only.csv": ["a,b"],
        "_früh/医学:1.csv": ["a,b", *make_valid_records(1)],
        "": ["a,b", *make_valid_records(1)],
        "miscounted.csv": [
            "",
            *make_valid_records(2),
            blank[1:],
            blank + ",",
            "",
            *make_valid_records(2),
        ],
        "misquoted.csv": [
            "h",
            f'a"b"{blank}',
            f'"a"b{blank}',
            f' "a"{blank}',
            *make_valid_records(2),
        ],
        "broken off.csv": ["h", *make_valid_records(2), '"never closed', *[blank] * 60],
    }
    lines = [
        (name, line)
        for name, texts in files.items()
        for line in "\n".join(texts).split("\n")
    ]
    rows = [
        (line_id, *line) for line_id, line in zip(sorted(_ids(rng, len(lines))), lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_model(rng: Random) -> dict[str, list]:
    rare_indices = range(WIDE_TRIAL_LINKS)
    names = {
        "organizations": SPONSORS * 2,
        "conditions": [None, *CONDITIONS] * 2
        + [f"Condition {n}" for n in rare_indices],
        "interventions": [None, *INTERVENTIONS] * 3
        + [f"Drug {n}" for n in rare_indices],
    }
    ids = {table: _ids(rng, len(values) + 1) for table, values in names.items()}
    # The last ID for each table has no row, so references to it are orphaned foreign keys.
    common_ids = {
        table: [*table_ids[:24], table_ids[-1]] for table, table_ids in ids.items()
    }
    trial_ids = _ids(rng, 151)
    recent_dates = [
        date(rng.randrange(2015, 2027), rng.randrange(1, 13), 1) for _ in range(30)
    ]
    trials = [
        {
            "trial_id": trial_id,
            "brief_title": _random_title(rng),
            "full_title": rng.choice(PROSE),
            "study_type": rng.choice(STUDY_TYPES),
            "primary_purpose": rng.choice([None, "", "TREATMENT"]),
            "phase": rng.choice(PHASES),
            "status": rng.choice(STATUSES),
            "start_date": rng.choice(START_DATES + recent_dates),
            "organization_id": _skewed_choice(
                rng, [None, *common_ids["organizations"]], ids["organizations"][0]
            ),
        }
        for trial_id in trial_ids[:-1]
    ]

    def make_links(table: str) -> list[tuple]:
        dim_ids = [
            _skewed_choice(rng, common_ids[table], ids[table][2]) for _ in range(600)
        ]
        pairs = {(rng.choice(trial_ids), dim_id) for dim_id in dim_ids}
        fanout_pairs = {(trial_ids[0], dim_id) for dim_id in ids[table][:-10]}
        return sorted(
            pairs
            | fanout_pairs
            | {(trial_ids[1], dim_id) for dim_id in ids[table][30:40]}
        )

    existing_links = make_links("conditions")
    incoming_links = [
        (
            rng.choice([None, *trial_ids[-9:]]),
            rng.choice([None, *common_ids["conditions"][-9:]]),
        )
        for _ in range(100)
    ]
    return {
        "organizations": [
            (*row, rng.choice(CLASSES))
            for row in zip(ids["organizations"], names["organizations"])
        ],
        "trials": trials,
        "conditions": list(zip(ids["conditions"], names["conditions"])),
        "interventions": [
            (*row, rng.choice(PROSE[:3]))
            for row in zip(ids["interventions"], names["interventions"])
        ],
        "trial_conditions": existing_links,
        "trial_interventions": make_links("interventions"),
        "pending_links": incoming_links
        + existing_links[:20]
        + [incoming_links[0]] * 60,
    }
