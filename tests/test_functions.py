"""Test the column functions for text, delimited lists, dates and CSV records."""

from datetime import UTC, date, datetime
from random import Random

from pyspark.sql.functions import col, struct

from studymart.functions import csv, dates, text
from studymart.operators.reshape import explode_list
from studymart.schemas import RECORD, RECORD_COLUMNS
from tests.helpers import row_multiset, csv_record, make_df, collect_rows


def apply_to_cases(spark, column_fn, cases, schema="value string"):
    """Apply a column function to each key of `cases` and return an input-to-output dict."""
    df = make_df(spark, schema, [(value,) for value in cases])
    return dict(
        zip(cases, (row[0] for row in df.select(column_fn(col("value"))).collect()))
    )


def test_split_list_keeps_empty_items_and_maps_empty_string_to_empty_array(spark):
    cases = {
        None: None,
        "": [],
        " ": [" "],
        ";": ["", ""],
        "a;;b": ["a", "", "b"],
        "a,b": ["a,b"],
    }
    assert apply_to_cases(spark, text.split_list, cases) == cases


def test_split_list_treats_separator_as_literal(spark):
    cases = {"a|b.c": ["a", "b.c"]}
    assert (
        apply_to_cases(spark, lambda value: text.split_list(value, "|"), cases) == cases
    )


def test_explode_list_trims_only_ascii_spaces(spark):
    df = make_df(
        spark, "id int, names string", [(1, " a ;\tb;\u00a0c; a"), (2, None), (3, "")]
    )
    exploded_df = explode_list(df, "names", "name", "id", numbered="place")
    assert row_multiset(exploded_df) == row_multiset(
        [(1, 1, "a"), (1, 2, "\tb"), (1, 3, "\u00a0c"), (1, 4, "a")]
    )


def test_fold_name_normalizes_case_and_whitespace_but_keeps_accents(spark):
    cases = {" A\u00a0 b\t\n": "a b", "a\tb c": "a b c", "É": "é", "\r": "", None: None}
    assert apply_to_cases(spark, text.fold_name, cases) == cases


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("", "a"),
        ("a", None),
        ("a", ""),
        ('a","y":"b', None),
        ("a", "b"),
    ]
    digests_df = make_df(spark, "x string, y string", rows).select(
        text.fingerprint("x", "y")
    )
    assert digests_df.distinct().count() == len(rows)


def test_parses_only_year_month_and_full_date_formats(spark):
    cases = {
        "2020-03": (date(2020, 3, 1), "month"),
        "2020-02-29": (date(2020, 2, 29), "day"),
        "0001-01-01": (date(1, 1, 1), "day"),
        "1582-10-10": (date(1582, 10, 10), "day"),
        **dict.fromkeys([None, ""], (None, "missing")),
        **dict.fromkeys(
            ["2021-02-30", "2020-13", "2020-00", "0000-01"], (None, "impossible")
        ),
        **dict.fromkeys(
            ["2020", "2020-3-4", " 2020-03", "2020-03\n", "２０２０-03"],
            (None, "other"),
        ),
    }

    def parse(value):
        return struct(
            dates.parse_partial_date(value), dates.classify_date_format(value)
        )

    assert apply_to_cases(spark, parse, cases) == cases


def test_date_repair_preserves_precision(spark):
    cases = {
        " 2020-3\n": "2020-03",
        "2020-3-4": "2020-03-04",
        "２０２０-０３-０４": "2020-03-04",
        "2020-03-04 00:00:00": "2020-03-04",
        "31/05/2017": "2017-05-31",
        "2020": "2020",
        **dict.fromkeys(
            [None, "", "Unknown", "2021-02-30", "1900-01", "2099-12-31", "20201"]
        ),
    }
    assert apply_to_cases(spark, dates.repair_date_text, cases) == cases


def test_utc_day_ignores_the_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        datetime(2026, 1, 1, 23, 59, 59, 999999, tzinfo=UTC): date(2026, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): date(1969, 12, 31),
    }
    assert apply_to_cases(session, dates.utc_day, cases, "value timestamp") == cases


def test_csv_quoting_is_validated_strictly(spark):
    cases = {
        **dict.fromkeys(["", "a,b", '"a,b",""', '"say ""when"""', "a\\,b"], True),
        **dict.fromkeys(['a"b"', '"a"b', ' "a"', '"a" ,b', '"a', '"a\\"b"'], False),
    }
    assert apply_to_cases(spark, csv.is_well_quoted, cases) == cases


def test_csv_validation_handles_very_long_lines(spark):
    cases = {'"' + 'a"",' * 200_000 + '",b': (True, 1), "," * 200_000: (True, 200_000)}

    def check(value):
        return struct(csv.is_well_quoted(value), csv.separator_count(value))

    assert apply_to_cases(spark, check, cases) == cases


def test_csv_round_trip_preserves_arbitrary_values(spark):
    rng = Random(1)
    fragments = [*"a ,\"\n\r\\#\t'é𝛼\x00\ufeff\uffff", "NULL"]

    def generate_value(alphabet):
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(alphabet, k=rng.randrange(4)))
        )

    alphabets = [rng.sample(fragments, 5) for _ in range(3000)]
    records = [
        {column: generate_value(alphabet) for column in RECORD_COLUMNS}
        for alphabet in alphabets
    ]
    csv_df = make_df(
        spark,
        "text string",
        [(csv_record(record, rng.random() < 0.3),) for record in records],
    )
    parsed_df = csv_df.select(csv.parse_record(col("text"), RECORD).alias("record"))
    assert collect_rows(parsed_df.select("record.*")) == [
        tuple(record.values()) for record in records
    ]
